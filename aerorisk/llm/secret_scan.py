"""Finding credentials in texts with a trigram inverted index.

Every rule is a regular expression. From it :func:`trigram_query` derives which
runs of three characters each match must hold. The index lists, for every such
trigram, the documents that contain it; intersecting the lists leaves the few
documents where a rule can match, and only these are searched. A rule without
a mandatory trigram searches every document.

All steps are DataFrame operations.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerorisk.llm.storage import keep


@dataclass(frozen=True)
class Rule:
    """``value`` is the group that holds the secret itself, at least ``shortest`` characters long.

    A ``block`` spans lines in which other rules can match too; it is replaced before they cut it up.
    """

    kind: str
    pattern: str
    value: int = 0
    shortest: int = 1
    block: bool = False


# A key block reaches to its END line. Where that is missing, it reaches over the base64 that
# follows: long or padded runs, whatever parts them, and one short last line.
# The possessive repeats keep Java's matcher from recursing once per character.
KEY_BLOCK = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"""|(?:(?:\\[nrt]|[\s"',>#*|+\\])*+(?:(?:Proc-Type|DEK-Info):(?:[^\n\\])*+|[A-Za-z0-9+/]{16,}+={0,2}|[A-Za-z0-9+/]++={1,2}))*+"""
    r"""(?:(?:\r?\n|(?:\\r)?\\n|\x20)[\x20\t"'>#*|]*+[A-Za-z0-9+/]++(?=[\x20\t"',+]*+(?:[\r\n\\]|$)))?+)"""
)

RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", value=2, shortest=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", KEY_BLOCK, block=True),
    Rule("hub_token", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

MOST_CHOICES = 64


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Clauses that all hold in a text that matches ``pattern``: one of a clause's trigram sets occurs whole.

    Trigrams are lower-case. An empty list means that any text may match.
    """
    clauses: list[set[str]] = []
    open_runs = {""}

    def close() -> None:
        clauses.append(set(open_runs))
        open_runs.clear()
        open_runs.add("")

    def choices(nodes: Iterable) -> set[str] | None:
        """All strings the nodes can match, or None if these are too many."""
        found = {""}
        for op, arg in nodes:
            if op is ops.LITERAL:
                part = {chr(arg).lower()}
            elif op is ops.IN and all(o is ops.LITERAL for o, _ in arg):
                part = {chr(a).lower() for _, a in arg}
            elif op is ops.BRANCH:
                options = [choices(x) for x in arg[1]]
                part = None if None in options else set().union(*options)
            elif op is ops.SUBPATTERN:
                part = choices(arg[-1])
            elif op is ops.MAX_REPEAT and arg[1] == 1 and (once := choices(arg[2])):
                part = once | {""}
            else:
                part = None
            if part is None or len(part) * len(found) > MOST_CHOICES:
                return None
            found = {a + b for a, b in product(found, part)}
        return found

    for node in parser.parse(pattern):
        part = choices([node])
        if part is None or len(part) * len(open_runs) > MOST_CHOICES:
            close()
        else:
            runs = {a + b for a, b in product(open_runs, part)}
            open_runs.clear()
            open_runs.update(runs)
    close()
    return [[{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(c)] for c in clauses if min(map(len, c)) >= 3]


def trigram_index(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given lower-case trigrams in ``documents`` (doc_id, text)."""
    folded = F.lower("text")
    return documents.select("doc_id", F.explode(F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(folded, t))).alias("trigram"))


def candidates(index: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Documents (doc_id, kind) whose trigrams allow a match of a rule that asks for some."""
    rows = [
        (rule.kind, c, n, trigram, len(trigrams), len(clauses))
        for rule in rules
        for clauses in [trigram_query(rule.pattern)]
        for c, options in enumerate(clauses)
        for n, trigrams in enumerate(options)
        for trigram in trigrams
    ]
    asked = index.sparkSession.createDataFrame(rows, "kind string, clause int, option int, trigram string, needed int, clauses int")
    whole = index.join(F.broadcast(asked), "trigram").groupBy("doc_id", "kind", "clauses", "clause", "option", "needed").agg(F.count_distinct("trigram").alias("found")).where("found = needed")
    return whole.groupBy("doc_id", "kind", "clauses").agg(F.count_distinct("clause").alias("held")).where("held = clauses").select("doc_id", "kind")


def matches(documents: DataFrame, rule: Rule) -> DataFrame:
    """Spans (doc_id, kind, start, stop) of the leftmost non-overlapping matches in code points.

    A match's place follows from the lengths of all matches and gaps before
    it, summed over rows, so a text may hold any number of them. Rows that
    repeat a document count once.
    """
    pattern = F.lit(rule.pattern)
    hits = documents.where(F.col("text").rlike(rule.pattern)).select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        F.posexplode(
            F.arrays_zip(
                F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
                F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length).alias("long"),
                F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.value)), F.length).alias("value"),
            )
        ).alias("nth", "m"),
    )
    rows = hits.select("doc_id", "version", "nth", "m.*").where("long IS NOT NULL").distinct()
    stop = F.sum(F.col("gap") + F.col("long")).over(Window.partitionBy("doc_id", "version").orderBy("nth"))
    return rows.withColumn("stop", stop).where(F.col("value") >= rule.shortest).select("doc_id", F.lit(rule.kind).alias("kind"), (F.col("stop") - F.col("long")).alias("start"), "stop")


def scan(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans (doc_id, kind, start, stop) of every rule in ``documents`` (doc_id, text); null texts have none."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for clauses in queries.values() for options in clauses for s in options for t in s})
    index = keep(trigram_index(documents, trigrams), "trigrams")
    possible = keep(candidates(index, rules).groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")), "candidates")
    texts = keep(documents.select("doc_id", "text").join(possible, "doc_id"), "candidate-texts")
    found = [matches(texts.where(F.array_contains("kinds", r.kind)) if queries[r.kind] else documents, r) for r in rules]
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionAll(more)
    return spans


def redact(text: Column, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> Column:
    """``text`` with each rule's secret values replaced by ``mark``; names and marks before them stay."""
    for rule in sorted(rules, key=lambda rule: not rule.block):
        if rule.value:
            head, tail = rule.pattern.rsplit("(", 1)
            flags, body = re.match(r"(\(\?i\))?(.*)", head, re.S).groups()
            text = F.regexp_replace(text, f"{flags or ''}({body}){tail.removesuffix('+)')}{{{rule.shortest},}}", f"$1{mark}")
        else:
            text = F.regexp_replace(text, rule.pattern, mark)
    return text
