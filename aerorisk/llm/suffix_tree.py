"""Language-model scores from a probabilistic suffix tree.

The tree's states are contexts of up to ``DEPTH`` words. A context becomes a
state only if the words that follow it differ from what its longest shorter
state predicts by more than chance allows. A state's distribution gives the
counted successors a discounted share and leaves the rest to the next shorter
state; the last one is the smoothed word frequency. A text is scored word by
word with the longest state that matches what came before.

Every context and successor of the corpus counts, however rare. All contexts
that end with the same word form one branch of the tree. Spark brings the
places of a branch together, those to learn from and those to score, so a
group learns its branches and scores with them, and the tree is never held as
a whole. Branches of frequent words are spread over several groups by the word
before; these groups get the successor counts that they share from one table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerorisk.llm.storage import keep
from aerorisk.llm.words import alphabet, find, mix, split_words, text_slices

WORDS = alphabet(fold_case=True)
END = np.uint64(1)  # stands after the last word of each text
DEPTH = 2
DISCOUNT = 0.75

# Words above this share of all tokens have their counts sent to every task; the others' are looked up in a table.
WORD_SHARE = 1 / 4_000_000

PLACES = 1 << 19  # about how many places of words a group takes
WORD = np.uint64(1 << 63)  # set in each word's hash in the tree, so that smaller values can number the frequent words
TALLY_ROWS = 1 << 20  # distinct codes, or places, that a task gathers before it passes them on


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts: the number of the first, word hashes with an END after each text, and each text's bounds."""
    for at, data, bounds in text_slices(texts):
        words = split_words(data, bounds, WORDS)
        out = np.full(len(words.hashes) + len(bounds) - 1, END)
        out[np.arange(len(words.hashes)) + words.text_of] = words.hashes
        yield at, out, words.first + np.arange(len(bounds))


def extend(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The key of a context with one more word at its end; 0 is the empty context."""
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + word)


@dataclass
class Level:
    """States of one context length, and the shares of their successors by ``extend(state, word)``; both sorted."""

    keys: np.ndarray
    rest: np.ndarray
    pairs: np.ndarray
    shares: np.ndarray


@dataclass
class Model:
    """``words`` are the sorted hashes of frequent words with their ``counts``; ``texts`` those to learn the tree from."""

    total: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    depth: int = DEPTH
    texts: DataFrame | None = None
    levels: list[Level] = field(default_factory=list)

    def base(self, count: np.ndarray) -> np.ndarray:
        return (count + 0.5) / (self.total + 0.5 * (self.distinct + 1))

    def probability(self, before: list[np.ndarray], word: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Refine the words' base ``chance`` by the states that match ``before``, the shortest first."""
        for level, key in zip(self.levels, before, strict=False):
            state = find(level.keys, key)
            inside = np.flatnonzero(state >= 0)
            pair = find(level.pairs, extend(key[inside], word[inside]))
            counted = np.where(pair >= 0, level.shares[pair] if len(level.shares) else 0.0, 0.0)
            chance = chance.copy()
            chance[inside] = counted + level.rest[state[inside]] * chance[inside]
        return chance


def tally(documents: DataFrame, codes: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(code, n): how often each code that ``codes`` makes of the texts' tokens occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, words, bounds in tokens(batch["text"]):
                held.append(np.unique(codes(words, bounds), return_counts=True))
                size += len(held[-1][0])
                if size > TALLY_ROWS:
                    yield merged(held)
                    held, size = [], 0
        if held:
            yield merged(held)

    return documents.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    code, place = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
    n = np.bincount(place, np.concatenate([n for _, n in parts]), len(code)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n)], ["code", "n"])


def fit(documents: DataFrame, depth: int = DEPTH) -> tuple[Model, DataFrame]:
    """Learn from ``documents`` (text); returns the model and the table of all word counts (code, n)."""
    counts = keep(tally(documents, lambda words, bounds: words), "word-counts")
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    words, n = _sorted(counts.where(F.col("n") >= total * WORD_SHARE))
    return Model(total, distinct, words.view(np.uint64), n, depth, documents.select("text")), counts


def _sorted(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    found = counts.toArrow()
    code, n = found["code"].to_numpy(), found["n"].to_numpy()
    order = np.argsort(code.view(np.uint64))
    return code[order], n[order]


@dataclass
class Places:
    """Words with the ``depth`` words before each (0: none), the nearest first, and their texts' row numbers.

    Frequent words are held as their rank, the most frequent being 1, others as their hash.
    """

    model: Model
    groups: int
    load: float  # groups for each token learned from

    def of(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One line for the words and one for each word before; and each place's group, -1 for a frequent word at a text's start."""
        number = find(self.model.words, words)
        code = np.where(number >= 0, self._known[2][number], words | WORD)
        place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
        lines = np.zeros((self.model.depth + 1, len(words)), np.uint64)
        for back in range(self.model.depth + 1):
            lines[back, back:] = code[: len(code) - back]
            lines[back, place < back] = 0
        spread = self.spread(lines[1])
        branch = np.where(place > 0, lines[1], lines[0])
        group = (mix(branch) % np.uint64(self.groups) + mix(lines[min(2, self.model.depth)]) % spread) % np.uint64(self.groups)
        return lines, np.where((place > 0) | (number < 0), group.astype(np.int64), -1)

    def spread(self, code: np.ndarray) -> np.ndarray:
        """Over how many groups the branch of each word goes."""
        if self.model.depth < 2:
            return np.ones(len(code), np.uint64)
        return (1 + self.count(code) * self.load).astype(np.uint64)

    def count(self, code: np.ndarray) -> np.ndarray:
        """How often the frequent words occur, 0 for others."""
        return self._known[1][np.where(code < WORD, code, np.uint64(0)).astype(np.int64)]

    def hashes(self, code: np.ndarray) -> np.ndarray:
        return np.where(code < WORD, self._known[0][np.where(code < WORD, code, np.uint64(0)).astype(np.int64)], code)

    @cached_property
    def _known(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By rank the hashes and counts of the frequent words; and by number their ranks, with 0 at the end."""
        order = np.argsort(-self.model.counts, kind="stable")
        ranks = np.zeros(len(order) + 1, np.uint64)
        ranks[order] = np.arange(1, len(order) + 1)
        return np.r_[np.uint64(0), self.model.words[order] | WORD], np.r_[0, self.model.counts[order]], ranks


def _pack(values: np.ndarray) -> bytes:
    """Lines of numbers, byte by byte of equal weight, as most numbers are small."""
    return pa.compress(np.ascontiguousarray(values.reshape(-1).view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, lines: int, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, lines * n * 8, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).reshape(lines, n)


LEARNED, SCORED, BOTH, TEXTS = range(4)  # what a packed lot holds: places to learn from, to score or for both, or facts about texts


def _grouped_places(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """(group, kind, n, packed): the places of ``texts`` (row, doc_id, learned, text) by group; rows below 0 are not scored.

    For each text to score there is also its row, doc_id (and whether it is null), number of
    tokens, and number and base score of its frequent words.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            rows, ids = batch["row"].to_numpy(), batch["doc_id"]
            learned = batch["learned"].to_numpy(zero_copy_only=False)
            ids = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
            for at, words, bounds in tokens(batch["text"]):
                places, own = shared.value, slice(at, at + len(bounds) - 1)
                lines, group = places.of(words, bounds)
                often = lines[0] < WORD
                base = np.where(often, np.log10(places.model.base(places.count(lines[0]))), 0)
                sums = np.diff(bounds), np.add.reduceat(often.astype(np.int64), bounds[:-1]), np.add.reduceat(base, bounds[:-1]).view(np.int64)
                about = np.vstack([rows[own], ids[0][own], ids[1][own], *sums]).astype(np.int64)[:, rows[own] >= 0]
                if about.shape[1]:
                    yield lot([int(mix(about[:1, 0].view(np.uint64))[0] % np.uint64(places.groups))], [TEXTS], [about.shape[1]], [_pack(about)])
                kinds = np.where(rows[own] < 0, LEARNED, np.where(learned[own], BOTH, SCORED))
                row, kind = (np.repeat(x, np.diff(bounds)) for x in (rows[own], kinds))
                held.append(np.vstack([lines, row.view(np.uint64), (group << 2 | kind).view(np.uint64)])[:, group >= 0])
                size += held[-1].shape[1]
                if size > TALLY_ROWS:
                    yield packed(np.hstack(held))
                    held, size = [], 0
        if size:
            yield packed(np.hstack(held))

    def packed(places: np.ndarray) -> pa.RecordBatch:
        low = np.uint64(0xFFFFF)
        key = places[-1]
        # Equal branches and words side by side take less room.
        order = np.argsort(key << np.uint64(40) | (places[1] & low) << np.uint64(20) | places[0] & low)
        places, key = places[:-1, order], key[order].astype(np.int64)
        cuts = np.r_[0, np.flatnonzero(np.diff(key)) + 1, len(key)]
        group, kind = key[cuts[:-1]] >> 2, key[cuts[:-1]] & 3
        return lot(group, kind, np.diff(cuts), [_pack(places[: len(places) - (k == LEARNED), a:b]) for k, a, b in zip(kind, cuts[:-1], cuts[1:], strict=True)])

    def lot(*columns: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], ["group", "kind", "n", "packed"])

    return texts.mapInArrow(deal, "group long, kind long, n long, packed binary")


def _shared_counts(texts: DataFrame, shared: Broadcast, counts: DataFrame) -> DataFrame:
    """(group, context, word, n, often): the counts that a group needs but cannot make from its own places.

    These are the successors of words whose branch is spread, and with context 0 the words that are not frequent.
    ``often`` is how often the word occurs after whatever context.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["learned"].to_numpy(zero_copy_only=False)
            for at, words, bounds in tokens(batch["text"]):
                places = shared.value
                lines, group = places.of(words, bounds)
                learned = np.repeat(own[at : at + len(bounds) - 1], np.diff(bounds))
                rare, spread = lines[0] >= WORD, (places.spread(lines[1]) > 1) & (group >= 0)
                context = np.r_[np.zeros(rare.sum(), np.uint64), places.hashes(lines[1, spread])]
                columns = [np.r_[group[rare], group[spread]], context.view(np.int64), np.r_[words[rare], words[spread]].view(np.int64) | np.int64(-(1 << 63)), np.r_[np.zeros(rare.sum(), np.int64), learned[spread]]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["group", "context", "word", "n"])

    asked = texts.mapInArrow(ask, "group long, context long, word long, n long").groupBy("group", "context", "word").agg(F.sum("n").alias("n"))
    known = counts.select(F.lit(-1).cast("long").alias("group"), F.lit(0).cast("long").alias("context"), F.col("code").bitwiseOR(F.lit(-(1 << 63))).alias("word"), "n")
    # A word's rows are few, at most one for each group and context; together they also tell how often it occurs.
    rows = asked.unionByName(known).repartition("word")
    rows = rows.withColumn("n", F.sum("n").over(Window.partitionBy("word", "context")))
    return rows.withColumn("often", F.max(F.when(F.col("context") == 0, F.col("n"))).over(Window.partitionBy("word"))).where("group >= 0")


def _spread_branches(model: Model, shared_counts: DataFrame) -> tuple[np.ndarray, ...]:
    """For each word whose branch is spread: its key, successors, different ones, and their log-likelihood ratio."""
    pairs = shared_counts.where("context != 0 and n > 0").groupBy("context", "word").agg(F.first("n").alias("n"), F.first("often").alias("often"))
    gain = F.col("n") * F.log(F.col("n") / model.base(F.col("often")))
    found = pairs.groupBy("context").agg(F.sum("n").alias("seen"), F.count("*").alias("free"), F.sum(gain).alias("gain"))
    table = found.toArrow()
    seen, free, gain = (table[c].to_numpy().astype(float) for c in ("seen", "free", "gain"))
    keys = extend(np.zeros(len(seen), np.uint64), table["context"].to_numpy().view(np.uint64))
    order = np.argsort(keys)
    return keys[order], seen[order], free[order], (gain - seen * np.log(seen))[order]


def learn(model: Model, before: list[np.ndarray], word: np.ndarray, chance: np.ndarray, pairs: tuple | None = None, spread: tuple | None = None) -> Model:
    """The model with the states of the contexts in ``before``, which holds keys of each length for every ``word``.

    ``pairs`` (context, word, count) and ``spread`` (see :func:`_spread_branches`) replace what is
    counted here for contexts of one word that are only partly in ``before``.

    Twice the log-likelihood ratio of m free shares scatters around m with
    variance 2m where there is no difference; four deviations are asked for.
    """
    model = replace(model, levels=[])
    for length, key in enumerate(before):
        inside = key != 0
        if length == 0 and spread:
            inside &= find(spread[0], key) < 0
        codes, first, n = np.unique(extend(key[inside], word[inside]), return_index=True, return_counts=True)
        owner = key[inside][first]
        expected = model.probability([b[inside][first] for b in before[:length]], word[inside][first], chance[inside][first])
        keys, of = np.unique(owner, return_inverse=True)
        seen, free = np.bincount(of, n, len(keys)), np.bincount(of, minlength=len(keys))
        ratio = np.bincount(of, n * np.log(n / seen[of] / expected), len(keys))
        if length == 0 and spread:
            of = np.r_[of, len(keys) + find(spread[0], pairs[0])]
            codes, n = np.r_[codes, extend(pairs[0], pairs[1])], np.r_[n, pairs[2]]
            keys, seen, free, ratio = (np.r_[a, b] for a, b in zip((keys, seen, free, ratio), spread, strict=True))
        chosen = 2 * ratio > free + 4 * np.sqrt(2 * free) + 4
        kept = chosen[of]
        codes, shares = codes[kept], ((n - DISCOUNT) / seen[of])[kept]
        by_key, by_code = np.argsort(keys[chosen]), np.argsort(codes)
        model.levels.append(Level(keys[chosen][by_key], (DISCOUNT * free / seen)[chosen][by_key], codes[by_code], shares[by_code]))
    return model


def score(documents: DataFrame, model: Model, counts: DataFrame, learned: Column | None = None) -> DataFrame:
    """``doc_id`` with n_tokens, n_known, base_score and score of every row of ``documents`` (doc_id, text).

    Scores are log10 probabilities of the whole text with its END: by word
    frequency alone, and by the tree. A null text is an empty one. ``learned``
    tells which of ``documents`` are the model's texts, if they all are among
    these; they are then read and moved only once.
    """
    spark = documents.sparkSession.sparkContext
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", (F.lit(False) if learned is None else F.coalesce(learned, F.lit(False))).alias("learned"), "text")
    if learned is None:
        texts = texts.unionByName(model.texts.select(F.lit(-1).cast("long").alias("row"), F.lit(None).cast("long").alias("doc_id"), F.lit(True).alias("learned"), "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    every, own = texts.agg(F.sum(size), F.sum(F.when(F.col("learned"), size))).first()
    load = (every or 1) / (own or 1) / PLACES
    shared = spark.broadcast(Places(replace(model, texts=None), 1 + int(model.total * load), load))
    asked = keep(_shared_counts(texts, shared, counts), "shared-counts")
    spread = spark.broadcast(_spread_branches(model, asked))
    columns = ["row", "doc_id", "n_tokens", "n_known", "base_score", "score"]

    def rate(places: pa.Table, asked: pa.Table) -> pa.Table:
        held, model = shared.value, shared.value.model
        context, successor, n = (asked[c].to_numpy() for c in ("context", "word", "n"))
        context, successor = context.view(np.uint64), successor.view(np.uint64)
        rare = np.flatnonzero(context == 0)
        rare = rare[np.argsort(successor[rare])]
        pairs = np.flatnonzero((context != 0) & (n > 0))
        pairs = extend(np.zeros(len(pairs), np.uint64), context[pairs]), successor[pairs], n[pairs]

        found = list(zip(*(places[c].to_pylist() for c in ("kind", "n", "packed")), strict=True))

        def lots(kind: int, lines: int) -> np.ndarray:
            return np.hstack([np.zeros((lines, 0), np.uint64), *(_unpack(packed, lines, n) for own, n, packed in found if own == kind)])

        def words(codes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
            """The keys of the contexts, the words, and how often these occur in all."""
            count, at = held.count(codes[0]), find(successor[rare], codes[0])
            count[at >= 0] = n[rare][at[at >= 0]]
            before = []
            for length in range(1, model.depth + 1):
                key = np.zeros(codes.shape[1], np.uint64)
                for line in codes[length:0:-1]:
                    key = extend(key, held.hashes(line))
                before.append(np.where(codes[length] == 0, np.uint64(0), key))
            return before, held.hashes(codes[0]), count

        both, codes = lots(BOTH, model.depth + 2), lots(SCORED, model.depth + 2)
        before, word, count = words(np.hstack([lots(LEARNED, model.depth + 1), both[:-1]]))
        tree = learn(model, before, word, model.base(count), pairs, spread.value)
        codes = np.hstack([both, codes])
        before, word, count = words(codes)
        rows, of = np.unique(codes[-1].view(np.int64), return_inverse=True)
        add = lambda values: np.bincount(of, values, len(rows))
        chance, often = model.base(count), codes[0] < WORD
        base, refined = np.where(often, 0, np.log10(chance)), np.log10(tree.probability(before, word, chance))
        parts = pa.array(rows), pa.nulls(len(rows), pa.int64()), pa.array(np.zeros(len(rows), np.int64)), pa.array(add(~often & (count > 0)).astype(np.int64)), pa.array(add(base)), pa.array(add(refined - np.where(often, np.log10(chance), 0)))
        row, doc_id, null, n_tokens, n_known, base = lots(TEXTS, 6).view(np.int64)
        wholes = pa.array(row), pa.array(doc_id, mask=null > 0), pa.array(n_tokens), pa.array(n_known), pa.array(base.view(np.float64)), pa.array(base.view(np.float64))
        return pa.concat_tables([pa.table(list(side), columns) for side in (parts, wholes)])

    grouped = _grouped_places(texts, shared).groupBy("group").cogroup(asked.drop("often").groupBy("group"))
    found = grouped.applyInArrow(rate, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double")
    return found.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in columns[2:]]).drop("row")
