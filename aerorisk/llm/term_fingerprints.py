"""I-Match fingerprints: hashes of a document's terms within random parts of a lexicon.

The lexicon holds the terms within a band of inverse document frequency. Terms
below the band are in most texts and tell nothing apart; terms above it are
often slips that a copy lacks. The lexicon is dealt at random into subsets.
A document's distinct terms within one subset are sorted and hashed, so two
texts agree on a subset if they differ in none of its terms. The share of
subsets that agree is their likeness.

Subsets must suit the text: one that holds a hundred terms of a long document
never survives an edit, one that holds none says nothing. So there are subsets
of many sizes, each half as large as the one before and part of it. A
document uses the size at which about one of its terms falls into each subset,
and the next smaller one, so that it can be compared with texts of half or
twice its number of terms.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerorisk.llm.storage import keep

COMMON_BITS, RARE_BITS = 3, 12  # terms in one of 8 to one of 4096 documents
SUBSETS = 32


def terms(text: Column) -> Column:
    """Hashes of the distinct runs of letters and digits, in lower case."""
    return F.array_distinct(F.array_remove(F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: F.xxhash64(t)), F.xxhash64(F.lit(""))))


def lexicon(documents: DataFrame) -> DataFrame:
    """The terms of ``documents`` (text) whose inverse document frequency lies in the band.

    Each is in at least one of 2**RARE_BITS documents. So there are no more
    than 2**RARE_BITS times the mean number of distinct terms of a document,
    however many documents there are, and the table can be broadcast.
    """
    known = documents.where("text IS NOT NULL")
    counts = known.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    total = known.agg(F.count("*").alias("total"))
    frequency = F.log2(F.lit(total.first()["total"]) / F.col("n"))
    return keep(counts.where((frequency >= COMMON_BITS) & (frequency <= RARE_BITS)).select("term"), "lexicon")


def fingerprints(texts: DataFrame, by: Sequence[str], lexicon: DataFrame) -> DataFrame:
    """``by`` and ``prints`` for each row of ``texts`` (text and the columns ``by``).

    Rows that are equal in ``by`` must have equal texts and give one row. A
    null text counts as empty. Texts without any term of the lexicon agree
    only with texts of exactly the same terms, or, without terms, the same text.
    """
    text = F.coalesce("text", F.lit(""))
    level = F.greatest(F.lit(0), F.ceil(F.log2(F.size("terms") / SUBSETS)))
    sizes = texts.select(*by, terms(text).alias("terms"), F.xxhash64(text).alias("text_hash")).select(
        *by,
        F.when(F.size("terms") > 0, F.xxhash64(F.sort_array("terms"))).otherwise(F.col("text_hash")).alias("whole"),
        F.coalesce(level, F.lit(0)).cast("int").alias("level"),
        "terms",
    ).withColumn("parts", (F.pow(F.lit(2), "level") * SUBSETS).cast("long"))
    # The lexicon is dealt into ``parts``, of which the first SUBSETS are used.
    chosen = F.filter("terms", lambda t: F.pmod(t, "parts") < SUBSETS)
    # A text without terms in any subset keeps one row.
    listed = sizes.select(*by, "whole", "level", "parts", F.explode_outer(chosen).alias("term"))
    known = listed.join(F.broadcast(lexicon.withColumn("known", F.col("term"))), "term", "left")
    found = known.groupBy(*by, "whole", "level", "parts").agg(F.sort_array(F.collect_set("known")).alias("terms"))
    return found.select(*by, F.struct("whole", "level", _hashes(F.col("parts")).alias("wide"), _hashes(F.col("parts") * 2).alias("narrow")).alias("prints"))


def _hashes(parts: Column) -> Column:
    """Per subset, the hash of the sorted terms in it; null if there are none."""

    def within(subset: Column) -> Column:
        return F.filter("terms", lambda t: F.pmod(t, parts) == subset)

    return F.transform(F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), within), lambda found: F.when(F.size(found) > 0, F.hash(found)))


def likeness(a: Column, b: Column) -> Column:
    """How many of two fingerprints' subsets agree, of those that hold terms of either: 0 to 1."""
    same = (
        F.when(a["level"] == b["level"], _agreement(a["wide"], b["wide"]))
        .when(a["level"] + 1 == b["level"], _agreement(a["narrow"], b["wide"]))
        .when(a["level"] == b["level"] + 1, _agreement(a["wide"], b["narrow"]))
    )
    return F.when(a["whole"] == b["whole"], 1.0).otherwise(F.coalesce(same, F.lit(0.0)))


def _agreement(a: Column, b: Column) -> Column:
    used = F.size(F.array_compact(F.zip_with(a, b, lambda x, y: F.coalesce(x, y))))
    agreed = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return F.when(used > 0, agreed / used)


def as_text(prints: Column) -> Column:
    """A fingerprint as text: the hash of all terms, the size of the subsets, and each subset's hash or '-'."""

    def line(hashes: Column) -> Column:
        return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))))), ",", "-")

    return F.concat_ws(":", F.lower(F.hex(prints["whole"])), prints["level"], line(prints["wide"]), line(prints["narrow"]))
