"""Fingerprints of made-up texts: the lexicon's band, equal and edited texts, odd rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerorisk.llm.term_fingerprints import COMMON_BITS, RARE_BITS, as_text, fingerprints, lexicon, likeness


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(3)
    words = [f"word{i}" for i in range(3000)]
    weights = 1 / np.arange(1, 3001)
    return [" ".join(draw.choice(words, 60 + 40 * (i % 20), p=weights / weights.sum())) for i in range(400)]


@pytest.fixture(scope="module")
def known(spark, texts):
    return lexicon(spark.createDataFrame([(t,) for t in texts], "text string"))


def prints(spark, known, *texts):
    """Each text's fingerprint, and its likeness to the first."""
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = fingerprints(table, ["doc_id"], known)
    first = found.where("doc_id = 0").select(F.col("prints").alias("first"))
    rows = found.join(F.broadcast(first)).select("doc_id", as_text(F.col("prints")), likeness(F.col("first"), F.col("prints")))
    return [tuple(r)[1:] for r in sorted(rows.collect())]


def test_lexicon_holds_the_terms_within_the_band(spark, texts, known):
    counts = Counter(t for text in texts for t in set(re.findall(r"\w+", text)))
    within = [t for t, n in counts.items() if COMMON_BITS <= math.log2(len(texts) / n) <= RARE_BITS]
    expected = spark.createDataFrame([(t,) for t in within], "t string").select(F.xxhash64("t"))
    assert sorted(known.collect()) == sorted(expected.collect())


def test_edited_texts_are_alike_and_others_are_not(spark, texts, known):
    for i in (19, 38, 219):
        words = texts[i].split(" ")
        edited = " ".join(words[: len(words) * 9 // 10] + texts[i + 1].split(" ")[: len(words) // 10])
        (own, same), (copy, also), (_, near), (_, far) = prints(spark, known, texts[i], texts[i].upper(), edited, texts[i + 2])
        assert own == copy and same == also == 1
        assert near > 0.4 and far < 0.3


def test_texts_without_known_terms(spark, known):
    found = prints(spark, known, None, "", "!!", "??", "unheard of", "of unheard", "漢字")
    assert [likeness for _, likeness in found] == [1, 1, 0, 0, 0, 0, 0]
    assert found[4][0] == found[5][0] and len({text for text, _ in found}) == 5
    assert lexicon(spark.createDataFrame([], "text string")).count() == 0
