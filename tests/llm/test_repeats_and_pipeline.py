"""Removing repeats against a plain version, and the pipeline over all landed documents."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from aerorisk.llm import queries


def plain_version(documents, width=13):
    words = {i: (text or "").encode().split() for i, text in documents}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][at : at + width]), i)
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - width + 1):
            if first[tuple(own[at : at + width])] < i:
                gone.update(range(at, at + width))
        kept = b" ".join(w for n, w in enumerate(own) if n not in gone)
        yield i, len(own), len(gone), hashlib.sha256(kept).hexdigest()


def test_repeats_in_all_documents(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, queries.documents_without_repeats(spark, sf01).collect())) == sorted(plain_version(documents))


def test_repeated_rows_and_rows_without_an_id(spark, sf01):
    text = " ".join(f"word{i}" for i in range(60))  # made up
    rows = spark.createDataFrame([(1, text), (1, text), (None, text + " more"), (2, "other words here")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.without_near_duplicates(spark, rows, sf01).collect()) == [1, 2]
