"""Each corpus operator applied to the whole of its landed table.

Every function takes the session and the folder that holds the tables, and
returns one row per document, page or vector unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerorisk.llm import decontamination, html_text, languages, middle_filling, near_vectors, packing, repeats, secret_scan, suffix_tree, warc


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_tokenizer() -> str:
    """The case-folding word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; one row per piece."""
    return packing.pack(_table(spark, root, "documents"), word_tokenizer(), capacity=2048)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat ten or more words in a row of a benchmark item, and how many of their words that covers."""
    found = decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"), width=10)
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The credentials in every document: how many of each basic kind, and where."""
    documents = _table(spark, root, "documents")
    kinds = [rule.kind for rule in secret_scan.RULES]
    order = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    spans = secret_scan.scan(documents).withColumn("at", F.struct("start", order.alias("rank"), F.concat_ws(":", "kind", "start", "stop").alias("span")))
    basic = F.col("kind").isin("assign", "access", "hex")
    found = spans.groupBy("doc_id").agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.array_join(F.array_sort(F.collect_list(F.when(basic, F.col("at")))).getField("span"), ",").alias("base"),
        F.array_join(F.array_sort(F.collect_list("at")).getField("span"), ",").alias("spans"),
    )
    return (
        documents.select("doc_id")
        .join(found, "doc_id", "left")
        .select("doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in ("assign", "access", "hex")), F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, index them, and read every capture back through the index."""
    pages = _table(spark, root, "pages")
    index = warc.build_index(warc.write_archives(pages))
    return warc.read_captures(pages, index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.93 or more, as links and groups."""
    return near_vectors.near_duplicates(_table(spark, root, "embeddings"), threshold=0.93)


def fold(parts: int) -> Column:
    """A document's part in held-out tests, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three of four parts of the labelled ones."""
    documents = _table(spark, root, "documents")
    model = languages.fit(documents, usable=fold(4) != 2)
    return languages.identify(documents.select("doc_id", "text"), model).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(_table(spark, root, "pages"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model learned from four of five parts of them."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    model, counts = suffix_tree.fit(documents.where(fold(5) != 1))
    scores = suffix_tree.score(documents, model, counts, learned=fold(5) != 1)
    return scores.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 13 or more words that an earlier one has."""
    found = repeats.remove_repeats(_table(spark, root, "documents"), width=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def middle_filling_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of the output and of the text rebuilt from it."""
    found = middle_filling.fill_in_middle(_table(spark, root, "documents"), seed=1, plain_percent=10, spm_percent=20)
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(middle_filling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
