"""Prepare the landed documents for training a language model.

``run`` passes the table ``documents`` through the stages below. Each stage
gets what its predecessor kept; all but the last return the columns of the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerorisk.llm import decontamination, languages, packing, secret_scan, set_join
from aerorisk.llm.queries import word_tokenizer
from aerorisk.llm.storage import keep


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those in no language that the labelled ones teach."""
    model = languages.fit(docs, usable=F.lit(True))
    return languages.identify(docs, model).where(~F.col("rejected")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id.

    A row landed twice stays once. Rows without an id go, as no later stage
    could tell them apart.
    """
    first = set_join.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out credentials; texts without any stay as they are."""
    found = keep(secret_scan.scan(docs).select("doc_id").distinct().withColumn("has secret", F.lit(True)), "secrets")
    text = F.when(F.col("has secret"), secret_scan.redact(F.col("text"))).otherwise(F.col("text"))
    changed = docs.join(found, "doc_id", "left").withColumn("text", text)
    return changed.withColumn("n_chars", F.when(F.col("has secret"), F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all texts in sequences of 2048 tokens; one row per piece."""
    return packing.pack(docs, word_tokenizer(), capacity=2048)


STAGES = [
    ("language identification", identified_languages),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secret scans", without_secrets),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
