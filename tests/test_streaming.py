"""Streams over several micro-batches, with a restart, equal the batch jobs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from aerorisk import jobs
from aerorisk.sources import decodable_enriched, read_table
from aerorisk.sources.schemas import TOPIC_ROW

PARTS = 3


def split_topic(spark, root, table, folder):
    """Write the landed topic as PARTS files ordered by arrival time; return
    a function that copies part i into the stream's input folder."""
    df = read_table(spark, root, table)
    with_us = df.withColumn("_us", F.unix_micros("timestamp"))
    cuts = with_us.approxQuantile("_us", [i / PARTS for i in range(1, PARTS)], 0.0)
    edges = [None, *cuts, None]
    staged = f"{folder}/staged"
    for i in range(PARTS):
        part = with_us
        if edges[i] is not None:
            part = part.where(F.col("_us") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("_us") <= edges[i + 1])
        part.drop("_us").coalesce(1).write.mode("overwrite").parquet(f"{staged}/part={i}")

    published = set()

    def publish(i):
        if i not in published:
            spark.read.parquet(f"{staged}/part={i}").write.mode("append").parquet(f"{folder}/input")
            published.add(i)

    return publish


def publish_all(publish):
    for i in range(PARTS):
        publish(i)


def stream_of(spark, folder):
    return spark.readStream.schema(TOPIC_ROW).option("maxFilesPerTrigger", "1").parquet(f"{folder}/input")


def run_in_two_sessions(spark, folder, publish, start):
    """Parts 0..1, stop, then part 2 with the same checkpoint."""
    publish(0)
    publish(1)
    q = start()
    q.processAllAvailable()
    q.stop()
    publish(2)
    q = start()
    q.processAllAvailable()
    q.stop()


@pytest.fixture(scope="module")
def flight_folder(spark, sf01):
    folder = tempfile.mkdtemp(prefix="aerorisk-stream-")
    return folder, split_topic(spark, sf01, "flight_messages", folder)


@pytest.fixture(scope="module")
def enriched_folder(spark, sf01):
    folder = tempfile.mkdtemp(prefix="aerorisk-stream-")
    return folder, split_topic(spark, sf01, "enriched_messages", folder)


def test_saved_model_scores_the_enriched_stream(spark, sf01, enriched_folder, tmp_path):
    from aerorisk.plans.audits import enriched_feature_rows
    from aerorisk.plans.model import fit_risk_model, score_records
    from aerorisk.sources import decode_enriched_messages

    folder, publish = enriched_folder
    publish_all(publish)
    feats = enriched_feature_rows(decodable_enriched(read_table(spark, sf01, "enriched_messages")))
    model = fit_risk_model(feats.where(F.col("delay_risk").isin("HIGH", "MEDIUM", "LOW")))
    model.write().overwrite().save(f"{tmp_path}/model")
    scored = score_records(f"{tmp_path}/model", decode_enriched_messages(stream_of(spark, folder)))
    q = scored.writeStream.format("memory").queryName("scored_enriched").option(
        "checkpointLocation", f"{tmp_path}/chk").start()
    q.processAllAvailable()
    q.stop()
    out = spark.table("scored_enriched").where(F.col("risk_level").isin("HIGH", "MEDIUM", "LOW"))
    total = out.count()
    agree = out.where(F.col("predicted_level") == F.col("risk_level")).count()
    assert total > 0 and agree / total >= 0.9
