"""Sinks: written files read back to the same rows."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F
from aerorisk.plans import collector
from aerorisk.plans.audits import enriched_feature_rows, write_enriched_features
from aerorisk.sources import decodable_enriched, latest_snapshot_records, read_table
from aerorisk.sources.topics import write_quarantine
from aerorisk import jobs
from helpers import assert_same, rows


def test_collector_writes_snapshots_and_features(spark, sf01):
    out = tempfile.mkdtemp(prefix="aerorisk-collector-")
    polls, resp = read_table(spark, sf01, "position_polls"), read_table(spark, sf01, "weather_responses")
    summary = collector.run_collector(polls, resp, f"{out}/snapshots", f"{out}/features")
    enriched = collector.collect_enriched_snapshot(polls, resp)
    n = enriched.count()
    assert [r["record_count"] for r in summary] and sum(r["record_count"] for r in summary) <= n
    assert all(r["total"] == n for r in summary)

    files = sorted(Path(f"{out}/snapshots").iterdir())
    assert [p.name for p in files] == sorted(f"enriched_flights_{r['timestamp']}.json" for r in enriched.select("timestamp").distinct().collect())
    lines = [record for p in files for record in json.loads(p.read_text())]
    assert len(lines) == n
    assert all({"weather", "delay_assessment", "callsign"} <= set(r) for r in lines)
    assert all("wind_gusts" in r["weather"] for r in lines)

    features = collector.feature_table(collector.enriched_sample(polls, resp, collector.COLLECTOR_SAMPLE))
    assert features.schema == collector.read_feature_csv(spark, f"{out}/features").schema
    back = collector.read_feature_csv(spark, f"{out}/features")
    assert back.columns == features.columns
    cols = [c for c in features.columns if c != "fetch_time"]
    assert_same(rows(back), rows(features), cols)


def test_snapshots_can_be_replayed(spark, sf01):
    polls, resp = read_table(spark, sf01, "position_polls"), read_table(spark, sf01, "weather_responses")
    enriched = collector.enriched_sample(polls, resp, collector.COLLECTOR_SAMPLE)
    back = rows(latest_snapshot_records(collector.snapshot_files(enriched)))
    newest = rows(enriched.where(F.col("timestamp") == enriched.agg(F.max("timestamp")).first()[0]))
    assert newest
    assert_same(back, newest, ["icao24", "callsign", "latitude", "timestamp", "temperature", "weather_main", "risk_level"])


def test_states_and_rejected_rows_are_written(spark, sf01):
    out = tempfile.mkdtemp(prefix="aerorisk-states-")
    polls = read_table(spark, sf01, "position_polls")
    collector.write_states(polls, f"{out}/states", f"{out}/rejected")
    states = jobs.decode_position_polls_job(spark, sf01)
    lines = [record for p in Path(f"{out}/states").iterdir() for record in json.loads(p.read_text())]
    assert len(lines) == states.count() and all("squawk" in r for r in lines)
    expected = jobs.quarantine_position_polls(spark, sf01)
    assert_same(rows(spark.read.parquet(f"{out}/rejected")), rows(expected), expected.columns)

    write_quarantine(f"{out}/messages", read_table(spark, sf01, "flight_messages"), read_table(spark, sf01, "enriched_messages"))
    expected = jobs.quarantine_messages(spark, sf01)
    assert_same(rows(spark.read.parquet(f"{out}/messages")), rows(expected), expected.columns)


def test_enriched_features_partitioned_by_day(spark, sf01):
    out = tempfile.mkdtemp(prefix="aerorisk-features-")
    feats = enriched_feature_rows(decodable_enriched(read_table(spark, sf01, "enriched_messages")))
    write_enriched_features(feats, f"{out}/features")
    back = spark.read.parquet(f"{out}/features")
    assert "day" in back.columns
    assert back.count() == feats.count()
    days = {r["day"] for r in back.select(F.col("day").cast("string").alias("day")).distinct().collect()}
    assert days == {p.name.split("=", 1)[1] for p in Path(f"{out}/features").iterdir() if p.name.startswith("day=")}


def test_kafka_frames_carry_utf8_key_and_json_value(spark, sf01):
    from aerorisk.sources.topics import to_kafka_frame

    published = jobs.publish_flight_topic(spark, sf01)
    frame = to_kafka_frame(published)
    assert [f.name for f in frame.schema.fields] == ["key", "value"]
    assert {f.dataType.simpleString() for f in frame.schema.fields} == {"binary"}
    for r in frame.limit(50).collect():
        v = json.loads(bytes(r["value"]).decode("utf-8"))
        key = bytes(r["key"]).decode("utf-8") if r["key"] is not None else None
        assert key == v["icao24"]
