"""The audit of message fields and the producer's runs, against plain loops over the same tables."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from aerorisk import jobs
from aerorisk.plans import audits
from aerorisk.sources import read_table
from aerorisk.sources.topics import MESSAGE_KEY
from helpers import rows

ENRICHED_KEYS = [
    *[k for k in bf.FLIGHT_KEYS if k[0] in ("icao24", "callsign", "origin_country", "latitude", "longitude", "baro_altitude", "velocity", "on_ground", "timestamp")],
    *[(f"weather.{k}", "double") for k in ("temperature", "wind_speed", "wind_gusts", "rain", "snowfall")],
    *[(f"weather.{k}", "int") for k in ("humidity", "clouds", "weather_code")],
    *[(f"weather.{k}", "str") for k in ("weather_main", "weather_description")],
    ("delay_assessment.risk_level", "str"), ("delay_assessment.risk_factors", "strs"), ("delay_assessment.delay_probability", "double"),
]


def field_class(record, path, kind):
    for part in path.split("."):
        if not isinstance(record, dict) or part not in record:
            return "absent"
        record = record[part]
    if record is None:
        return "null_value"
    fits = isinstance(record, list) if kind in ("ints", "strs") else bf.fit(record, kind) is not None
    return "filled" if fits else "misfit"


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_field_audit(spark, tables, request):
    root = request.getfixturevalue(tables)
    expected = {}
    for topic, table, keys in ("flight-data", "flight_messages", bf.FLIGHT_KEYS), ("enriched-flight-data", "enriched_messages", ENRICHED_KEYS):
        records = [o for r in bf.unique_messages(bf.load(root, table)) if (o := bf.parse_object(r["value"])) is not None]
        for path, kind in keys:
            found = Counter(field_class(o, path, kind) for o in records)
            expected[topic, path] = (len(records), *(found[c] for c in ("filled", "null_value", "absent", "misfit")))
    audit = jobs.message_field_audit(spark, root).collect()
    assert len(audit) == len(expected) == 41
    assert {(r["topic"], r["field"]): tuple(r[2:]) for r in audit} == expected


def test_field_audit_of_made_up_messages(spark):
    values = ['{"sensors": [1, "a"], "velocity": NaN, "icao24": ""}', '{"sensors": {}, "velocity": "7", "icao24": null}', "{}", "{bad", None]
    rows_in = [("t", 0, i % 5, v) for i, v in enumerate(values * 2)]
    topic = spark.createDataFrame(rows_in, "topic string, partition int, offset long, value string").withColumn("timestamp", F.current_timestamp()).withColumn("key", F.lit(b"k"))
    found = {(r["topic"], r["field"]): tuple(r[2:]) for r in audits.message_field_audit(topic, topic.limit(0)).collect()}
    assert [found["flight-data", f] for f in ("sensors", "velocity", "icao24", "squawk")] == [(3, 1, 0, 1, 1), (3, 1, 0, 1, 1), (3, 1, 1, 1, 0), (3, 0, 0, 3, 0)]
    assert found["enriched-flight-data", "weather.rain"] == (0, 0, 0, 0, 0)


def test_field_audit_parses_each_message_once(spark, sf01):
    plan = jobs.message_field_audit(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2 and MESSAGE_KEY[0] in plan


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_producer_run(spark, tables, request):
    root = request.getfixturevalue(tables)
    sent = [Counter(r["poll_id"] for r in job(spark, root).select("poll_id").collect()) for job in (jobs.publish_flight_topic, jobs.publish_enriched_topic)]
    log = sorted(rows(jobs.producer_run(spark, root)), key=lambda r: r["batch"])

    assert {r["poll_id"] for r in log} == {r["poll_id"] for r in bf.load(root, "position_polls")} and len(log) == len({r["poll_id"] for r in log})
    assert [r["batch"] for r in log] == list(range(1, len(log) + 1))
    order = [(r["requested_at"] is not None, r["requested_at"] or 0, r["poll_id"] is not None, r["poll_id"] or 0) for r in log]
    assert order == sorted(order)
    totals = [0, 0]
    for r in log:
        counts = [c[r["poll_id"]] for c in sent]
        totals = [t + c for t, c in zip(totals, counts)]
        assert [r["flights_sent"], r["enriched_sent"]] == counts and [r["total_flights_sent"], r["total_enriched_sent"]] == totals
        assert r["outcome"] == ("sent" if counts[0] else "failed")
    assert totals == [sum(c.values()) for c in sent]
