"""Enriching the raw topic on a stream, against the brute-force as-of join."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import bruteforce as ref
from aerorisk import jobs
from aerorisk.operators.joins import join_weather_asof, join_weather_intervals, weather_intervals
from aerorisk.sources import decode_enriched_messages, decode_flight_messages, read_table
from aerorisk.sources.schemas import TOPIC_ROW
from helpers import assert_same, rows


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_every_report_with_weather_nearby_is_enriched(spark, table, request):
    root = request.getfixturevalue(table)
    found = jobs.enrich_flight_topic(spark, root)
    weather = {w["request_id"]: w for w in ref.decode_weather(root)}
    flights = {(f["partition"], f["offset"]): f for f in ref.decode_flights(root)}
    expected = []
    for r in ref.asof(root):
        if r["request_id"] is not None:
            scored = ref.assess_row(weather[r["request_id"]]) or (None, None, None)
            expected.append(r | {"key": flights[r["partition"], r["offset"]]["icao24"], **dict(zip(("risk_level", "risk_factors", "delay_probability"), scored))})
    assert_same(rows(found), expected, ["partition", "offset", "key", "request_id", "risk_level", "risk_factors", "delay_probability"])

    sent = found.select(
        F.col("key").cast("binary"), F.col("value").cast("binary").alias("value"), F.lit("enriched-flight-data").alias("topic"),
        "partition", "offset", F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    read_back = decode_enriched_messages(sent)
    flight_keys = ["icao24", "callsign", "origin_country", "latitude", "longitude", "baro_altitude", "velocity", "on_ground", "timestamp"]
    measures = {"temperature", "humidity", "wind_speed", "wind_gusts", "clouds", "rain", "snowfall", "weather_code", "weather_description"}
    values = []
    for e in expected:
        f, w = flights[e["partition"], e["offset"]], weather[e["request_id"]]
        values.append({k: f[k] for k in flight_keys} | {k: w[k] for k in measures} | {"weather_condition": w["weather_main"]} | {k: e[k] for k in e if k != "key"})
    assert_same(rows(read_back), values, [c for c in read_back.columns if c != "arrival_time"])
    keys = json.loads(found.first()["value"])
    assert len(keys) == 21 and len(keys["weather"]) == 17 and len(keys["delay_assessment"]) == 3


def test_positions_that_are_no_numbers_match_no_weather(spark):
    # made-up positions, with lookups in cell 0
    weather = spark.sql("SELECT 7L AS request_id, timestamp'2026-03-02 10:00:00.5' AS requested_at, 0.5D AS latitude, 0.5D AS longitude")
    flights = spark.sql(
        "SELECT *, timestamp_seconds(timestamp) AS event_time FROM VALUES (1, double('NaN'), 0.5D), (2, double('infinity'), 0.5D), (3, 0.2D, 0.9D) AS f(id, latitude, longitude)"
        " CROSS JOIN VALUES (1772445600L), (1772445601L), (1772449200L), (1772449201L) AS t(timestamp)"
    )
    columns = ["request_id", "requested_at"]
    found = join_weather_asof(flights, weather, weather_columns=columns).where("request_id IS NOT NULL").select("id", "timestamp").collect()
    same = join_weather_intervals(flights, weather_intervals(weather, weather_columns=columns)).select("id", "timestamp").collect()
    assert sorted(found) == sorted(same) == [(3, 1772445601), (3, 1772449200)]


def test_one_parse_a_message_and_times_out_of_range(spark, sf01):
    for job in (jobs.dedup_flight_reports, jobs.current_aircraft_state, jobs.high_risk_examples):
        plan = job(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") <= 1
    # a made-up message with its time in microseconds
    value = json.dumps({"icao24": "a", "timestamp": 1772409600000000}).encode()
    sent = spark.createDataFrame([(None, bytearray(value), "flight-data", 0, 0, None, 0)], TOPIC_ROW)
    assert [(r["timestamp"], r["event_time"]) for r in decode_flight_messages(sent).collect()] == [(1772409600000000, None)]
