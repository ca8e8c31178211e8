"""Late and repeated messages on streams, damaged JSON, failing streams. All messages are made up for the test."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from aerorisk.functions.jsontext import json_text
from aerorisk.sources.polls import parse_polls
from aerorisk.sources.schemas import TOPIC_ROW
from aerorisk.sources.topics import decode_flight_messages, quarantine_messages
from aerorisk.streaming.app import await_all

NOON = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)


def topic(spark, values, first_offset=0, at=NOON):
    rows = [(b"k", v.encode(), "flight-data", 0, first_offset + i, at, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_ROW)


def report(country, at, level="HIGH"):
    return json.dumps({"icao24": "a", "origin_country": country, "on_ground": False, "timestamp": int(at.timestamp()),
                       "baro_altitude": 1.0, "velocity": 1.0, "delay_assessment": {"risk_level": level}})


def test_one_failing_stream_stops_all(spark, tmp_path):
    steady = spark.readStream.format("rate").load().writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/a").start()
    failing = spark.readStream.format("rate").load().select(F.raise_error(F.lit("broken"))).writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/b").start()
    with pytest.raises(Exception, match="broken"):
        await_all(spark, [steady, failing])
    assert not steady.isActive


def test_values_of_another_json_type_are_null(spark):
    row = decode_flight_messages(topic(spark, ['{"callsign": 123, "icao24": {"x": 1}, "baro_altitude": "NaN", "velocity": NaN, "sensors": ["1", 2.5]}'])).first()
    assert (row["callsign"], row["icao24"], row["baro_altitude"], row["sensors"]) == (None, None, None, None)
    assert row["velocity"] != row["velocity"]


@pytest.mark.parametrize("text, accepted", [
    ("{}", True), (' {"a": 1, "a": 2} ', True), ("{}{}", False), ("{} junk }", False), ("{},{}", False), ("{}]", False), ("{} x", False), ("[{}]", False), ("", False),
])
def test_only_a_single_object_is_a_message(spark, text, accepted):
    assert quarantine_messages(topic(spark, [text])).count() == (0 if accepted else 1)
    reason = parse_polls(spark.createDataFrame([(1, NOON, 200, text)], "poll_id long, requested_at timestamp, status_code int, body string")).first()["reason"]
    assert reason == ("no_states" if accepted else "malformed" if text else "empty")


def test_published_nan_is_a_number(spark):
    row = spark.range(1).select(json_text(F.struct(F.lit(float("nan")).alias("wind_gusts"), F.lit("NaN").alias("callsign")))).first()
    assert row[0] == '{"wind_gusts":NaN,"callsign":"NaN"}'
