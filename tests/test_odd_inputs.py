"""Hand-made landed rows with every kind of damage, decoded by the jobs and
by the brute-force versions.  All values are made up for the test."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import bruteforce as ref
from aerorisk import jobs
from helpers import assert_same, rows

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _state(icao, **over):
    s = [icao, "AB1     ", "Testland", 1772409600, 1772409601, -80.5, 30.25, 3000.0, False, 200.0, 90.0, 1.5,
         None, 3050.0, "1234", False, 0]
    for i, v in over.items():
        s[int(i[1:])] = v
    return s


POLL_BODIES = [
    (1, 429, '{"error":"Too many requests"}'),
    (2, 200, None),
    (3, 200, "   \n"),
    (4, 200, '{"time": 1772409600, "states": [["abc123", "X'),
    (5, 200, '{"time": 1772409600}'),
    (6, 200, '{"time": 1772409600, "states": null}'),
    (7, 200, '{"time": 1772409600, "states": []}'),
    (8, 200, "[1, 2]"),
    (9, 200, json.dumps({"time": 1772409600, "states": [
        _state("aa0001"),
        _state("aa0002")[:16],
        5,
        _state("aa0003", p9="12.5", p1="  \tAB2\n", p12=[1, 2, 3]),
        _state("aa0004", p1=None, p7=None, p8=None, p16=1.0),
        _state("aa0005", p1="", p5=0.0, p6=0.0, p3=1772409600.0),
    ]}).replace('"__nan__"', "NaN")),
    (10, 200, '{"time": 1772409600, "states": [["aa0006", "AB3", "Testland", 1, 2, NaN, 30.5, 100, false, 1, 2, 3, null, 4, "7", false, 0]]}'),
]


def _polls_table(root):
    ids, status, bodies = zip(*POLL_BODIES, strict=True)
    ids, status, bodies = list(ids) + [9], list(status) + [200], list(bodies) + [POLL_BODIES[8][2]]
    t = pa.table({
        "poll_id": pa.array(ids, pa.int64()),
        "requested_at": pa.array([T0] * len(ids), pa.timestamp("us", tz="UTC")),
        "status_code": pa.array(status, pa.int32()),
        "body": pa.array(bodies, pa.string()),
    })
    pq.write_table(t, f"{root}/position_polls.parquet")


FLIGHT_VALUES = [
    json.dumps({"icao24": "bb0001", "callsign": "AB1", "origin_country": "Testland", "latitude": 30.0, "longitude": -80.0,
                "on_ground": False, "timestamp": 1772409600, "baro_altitude": 1000, "velocity": 100.5}),
    "{}",
    "{bad",
    "[1]",
    "5",
    "",
    None,
    '{"icao24": "bb0002", "latitude": NaN, "longitude": "12.3", "timestamp": 1772409601, "on_ground": "false"}',
    '{"icao24": "bb0003", "timestamp": 1772409602} trailing',
    "{'icao24': 'bb0004'}",
    '{"icao24": "bb0005", "position_source": 1.0, "time_position": 17.5, "sensors": [1, 2], "squawk": "0042"}',
    '  {"icao24": "bb0006", "timestamp": 1772409603}\n',
]


def _flights_table(root):
    n = len(FLIGHT_VALUES)
    values = [v.encode() if v is not None else None for v in FLIGHT_VALUES] + [FLIGHT_VALUES[0].encode()]
    t = pa.table({
        "key": pa.array([b"k"] * (n + 1), pa.binary()),
        "value": pa.array(values, pa.binary()),
        "topic": pa.array(["flight-data"] * (n + 1)),
        "partition": pa.array([0] * (n + 1), pa.int32()),
        "offset": pa.array(list(range(n)) + [0], pa.int64()),
        "timestamp": pa.array([T0] * (n + 1), pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * (n + 1), pa.int32()),
    })
    pq.write_table(t, f"{root}/flight_messages.parquet")
    empty = t.slice(0, 0)
    pq.write_table(empty, f"{root}/enriched_messages.parquet")


@pytest.fixture(scope="module")
def made_up_root():
    root = tempfile.mkdtemp(prefix="aerorisk-odd-")
    _polls_table(root)
    _flights_table(root)
    return root


def test_poll_decoding_on_damaged_bodies(spark, made_up_root):
    out = rows(jobs.decode_position_polls_job(spark, made_up_root))
    exp = ref.decode_polls(made_up_root)
    assert len(exp) == 7
    assert_same(out, exp, [c for c in exp[0] if c != "fetch_time"])
    reasons = {r["poll_id"]: r["reason"] for r in rows(jobs.quarantine_position_polls(spark, made_up_root))}
    assert reasons == {1: "status", 2: "empty", 3: "empty", 4: "malformed", 5: "no_states", 6: "no_states", 8: "malformed"}
    by_icao = {r["icao24"]: r for r in out}
    assert by_icao["aa0003"]["velocity"] is None and by_icao["aa0003"]["callsign"] == "AB2"
    assert by_icao["aa0004"]["callsign"] == "N/A" and by_icao["aa0004"]["position_source"] is None
    assert by_icao["aa0005"]["callsign"] == "N/A" and by_icao["aa0005"]["time_position"] is None
    assert by_icao["aa0006"]["longitude"] != by_icao["aa0006"]["longitude"]


def test_message_decoding_on_damaged_values(spark, made_up_root):
    out = rows(jobs.decode_flight_messages_job(spark, made_up_root))
    exp = [{k: v for k, v in r.items() if k != "_valid"} for r in ref.decode_flights(made_up_root)]
    assert len(out) == len(FLIGHT_VALUES)
    assert_same(out, exp, list(exp[0].keys()))
    rejected = {r["offset"] for r in rows(jobs.quarantine_messages(spark, made_up_root))}
    assert rejected == {r["offset"] for r in ref.quarantine(made_up_root)} == {2, 3, 4, 5, 6, 8, 9}
