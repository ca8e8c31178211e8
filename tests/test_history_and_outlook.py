"""The history store, airport outlook, alert episodes and file round trips against brute-force versions."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

import bruteforce as ref
from aerorisk import jobs
from aerorisk.operators.nearby import within_reach
from aerorisk.plans import audits, collector, history
from aerorisk.sources import latest_snapshot_records, read_table
from aerorisk.sources.schemas import FEATURE_TABLE
from aerorisk.sources.snapshots import read_files, write_files
from helpers import assert_same, rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, sf01, odd):
    return sf01 if request.param == "sf0.01" else odd


def day(micros):
    return None if micros is None else datetime.fromtimestamp(micros // 1_000_000, tz=timezone.utc).date().isoformat()


def expected_balance(root):
    counts = defaultdict(Counter)

    def add(source, when, **more):
        counts[source, day(when)].update(more)

    for source, decoded in (("flight_messages", ref.decode_flights(root)), ("enriched_messages", ref.decode_enriched(root))):
        for m in ref.load(root, source):
            add(source, ref.micros(m["timestamp"]), landed=1)
        for m in ref.unique_messages(ref.load(root, source)):
            usable = ref.parse_object(m["value"]) is not None
            add(source, ref.micros(m["timestamp"]), items=1, stored=usable, rejected=not usable, records=usable)
        assert len(decoded) == sum(c["items"] for (s, _), c in counts.items() if s == source)
    states = Counter(s["poll_id"] for s in ref.decode_polls(root))
    rejected = {p["poll_id"] for p in ref.quarantine_polls(root)}
    decoded = {w["request_id"] for w in ref.decode_weather(root)}
    for p in ref.load(root, "position_polls"):
        add("position_polls", ref.micros(p["requested_at"]), landed=1)
    for p in ref.unique_polls(root):
        bad = p["poll_id"] in rejected
        add("position_polls", ref.micros(p["requested_at"]), items=1, stored=not bad, rejected=bad, records=states[p["poll_id"]])
    seen = set()
    for w in ref.load(root, "weather_responses"):
        add("weather_responses", ref.micros(w["requested_at"]), landed=1)
        if w["request_id"] not in seen:
            seen.add(w["request_id"])
            good = w["request_id"] in decoded
            add("weather_responses", ref.micros(w["requested_at"]), items=1, stored=good, rejected=not good, records=good)
    names = ("landed", "items", "stored", "rejected", "records")
    return [{"source": s, "day": d} | {n: int(c[n]) for n in names} for (s, d), c in counts.items()]


def test_history_balance_and_loading_again(spark, root, tmp_path):
    columns = ["source", "day", "landed", "items", "stored", "rejected", "records"]
    expected = expected_balance(root)
    assert_same(rows(jobs.history_store(spark, root)), expected, columns)
    feeds = {source: read_table(spark, root, source) for source in history.FEEDS}
    history.load({"flight_messages": feeds["flight_messages"].where("offset % 2 = 0")}, str(tmp_path))  # a load that broke off
    for _ in range(2):
        history.load(feeds, str(tmp_path))
    assert_same(rows(history.balance(spark, str(tmp_path))), expected, [c for c in columns if c != "landed"])


def test_airport_outlook(spark, root):
    def km(a, b):
        (p, q), (r, s) = ([math.radians(x) for x in point] for point in (a, b))
        return 2 * 6371 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))

    near, lookups = defaultdict(set), defaultdict(list)
    weather = ref.decode_weather(root)
    for a in ref.load(root, "airports"):
        place = a["latitude"], a["longitude"]
        for f in ref.decode_flights(root):
            if f["on_ground"] is False and None not in (f["icao24"], f["event_time"]) and f["latitude"] and f["longitude"]:
                if km(place, (f["latitude"], f["longitude"])) <= 100:
                    near[a["airport_code"], f["event_time"] // 3_600_000_000].add(f["icao24"])
        for w in weather:
            if (w["latitude"], w["longitude"]) == place and w["requested_at"] is not None:
                lookups[a["airport_code"], w["requested_at"] // 3_600_000_000].append(ref.assess_row(w))
    expected = []
    for key in near.keys() | lookups.keys():
        scored = [s for s in lookups[key] if s]
        chance = sum(s[2] for s in scored) / len(scored) if scored else None
        worst = max((s[0] for s in scored), key=["LOW", "MEDIUM", "HIGH"].index, default=None)
        aircraft = len(near[key])
        expected.append(
            {"airport_code": key[0], "hour": key[1] * 3_600_000_000, "aircraft": aircraft, "lookups": len(lookups[key]), "worst_level": worst}
            | {"delay_probability": chance, "expected_delays": None if chance is None else aircraft * chance}
        )
    assert_same(rows(jobs.airport_delay_outlook(spark, root)), expected, list(expected[0]))


@pytest.mark.parametrize("radius", [100.0, 3000.0])
def test_places_at_the_date_line_and_the_poles(spark, radius):
    places = [("line", 10.0, 179.9), ("west", -5.0, -180.0), ("north", 89.9, 40.0), ("south", -90.0, 0.0), ("zero", 0.0, 0.0)]  # made up
    draw = np.random.default_rng(4)
    points = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(draw.uniform(-90, 90, 2000), draw.uniform(-180, 180, 2000)))]
    points += [(2000 + i, p[1] + float(da), p[2] + float(db)) for p in places for i, (da, db) in enumerate(draw.normal(0, 0.6, (200, 2))) if abs(p[1] + da) <= 90]
    there = spark.createDataFrame(places, "code string, latitude double, longitude double")
    found = within_reach(spark.createDataFrame(points, "id int, latitude double, longitude double"), there, "code", radius).collect()

    def vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return np.array([math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)])

    expected = [(i, a, b, p[0]) for p in places for i, a, b in points if 2 * math.asin(min(1, np.linalg.norm(vector(a, b) - vector(*p[1:])) / 2)) * 6371 <= radius]
    assert sorted(map(tuple, found)) == sorted(expected)


def episodes_of(features):
    by_aircraft = defaultdict(list)
    for r in features:
        if r["delay_risk"] in ("HIGH", "MEDIUM", "LOW"):
            by_aircraft[r["icao24"]].append(r)
    out = []
    for icao24, items in by_aircraft.items():
        now = None
        for r in sorted(items, key=lambda r: r["timestamp"]):
            if r["delay_risk"] != "HIGH":
                if now:
                    now["cleared_at"], now = r["timestamp"], None
                continue
            if now is None:
                now = {"icao24": icao24, "started_at": r["timestamp"], "cleared_at": None, "records": 0}
                now |= {c: r[c] for c in ("callsign", "origin_country", "weather_condition")}
                out.append(now)
            now["records"] += 1
            now["last_high_at"] = r["timestamp"]
    return out


def test_alert_episodes(spark, root):
    expected = episodes_of(rows(jobs.enriched_feature_table(spark, root)))
    assert_same(rows(jobs.risk_alert_episodes(spark, root)), expected, list(expected[0]))


def test_alert_episodes_over_many_hours(spark):
    draw = np.random.default_rng(5)  # made-up records of three aircraft, one with most rows
    made = {(f"a{min(int(a), 2)}", int(t)): str(level) for a, t, level in zip(draw.integers(0, 9, 3000), draw.integers(0, 900_000, 3000), draw.choice(["HIGH", "HIGH", "HIGH", "LOW", "x"], 3000))}
    features = [{"icao24": a, "timestamp": t, "delay_risk": level, "callsign": f"c{t}", "origin_country": None, "weather_condition": ""} for (a, t), level in made.items()]
    table = spark.createDataFrame(features, "icao24 string, timestamp long, delay_risk string, callsign string, origin_country string, weather_condition string")
    expected = episodes_of(features)
    assert_same(rows(audits.risk_alert_episodes(table)), expected, list(expected[0]))


def test_snapshot_archive(spark, root):
    found = rows(jobs.snapshot_archive(spark, root))
    requested = {p["poll_id"]: ref.micros(p["requested_at"]) for p in ref.unique_polls(root)}
    weather = {w["request_id"]: w for w in ref.decode_weather(root)}
    files = defaultdict(list)
    for s in ref.decode_polls(root):
        when = s["timestamp"] if s["timestamp"] is not None else requested[s["poll_id"]] // 1_000_000
        files[f"sample_flights_{when}.json"].append(s)
    for s in rows(jobs.collect_enriched_snapshot(spark, root)):
        files[f"enriched_flights_{s['timestamp']}.json"].append(s | {"weather_main": weather[s["request_id"]]["weather_main"]})
    columns = ["icao24", "callsign", "origin_country", "latitude", "longitude", "baro_altitude", "timestamp", "temperature", "wind_gusts", "weather_main", "risk_level", "delay_probability"]
    expected = []
    for name, items in files.items():
        for place, s in enumerate(sorted(items, key=lambda s: (s["poll_id"], s["position"]))):
            expected.append({"file_name": name, "position": place} | {c: s.get(c) for c in columns})
    assert_same(found, expected, ["file_name", "position", *columns])


def test_written_files_can_be_replayed(spark, sf01, tmp_path):
    polls, lookups = read_table(spark, sf01, "position_polls"), read_table(spark, sf01, "weather_responses")
    write_files(collector.snapshot_files(collector.enriched_sample(polls, lookups, 30)), f"{tmp_path}/files")
    newest = max((tmp_path / "files").glob("enriched_flights_*.json"))
    found = latest_snapshot_records(read_files(spark, f"{tmp_path}/files")).orderBy("position").collect()
    assert [r["icao24"] for r in found] == [r["icao24"] for r in json.loads(newest.read_text())]


def test_feature_csv_round_trip(spark, root):
    found, expected = jobs.feature_csv_round_trip(spark, root), jobs.feature_table(spark, root)
    assert found.schema == expected.schema
    assert_same(rows(found), rows(expected), [c for c in expected.columns if c != "fetch_time"])


def test_feature_csv_keeps_odd_values(spark, tmp_path):
    texts = [None, "", "N/A", "null", " both ends \t", "a,b", 'say "hi"', '"', "back\\slash\\", '\\"', "two\nlines", "\r\n", "\r", "\n", "漢字 é", "#", "''", "\\N", '"",""']
    numbers = [None, float("nan"), float("inf"), -float("inf"), -0.0, 5e-324, 0.1 + 0.2, 1.7976931348623157e308]
    made = []
    for i in range(len(texts) * len(numbers)):
        text, number = texts[i % len(texts)], numbers[i % len(numbers)]
        made.append(tuple({"string": text, "double": number}.get(f.dataType.simpleString(), i if i % 3 else None) for f in FEATURE_TABLE))
    table = spark.createDataFrame(made, FEATURE_TABLE).repartition(3)
    collector.write_feature_csv(table, f"{tmp_path}/csv")
    found = collector.read_feature_csv(spark, f"{tmp_path}/csv")
    assert sorted(map(repr, found.collect())) == sorted(map(repr, table.collect()))
