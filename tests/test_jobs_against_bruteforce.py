"""Every job checked against a brute-force Python version of its definition,
on the sf0.01 tables and on the small tables with nulls and repeated rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest

import bruteforce as ref
from aerorisk import jobs
from helpers import assert_same, rows

ROOTS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=ROOTS)
def root(request, sf01, odd):
    return sf01 if request.param == "sf0.01" else odd


def _strip(items, drop=("_valid",)):
    return [{k: v for k, v in r.items() if k not in drop} for r in items]


def test_decode_flight_messages(spark, root):
    out = rows(jobs.decode_flight_messages_job(spark, root))
    exp = _strip(ref.decode_flights(root))
    assert_same(out, exp, list(exp[0].keys()))


def test_decode_enriched_messages(spark, root):
    out = rows(jobs.decode_enriched_messages_job(spark, root))
    exp = _strip(ref.decode_enriched(root))
    assert_same(out, exp, list(exp[0].keys()))


def test_quarantine_messages(spark, root):
    out = rows(jobs.quarantine_messages(spark, root))
    exp = ref.quarantine(root)
    assert_same(out, exp, ["topic", "partition", "offset", "arrival_time", "value_text"])


def test_decode_position_polls(spark, root):
    out = rows(jobs.decode_position_polls_job(spark, root))
    exp = ref.decode_polls(root)
    cols = [c for c in exp[0].keys() if c != "fetch_time"]
    assert_same(out, exp, cols)


def test_quarantine_position_polls(spark, root):
    out = rows(jobs.quarantine_position_polls(spark, root))
    assert_same(out, ref.quarantine_polls(root), ["poll_id", "requested_at", "status_code", "reason"])


def test_decode_weather_responses(spark, root):
    out = rows(jobs.decode_weather_responses_job(spark, root))
    exp = ref.decode_weather(root)
    assert_same(out, exp, list(exp[0].keys()))


@pytest.mark.parametrize("max_severity", [False, True])
def test_assess_weather_risk(spark, root, max_severity):
    job = jobs.assess_weather_risk_max_severity if max_severity else jobs.assess_weather_risk
    out = rows(job(spark, root))
    exp = []
    for w in ref.decode_weather(root):
        a = ref.assess_row(w, max_severity)
        exp.append({"request_id": w["request_id"], "risk_level": a[0] if a else None,
                    "risk_factors": a[1] if a else None, "delay_probability": a[2] if a else None})
    assert_same(out, exp, ["request_id", "risk_level", "risk_factors", "delay_probability"])


def test_enrichable_and_box(spark, root):
    states = ref.decode_polls(root)
    out = rows(jobs.enrichable_flights(spark, root))
    assert_same(out, [s for s in states if ref.enrichable(s)], ["poll_id", "position"])
    out = rows(jobs.flights_in_box(spark, root))
    box = [s for s in states if s["latitude"] is not None and s["longitude"] is not None
           and 24.396308 <= s["latitude"] <= 49.384358 and -125.0 <= s["longitude"] <= -66.93457]
    assert_same(out, box, ["poll_id", "position"])


def test_stride_samples(spark, root):
    states = ref.decode_polls(root)
    assert_same(rows(jobs.stride_sample(spark, root)), ref.stride(states, 20), ["poll_id", "position", "rank"])
    assert_same(rows(jobs.stride_sample_strict(spark, root)), ref.stride(states, 10, strict=True),
                ["poll_id", "position", "rank"])


def test_flight_weather_join(spark, root):
    pairs = ref.weather_for(ref.decode_polls(root), ref.decode_weather(root))
    exp = [{"poll_id": s["poll_id"], "position": s["position"], "request_id": w["request_id"],
            "requested_at": w["requested_at"]} for s, w in pairs]
    assert_same(rows(jobs.flight_weather_join(spark, root)), exp, ["poll_id", "position", "request_id", "requested_at"])


def test_collect_enriched_snapshot(spark, root):
    exp = ref.collect(root, 30)
    cols = ["poll_id", "position", "icao24", "callsign", "request_id", "risk_level", "risk_factors",
            "delay_probability", "temperature", "clouds"]
    assert_same(rows(jobs.collect_enriched_snapshot(spark, root)), exp, cols)


def test_publish_enriched_topic(spark, root):
    import json

    exp = ref.collect(root, 10, strict=True)
    out = rows(jobs.publish_enriched_topic(spark, root))
    assert_same(out, exp, ["poll_id", "position", "risk_level", "delay_probability"])
    for r in out:
        v = json.loads(r["value"])
        assert set(v) >= {"icao24", "weather", "delay_assessment", "fetch_time"}
        assert len([k for k in v if k not in ("weather", "delay_assessment")]) == 19


def test_publish_flight_topic_round_trip(spark, root):
    import json

    states = {(s["poll_id"], s["position"]): s for s in ref.decode_polls(root)}
    out = rows(jobs.publish_flight_topic(spark, root))
    assert len(out) == len(states)
    for r in out:
        v = json.loads(r["value"])
        s = states[(r["poll_id"], r["position"])]
        assert len(v) == 19
        for k, _ in ref.FLIGHT_KEYS:
            if k != "fetch_time":
                assert v[k] == s[k] or (ref.is_nan(v[k]) and ref.is_nan(s[k])), (k, v[k], s[k])


def test_feature_and_examples(spark, root):
    exp = ref.collect(root, 30)
    out = rows(jobs.feature_table(spark, root))
    assert len(out) == len(exp)
    assert list(jobs.feature_table(spark, root).columns)[:5] == ["callsign", "origin_country", "latitude", "longitude", "altitude_m"]
    by_poll = defaultdict(list)
    for r in exp:
        by_poll[r["poll_id"]].append(r)
    prev, ex = [], []
    for pid, rs in by_poll.items():
        rs.sort(key=lambda r: r["position"])
        prev += rs[:10]
        for r in [r for r in rs if r["risk_level"] == "HIGH"][:3]:
            ex.append({"poll_id": pid, "position": r["position"],
                       "location_text": f"({r['latitude']:.2f}, {r['longitude']:.2f})",
                       "altitude_text": f"{r['baro_altitude']}m" if r["baro_altitude"] is not None else None,
                       "weather": r["weather_description"], "factors_text": ", ".join(r["risk_factors"])})
    assert_same(rows(jobs.feature_preview(spark, root)), prev, ["poll_id", "position"])
    assert_same(rows(jobs.high_risk_examples(spark, root)), ex, list(ex[0].keys()) if ex else ["poll_id"])


def test_dashboard_views(spark, root):
    recs = ref.decodable(root)
    tot = rows(jobs.running_risk_totals(spark, root))[0]
    c = Counter(r["risk_level"] for r in recs)
    assert tot == {"total_flights": len(recs), "high_risk": c["HIGH"], "medium_risk": c["MEDIUM"], "low_risk": c["LOW"]}

    counts = defaultdict(list)
    for r in recs:
        counts[r["origin_country"] if r["origin_country"] is not None else "Unknown"].append(r)
    exp = [{"country": k, "flight_count": len(v), "first_arrival_time": min(v, key=ref.arrival_key)["arrival_time"],
            "first_offset": min(v, key=ref.arrival_key)["offset"]} for k, v in counts.items()]
    assert_same(rows(jobs.country_counts(spark, root)), exp, ["country", "flight_count", "first_arrival_time", "first_offset"])

    top = sorted(exp, key=lambda r: (-r["flight_count"], ref.arrival_key(min(counts[r["country"]], key=ref.arrival_key))))[:5]
    out = sorted(rows(jobs.top_countries(spark, root)), key=lambda r: r["rank"])
    assert [(r["name"], r["count"]) for r in out] == [(r["country"], r["flight_count"]) for r in top]

    ordered = sorted(recs, key=ref.arrival_key)
    highs = [r for r in ordered if r["risk_level"] == "HIGH"]
    out = sorted(rows(jobs.latest_alerts(spark, root)), key=lambda r: r["ordinal"])
    assert [(r["partition"], r["offset"]) for r in out] == [(r["partition"], r["offset"]) for r in highs[-10:]]
    assert [r["ordinal"] for r in out] == list(range(1, len(out) + 1))

    out = sorted(rows(jobs.recent_flights(spark, root)), key=lambda r: r["ordinal"])
    assert [(r["partition"], r["offset"]) for r in out] == [(r["partition"], r["offset"]) for r in ordered[-100:]]

    feed = sorted(rows(jobs.activity_feed(spark, root)), key=lambda r: r["place"])
    newest = list(reversed(ordered[-100:]))[:20]
    for f, r in zip(feed, newest, strict=True):
        alt = r["baro_altitude"] if r["baro_altitude"] is not None else 0.0
        assert f["altitude_text"] == f"{round(alt * 3.28084):.0f}ft" or abs(alt * 3.28084 % 1 - 0.5) < 1e-9
        assert f["badge"] == {"HIGH": "high", "MEDIUM": "medium"}.get(r["risk_level"], "low")


def test_risk_trend(spark, root):
    exp = ref.risk_trend(root)
    assert_same(rows(jobs.risk_trend(spark, root)), exp, ["second", "label", "high", "medium", "low"])


def test_risk_distribution(spark, root):
    recs = ref.decodable(root)
    c = Counter(r["risk_level"] for r in recs)
    exp = [{"risk_level": lv, "total": len(recs), "record_count": c[lv],
            "percent_text": f"{c[lv] / len(recs) * 100:.1f}" if recs else None} for lv in ("HIGH", "MEDIUM", "LOW")]
    assert_same(rows(jobs.risk_distribution(spark, root)), exp, ["risk_level", "total", "record_count", "percent_text"])


def test_dedup_and_segments(spark, root):
    exp = ref.dedup_reports(root)
    assert_same(rows(jobs.dedup_flight_reports(spark, root)), exp, list(exp[0].keys()))
    seg = ref.segments(root)
    assert_same(rows(jobs.flight_segments(spark, root)), seg, list(seg[0].keys()))


def test_current_aircraft_state(spark, root):
    groups = defaultdict(list)
    for r in ref.decode_flights(root):
        if r["icao24"] is not None and r["timestamp"] is not None:
            groups[r["icao24"]].append(r)
    exp = []
    for icao, rs in groups.items():
        best = max(rs, key=lambda r: (r["timestamp"], r["arrival_time"], r["partition"], r["offset"]))
        exp.append({"icao24": icao, "timestamp": best["timestamp"], "offset": best["offset"],
                    "first_seen": min(r["timestamp"] for r in rs), "last_seen": max(r["timestamp"] for r in rs),
                    "report_count": len(rs)})
    assert_same(rows(jobs.current_aircraft_state(spark, root)), exp, list(exp[0].keys()))


def test_distinct_counts(spark, root):
    groups = defaultdict(list)
    for r in ref.decode_flights(root):
        if r["icao24"] is not None and r["event_time"] is not None:
            day = datetime.fromtimestamp(r["event_time"] // 1_000_000, tz=timezone.utc).date().isoformat()
            groups[(r["origin_country"], day)].append(r)
    exp = [{"origin_country": k[0], "day": k[1], "aircraft_count": len({r["icao24"] for r in v}),
            "report_count": len(v), "airborne_count": sum(1 for r in v if r["on_ground"] is False)}
           for k, v in groups.items()]
    assert_same(rows(jobs.distinct_aircraft_per_country_day(spark, root)), exp, list(exp[0].keys()))
    approx = {(r["origin_country"], r["day"]): r for r in rows(jobs.approx_distinct_aircraft_per_country_day(spark, root))}
    assert len(approx) == len(exp)
    for e in exp:
        a = approx[(e["origin_country"], e["day"])]
        assert a["report_count"] == e["report_count"]
        assert abs(a["aircraft_estimate"] - e["aircraft_count"]) <= 0.1 * e["aircraft_count"]


def test_altitude_quantiles(spark, root):
    groups = defaultdict(list)
    for r in ref.decode_flights(root):
        a = r["baro_altitude"]
        if r["on_ground"] is False and a is not None and not math.isnan(a):
            groups[r["origin_country"]].append(a)
    out = {r["origin_country"]: r for r in rows(jobs.altitude_quantiles_by_country(spark, root))}
    assert set(out) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert out[k]["report_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = out[k][col]
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (k, q, v)


def test_flight_weather_asof(spark, root):
    exp = ref.asof(root)
    assert_same(rows(jobs.flight_weather_asof(spark, root)), exp, ["partition", "offset", "request_id"])


def test_enriched_audits(spark, root):
    recs = [r for r in ref.decodable(root) if r["icao24"] is not None and r["timestamp"] is not None]
    groups = defaultdict(list)
    for r in recs:
        groups[(r["icao24"], r["timestamp"])].append(r)

    def spread(vals):
        vals = [v for v in vals if v is not None and not math.isnan(v)]
        return max(vals) - min(vals) if vals else None

    exp = [{"icao24": k[0], "timestamp": k[1], "copies": len(v),
            "first_arrival": min(r["arrival_time"] for r in v), "last_arrival": max(r["arrival_time"] for r in v),
            "temperature_spread": spread([r["temperature"] for r in v]),
            "wind_speed_spread": spread([r["wind_speed"] for r in v]),
            "levels": len({r["risk_level"] for r in v if r["risk_level"] is not None})}
           for k, v in groups.items() if len(v) > 1]
    assert_same(rows(jobs.replayed_records(spark, root)), exp, list(exp[0].keys()) if exp else ["icao24"])

    raw_keys = {(r["icao24"], r["timestamp"]) for r in ref.decode_flights(root)}
    exp = [{"partition": r["partition"], "offset": r["offset"]} for r in recs if (r["icao24"], r["timestamp"]) not in raw_keys]
    assert_same(rows(jobs.enriched_without_raw(spark, root)), exp, ["partition", "offset"])

    exp = []
    for r in ref.decode_enriched(root):
        if r["risk_level"] is None:
            continue
        a = ref.assess(r["clouds"], r["wind_speed"], r["wind_gusts"], r["weather_condition"], r["rain"], r["snowfall"])
        lv = a[0] if a else None
        if lv is None or lv != r["risk_level"]:
            exp.append({"partition": r["partition"], "offset": r["offset"], "stored_level": r["risk_level"],
                        "rescored_level": lv})
    assert_same(rows(jobs.risk_rescore_audit(spark, root)), exp, ["partition", "offset", "stored_level", "rescored_level"])


def test_enriched_feature_table(spark, root):
    groups = defaultdict(list)
    for r in ref.decodable(root):
        if r["icao24"] is not None and r["timestamp"] is not None:
            groups[(r["icao24"], r["timestamp"])].append(r)
    exp = []
    for (icao, ts), v in groups.items():
        f = min(v, key=ref.arrival_key)
        exp.append({"icao24": icao, "timestamp": ts, "temperature_c": f["temperature"], "wind_gusts_ms": f["wind_gusts"],
                    "cloud_cover_pct": f["clouds"], "delay_risk": f["risk_level"]})
    assert_same(rows(jobs.enriched_feature_table(spark, root)), exp, list(exp[0].keys()))


def test_ingest_totals_and_lateness(spark, root):
    raw = [r for r in ref.decode_flights(root) if r["timestamp"] is not None]
    enr = [r for r in ref.decode_enriched(root) if r["timestamp"] is not None]
    rc, ec = Counter(r["timestamp"] for r in raw), Counter(r["timestamp"] for r in enr)
    exp, run_r, run_e = [], 0, 0
    for t in sorted(set(rc) | set(ec)):
        run_r += rc[t]
        run_e += ec[t]
        exp.append({"timestamp": t, "raw_count": rc[t], "enriched_count": ec[t], "running_raw": run_r, "running_enriched": run_e})
    assert_same(rows(jobs.ingest_totals(spark, root)), exp, list(exp[0].keys()))

    groups = defaultdict(list)
    for topic, rs in (("flight-data", raw), ("enriched-flight-data", enr)):
        for r in rs:
            late = (r["arrival_time"] - r["timestamp"] * 1_000_000) // 1_000_000
            groups[(topic, r["timestamp"] // 3600 * 3600 * 1_000_000)].append(late)
    exp = [{"topic": k[0], "hour": k[1], "messages": len(v), "late_10m": sum(1 for x in v if x > 600),
            "max_lateness": max(v)} for k, v in groups.items()]
    assert_same(rows(jobs.late_arrivals(spark, root)), exp, list(exp[0].keys()))


def test_poll_views(spark, root):
    polls = ref.unique_polls(root)
    states = ref.decode_polls(root)
    per_poll = Counter(s["poll_id"] for s in states)
    days = defaultdict(Counter)
    for p in polls:
        reason, _ = ref.poll_reason(p)
        d = p["requested_at"].astimezone(timezone.utc).date().isoformat()
        days[d]["polls"] += 1
        days[d][reason or "decoded"] += 1
        days[d]["states"] += per_poll.get(p["poll_id"], 0)
    exp = [{"day": d, **{k: c[k] for k in ("polls", "decoded", "status", "empty", "malformed", "no_states", "states")}}
           for d, c in days.items()]
    assert_same(rows(jobs.poll_failures_daily(spark, root)), exp, list(exp[0].keys()))

    weather = ref.decode_weather(root)
    elig = [s for s in states if ref.enrichable(s)]
    matched = Counter(s["poll_id"] for s, _ in ref.weather_for(elig, weather))
    ec = Counter(s["poll_id"] for s in elig)
    exp = []
    for p in polls:
        reason, o = ref.poll_reason(p)
        if reason:
            continue
        e = ec.get(p["poll_id"], 0)
        exp.append({"poll_id": p["poll_id"], "states": per_poll.get(p["poll_id"], 0), "eligible": e,
                    "matched": matched.get(p["poll_id"], 0), "coverage": matched.get(p["poll_id"], 0) / e if e else None})
    assert_same(rows(jobs.weather_coverage_per_poll(spark, root)), exp, list(exp[0].keys()))


def test_weather_report(spark, root):
    exp = []
    for w in ref.decode_weather(root):
        a = ref.assess_row(w)

        def pos(v):
            return v is not None and not math.isnan(v) and v > 0

        ws, g = w["wind_speed"], w["wind_gusts"]
        exp.append({
            "request_id": w["request_id"],
            "position_text": f"({w['latitude']:.2f}, {w['longitude']:.2f})",
            "conditions": f"{w['weather_main']} - {w['weather_description']}",
            "wind_text": None if ws is None or w["wind_direction"] is None
            else f"{ws:.1f}m/s ({ws * 2.237:.0f}mph) from {w['wind_direction']}°",
            "gusts_text": f"{g:.1f}m/s ({g * 2.237:.0f}mph)" if pos(g) else None,
            "precipitation_text": f"{w['precipitation']}mm" if pos(w["precipitation"]) else None,
            "rain_text": f"{w['rain']}mm" if pos(w["rain"]) else None,
            "snowfall_text": f"{w['snowfall']}mm" if pos(w["snowfall"]) else None,
            "risk_level": a[0] if a else None,
            "probability_text": f"{a[2] * 100:.0f}%" if a else None,
            "factors_text": (", ".join(a[1]) if a[1] else "Good flying conditions") if a else None,
        })
    assert_same(rows(jobs.weather_report(spark, root)), exp, list(exp[0].keys()))


def test_flight_preview(spark, root):
    exp = []
    for s in ref.decode_polls(root):
        if s["position"] >= 10 or s["on_ground"] is True:
            continue
        a, v = s["baro_altitude"], s["velocity"]
        exp.append({
            "poll_id": s["poll_id"], "number": s["position"] + 1, "callsign": s["callsign"],
            "latitude_text": f"{s['latitude']:.4f}" if s["latitude"] is not None else None,
            "longitude_text": f"{s['longitude']:.4f}" if s["longitude"] is not None else None,
            "altitude_text": f"{a}m ({a * 3.28084:.0f}ft)" if a is not None else None,
            "velocity_text": f"{v}m/s ({v * 2.23694:.0f}mph)" if v is not None else None,
            "heading_text": f"{s['true_track']}°" if s["true_track"] is not None else None,
            "vertical_rate_text": f"{s['vertical_rate']}m/s" if s["vertical_rate"] is not None else None,
        })
    assert_same(rows(jobs.flight_preview(spark, root)), exp, list(exp[0].keys()))


def test_airports(spark, root):
    airports = ref.load(root, "airports")
    weather = ref.decode_weather(root)
    exp_cond, exp_line = [], []
    for ap in airports:
        at = [w for w in weather if w["latitude"] == ap["latitude"] and w["longitude"] == ap["longitude"]]
        for w in at:
            a = ref.assess_row(w)
            exp_line.append({"airport_code": ap["airport_code"], "request_id": w["request_id"],
                             "risk_level": a[0] if a else None})
        best = max(at, key=lambda w: (w["requested_at"], w["request_id"])) if at else None
        a = ref.assess_row(best) if best else None
        exp_cond.append({"airport_code": ap["airport_code"], "request_id": best["request_id"] if best else None,
                         "risk_level": a[0] if a else None, "risk_factors": a[1] if a else None})
    assert_same(rows(jobs.airport_conditions(spark, root)), exp_cond, ["airport_code", "request_id", "risk_level", "risk_factors"])
    assert_same(rows(jobs.airport_risk_timeline(spark, root)), exp_line, ["airport_code", "request_id", "risk_level"])


def test_flight_features_and_bands(spark, root):
    feats = [r for r in ref.decode_flights(root) if r["on_ground"] is False]
    out = rows(jobs.flight_features(spark, root))
    assert len(out) == len(feats)
    bands = Counter()
    for r in feats:
        a = r["baro_altitude"]
        band = "Low" if a is not None and a < 3000 else ("Medium" if a is not None and a < 10000 else "High")
        bands[(r["origin_country"], band)] += 1
    got = {(r["origin_country"], r["altitude_category"]): r["reports"] for r in rows(jobs.altitude_band_counts(spark, root))}
    assert got == dict(bands)


def test_snapshot_replay(spark, root):
    import json
    import re

    files = [f for f in ref.load(root, "collection_files") if re.fullmatch(r"enriched_flights_.*\.json", f["file_name"], re.S)]
    out = rows(jobs.latest_snapshot_records(spark, root))
    if not files:
        assert out == []
        return
    newest = max(files, key=lambda f: f["file_name"].encode())
    try:
        body = json.loads(newest["body"])
    except Exception:
        body = None
    if not isinstance(body, list):
        assert out == []
        return
    exp = []
    for i, e in enumerate(body):
        da = e.get("delay_assessment") if isinstance(e, dict) else None
        lv = da.get("risk_level", "UNKNOWN") if isinstance(da, dict) else "UNKNOWN"
        exp.append({"position": i, "icao24": e.get("icao24") if isinstance(e, dict) else None, "risk_level": lv})
    assert_same(out, exp, ["position", "icao24", "risk_level"])
    br = Counter((r["position"] // 5, r["risk_level"]) for r in exp)
    got = {(r["batch_id"], r["risk_level"]): r["record_count"] for r in rows(jobs.snapshot_risk_breakdown(spark, root))}
    assert got == dict(br)


def test_risk_by_country_daily(spark, root):
    feats = rows(jobs.enriched_feature_table(spark, root))
    groups = defaultdict(list)
    for f in feats:
        day = datetime.fromtimestamp(f["timestamp"], tz=timezone.utc).date().isoformat()
        groups[(f["origin_country"] or "Unknown", day)].append(f["delay_risk"])
    exp = []
    for (c, d), v in groups.items():
        cnt = Counter(v)
        exp.append({"country": c, "day": d, "records": len(v), "high": cnt["HIGH"], "medium": cnt["MEDIUM"],
                    "low": cnt["LOW"], "unknown": len(v) - cnt["HIGH"] - cnt["MEDIUM"] - cnt["LOW"],
                    "high_share": cnt["HIGH"] / len(v)})
    assert_same(rows(jobs.risk_by_country_daily(spark, root)), exp, list(exp[0].keys()))


def test_risk_level_classifier(spark, sf01):
    out = rows(jobs.risk_level_classifier(spark, sf01))
    assert out
    assert all(r["timestamp"] % 5 == 0 for r in out)
    accuracy = sum(r["predicted_level"] == r["actual_level"] for r in out) / len(out)
    assert accuracy >= 0.9, accuracy


def test_no_python_udf_in_core_plans(spark, sf01):
    for job in (jobs.decode_flight_messages_job, jobs.weather_report, jobs.collect_enriched_snapshot,
                jobs.flight_weather_asof, jobs.risk_trend, jobs.flight_segments):
        plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_collector_risk_summary(spark, root):
    recs = ref.collect(root, 30)
    c = Counter(r["risk_level"] for r in recs)
    exp = [{"risk_level": lv, "total": len(recs), "record_count": c[lv],
            "percent_text": f"{c[lv] / len(recs) * 100:.1f}" if recs else None} for lv in ("HIGH", "MEDIUM", "LOW")]
    assert_same(rows(jobs.collector_risk_summary(spark, root)), exp, ["risk_level", "total", "record_count", "percent_text"])
