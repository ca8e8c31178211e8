"""Brute-force Python versions of the jobs, used only to check the Spark ones.

They read the landed Parquet tables with pyarrow and follow each job's
definition with plain loops and ``json.loads``, without any shared code
with the library, so agreement is independent evidence.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def micros(ts) -> int | None:
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    d = ts - EPOCH
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def is_nan(x) -> bool:
    return isinstance(x, float) and math.isnan(x)


# ------------------------------------------------------------------ typing


def fit(v, kind):
    if v is None:
        return None
    if kind == "str":
        return v if isinstance(v, str) else None
    if kind == "bool":
        return v if isinstance(v, bool) else None
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if kind in ("int", "long"):
        if isinstance(v, int) and not isinstance(v, bool):
            limit = 2**31 if kind == "int" else 2**63
            return v if -limit <= v < limit else None
        return None
    if kind == "ints":
        if isinstance(v, list) and all(isinstance(x, int) and not isinstance(x, bool) for x in v):
            return v
        return None
    if kind == "strs":
        if isinstance(v, list) and all(isinstance(x, str) for x in v):
            return v
        return None
    raise ValueError(kind)


FLIGHT_KEYS = [
    ("icao24", "str"), ("callsign", "str"), ("origin_country", "str"), ("time_position", "long"),
    ("last_contact", "long"), ("longitude", "double"), ("latitude", "double"), ("baro_altitude", "double"),
    ("on_ground", "bool"), ("velocity", "double"), ("true_track", "double"), ("vertical_rate", "double"),
    ("sensors", "ints"), ("geo_altitude", "double"), ("squawk", "str"), ("spi", "bool"),
    ("position_source", "int"), ("timestamp", "long"), ("fetch_time", "str"),
]


def parse_object(raw):
    if raw is None:
        return None
    try:
        text = raw.decode("utf-8") if isinstance(raw, (bytes, bytearray)) else raw
        o = json.loads(text)
    except Exception:
        return None
    return o if isinstance(o, dict) else None


def unique_messages(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def decode_flights(root):
    out = []
    for r in unique_messages(load(root, "flight_messages")):
        o = parse_object(r["value"])
        d = {"partition": r["partition"], "offset": r["offset"], "arrival_time": micros(r["timestamp"]),
             "key_text": r["key"].decode("utf-8") if r["key"] is not None else None}
        for k, kind in FLIGHT_KEYS:
            d[k] = fit(o.get(k), kind) if o is not None else None
        d["event_time"] = d["timestamp"] * 1_000_000 if d["timestamp"] is not None else None
        d["_valid"] = o is not None
        out.append(d)
    return out


ENRICHED_KEYS = [
    ("icao24", None, "str"), ("callsign", None, "str"), ("origin_country", None, "str"), ("latitude", None, "double"),
    ("longitude", None, "double"), ("baro_altitude", None, "double"), ("velocity", None, "double"),
    ("on_ground", None, "bool"), ("timestamp", None, "long"), ("temperature", "weather", "double"),
    ("humidity", "weather", "int"), ("wind_speed", "weather", "double"), ("wind_gusts", "weather", "double"),
    ("clouds", "weather", "int"), ("rain", "weather", "double"), ("snowfall", "weather", "double"),
    ("weather_code", "weather", "int"), ("weather_condition", "weather", "str"),
    ("weather_description", "weather", "str"), ("risk_level", "delay_assessment", "str"),
    ("risk_factors", "delay_assessment", "strs"), ("delay_probability", "delay_assessment", "double"),
]
_SOURCE_NAME = {"weather_condition": "weather_main"}


def decode_enriched(root):
    out = []
    for r in unique_messages(load(root, "enriched_messages")):
        o = parse_object(r["value"])
        d = {"partition": r["partition"], "offset": r["offset"], "arrival_time": micros(r["timestamp"])}
        for name, parent, kind in ENRICHED_KEYS:
            src = o if parent is None else (o.get(parent) if o is not None else None)
            v = src.get(_SOURCE_NAME.get(name, name)) if isinstance(src, dict) else None
            d[name] = fit(v, kind)
        d["_valid"] = o is not None
        out.append(d)
    return out


def decodable(root):
    return [r for r in decode_enriched(root) if r["_valid"]]


def quarantine(root):
    out = []
    for name in ("flight_messages", "enriched_messages"):
        for r in unique_messages(load(root, name)):
            if parse_object(r["value"]) is None:
                text = r["value"].decode("utf-8", errors="replace") if r["value"] is not None else None
                out.append({"topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
                            "arrival_time": micros(r["timestamp"]), "value_text": text})
    return out


# ------------------------------------------------------------------- polls


def clean_callsign(c):
    if c is None or c == "":
        return "N/A"
    return c.strip()


def poll_reason(p):
    if p["status_code"] != 200:
        return "status", None
    body = p["body"]
    if body is None or body.strip() == "":
        return "empty", None
    o = parse_object(body)
    if o is None:
        return "malformed", None
    states = o.get("states")
    if not isinstance(states, list):
        return "no_states", None
    return None, o


def unique_polls(root):
    seen = {}
    for p in load(root, "position_polls"):
        seen.setdefault(p["poll_id"], p)
    return list(seen.values())


def decode_polls(root):
    out = []
    for p in unique_polls(root):
        reason, o = poll_reason(p)
        if reason:
            continue
        t = fit(o.get("time"), "long")
        for i, s in enumerate(o["states"]):
            d = {"poll_id": p["poll_id"], "position": i}
            for j, (k, kind) in enumerate(FLIGHT_KEYS[:17]):
                v = s[j] if isinstance(s, list) and j < len(s) else None
                d[k] = fit(v, kind)
            d["callsign"] = clean_callsign(d["callsign"])
            d["timestamp"] = t
            out.append(d)
    return out


def quarantine_polls(root):
    out = []
    for p in unique_polls(root):
        reason, _ = poll_reason(p)
        if reason:
            out.append({"poll_id": p["poll_id"], "requested_at": micros(p["requested_at"]),
                        "status_code": p["status_code"], "reason": reason})
    return out


# ----------------------------------------------------------------- weather

CODES = {
    0: ("Clear sky", "Clear"), 1: ("Mainly clear", "Clear"), 2: ("Partly cloudy", "Clouds"), 3: ("Overcast", "Clouds"),
    45: ("Foggy", "Fog"), 48: ("Depositing rime fog", "Fog"), 51: ("Light drizzle", "Drizzle"),
    53: ("Moderate drizzle", "Drizzle"), 55: ("Dense drizzle", "Drizzle"), 61: ("Slight rain", "Rain"),
    63: ("Moderate rain", "Rain"), 65: ("Heavy rain", "Rain"), 71: ("Slight snow", "Snow"),
    73: ("Moderate snow", "Snow"), 75: ("Heavy snow", "Snow"), 77: ("Snow grains", "Snow"),
    80: ("Slight rain showers", "Rain"), 81: ("Moderate rain showers", "Rain"), 82: ("Violent rain showers", "Rain"),
    85: ("Slight snow showers", "Snow"), 86: ("Heavy snow showers", "Snow"), 95: ("Thunderstorm", "Thunderstorm"),
    96: ("Thunderstorm with slight hail", "Thunderstorm"), 99: ("Thunderstorm with heavy hail", "Thunderstorm"),
}


def decode_weather(root):
    seen = {}
    for w in load(root, "weather_responses"):
        if w["request_id"] in seen or w["status_code"] != 200 or w["current"] is None:
            continue
        c = w["current"]
        desc, cat = CODES.get(c["weather_code"], ("Unknown", "Unknown"))
        seen[w["request_id"]] = {
            "request_id": w["request_id"], "latitude": w["latitude"], "longitude": w["longitude"],
            "requested_at": micros(w["requested_at"]), "temperature": c["temperature_2m"],
            "humidity": c["relative_humidity_2m"], "pressure": c["pressure_msl"],
            "surface_pressure": c["surface_pressure"], "wind_speed": c["wind_speed_10m"],
            "wind_direction": c["wind_direction_10m"], "wind_gusts": c["wind_gusts_10m"], "clouds": c["cloud_cover"],
            "precipitation": c["precipitation"], "rain": c["rain"], "snowfall": c["snowfall"],
            "weather_code": c["weather_code"], "weather_main": cat, "weather_description": desc,
        }
    return list(seen.values())


def assess(clouds, w, g, cat, rain, snow, max_severity=False):
    def bad(x):
        return x is None or is_nan(x)

    if bad(clouds) or bad(w) or bad(g) or bad(snow) or (cat == "Rain" and bad(rain)):
        return None
    level, factors, levels = "LOW", [], []
    if clouds > 90:
        level = "MEDIUM"
        factors.append(f"Heavy cloud cover: {clouds}%")
        levels.append(level)
    if w > 15:
        level = "HIGH" if w > 20 else "MEDIUM"
        factors.append(f"High winds: {w:.1f}m/s ({w * 2.237:.0f}mph)")
        levels.append(level)
    if g > 20:
        level = "HIGH"
        factors.append(f"Wind gusts: {g:.1f}m/s ({g * 2.237:.0f}mph)")
        levels.append(level)
    if cat in ("Thunderstorm", "Snow"):
        level = "HIGH"
        factors.append(f"Severe weather: {cat}")
        levels.append(level)
    if cat == "Rain" and rain > 5:
        level = "MEDIUM"
        factors.append(f"Heavy rain: {rain}mm/h")
        levels.append(level)
    if cat == "Fog":
        level = "HIGH"
        factors.append("Low visibility: Fog")
        levels.append(level)
    if snow > 0:
        level = "HIGH"
        factors.append(f"Snowfall: {snow}mm")
        levels.append(level)
    if max_severity:
        level = "HIGH" if "HIGH" in levels else ("MEDIUM" if "MEDIUM" in levels else "LOW")
    return level, factors, {"HIGH": 0.7, "MEDIUM": 0.3, "LOW": 0.1}[level]


def assess_row(w, max_severity=False):
    return assess(w["clouds"], w["wind_speed"], w["wind_gusts"], w["weather_main"], w["rain"], w["snowfall"],
                  max_severity)


# ----------------------------------------------------------------- collector


def enrichable(s):
    return s["on_ground"] is not True and s["latitude"] is not None and s["longitude"] is not None \
        and s["latitude"] != 0.0 and s["longitude"] != 0.0


def stride(states, n, strict=False):
    by_poll = defaultdict(list)
    for s in states:
        if enrichable(s):
            by_poll[s["poll_id"]].append(s)
    out = []
    for pid, rows in by_poll.items():
        rows.sort(key=lambda r: r["position"])
        big_n = len(rows)
        if big_n == 0 or (strict and big_n < n):
            continue
        k = min(n, big_n)
        step = max(1, big_n // k)
        for rank, r in enumerate(rows):
            if rank % step == 0 and rank < step * k:
                out.append({**r, "rank": rank})
    return out


def weather_for(states, weather, window=60):
    index = defaultdict(list)
    for w in weather:
        index[(w["latitude"], w["longitude"])].append(w)
    out = []
    for s in states:
        if s["latitude"] is None or s["longitude"] is None or s["timestamp"] is None:
            continue
        t = s["timestamp"] * 1_000_000
        cands = [w for w in index.get((s["latitude"], s["longitude"]), [])
                 if w["requested_at"] is not None and t <= w["requested_at"] <= t + window * 1_000_000]
        if cands:
            best = max(cands, key=lambda w: (w["requested_at"], w["request_id"]))
            out.append((s, best))
    return out


def collect(root, n=30, strict=False):
    states = decode_polls(root)
    weather = decode_weather(root)
    out = []
    for s, w in weather_for(stride(states, n, strict), weather):
        a = assess_row(w)
        row = {**{k: v for k, v in w.items() if k not in ("latitude", "longitude")}, **s}
        row["risk_level"], row["risk_factors"], row["delay_probability"] = a if a else (None, None, None)
        out.append(row)
    return out


# -------------------------------------------------------------- dashboard


def arrival_key(r):
    return (r["arrival_time"], r["partition"], r["offset"])


def risk_trend(root, n=50):
    rows = sorted(decodable(root), key=arrival_key)
    counts = Counter()
    points = {}
    for r in rows:
        counts[r["risk_level"]] += 1
        sec = r["arrival_time"] // 1_000_000
        if sec not in points:
            points[sec] = (counts["HIGH"], counts["MEDIUM"], counts["LOW"])
    latest = sorted(points)[-n:]
    out = []
    for sec in latest:
        h, m, lo = points[sec]
        out.append({"second": sec * 1_000_000,
                    "label": datetime.fromtimestamp(sec, tz=timezone.utc).strftime("%H:%M:%S"),
                    "high": h, "medium": m, "low": lo})
    return out


def dedup_reports(root):
    groups = defaultdict(list)
    for r in decode_flights(root):
        if r["icao24"] is not None and r["timestamp"] is not None:
            groups[(r["icao24"], r["timestamp"])].append(r)
    out = []
    for (icao, ts), rows in groups.items():
        first = min(rows, key=arrival_key)
        out.append({"icao24": icao, "timestamp": ts, "partition": first["partition"], "offset": first["offset"],
                    "origin_country": first["origin_country"], "latitude": first["latitude"],
                    "longitude": first["longitude"], "baro_altitude": first["baro_altitude"],
                    "velocity": first["velocity"], "on_ground": first["on_ground"], "report_count": len(rows)})
    return out


def segments(root, gap=1200):
    by_aircraft = defaultdict(list)
    for r in dedup_reports(root):
        by_aircraft[r["icao24"]].append(r)
    out = []
    for icao, rows in by_aircraft.items():
        rows.sort(key=lambda r: r["timestamp"])
        segs = []
        for r in rows:
            if not segs or r["timestamp"] - segs[-1][-1]["timestamp"] > gap:
                segs.append([])
            segs[-1].append(r)
        for i, seg in enumerate(segs, 1):
            alts = [r["baro_altitude"] for r in seg if r["baro_altitude"] is not None and not is_nan(r["baro_altitude"])]
            out.append({"icao24": icao, "segment_no": i, "segment_start": seg[0]["timestamp"],
                        "segment_end": seg[-1]["timestamp"], "reports": len(seg),
                        "airborne_reports": sum(1 for r in seg if r["on_ground"] is False),
                        "max_altitude": max(alts) if alts else None})
    return out


def asof(root, cell=1.0, max_age=3600):
    weather = decode_weather(root)
    index = defaultdict(list)
    for w in weather:
        if w["requested_at"] is None:
            continue
        index[(math.floor(w["latitude"] / cell), math.floor(w["longitude"] / cell))].append(w)
    out = []
    for f in decode_flights(root):
        lat, lon = f["latitude"], f["longitude"]
        if f["on_ground"] is not False or lat is None or lon is None or lat == 0.0 or lon == 0.0 or f["event_time"] is None:
            continue
        t = f["event_time"]
        cands = [w for w in index.get((math.floor(lat / cell), math.floor(lon / cell)), [])
                 if t - max_age * 1_000_000 <= w["requested_at"] <= t]
        best = max(cands, key=lambda w: (w["requested_at"], w["request_id"])) if cands else None
        out.append({"partition": f["partition"], "offset": f["offset"],
                    "request_id": best["request_id"] if best else None})
    return out
