"""Column functions on hand-made rows, odd values included."""

from __future__ import annotations

import math

import pytest

from aerorisk.functions import (
    altitude_band,
    assess,
    assess_max_severity,
    clean_callsign,
    js_fixed,
    py_fixed,
    py_repr,
    risk_badge,
    weather_category,
    weather_description,
)
from aerorisk.operators.sampling import stride_sample

# (case, code, clouds, wind, gusts, rain, snowfall, level, factor count)
TRUTH = [
    ("calm", 0, 0, 3.0, 5.0, 0.0, 0.0, "LOW", 0),
    ("on every threshold", 63, 90, 15.0, 20.0, 5.0, 0.0, "LOW", 0),
    ("cloud", 3, 91, 3.0, 5.0, 0.0, 0.0, "MEDIUM", 1),
    ("wind at 20", 0, 0, 20.0, 20.0, 0.0, 0.0, "MEDIUM", 1),
    ("wind over 20", 0, 0, 20.1, 20.0, 0.0, 0.0, "HIGH", 1),
    ("gusts", 0, 0, 3.0, 20.1, 0.0, 0.0, "HIGH", 1),
    ("thunderstorm with rain", 95, 0, 3.0, 5.0, 9.0, 0.0, "HIGH", 1),
    ("heavy rain", 65, 0, 3.0, 5.0, 5.1, 0.0, "MEDIUM", 1),
    ("rain lowers the level", 65, 95, 25.0, 30.0, 6.0, 0.0, "MEDIUM", 4),
    ("snowfall restores it", 65, 95, 25.0, 30.0, 6.0, 0.1, "HIGH", 5),
    ("drizzle is not rain", 55, 0, 3.0, 5.0, 9.0, 0.0, "LOW", 0),
    ("fog", 45, 0, 3.0, 5.0, 0.0, 0.0, "HIGH", 1),
    ("snow", 73, 0, 3.0, 5.0, 0.0, 0.4, "HIGH", 2),
    ("unlisted code", 66, 0, 3.0, 5.0, 9.0, 0.0, "LOW", 0),
]


def _weather(spark, rows):
    df = spark.createDataFrame(rows, "case string, code int, clouds int, wind_speed double, wind_gusts double, "
                                     "rain double, snowfall double")
    return df.withColumn("weather_main", weather_category("code"))


def test_risk_truth_table(spark):
    df = _weather(spark, [t[:7] for t in TRUTH]).withColumn("a", assess()).withColumn("m", assess_max_severity())
    got = {r["case"]: r for r in df.collect()}
    for case, *_, level, n in TRUTH:
        a = got[case]["a"]
        assert a["risk_level"] == level, case
        assert len(a["risk_factors"]) == n, case
        assert a["delay_probability"] == {"HIGH": 0.7, "MEDIUM": 0.3, "LOW": 0.1}[level]
    assert got["rain lowers the level"]["a"]["risk_factors"] == [
        "Heavy cloud cover: 95%", "High winds: 25.0m/s (56mph)", "Wind gusts: 30.0m/s (67mph)", "Heavy rain: 6.0mm/h"]
    # the most-severe policy never lowers a level and differs only when heavy rain fires
    assert got["rain lowers the level"]["m"]["risk_level"] == "HIGH"
    assert got["heavy rain"]["m"]["risk_level"] == "MEDIUM"


def test_missing_measures_give_null_assessment(spark):
    rows = [("null clouds", 0, None, 3.0, 5.0, 0.0, 0.0), ("nan gusts", 0, 0, 3.0, float("nan"), 0.0, 0.0),
            ("rain missing when raining", 65, 0, 3.0, 5.0, None, 0.0), ("rain missing, dry", 0, 0, 3.0, 5.0, None, 0.0)]
    got = {r["case"]: r["a"] for r in _weather(spark, rows).withColumn("a", assess()).collect()}
    assert got["null clouds"] is None and got["nan gusts"] is None and got["rain missing when raining"] is None
    assert got["rain missing, dry"]["risk_level"] == "LOW"


def test_weather_codes(spark):
    df = spark.createDataFrame([(0,), (56,), (99,), (None,)], "c int")
    got = [(r[0], r[1]) for r in df.select(weather_description("c"), weather_category("c")).collect()]
    assert got == [("Clear sky", "Clear"), ("Unknown", "Unknown"), ("Thunderstorm with heavy hail", "Thunderstorm"),
                   ("Unknown", "Unknown")]


def test_clean_callsign(spark):
    # made-up callsigns for the test
    df = spark.createDataFrame([("UAL123  ",), (None,), ("",), ("   ",), ("\tAB1\n",)], "c string")
    assert [r[0] for r in df.select(clean_callsign("c")).collect()] == ["UAL123", "N/A", "N/A", "", "AB1"]


def test_altitude_band_and_badge(spark):
    df = spark.createDataFrame([(2999.9, "HIGH"), (3000.0, "MEDIUM"), (10000.0, "LOW"), (None, "UNKNOWN")], "a double, r string")
    got = [(x[0], x[1]) for x in df.select(altitude_band("a"), risk_badge("r")).collect()]
    assert got == [("Low", "high"), ("Medium", "medium"), ("High", "low"), ("High", "low")]


@pytest.mark.parametrize("values", [[0.0, -0.0, 0.1, 2.675, 0.15, -0.04, 25.0, 1e-5, 1e16, 1.5e16, 123456789.123,
                                     0.30000000000000004, 1e-4, 9.99e-5, 1.5e-300, 2e300, float("nan"), float("inf")]])
def test_python_formats(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select("x", py_repr("x").alias("r"), py_fixed("x", 1).alias("f1"), py_fixed("x", 2).alias("f2"),
                    py_fixed("x", 0).alias("f0")).collect()
    for r in out:
        assert r["r"] == repr(r["x"])
        if abs(r["x"]) < 1e15 or math.isnan(r["x"]) or math.isinf(r["x"]):
            assert (r["f1"], r["f2"], r["f0"]) == (f"{r['x']:.1f}", f"{r['x']:.2f}", f"{r['x']:.0f}")


def test_js_fixed(spark):
    # toFixed rounds exact ties away from zero and otherwise the exact binary value
    df = spark.createDataFrame([(0.25,), (0.15,), (2.5,), (-2.5,), (1.005,), (-0.04,), (0.0,)], "x double")
    got = [tuple(r) for r in df.select(js_fixed("x", 1), js_fixed("x", 0), js_fixed("x", 2)).collect()]
    assert got == [("0.3", "0", "0.25"), ("0.1", "0", "0.15"), ("2.5", "3", "2.50"), ("-2.5", "-3", "-2.50"),
                   ("1.0", "1", "1.00"), ("-0.0", "-0", "-0.04"), ("0.0", "0", "0.00")]


@pytest.mark.parametrize("big_n,n,strict,expected", [
    (25, 10, False, list(range(0, 20, 2))), (19, 10, False, list(range(10))), (7, 10, False, list(range(7))),
    (9, 10, True, []), (10, 10, True, list(range(10))), (25, 10, True, list(range(0, 20, 2))),
])
def test_stride_examples(spark, big_n, n, strict, expected):
    df = spark.createDataFrame([(1, i * 3) for i in range(big_n)], "poll_id long, position int")
    got = sorted(r["rank"] for r in stride_sample(df, n, strict=strict).collect())
    assert got == expected
