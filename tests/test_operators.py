"""Operators on small hand-made frames."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerorisk.operators.running import running_totals
from aerorisk.operators.segments import flight_segments


def test_running_totals_cross_buckets(spark):
    df = spark.createDataFrame([(t, 1) for t in range(0, 250, 10)], "t long, v long")
    out = running_totals(df, ["t"], ["v"], F.floor(F.col("t") / 100))
    got = sorted((r["t"], r["running_v"]) for r in out.collect())
    assert got == [(t, i + 1) for i, t in enumerate(range(0, 250, 10))]
    excl = running_totals(df, ["t"], ["v"], F.floor(F.col("t") / 100), inclusive=False)
    assert sorted(r["running_v"] for r in excl.collect()) == list(range(25))


def test_segments_split_at_gaps_across_buckets(spark):
    # one aircraft: reports every 600 s, a 1201 s gap, a 1200 s gap (no split)
    times = [0, 600, 1200, 2401, 3601, 4801]
    df = spark.createDataFrame([("a", t, False, 100.0 + t) for t in times],
                               "icao24 string, timestamp long, on_ground boolean, baro_altitude double")
    out = sorted((r["segment_no"], r["segment_start"], r["segment_end"], r["reports"])
                 for r in flight_segments(df, bucket_seconds=1000).collect())
    assert out == [(1, 0, 1200, 3), (2, 2401, 4801, 3)]


def test_keys_of_raw_messages_are_not_broadcast(spark, sf01, capsys):
    from aerorisk import jobs

    jobs.enriched_without_raw(spark, sf01).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
