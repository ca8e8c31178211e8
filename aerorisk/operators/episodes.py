"""Unbroken runs of rows in a marked state, per key and in order of time.

A window over the key alone would put a hot key's whole history in one task.
Rows are therefore ordered within (key, time bucket), and one row per bucket
carries over to the next what it needs to know: the state it ended in and when
the run under way began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def episodes(rows: DataFrame, marked: Column, columns: list[str], key: str = "icao24", time_col: str = "timestamp", bucket_seconds: int = 21_600) -> DataFrame:
    """One row per longest run of ``marked`` rows: key, started_at, last_at, cleared_at, records, and ``columns`` of its first row.

    ``rows`` has one row per key and time. ``cleared_at`` is the time of the
    key's next row after the run, NULL while there is none.
    """
    time = F.col(time_col)
    within = Window.partitionBy(key, "_bucket").orderBy("_time")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.select(key, F.floor(time / F.lit(bucket_seconds)).alias("_bucket"), time.alias("_time"), marked.alias("_on"), F.struct(*columns).alias("_row"))
    before = placed.withColumn("_before", F.lag("_on").over(within))
    # Whether a bucket's first row begins a run shows only in the buckets before.
    begins = before.withColumn("_begin", F.when(F.col("_on") & ~F.col("_before"), F.col("_time")))

    edges = begins.groupBy(key, "_bucket").agg(
        F.min(F.struct("_time", "_on")).alias("first"), F.max(F.struct("_time", "_on")).alias("last"), F.max("_begin").alias("begin")
    )
    buckets = Window.partitionBy(key).orderBy("_bucket")
    carried = edges.withColumn("_was_on", F.coalesce(F.lag("last._on").over(buckets), F.lit(False)))
    opening = F.when(F.col("first._on") & ~F.col("_was_on"), F.col("first._time"))
    carried = carried.withColumn("_opening", opening).withColumn("_latest", F.coalesce("begin", "_opening"))
    earlier = F.last("_latest", ignorenulls=True).over(buckets.rowsBetween(Window.unboundedPreceding, -1))
    carried = carried.select(key, "_bucket", "_was_on", F.coalesce("_opening", earlier).alias("_open_since"))

    joined = begins.withColumn("_since", F.max("_begin").over(so_far)).join(carried, [key, "_bucket"])
    run = joined.withColumn("started_at", F.coalesce("_since", "_open_since")).where(F.col("_on") | F.coalesce("_before", "_was_on"))
    on = F.col("_on")
    found = run.groupBy(key, "started_at").agg(
        F.max(F.when(on, F.col("_time"))).alias("last_at"),
        F.min(F.when(~on, F.col("_time"))).alias("cleared_at"),
        F.count_if(on).alias("records"),
        F.min_by("_row", "_time").alias("_row"),
    )
    return found.select(key, "started_at", "last_at", "cleared_at", "records", "_row.*")
