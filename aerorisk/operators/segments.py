"""Splitting each aircraft's reports into segments at reporting gaps.

A segment starts at an aircraft's first report and at every report more
than ``gap_seconds`` after the previous one.  A window over the aircraft
alone would put a hot transponder's whole history in one task, so reports
are first split into pieces within (aircraft, time bucket).  Pieces are at
least a gap apart inside their bucket, so an aircraft has only a few per
bucket, and this small table is then stitched over the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_SECONDS = 1200
DEFAULT_BUCKET_SECONDS = 3600


def bucketed(df: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, key: str = "icao24",
             time_col: str = "timestamp") -> DataFrame:
    """Add ``_bucket`` and cluster rows by (key, bucket).

    Steps keyed by (key, bucket, ...) after this need no further shuffle of
    the rows, and one aircraft's history is spread over its buckets.
    """
    b = df.withColumn("_bucket", F.floor(F.col(time_col) / F.lit(bucket_seconds)).cast("bigint"))
    return b.repartition(key, "_bucket")


def _numbered(df: DataFrame, keys: list[str], begin: str, end: str, gap_seconds: int, name: str) -> DataFrame:
    """Number runs of rows per ``keys`` from 1, a new one wherever ``begin`` is over a gap after the last ``end``."""
    order = Window.partitionBy(*keys).orderBy(begin)
    last: Column = F.lag(end).over(order)
    starts = F.when((F.col(begin) - last) <= F.lit(gap_seconds), 0).otherwise(1)
    return df.withColumn("_starts", starts).withColumn(name, F.sum("_starts").over(order).cast("int")).drop("_starts")


def flight_segments(
    reports: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    key: str = "icao24",
    time_col: str = "timestamp",
) -> DataFrame:
    """One row per segment: icao24, segment_no, segment_start, segment_end,
    reports, airborne_reports, max_altitude.

    ``reports`` must hold one row per (key, time) (see ``dedup_flight_reports``).
    When it already carries ``_bucket`` (from :func:`bucketed`) its
    clustering is reused.
    """
    if "_bucket" not in reports.columns:
        reports = bucketed(reports, bucket_seconds, key, time_col)
    r = reports.select(key, "_bucket", F.col(time_col).alias("_time"), "on_ground", "baro_altitude")
    alt = F.col("baro_altitude")
    pieces = _numbered(r, [key, "_bucket"], "_time", "_time", gap_seconds, "_piece").groupBy(key, "_bucket", "_piece").agg(
        F.min("_time").alias("_begin"),
        F.max("_time").alias("_end"),
        F.count(F.lit(1)).alias("_reports"),
        F.count_if(F.coalesce(F.col("on_ground") == F.lit(False), F.lit(False))).alias("_airborne"),
        F.max(F.when(~F.isnan(alt), alt)).alias("_altitude"),
    )
    return _numbered(pieces, [key], "_begin", "_end", gap_seconds, "segment_no").groupBy(key, "segment_no").agg(
        F.min("_begin").alias("segment_start"),
        F.max("_end").alias("segment_end"),
        F.sum("_reports").alias("reports"),
        F.sum("_airborne").alias("airborne_reports"),
        F.max("_altitude").alias("max_altitude"),
    )
