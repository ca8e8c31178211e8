"""Attaching weather lookups to flight positions and named points.

* ``join_weather_exact``: a lookup at exactly the state's coordinates,
  requested within ``[T, T + window]`` of the poll time; the newest wins.
  An equi-join on (latitude, longitude, time bucket) with a range predicate;
  the choice of the newest is an aggregation grouped by a superset of the
  join keys, so it reuses the join's hash partitioning (no extra shuffle).
* ``with_lookup_flag``: only whether such a lookup exists.
* ``join_weather_asof``: the newest lookup in the same grid cell within
  ``max_age`` before the report.  Flights and lookups are ordered together
  per (cell, minute) and each flight takes the last lookup before it; the
  last lookup of earlier minutes is carried in as one more row.  Work grows
  with flights plus lookups, never with their product.
* ``weather_intervals`` and ``join_weather_intervals``: the same choice for
  streams, which take no windows over rows.  When each lookup is the newest is
  worked out once from the lookups alone; a report then meets one interval.
* ``latest_at_points``: the newest lookup at each named point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerorisk.functions.timeutil import epoch_time

WEATHER_COLUMNS = [
    "request_id",
    "requested_at",
    "temperature",
    "humidity",
    "pressure",
    "surface_pressure",
    "wind_speed",
    "wind_direction",
    "wind_gusts",
    "clouds",
    "precipitation",
    "rain",
    "snowfall",
    "weather_code",
    "weather_main",
    "weather_description",
]


def join_weather_exact(
    states: DataFrame,
    weather: DataFrame,
    state_key: tuple[str, ...] = ("poll_id", "position"),
    window_seconds: int = 60,
    weather_columns: list[str] | None = None,
) -> DataFrame:
    """Each state with the newest lookup at its exact position within
    ``[T, T + window_seconds]`` of its poll time ``T``; states without one are dropped.

    The equi-key is (latitude, longitude, time bucket of ``window_seconds``):
    a lookup in bucket ``b`` can only serve states of buckets ``b - 1`` and
    ``b``, so each lookup is offered under those two keys and the pairs per
    key stay bounded even where many states share one point.  Returns the
    state columns plus ``weather_columns`` of the chosen lookup.
    """
    weather_columns = weather_columns or WEATHER_COLUMNS
    needed = list(dict.fromkeys(["request_id", "requested_at", *weather_columns]))
    width_us = int(window_seconds) * 1_000_000
    w = weather.select(
        F.col("latitude").alias("_w_lat"),
        F.col("longitude").alias("_w_lon"),
        *[F.col(c).alias(f"_w_{c}") for c in needed],
    ).withColumn("_w_b", F.floor(F.unix_micros(F.col("_w_requested_at")) / F.lit(width_us)).cast("bigint"))
    w = w.select("*", F.explode(F.array(F.col("_w_b") - 1, F.col("_w_b"))).alias("_probe")).drop("_w_b")
    s = states.withColumn("_t", epoch_time("timestamp")).withColumn(
        "_tb", F.floor(F.col("timestamp") / F.lit(int(window_seconds))).cast("bigint")
    )
    cond = (
        (s["latitude"] == w["_w_lat"])
        & (s["longitude"] == w["_w_lon"])
        & (s["_tb"] == w["_probe"])
        & (w["_w_requested_at"] >= s["_t"])
        & (w["_w_requested_at"] <= s["_t"] + F.expr(f"INTERVAL {int(window_seconds)} SECONDS"))
    )
    joined = s.join(w, cond, "inner")
    state_cols = [c for c in states.columns]
    # Grouping by the join keys too keeps the join's partitioning (no new shuffle).
    group_cols = ["latitude", "longitude", "_tb"] + [c for c in state_key if c not in ("latitude", "longitude")]
    other_state_cols = [c for c in state_cols if c not in group_cols]
    payload = F.struct(
        *[F.col(c).alias(c) for c in other_state_cols],
        *[F.col(f"_w_{c}").alias(c) for c in weather_columns],
    )
    picked = joined.groupBy(*group_cols).agg(
        F.max_by(payload, F.struct("_w_requested_at", "_w_request_id")).alias("_p")
    )
    return picked.select(
        *[F.col(c) for c in group_cols],
        *[F.col("_p")[c].alias(c) for c in other_state_cols],
        *[F.col("_p")[c].alias(c) for c in weather_columns],
    ).select(*state_cols, *weather_columns)


def with_lookup_flag(points: DataFrame, weather: DataFrame, keys: list[str], window_seconds: int = 60) -> DataFrame:
    """``points`` (keys, latitude, longitude, timestamp, one row per key and position) with
    ``has_lookup``: whether a lookup was made exactly there within ``[T, T + window_seconds]``.
    """
    width = int(window_seconds)
    w = weather.select(
        F.col("latitude").alias("_w_lat"), F.col("longitude").alias("_w_lon"), F.unix_micros("requested_at").alias("_r")
    ).withColumn("_w_b", F.floor(F.col("_r") / F.lit(width * 1_000_000)).cast("bigint"))
    w = w.select("*", F.explode(F.array(F.col("_w_b") - 1, F.col("_w_b"))).alias("_probe"))
    p = points.withColumn("_tb", F.floor(F.col("timestamp") / F.lit(width)).cast("bigint"))
    since = w["_r"] - p["timestamp"] * F.lit(1_000_000)
    near = (p["latitude"] == w["_w_lat"]) & (p["longitude"] == w["_w_lon"]) & (p["_tb"] == w["_probe"])
    joined = p.join(w, near & since.between(0, width * 1_000_000), "left")
    # Grouping by the join keys too keeps the join's partitioning.
    others = [c for c in points.columns if c not in (*keys, "latitude", "longitude")]
    return joined.groupBy("latitude", "longitude", "_tb", *keys).agg(
        *[F.first(c).alias(c) for c in others], F.bool_or(F.col("_r").isNotNull()).alias("has_lookup")
    ).drop("_tb")


def _cell(col: str, cell: float) -> Column:
    """The grid cell of a coordinate; NULL for NaN and infinity, which lie in none."""
    finite = F.abs(col) < F.lit(float("inf"))
    return F.when(finite, F.floor(F.col(col) / F.lit(float(cell))).cast("bigint"))


def join_weather_asof(
    flights: DataFrame,
    weather: DataFrame,
    time_col: str = "event_time",
    cell: float = 1.0,
    max_age_seconds: int = 3600,
    weather_columns: list[str] | None = None,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Left as-of join: each flight with the newest lookup in its grid cell
    requested within ``[t - max_age, t]``; NULL weather when there is none.

    The newest candidate is the greatest (requested_at, request_id).  Flights
    without a position or time keep their row, without weather.
    """
    weather_columns = weather_columns or WEATHER_COLUMNS
    age, width = int(max_age_seconds) * 1_000_000, int(bucket_seconds) * 1_000_000
    place = ["_cx", "_cy", "_b"]
    bucket = F.floor(F.col("_t") / F.lit(width)).cast("bigint")
    lookups = weather.select(
        _cell("latitude", cell).alias("_cx"),
        _cell("longitude", cell).alias("_cy"),
        F.unix_micros("requested_at").alias("_t"),
        F.col("request_id").alias("_id"),
        F.struct(*weather_columns).alias("_w"),
    ).where(F.col("_cx").isNotNull() & F.col("_cy").isNotNull() & F.col("_t").isNotNull()).withColumn("_b", bucket)

    # A bucket's last lookup also serves the buckets after it, until one that follows a newer lookup or is out of reach.
    last = lookups.groupBy(*place).agg(F.max_by(F.struct("_t", "_id", "_w"), F.struct("_t", "_id")).alias("_l"))
    newer = F.lead("_b").over(Window.partitionBy("_cx", "_cy").orderBy("_b"))
    reach = F.floor((F.col("_l._t") + F.lit(age)) / F.lit(width)).cast("bigint")
    until = F.least(newer, reach)
    carried = last.withColumn("_until", until).where(F.col("_until") > F.col("_b")).select(
        "_cx", "_cy", "_l.*", F.explode(F.sequence(F.col("_b") + 1, F.col("_until"))).alias("_b")
    )

    rows = flights.select(
        _cell("latitude", cell).alias("_cx"), _cell("longitude", cell).alias("_cy"), F.unix_micros(time_col).alias("_t"),
        F.struct(*flights.columns).alias("_f"),
    )
    # Rows that can't match are spread out instead of sharing the NULL key.
    complete = F.col("_cx").isNotNull() & F.col("_cy").isNotNull() & F.col("_t").isNotNull()
    rows = rows.withColumn("_b", F.when(complete, bucket).otherwise(F.monotonically_increasing_id()))

    both = rows.unionByName(lookups.unionByName(carried), allowMissingColumns=True)
    so_far = Window.partitionBy(*place).orderBy("_t", F.col("_f").isNotNull(), "_id").rowsBetween(Window.unboundedPreceding, 0)
    newest = F.last(F.when(F.col("_w").isNotNull(), F.struct("_t", "_w")), ignorenulls=True).over(so_far)
    found = both.withColumn("_n", newest).where(F.col("_f").isNotNull())
    fresh = F.col("_t") - F.col("_n._t") <= F.lit(age)
    return found.select("_f.*", *[F.when(fresh, F.col("_n._w")[c]).alias(c) for c in weather_columns])


def weather_intervals(
    weather: DataFrame, cell: float = 1.0, max_age_seconds: int = 3600, weather_columns: list[str] | None = None, bucket_seconds: int = 600
) -> DataFrame:
    """When each lookup is its grid cell's newest, in whole seconds: from ``_since`` to before ``_until``.

    Reports carry whole seconds, so of the lookups within one second only the
    last can be chosen. A cell therefore has at most ``bucket_seconds``
    intervals in each of the buckets under which they are listed, however many
    lookups were made.
    """
    second = F.ceil(F.unix_micros("requested_at") / F.lit(1_000_000)).cast("bigint")
    chosen = F.max_by(F.struct(*(weather_columns or WEATHER_COLUMNS), "latitude", "longitude"), F.struct("requested_at", "request_id"))
    last = (
        weather.select("*", _cell("latitude", cell).alias("_cx"), _cell("longitude", cell).alias("_cy"), second.alias("_since"))
        .where("_cx IS NOT NULL AND _cy IS NOT NULL AND _since IS NOT NULL")
        .groupBy("_cx", "_cy", "_since")
        .agg(chosen.alias("weather"), F.max("requested_at").alias("_at"))
    )
    newer = F.lead("_since").over(Window.partitionBy("_cx", "_cy").orderBy("_since"))
    too_old = F.floor(F.unix_micros("_at") / F.lit(1_000_000)).cast("bigint") + F.lit(max_age_seconds + 1)
    valid = last.select("_cx", "_cy", "_since", F.least(newer, too_old).alias("_until"), "weather").where("_since < _until")
    width = F.lit(bucket_seconds)
    buckets = F.sequence(F.floor(F.col("_since") / width), F.floor((F.col("_until") - 1) / width))
    return valid.withColumn("_b", F.explode(buckets))


def join_weather_intervals(flights: DataFrame, intervals: DataFrame, cell: float = 1.0, bucket_seconds: int = 600) -> DataFrame:
    """Each flight (latitude, longitude, timestamp) with ``weather``, the newest lookup in its grid cell
    not older than the intervals allow; flights without one are dropped. ``flights`` may be a stream.
    ``cell`` and ``bucket_seconds`` must be those of the intervals."""
    placed = flights.withColumns(
        {"_cx": _cell("latitude", cell), "_cy": _cell("longitude", cell), "_b": F.floor(F.col("timestamp") / F.lit(bucket_seconds)).cast("bigint")}
    )
    # Decoded reports are many times larger than the planner takes them for; without the hint it would broadcast them all.
    found = placed.join(intervals.hint("merge"), ["_cx", "_cy", "_b"]).where((F.col("timestamp") >= F.col("_since")) & (F.col("timestamp") < F.col("_until")))
    return found.select(*flights.columns, "weather")


def latest_at_points(
    points: DataFrame,
    weather: DataFrame,
    point_key: str = "airport_code",
    weather_columns: list[str] | None = None,
) -> DataFrame:
    """Each point with its newest lookup at exactly its coordinates (left join)."""
    weather_columns = weather_columns or WEATHER_COLUMNS
    pts = points.select(point_key, "latitude", "longitude")
    at_points = weather.join(pts.select("latitude", "longitude").distinct(), ["latitude", "longitude"], "left_semi")
    latest = at_points.groupBy("latitude", "longitude").agg(
        F.max_by(F.struct(*[F.col(c) for c in weather_columns]), F.struct("requested_at", "request_id")).alias("_w")
    )
    out = points.join(latest, ["latitude", "longitude"], "left")
    return out.select(*points.columns, *[F.col("_w")[c].alias(c) for c in weather_columns])


def lookups_at_points(points: DataFrame, weather: DataFrame, point_key: str = "airport_code") -> DataFrame:
    """Every lookup made at exactly a point's coordinates, with the point key."""
    pts = points.select(point_key, "latitude", "longitude")
    return weather.join(pts, ["latitude", "longitude"], "inner")
