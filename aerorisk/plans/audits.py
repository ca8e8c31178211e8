"""Data-quality audits and per-aircraft views over the landed feeds.

Everything here is a keyed aggregation, a join or an anti-join.  Keys that
can be hot (one transponder carries a tenth of all reports; countries are
heavily skewed) are only ever aggregated with partial aggregation or split
by time, never collected whole into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerorisk.functions.risk import assess
from aerorisk.functions.timeutil import epoch_time, utc_date, utc_date_of_epoch, utc_hour
from aerorisk.functions.units import FEET_PER_METRE, MPH_PER_MS_STREAM, altitude_band
from aerorisk.operators.episodes import episodes
from aerorisk.operators.filters import airborne, is_airborne, is_enrichable
from aerorisk.operators.joins import with_lookup_flag
from aerorisk.operators.keyed import pick_by_key
from aerorisk.operators.segments import bucketed as _bucketed
from aerorisk.operators.segments import flight_segments as _segments
from aerorisk.sources.polls import decode_position_polls, parse_polls
from aerorisk.sources.schemas import ENRICHED_RECORD, FLIGHT_RECORD
from aerorisk.sources.topics import (
    ABSENT,
    ENRICHED_COLUMNS,
    ENRICHED_RECORDS_SQL,
    ENRICHED_TOPIC,
    FILLED,
    FLIGHT_TOPIC,
    MISFIT,
    NULL_VALUE,
    RAW_FLIGHTS_SQL,
    field_classes,
)

ARRIVAL_ORDER = ["arrival_time", "partition", "offset"]

# ------------------------------------------------------------- raw reports


def flight_features(flights: DataFrame) -> DataFrame:
    """Airborne raw messages with altitude in feet, speed in mph and a band."""
    return airborne(flights).select(
        "partition",
        "offset",
        "icao24",
        "origin_country",
        "baro_altitude",
        "velocity",
        (F.col("baro_altitude") * F.lit(FEET_PER_METRE)).alias("altitude_ft"),
        (F.col("velocity") * F.lit(MPH_PER_MS_STREAM)).alias("speed_mph"),
        altitude_band("baro_altitude").alias("altitude_category"),
    )


def altitude_band_counts(features: DataFrame) -> DataFrame:
    """Reports per (origin_country, altitude band), with NULL-altitude count."""
    return features.groupBy("origin_country", "altitude_category").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("baro_altitude").isNull()).alias("null_altitude"),
        F.avg("altitude_ft").alias("avg_altitude_ft"),
    )


REPORT_COLUMNS = ["partition", "offset", "origin_country", "latitude", "longitude", "baro_altitude", "velocity", "on_ground"]


def dedup_flight_reports(flights: DataFrame) -> DataFrame:
    """One report per (icao24, timestamp): the earliest arrival wins."""
    keyed = flights.where(F.col("icao24").isNotNull() & F.col("timestamp").isNotNull())
    return pick_by_key(
        keyed,
        ["icao24", "timestamp"],
        ARRIVAL_ORDER,
        REPORT_COLUMNS,
        extra_aggs=[F.count(F.lit(1)).alias("report_count")],
    )


STATE_COLUMNS = ["timestamp", "partition", "offset", "callsign", "origin_country", "latitude", "longitude",
                 "baro_altitude", "velocity", "on_ground"]


def current_aircraft_state(flights: DataFrame) -> DataFrame:
    """Latest report per aircraft: greatest timestamp, then latest arrival."""
    keyed = flights.where(F.col("icao24").isNotNull() & F.col("timestamp").isNotNull())
    return pick_by_key(
        keyed,
        ["icao24"],
        ["timestamp", "arrival_time", "partition", "offset"],
        STATE_COLUMNS,
        latest=True,
        extra_aggs=[
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("report_count"),
        ],
    )


def flight_segments(reports: DataFrame, gap_seconds: int = 1200) -> DataFrame:
    """Segments of each aircraft's deduplicated reports split at gaps."""
    return _segments(reports, gap_seconds=gap_seconds)


def flight_segments_from_messages(flights: DataFrame, gap_seconds: int = 1200) -> DataFrame:
    """Segments straight from decoded messages with a single shuffle of the rows.

    Rows are clustered by (icao24, hour) once; the dedup to one report per
    (icao24, timestamp) is grouped by (icao24, hour, timestamp), which that
    clustering already satisfies, and so are the segment windows.
    """
    keyed = flights.where(F.col("icao24").isNotNull() & F.col("timestamp").isNotNull())
    clustered = _bucketed(keyed.select("icao24", "timestamp", "arrival_time", "partition", "offset", "on_ground",
                                       "baro_altitude"))
    reports = pick_by_key(clustered, ["icao24", "_bucket", "timestamp"], ARRIVAL_ORDER, ["on_ground", "baro_altitude"])
    return _segments(reports, gap_seconds=gap_seconds)


def distinct_aircraft_per_country_day(flights: DataFrame) -> DataFrame:
    """Exact distinct aircraft, reports and airborne reports per (country, UTC day).

    Two-level aggregation: first by (country, day, icao24), which partial
    aggregation collapses map-side, then by (country, day).
    """
    keyed = flights.where(F.col("icao24").isNotNull() & F.col("event_time").isNotNull())
    per_aircraft = keyed.groupBy("origin_country", utc_date("event_time").alias("day"), "icao24").agg(
        F.count(F.lit(1)).alias("_reports"),
        F.count_if(is_airborne()).alias("_airborne"),
    )
    return per_aircraft.groupBy("origin_country", "day").agg(
        F.count(F.lit(1)).alias("aircraft_count"),
        F.sum("_reports").alias("report_count"),
        F.sum("_airborne").alias("airborne_count"),
    )


def approx_distinct_aircraft_per_country_day(flights: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft per (country, UTC day).

    Mergeable sketches: partial aggregation per partition and the same
    expression on a stream.  ``rsd`` 0.02 keeps every group well inside 10%.
    """
    keyed = flights.where(F.col("icao24").isNotNull() & F.col("event_time").isNotNull())
    return keyed.groupBy("origin_country", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("report_count"),
        F.approx_count_distinct("icao24", rsd).cast("double").alias("aircraft_estimate"),
    )


def altitude_quantiles_by_country(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 / p90 / p99 barometric altitude of airborne reports.

    ``percentile_approx`` keeps a mergeable quantile sketch per group with
    relative rank error ``1 / accuracy``.
    """
    alt = F.col("baro_altitude")
    rows = airborne(flights).where(alt.isNotNull() & ~F.isnan(alt))
    q = F.percentile_approx(alt, [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("origin_country").agg(F.count(F.lit(1)).alias("report_count"), q.alias("_q"))
    return out.select(
        "origin_country", "report_count",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def risk_alert_episodes(features: DataFrame) -> DataFrame:
    """One row per aircraft and unbroken run of HIGH records, with its all-clear.

    ``features`` has one row per aircraft and time (``enriched_feature_rows``).
    Records without a known level neither start, continue nor end a run.
    """
    known = features.where(F.col("delay_risk").isin("HIGH", "MEDIUM", "LOW"))
    found = episodes(known, F.col("delay_risk") == F.lit("HIGH"), ["callsign", "origin_country", "weather_condition"])
    return found.withColumnRenamed("last_at", "last_high_at")


def late_arrivals(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """Lateness of messages against their poll time, per topic and UTC hour."""
    from aerorisk.sources.topics import ENRICHED_TOPIC, FLIGHT_TOPIC

    def part(df: DataFrame, topic: str) -> DataFrame:
        times = df.select(F.lit(topic).alias("topic"), "arrival_time", epoch_time("timestamp").alias("event_time"))
        return times.where(F.col("event_time").isNotNull())

    both = part(raw, FLIGHT_TOPIC).unionByName(part(enriched, ENRICHED_TOPIC))
    lateness = F.floor((F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1_000_000)).cast("bigint")
    return both.withColumn("_late", lateness).groupBy("topic", utc_hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_late") > F.lit(600)).alias("late_10m"),
        F.max("_late").alias("max_lateness"),
    )


# --------------------------------------------------------- enriched records


def replayed_records(records: DataFrame) -> DataFrame:
    """(icao24, timestamp) sent more than once, with the replayed drift."""
    keyed = records.where(F.col("icao24").isNotNull() & F.col("timestamp").isNotNull())

    def finite(c: str):
        return F.when(~F.isnan(F.col(c)), F.col(c))

    out = keyed.groupBy("icao24", "timestamp").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
        (F.max(finite("temperature")) - F.min(finite("temperature"))).alias("temperature_spread"),
        (F.max(finite("wind_speed")) - F.min(finite("wind_speed"))).alias("wind_speed_spread"),
        F.count_distinct("risk_level").alias("levels"),
    )
    return out.where(F.col("copies") > 1)


def enriched_without_raw(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Enriched records with no raw message of the same (icao24, timestamp).

    The raw side is reduced to its distinct keys (partial aggregation)
    before the anti-join, so only keys cross the shuffle. The planner takes
    decoded messages for far smaller than they are and would broadcast all
    these keys; the hint has them sorted and merged instead.
    """
    keyed = records.where(F.col("icao24").isNotNull() & F.col("timestamp").isNotNull())
    raw_keys = raw.where(F.col("icao24").isNotNull() & F.col("timestamp").isNotNull()).select(
        "icao24", "timestamp"
    ).distinct()
    return keyed.join(raw_keys.hint("merge"), ["icao24", "timestamp"], "left_anti").select(
        "partition", "offset", "icao24", "timestamp", "arrival_time"
    )


def risk_rescore_audit(records: DataFrame) -> DataFrame:
    """Records whose stored level differs from rescoring their stored weather."""
    stored = records.where(F.col("risk_level").isNotNull())
    rescored = assess(category="weather_condition")["risk_level"]
    out = stored.select(
        "partition", "offset", "icao24", "timestamp",
        F.col("risk_level").alias("stored_level"), rescored.alias("rescored_level"),
    )
    return out.where(F.col("rescored_level").isNull() | (F.col("rescored_level") != F.col("stored_level")))


def enriched_feature_rows(records: DataFrame) -> DataFrame:
    """One feature row per (icao24, timestamp): the earliest arrival wins."""
    keyed = records.where(F.col("icao24").isNotNull() & F.col("timestamp").isNotNull())
    cols = ["callsign", "origin_country", "latitude", "longitude", "baro_altitude", "velocity", "temperature",
            "humidity", "wind_speed", "wind_gusts", "clouds", "rain", "snowfall", "weather_condition",
            "risk_level", "delay_probability"]
    first = pick_by_key(keyed, ["icao24", "timestamp"], ARRIVAL_ORDER, cols)
    return first.select(
        "icao24", "timestamp", "callsign", "origin_country", "latitude", "longitude",
        F.col("baro_altitude").alias("altitude_m"),
        F.col("velocity").alias("velocity_ms"),
        F.col("temperature").alias("temperature_c"),
        F.col("humidity").alias("humidity_pct"),
        F.col("wind_speed").alias("wind_speed_ms"),
        F.col("wind_gusts").alias("wind_gusts_ms"),
        F.col("clouds").alias("cloud_cover_pct"),
        F.col("rain").alias("rain_mm"),
        F.col("snowfall").alias("snowfall_mm"),
        "weather_condition",
        F.col("risk_level").alias("delay_risk"),
        "delay_probability",
    )


def write_enriched_features(features: DataFrame, path: str) -> None:
    """The feature rows as Parquet partitioned by the UTC day of the poll time.

    Ranges keep a day's rows together and still split a large day over tasks.
    """
    (
        features.withColumn("day", utc_date_of_epoch("timestamp"))
        .repartitionByRange("day", "icao24", "timestamp")
        .write.partitionBy("day")
        .parquet(path)
    )


def risk_by_country_daily(features: DataFrame) -> DataFrame:
    """Daily risk mix per country from one row per (icao24, timestamp)."""
    risk = F.col("delay_risk")
    out = features.groupBy(
        F.coalesce("origin_country", F.lit("Unknown")).alias("country"),
        utc_date_of_epoch("timestamp").alias("day"),
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(risk == F.lit("HIGH")).alias("high"),
        F.count_if(risk == F.lit("MEDIUM")).alias("medium"),
        F.count_if(risk == F.lit("LOW")).alias("low"),
    )
    return out.withColumn("unknown", F.col("records") - F.col("high") - F.col("medium") - F.col("low")).withColumn(
        "high_share", F.col("high") / F.col("records")
    ).select("country", "day", "records", "high", "medium", "low", "unknown", "high_share")


# ------------------------------------------------------------------- polls


def weather_coverage_per_poll(polls: DataFrame, weather: DataFrame) -> DataFrame:
    """Per decodable poll: states, eligible states, eligible states with weather.

    The states are counted per poll and position first, so each poll is parsed
    once and the states without a position are one row per poll in the join
    with the lookups.  Polls whose states list is empty are kept with zeros.
    """
    states = decode_position_polls(polls, keep_empty=True)
    reported = F.col("position").isNotNull()
    points = states.groupBy("poll_id", "latitude", "longitude").agg(
        F.first("timestamp").alias("timestamp"),
        F.count_if(reported).alias("_states"),
        F.count_if(reported & is_enrichable()).alias("_eligible"),
    )
    out = with_lookup_flag(points, weather, ["poll_id"]).groupBy("poll_id").agg(
        F.first("timestamp").alias("poll_time"),
        F.sum("_states").alias("states"),
        F.sum("_eligible").alias("eligible"),
        F.sum(F.when(F.col("has_lookup"), F.col("_eligible")).otherwise(0)).alias("matched"),
    )
    return out.withColumn("coverage", F.when(F.col("eligible") > 0, F.col("matched") / F.col("eligible")))


def poll_failures_daily(polls: DataFrame) -> DataFrame:
    """Per UTC day of request: polls, decoded, rejections by reason, states."""
    reason = F.col("reason")
    return parse_polls(polls).groupBy(utc_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(reason.isNull()).alias("decoded"),
        F.count_if(reason == F.lit("status")).alias("status"),
        F.count_if(reason == F.lit("empty")).alias("empty"),
        F.count_if(reason == F.lit("malformed")).alias("malformed"),
        F.count_if(reason == F.lit("no_states")).alias("no_states"),
        F.coalesce(F.sum(F.when(reason.isNull(), F.size("states_v"))), F.lit(0)).cast("bigint").alias("states"),
    )


# DuckDB: exact distinct aircraft, reports and airborne reports per country and UTC day.
DISTINCT_AIRCRAFT_PER_COUNTRY_DAY_SQL = f"""
WITH f AS ({RAW_FLIGHTS_SQL})
SELECT origin_country, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS "day",
  count(DISTINCT icao24) AS aircraft_count, count(*) AS report_count,
  count(*) FILTER (WHERE on_ground = false) AS airborne_count
FROM f
WHERE icao24 IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
"""


# DuckDB: lateness of both topics against the poll time, per topic and UTC hour.
LATE_ARRIVALS_SQL = f"""
WITH x AS (
  SELECT 'flight-data' AS topic, arrival_time, "timestamp" FROM ({RAW_FLIGHTS_SQL})
  UNION ALL
  SELECT 'enriched-flight-data' AS topic, arrival_time, "timestamp" FROM ({ENRICHED_RECORDS_SQL})
), y AS (
  SELECT topic, make_timestamp(CAST(floor("timestamp" / 3600) * 3600 AS BIGINT) * 1000000) AS "hour",
    CAST(floor((epoch_us(arrival_time) - "timestamp" * 1000000) / 1000000) AS BIGINT) AS lateness
  FROM x WHERE "timestamp" IS NOT NULL
)
SELECT topic, "hour", count(*) AS messages, count(*) FILTER (WHERE lateness > 600) AS late_10m,
  max(lateness) AS max_lateness
FROM y GROUP BY ALL
"""


# DuckDB: airborne raw reports with feet, mph and the altitude band.
FLIGHT_FEATURES_SQL = f"""
SELECT "partition", "offset", icao24, origin_country, baro_altitude, velocity,
  baro_altitude * 3.28084 AS altitude_ft, velocity * 2.23694 AS speed_mph,
  CASE WHEN baro_altitude < 3000 THEN 'Low' WHEN baro_altitude < 10000 THEN 'Medium' ELSE 'High' END AS altitude_category
FROM ({RAW_FLIGHTS_SQL})
WHERE on_ground = false
"""

# DuckDB: airborne reports per country and altitude band.
ALTITUDE_BAND_COUNTS_SQL = f"""
SELECT origin_country, altitude_category, count(*) AS reports,
  count(*) FILTER (WHERE baro_altitude IS NULL) AS null_altitude, avg(altitude_ft) AS avg_altitude_ft
FROM ({FLIGHT_FEATURES_SQL})
GROUP BY ALL
"""


def message_field_audit(flights: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per topic and field: in how many messages it is filled, null, absent or of a type that does not fit.

    Takes the landed topics. Messages that are not one JSON object are left
    out. A field that no message has keeps its row, also in an empty topic.
    """
    topics = [
        (FLIGHT_TOPIC, flights, FLIGHT_RECORD, FLIGHT_RECORD.fieldNames()),
        (ENRICHED_TOPIC, enriched, ENRICHED_RECORD, [path for _, path in ENRICHED_COLUMNS]),
    ]
    return reduce(DataFrame.unionAll, [_field_counts(*topic) for topic in topics])


def _field_counts(topic: str, messages: DataFrame, schema: T.StructType, paths: list[str]) -> DataFrame:
    kinds = {"filled": FILLED, "null_value": NULL_VALUE, "absent": ABSENT, "misfit": MISFIT}
    counts = [
        F.struct(F.lit(path).alias("field"), F.count("*").alias("messages"), *[F.count_if(F.col("classes")[i] == kind).alias(name) for name, kind in kinds.items()])
        for i, path in enumerate(paths)
    ]
    return field_classes(messages, schema, paths).agg(F.array(*counts).alias("fields")).select(F.lit(topic).alias("topic"), F.inline("fields"))
