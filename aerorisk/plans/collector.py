"""The batch collector: decode polls, sample, attach weather, score, export.

For every poll the eligible flights (airborne or unknown, positioned) are
stride-sampled, each sampled flight takes the weather looked up at its exact
position just after the poll, and the weather is scored.  The enriched rows
are written as one JSON snapshot per poll and as a flat feature CSV, and a
risk summary is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerorisk.functions.jsontext import json_text
from aerorisk.functions.risk import assess
from aerorisk.functions.text import py_fixed, py_repr
from aerorisk.operators.filters import USA_BOX, BoundingBox, enrichable, within_box
from aerorisk.operators.joins import WEATHER_COLUMNS, join_weather_exact
from aerorisk.operators.ordering import first_n_per_group
from aerorisk.operators.sampling import stride_sample
from aerorisk.sources.polls import decode_position_polls, quarantine_position_polls
from aerorisk.sources.schemas import FLIGHT_RECORD
from aerorisk.sources.snapshots import write_files
from aerorisk.sources.weather import decode_weather_responses

COLLECTOR_SAMPLE = 30
DEFAULT_SAMPLE = 20
PRODUCER_SAMPLE = 10

STATE_KEY_COLUMNS = ["poll_id", "position", "icao24", "latitude", "longitude", "on_ground", "timestamp"]


def enrichable_flights(states: DataFrame) -> DataFrame:
    """Decoded states that may be enriched (see ``operators.filters.is_enrichable``)."""
    return enrichable(states).select(*STATE_KEY_COLUMNS)


def flights_in_box(states: DataFrame, box: BoundingBox = USA_BOX) -> DataFrame:
    return within_box(states, box).select(*STATE_KEY_COLUMNS)


def sampled_flights(states: DataFrame, n: int = DEFAULT_SAMPLE, strict: bool = False) -> DataFrame:
    """Stride sample of each poll's enrichable states (all state columns kept)."""
    return stride_sample(enrichable(states), n, strict=strict)


FLIGHT_WEATHER_COLUMNS = [
    "poll_id", "position", "icao24", "latitude", "longitude", "timestamp", "request_id", "requested_at",
    "temperature", "wind_speed", "wind_gusts", "clouds", "rain", "snowfall", "weather_code", "weather_main",
]


def flight_weather_join(states: DataFrame, weather: DataFrame) -> DataFrame:
    """Each state with the lookup at its exact position within a minute after the poll."""
    narrow = states.select("poll_id", "position", "icao24", "latitude", "longitude", "timestamp")
    return join_weather_exact(narrow, weather).select(*FLIGHT_WEATHER_COLUMNS)


def enrich(states: DataFrame, weather: DataFrame) -> DataFrame:
    """States with their exact weather lookup and assessment, all columns kept."""
    joined = join_weather_exact(states, weather)
    return joined.withColumn("_a", assess()).select(
        "*",
        F.col("_a.risk_level").alias("risk_level"),
        F.col("_a.risk_factors").alias("risk_factors"),
        F.col("_a.delay_probability").alias("delay_probability"),
    ).drop("_a")


def enriched_sample(polls: DataFrame, weather_responses: DataFrame, n: int, strict: bool = False) -> DataFrame:
    """Sample each poll, attach weather, score: every flight and weather column."""
    states = decode_position_polls(polls)
    weather = decode_weather_responses(weather_responses)
    return enrich(sampled_flights(states, n, strict).drop("rank"), weather)


SNAPSHOT_COLUMNS = [
    "poll_id", "position", "icao24", "callsign", "origin_country", "latitude", "longitude", "baro_altitude",
    "velocity", "on_ground", "timestamp", "request_id", "temperature", "humidity", "wind_speed", "wind_gusts",
    "clouds", "rain", "snowfall", "weather_code", "weather_main", "weather_description", "risk_level",
    "risk_factors", "delay_probability",
]


def collect_enriched_snapshot(polls: DataFrame, weather_responses: DataFrame, n: int = COLLECTOR_SAMPLE) -> DataFrame:
    return enriched_sample(polls, weather_responses, n).select(*SNAPSHOT_COLUMNS)


FEATURE_COLUMNS = [
    ("callsign", "callsign"),
    ("origin_country", "origin_country"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
    ("altitude_m", "baro_altitude"),
    ("velocity_ms", "velocity"),
    ("vertical_rate_ms", "vertical_rate"),
    ("heading_deg", "true_track"),
    ("temperature_c", "temperature"),
    ("humidity_pct", "humidity"),
    ("pressure_hpa", "pressure"),
    ("wind_speed_ms", "wind_speed"),
    ("wind_gusts_ms", "wind_gusts"),
    ("cloud_cover_pct", "clouds"),
    ("precipitation_mm", "precipitation"),
    ("weather_condition", "weather_main"),
    ("delay_risk", "risk_level"),
    ("delay_probability", "delay_probability"),
    ("timestamp", "timestamp"),
    ("fetch_time", "fetch_time"),
]


def feature_table(enriched: DataFrame) -> DataFrame:
    """The flat 20-column feature table, renamed with units, in export order."""
    return enriched.select(*[F.col(src).alias(dst) for dst, src in FEATURE_COLUMNS])


def feature_preview(enriched: DataFrame, n: int = 10) -> DataFrame:
    """Per poll, the first ``n`` enriched rows by position."""
    return first_n_per_group(enriched, n, ["poll_id"], ["position"]).select(
        "poll_id",
        "position",
        "callsign",
        F.col("temperature").alias("temperature_c"),
        F.col("wind_speed").alias("wind_speed_ms"),
        F.col("weather_main").alias("weather_condition"),
        F.col("risk_level").alias("delay_risk"),
    )


def high_risk_examples(enriched: DataFrame, n: int = 3) -> DataFrame:
    """Per poll, the first ``n`` HIGH rows as the collection summary prints them."""
    high = enriched.where(F.col("risk_level") == F.lit("HIGH"))
    return first_n_per_group(high, n, ["poll_id"], ["position"]).select(
        "poll_id",
        "position",
        "callsign",
        F.concat(F.lit("("), py_fixed("latitude", 2), F.lit(", "), py_fixed("longitude", 2), F.lit(")")).alias(
            "location_text"
        ),
        F.concat(py_repr("baro_altitude"), F.lit("m")).alias("altitude_text"),
        F.col("weather_description").alias("weather"),
        F.array_join("risk_factors", ", ").alias("factors_text"),
    )


def risk_summary(records: DataFrame, level_col: str = "risk_level") -> DataFrame:
    """Total, and count and percentage (1 decimal) per level HIGH, MEDIUM, LOW.

    One aggregation pass; the three rows are produced by ``stack`` on the
    single result row.
    """
    lv = F.col(level_col)
    agg = records.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(lv == F.lit("HIGH")).alias("HIGH"),
        F.count_if(lv == F.lit("MEDIUM")).alias("MEDIUM"),
        F.count_if(lv == F.lit("LOW")).alias("LOW"),
    )
    rows = agg.select(
        "total",
        F.expr("stack(3, 'HIGH', HIGH, 'MEDIUM', MEDIUM, 'LOW', LOW) as (risk_level, record_count)"),
    )
    pct = F.when(F.col("total") > 0, F.col("record_count") / F.col("total") * F.lit(100.0))
    return rows.select(
        "risk_level", "total", "record_count", F.when(pct.isNotNull(), py_fixed(pct, 1)).alias("percent_text")
    )


# ------------------------------------------------------------------ sinks

FLIGHT_KEYS = FLIGHT_RECORD.fieldNames()


def snapshot_records(enriched: DataFrame) -> DataFrame:
    """Enriched rows shaped as snapshot records (flight keys + nested weather
    and assessment), with the poll time as the snapshot partition."""
    weather = F.struct(
        F.col("latitude"), F.col("longitude"),
        *[F.col(c) for c in WEATHER_COLUMNS if c not in ("request_id", "requested_at")],
        F.col("fetch_time"),
    )
    return enriched.select(
        F.col("timestamp").alias("snapshot"),
        "poll_id",
        "position",
        *FLIGHT_KEYS,
        weather.alias("weather"),
        F.struct("risk_level", "risk_factors", "delay_probability").alias("delay_assessment"),
    )


def snapshot_files(enriched: DataFrame) -> DataFrame:
    """The enriched sample as files to replay: file_name and body, one JSON array per poll time."""
    records = snapshot_records(enriched)
    keys = [c for c in records.columns if c not in ("snapshot", "poll_id", "position")]
    return _arrays("enriched_flights_", records, keys)


def state_files(polls: DataFrame) -> DataFrame:
    """All states of every poll as files: file_name and body, one JSON array per poll time.

    A poll without a time is filed under the second of its request.
    """
    states = decode_position_polls(polls, keep_request=True)
    return _arrays("sample_flights_", states.withColumn("snapshot", F.coalesce("timestamp", F.unix_seconds("requested_at"))), FLIGHT_KEYS)


def _arrays(prefix: str, records: DataFrame, keys: list[str]) -> DataFrame:
    """One poll's records are few, so its array fits one row."""
    ordered = F.sort_array(F.collect_list(F.struct("poll_id", "position", json_text(F.struct(*keys)).alias("text"))))
    return records.groupBy("snapshot").agg(ordered.alias("r")).select(
        F.concat(F.lit(prefix), F.coalesce(F.col("snapshot").cast("string"), F.lit("unknown")), F.lit(".json")).alias("file_name"),
        F.concat(F.lit("["), F.array_join("r.text", ","), F.lit("]")).alias("body"),
    )


def write_states(polls: DataFrame, snapshot_path: str, quarantine_path: str) -> None:
    """All polls' states as JSON files, and the polls that yield none, with the reason, as a table beside them."""
    write_files(state_files(polls), snapshot_path)
    quarantine_position_polls(polls).write.parquet(quarantine_path)


# Quotes are doubled, so a backslash is only a backslash; white space and line breaks stay as they are.
CSV_FORM = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_feature_csv(features: DataFrame, path: str) -> None:
    """The feature table as CSV with a header row and no index column.

    Empty text is written as ``""`` and a missing value as nothing, so the two
    stay distinct.
    """
    features.write.options(**CSV_FORM).csv(path)


def read_feature_csv(spark, path: str, schema=None) -> DataFrame:
    """Read a feature CSV back exactly: ``""`` is empty text, a bare empty field NULL."""
    from aerorisk.sources.schemas import FEATURE_TABLE

    return spark.read.schema(schema or FEATURE_TABLE).options(**CSV_FORM, multiLine="true", nullValue="\u0000").csv(path)


def run_collector(
    polls: DataFrame,
    weather_responses: DataFrame,
    snapshot_path: str,
    feature_path: str,
    n: int = COLLECTOR_SAMPLE,
) -> list:
    """Write snapshots and the feature CSV; return the three summary rows.

    The enriched rows are persisted once (memory and disk) and reused by the
    two writes and the summary, so the polls are decoded and joined once.
    The summary is a fixed three-row aggregate, safe to bring to the driver.
    """
    from pyspark import StorageLevel

    enriched = enriched_sample(polls, weather_responses, n).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_files(snapshot_files(enriched), snapshot_path)
        write_feature_csv(feature_table(enriched), feature_path)
        return risk_summary(enriched).collect()
    finally:
        enriched.unpersist()
