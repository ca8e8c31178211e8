"""The two message topics: raw flights and enriched flights.

Landed topic rows carry Kafka's columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``).  Decoding reads
``value`` as UTF-8 JSON with an explicit schema.  A key that is absent, null
or of a JSON type that does not fit the column gives NULL for that column
only; a value that is not one JSON object gives an all-NULL row, as a
streaming reader of the topic would see it.

A message is identified by ``(topic, partition, offset)``; a landed copy of
the same message counts once.  On batch input copies are removed with a
keyed aggregation *after* decoding, so the shuffle carries the narrow decoded
columns rather than the raw JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerorisk.functions.jsontext import parse_object
from aerorisk.functions.timeutil import epoch_time
from aerorisk.functions.variant import typed_value
from aerorisk.sources.schemas import ENRICHED_RECORD, FLIGHT_RECORD

FLIGHT_TOPIC = "flight-data"
ENRICHED_TOPIC = "enriched-flight-data"
MESSAGE_KEY = ["topic", "partition", "offset"]


def _parsed_stage(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """Add ``_p``, the parsed value; NULL unless the value is one JSON object.

    ``inline`` keeps this to one parse a message: Catalyst would repeat a
    projected parse for every use in a filter, which it moves below the
    projection, but it moves no filter on the result below a generator.
    """
    base = [c for c in messages.columns if c != "value"]
    staged = messages.select(*base, F.col("value").cast("string").alias("_text"))
    return staged.select(*base, "_text", F.inline(F.array(F.struct(parse_object("_text", schema).alias("_p")))))


def unique_messages(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per message key; landed copies collapse.

    On a stream the keys of all messages so far are kept as state, because a
    copy may land at any time and a late message still counts. Landed files
    need this; a Kafka source delivers each offset once, so streams from Kafka
    decode with ``dedupe=False``.
    """
    return df.dropDuplicates(key or [c for c in MESSAGE_KEY if c in df.columns])


def _message_columns(df: DataFrame) -> list[Column]:
    cols = []
    if "topic" in df.columns:
        cols.append(F.col("topic"))
    cols += [F.col("partition"), F.col("offset"), F.col("timestamp").alias("arrival_time")]
    return cols


def decode_flight_messages(
    messages: DataFrame, dedupe: bool = True, where: Column | None = None, keep_valid_flag: bool = False
) -> DataFrame:
    """Raw-topic messages -> typed flight columns, one row per message.

    Columns: partition, offset, arrival_time, key_text, the 19 flight keys,
    and event_time (the poll time ``timestamp`` as a timestamp).  ``where``
    filters on decoded columns *before* landed copies are collapsed (copies
    are identical, so the result is the same and less crosses the shuffle).
    ``keep_valid_flag`` adds ``decodable`` as for the enriched topic.
    """
    staged = _parsed_stage(messages, FLIGHT_RECORD)
    fields = [typed_value(F.col("_p")[f.name], f.dataType).alias(f.name) for f in FLIGHT_RECORD.fields]
    out = staged.select(
        *_message_columns(staged),
        F.col("key").cast("string").alias("key_text"),
        *fields,
        *([F.col("_p").isNotNull().alias("decodable")] if keep_valid_flag else []),
    ).withColumn("event_time", epoch_time("timestamp"))
    if where is not None:
        out = out.where(where)
    if dedupe:
        out = unique_messages(out)
    return out.drop("topic") if "topic" in out.columns else out


ENRICHED_COLUMNS: list[tuple[str, str]] = [
    ("icao24", "icao24"),
    ("callsign", "callsign"),
    ("origin_country", "origin_country"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
    ("baro_altitude", "baro_altitude"),
    ("velocity", "velocity"),
    ("on_ground", "on_ground"),
    ("timestamp", "timestamp"),
    ("temperature", "weather.temperature"),
    ("humidity", "weather.humidity"),
    ("wind_speed", "weather.wind_speed"),
    ("wind_gusts", "weather.wind_gusts"),
    ("clouds", "weather.clouds"),
    ("rain", "weather.rain"),
    ("snowfall", "weather.snowfall"),
    ("weather_code", "weather.weather_code"),
    ("weather_condition", "weather.weather_main"),
    ("weather_description", "weather.weather_description"),
    ("risk_level", "delay_assessment.risk_level"),
    ("risk_factors", "delay_assessment.risk_factors"),
    ("delay_probability", "delay_assessment.delay_probability"),
]


def _typed_path(parsed: Column, schema: T.DataType, dotted: str) -> Column:
    for part in dotted.split("."):
        parsed, schema = parsed[part], schema[part].dataType
    return typed_value(parsed, schema)


def decode_enriched_messages(
    messages: DataFrame, dedupe: bool = True, keep_valid_flag: bool = False, where: Column | None = None
) -> DataFrame:
    """Enriched-topic messages -> flat flight, weather and assessment columns.

    Columns: partition, offset, arrival_time, then the flight, weather and
    assessment fields listed in ``ENRICHED_COLUMNS``.  With
    ``keep_valid_flag`` a boolean ``decodable`` column tells whether the
    value was one JSON object (the dashboard views read only those).
    ``where`` filters before landed copies are collapsed, as for the raw topic.
    """
    staged = _parsed_stage(messages, ENRICHED_RECORD)
    fields = [_typed_path(F.col("_p"), ENRICHED_RECORD, src).alias(name) for name, src in ENRICHED_COLUMNS]
    extra = [F.col("_p").isNotNull().alias("decodable")] if keep_valid_flag else []
    out = staged.select(*_message_columns(staged), *fields, *extra)
    if where is not None:
        out = out.where(where)
    if dedupe:
        out = unique_messages(out)
    return out.drop("topic") if "topic" in out.columns else out


def decodable_enriched(messages: DataFrame) -> DataFrame:
    """Decoded enriched records whose value was one JSON object (``{}`` included)."""
    return decode_enriched_messages(messages, keep_valid_flag=True, where=F.col("decodable")).drop("decodable")


def quarantine_messages(*topics: DataFrame) -> DataFrame:
    """Messages of any of the given landed topics whose value is not one JSON object.

    Columns: topic, partition, offset, arrival_time, value_text.
    """
    out = None
    for df in topics:
        staged = _parsed_stage(df.select("topic", "partition", "offset", "timestamp", "value"), FLIGHT_RECORD)
        rejected = staged.where(F.col("_p").isNull()).select(
            "topic", "partition", "offset", F.col("timestamp").alias("arrival_time"), F.col("_text").alias("value_text")
        )
        out = rejected if out is None else out.unionByName(rejected)
    return unique_messages(out, MESSAGE_KEY)


ABSENT, NULL_VALUE, MISFIT, FILLED = range(4)


def field_classes(messages: DataFrame, schema: T.StructType, paths: list[str]) -> DataFrame:
    """How each field at ``paths`` came: ``classes``, one of the four above per path, for every decodable message.

    A field is absent too when the object around it is missing, null or no
    object. A misfit is a value that decoding turns into null. Any list fills a
    list field, even if one of its elements makes decoding drop it.
    """

    def found(path: str) -> Column:
        value, kind = F.col("_p"), schema
        for part in path.split("."):
            value, kind = value[part], kind[part].dataType
        read = F.try_variant_get(value, "$", "array<variant>") if isinstance(kind, T.ArrayType) else typed_value(value, kind)
        return F.when(value.isNull(), ABSENT).when(F.is_variant_null(value), NULL_VALUE).when(read.isNull(), MISFIT).otherwise(FILLED)

    staged = _parsed_stage(messages, schema).where(F.col("_p").isNotNull())
    # The smallest of the copies of a message, so that they count once and always alike.
    return staged.select(*MESSAGE_KEY, F.array(*map(found, paths)).alias("classes")).groupBy(*MESSAGE_KEY).agg(F.min("classes").alias("classes"))


def write_quarantine(path: str, *topics: DataFrame) -> None:
    """The rejected messages of the given landed topics as a table, split by topic."""
    quarantine_messages(*topics).write.partitionBy("topic").parquet(path)


# ---------------------------------------------------------------- Kafka I/O


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to a topic; yields the landed-topic columns.

    Needs the ``spark-sql-kafka-0-10`` package matching the Spark build on
    the classpath.  ``starting_offsets`` is 'latest' for the analytics
    streams and 'earliest' for the dashboard fold.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def to_kafka_frame(df: DataFrame, key_col: str = "key", value_col: str = "value") -> DataFrame:
    """``key``/``value`` as UTF-8 bytes, the frame the Kafka sink expects."""
    return df.select(
        F.col(key_col).cast("binary").alias("key"),
        F.col(value_col).cast("binary").alias("value"),
    )


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a batch of ``key``/``value`` rows to a topic (at-least-once)."""
    (
        to_kafka_frame(df)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


# DuckDB: raw-topic messages, one per (partition, offset), with the value decoded
# when it is one JSON object.  A key counts only when its JSON type fits.
RAW_FLIGHTS_SQL = """
WITH m AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp" AS arrival_time, decode("value") AS v
  FROM flight_messages
), j AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v::JSON) = 'OBJECT' THEN v::JSON END AS o FROM m
)
SELECT "partition", "offset", arrival_time,
  CASE WHEN json_type(o, '$.origin_country') = 'VARCHAR' THEN o->>'$.origin_country' END AS origin_country,
  CASE WHEN json_type(o, '$.icao24') = 'VARCHAR' THEN o->>'$.icao24' END AS icao24,
  CASE WHEN json_type(o, '$.on_ground') = 'BOOLEAN' THEN (o->>'$.on_ground')::BOOLEAN END AS on_ground,
  CASE WHEN json_type(o, '$.baro_altitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (o->>'$.baro_altitude')::DOUBLE END AS baro_altitude,
  CASE WHEN json_type(o, '$.velocity') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (o->>'$.velocity')::DOUBLE END AS velocity,
  CASE WHEN json_type(o, '$.timestamp') IN ('UBIGINT', 'BIGINT') THEN (o->>'$.timestamp')::BIGINT END AS "timestamp"
FROM j
"""


# DuckDB: enriched-topic messages, one per (partition, offset), with the value
# decoded when it is one JSON object (NaN number tokens read as null here,
# which no statement below depends on).
ENRICHED_RECORDS_SQL = """
WITH m AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp" AS arrival_time,
    regexp_replace(decode("value"), '([:\\[,][ \\t\\n\\r]*)(NaN|-?Infinity)([ \\t\\n\\r]*[,}\\]])', '\\1null\\3', 'g') AS v
  FROM enriched_messages
), j AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v::JSON) = 'OBJECT' THEN v::JSON END AS o FROM m
)
SELECT "partition", "offset", arrival_time, o IS NOT NULL AS decodable,
  CASE WHEN json_type(o, '$.origin_country') = 'VARCHAR' THEN o->>'$.origin_country' END AS origin_country,
  CASE WHEN json_type(o, '$.delay_assessment.risk_level') = 'VARCHAR' THEN o->>'$.delay_assessment.risk_level' END AS risk_level,
  CASE WHEN json_type(o, '$.timestamp') IN ('UBIGINT', 'BIGINT') THEN (o->>'$.timestamp')::BIGINT END AS "timestamp"
FROM j
"""
