"""Explicit schemas for every landed table and message payload (never inferred)."""

from __future__ import annotations

from pyspark.sql import types as T

# Kafka-shaped landed topic rows (the columns Spark's Kafka source yields).
TOPIC_ROW = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One flight record, the value of a raw-topic message (19 keys).
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("icao24", T.StringType()),
    ("callsign", T.StringType()),
    ("origin_country", T.StringType()),
    ("time_position", T.LongType()),
    ("last_contact", T.LongType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("baro_altitude", T.DoubleType()),
    ("on_ground", T.BooleanType()),
    ("velocity", T.DoubleType()),
    ("true_track", T.DoubleType()),
    ("vertical_rate", T.DoubleType()),
    ("sensors", T.ArrayType(T.IntegerType())),
    ("geo_altitude", T.DoubleType()),
    ("squawk", T.StringType()),
    ("spi", T.BooleanType()),
    ("position_source", T.IntegerType()),
    ("timestamp", T.LongType()),
    ("fetch_time", T.StringType()),
]
FLIGHT_RECORD = T.StructType([T.StructField(n, t) for n, t in FLIGHT_FIELDS])

# The 17 positional values of one state vector, in position order.
STATE_FIELDS = FLIGHT_FIELDS[:17]

# Decoded weather lookup, as nested in an enriched record.
WEATHER_RECORD = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("surface_pressure", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_direction", T.IntegerType()),
        T.StructField("wind_gusts", T.DoubleType()),
        T.StructField("clouds", T.IntegerType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("rain", T.DoubleType()),
        T.StructField("snowfall", T.DoubleType()),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("weather_main", T.StringType()),
        T.StructField("weather_description", T.StringType()),
        T.StructField("fetch_time", T.StringType()),
    ]
)

ASSESSMENT = T.StructType(
    [
        T.StructField("risk_level", T.StringType()),
        T.StructField("risk_factors", T.ArrayType(T.StringType())),
        T.StructField("delay_probability", T.DoubleType()),
    ]
)

ENRICHED_RECORD = T.StructType(
    list(FLIGHT_RECORD.fields)
    + [T.StructField("weather", WEATHER_RECORD), T.StructField("delay_assessment", ASSESSMENT)]
)

POSITION_POLL_ROW = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

WEATHER_CURRENT = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("interval", T.IntegerType()),
        T.StructField("temperature_2m", T.DoubleType()),
        T.StructField("relative_humidity_2m", T.IntegerType()),
        T.StructField("pressure_msl", T.DoubleType()),
        T.StructField("surface_pressure", T.DoubleType()),
        T.StructField("wind_speed_10m", T.DoubleType()),
        T.StructField("wind_direction_10m", T.IntegerType()),
        T.StructField("wind_gusts_10m", T.DoubleType()),
        T.StructField("cloud_cover", T.IntegerType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("rain", T.DoubleType()),
        T.StructField("snowfall", T.DoubleType()),
        T.StructField("weather_code", T.IntegerType()),
    ]
)

WEATHER_RESPONSE_ROW = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("current", WEATHER_CURRENT),
    ]
)

COLLECTION_FILE_ROW = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

AIRPORT_ROW = T.StructType(
    [
        T.StructField("airport_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "flight_messages": TOPIC_ROW,
    "enriched_messages": TOPIC_ROW,
    "position_polls": POSITION_POLL_ROW,
    "weather_responses": WEATHER_RESPONSE_ROW,
    "collection_files": COLLECTION_FILE_ROW,
    "airports": AIRPORT_ROW,
}

# The collector's flat feature table, in export order.
FEATURE_TABLE = T.StructType(
    [
        T.StructField("callsign", T.StringType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude_m", T.DoubleType()),
        T.StructField("velocity_ms", T.DoubleType()),
        T.StructField("vertical_rate_ms", T.DoubleType()),
        T.StructField("heading_deg", T.DoubleType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("humidity_pct", T.IntegerType()),
        T.StructField("pressure_hpa", T.DoubleType()),
        T.StructField("wind_speed_ms", T.DoubleType()),
        T.StructField("wind_gusts_ms", T.DoubleType()),
        T.StructField("cloud_cover_pct", T.IntegerType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("weather_condition", T.StringType()),
        T.StructField("delay_risk", T.StringType()),
        T.StructField("delay_probability", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("fetch_time", T.StringType()),
    ]
)
