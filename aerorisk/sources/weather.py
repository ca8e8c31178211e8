"""Landed weather lookups -> one decoded row per successful lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerorisk.functions.codes import weather_category, weather_description

OK_STATUS = 200

# Landed measure name -> decoded column name.
MEASURES = [
    ("temperature_2m", "temperature"),
    ("relative_humidity_2m", "humidity"),
    ("pressure_msl", "pressure"),
    ("surface_pressure", "surface_pressure"),
    ("wind_speed_10m", "wind_speed"),
    ("wind_direction_10m", "wind_direction"),
    ("wind_gusts_10m", "wind_gusts"),
    ("cloud_cover", "clouds"),
    ("precipitation", "precipitation"),
    ("rain", "rain"),
    ("snowfall", "snowfall"),
    ("weather_code", "weather_code"),
]


def decode_weather_responses(responses: DataFrame) -> DataFrame:
    """Successful lookups (status 200, ``current`` present), one per request_id.

    Measures are renamed; NULL and NaN are kept.  ``weather_main`` and
    ``weather_description`` come from the weather code ('Unknown' when the
    code is missing or outside the table).
    """
    ok = responses.where((F.col("status_code") == F.lit(OK_STATUS)) & F.col("current").isNotNull())
    decoded = ok.select(
        "request_id",
        "latitude",
        "longitude",
        "requested_at",
        *[F.col(f"current.{src}").alias(dst) for src, dst in MEASURES],
    )
    decoded = decoded.withColumn("weather_main", weather_category("weather_code")).withColumn(
        "weather_description", weather_description("weather_code")
    )
    return decoded.dropDuplicates(["request_id"])


# DuckDB: successful weather lookups, renamed, with the weather code's category.
DECODE_WEATHER_RESPONSES_SQL = """
WITH w AS (
  SELECT DISTINCT ON (request_id) * FROM weather_responses
  WHERE status_code = 200 AND "current" IS NOT NULL
), codes(code, description, category) AS (VALUES
  (0, 'Clear sky', 'Clear'), (1, 'Mainly clear', 'Clear'), (2, 'Partly cloudy', 'Clouds'), (3, 'Overcast', 'Clouds'),
  (45, 'Foggy', 'Fog'), (48, 'Depositing rime fog', 'Fog'),
  (51, 'Light drizzle', 'Drizzle'), (53, 'Moderate drizzle', 'Drizzle'), (55, 'Dense drizzle', 'Drizzle'),
  (61, 'Slight rain', 'Rain'), (63, 'Moderate rain', 'Rain'), (65, 'Heavy rain', 'Rain'),
  (71, 'Slight snow', 'Snow'), (73, 'Moderate snow', 'Snow'), (75, 'Heavy snow', 'Snow'), (77, 'Snow grains', 'Snow'),
  (80, 'Slight rain showers', 'Rain'), (81, 'Moderate rain showers', 'Rain'), (82, 'Violent rain showers', 'Rain'),
  (85, 'Slight snow showers', 'Snow'), (86, 'Heavy snow showers', 'Snow'),
  (95, 'Thunderstorm', 'Thunderstorm'), (96, 'Thunderstorm with slight hail', 'Thunderstorm'),
  (99, 'Thunderstorm with heavy hail', 'Thunderstorm'))
SELECT request_id, latitude, longitude, timezone('UTC', requested_at) AS requested_at,
  "current".temperature_2m AS temperature, "current".relative_humidity_2m AS humidity,
  "current".pressure_msl AS pressure, "current".surface_pressure AS surface_pressure,
  "current".wind_speed_10m AS wind_speed, "current".wind_direction_10m AS wind_direction,
  "current".wind_gusts_10m AS wind_gusts, "current".cloud_cover AS clouds,
  "current".precipitation AS precipitation, "current".rain AS rain, "current".snowfall AS snowfall,
  "current".weather_code AS weather_code,
  coalesce(c.category, 'Unknown') AS weather_main, coalesce(c.description, 'Unknown') AS weather_description
FROM w LEFT JOIN codes c ON c.code = w."current".weather_code
"""
