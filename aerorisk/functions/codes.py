"""WMO weather codes: description and category.

The lookup is a literal map inside the expression (no join, no shuffle);
any code outside the table, and a NULL code, reads as ('Unknown', 'Unknown').
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# WMO weather code -> (description, category), the 24 codes the risk rules know.
WEATHER_CODES: dict[int, tuple[str, str]] = {
    0: ("Clear sky", "Clear"),
    1: ("Mainly clear", "Clear"),
    2: ("Partly cloudy", "Clouds"),
    3: ("Overcast", "Clouds"),
    45: ("Foggy", "Fog"),
    48: ("Depositing rime fog", "Fog"),
    51: ("Light drizzle", "Drizzle"),
    53: ("Moderate drizzle", "Drizzle"),
    55: ("Dense drizzle", "Drizzle"),
    61: ("Slight rain", "Rain"),
    63: ("Moderate rain", "Rain"),
    65: ("Heavy rain", "Rain"),
    71: ("Slight snow", "Snow"),
    73: ("Moderate snow", "Snow"),
    75: ("Heavy snow", "Snow"),
    77: ("Snow grains", "Snow"),
    80: ("Slight rain showers", "Rain"),
    81: ("Moderate rain showers", "Rain"),
    82: ("Violent rain showers", "Rain"),
    85: ("Slight snow showers", "Snow"),
    86: ("Heavy snow showers", "Snow"),
    95: ("Thunderstorm", "Thunderstorm"),
    96: ("Thunderstorm with slight hail", "Thunderstorm"),
    99: ("Thunderstorm with heavy hail", "Thunderstorm"),
}

UNKNOWN = "Unknown"


def _map(position: int, codes: dict[int, tuple[str, str]]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v[position])) for k, v in codes.items()))


def weather_description(code: Column | str, codes: dict[int, tuple[str, str]] = WEATHER_CODES) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce(F.try_element_at(_map(0, codes), c.cast("int")), F.lit(UNKNOWN))


def weather_category(code: Column | str, codes: dict[int, tuple[str, str]] = WEATHER_CODES) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce(F.try_element_at(_map(1, codes), c.cast("int")), F.lit(UNKNOWN))
