"""Index of the DuckDB SQL that states some jobs' results.

Each statement lives beside the code of its job and is a query over views
named after the landed tables.  It is written from the job's definition, not
from the Spark code, so agreement between the two (checked in the tests) is
evidence that both read the definition the same way.  Timestamps are UTC
timestamps without zone.
"""
from aerorisk.plans.audits import (
    ALTITUDE_BAND_COUNTS_SQL,
    DISTINCT_AIRCRAFT_PER_COUNTRY_DAY_SQL,
    FLIGHT_FEATURES_SQL,
    LATE_ARRIVALS_SQL,
)
from aerorisk.sources.weather import DECODE_WEATHER_RESPONSES_SQL

ORACLE_SQL: dict[str, str] = {
    "distinct_aircraft_per_country_day": DISTINCT_AIRCRAFT_PER_COUNTRY_DAY_SQL,
    "decode_weather_responses": DECODE_WEATHER_RESPONSES_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "flight_features": FLIGHT_FEATURES_SQL,
    "altitude_band_counts": ALTITUDE_BAND_COUNTS_SQL,
}
