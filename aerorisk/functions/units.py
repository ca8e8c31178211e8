"""Unit conversions and small classifications used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metres to feet.
FEET_PER_METRE = 3.28084
# Metres per second to miles per hour, as the country stream and the flight
# listing compute it.
MPH_PER_MS_STREAM = 2.23694
# Metres per second to miles per hour, as the risk factor messages, the
# weather report and the dashboard feed compute it.
MPH_PER_MS_FACTOR = 2.237

# Altitude band limits in metres: below LOW_BAND_TOP is 'Low', below
# MEDIUM_BAND_TOP is 'Medium', anything else (a missing altitude too) 'High'.
LOW_BAND_TOP = 3000.0
MEDIUM_BAND_TOP = 10000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def altitude_band(baro_altitude: Column | str) -> Column:
    """'Low' / 'Medium' / 'High' from an altitude in metres; NULL falls to 'High'."""
    a = _col(baro_altitude)
    return (
        F.when(a < LOW_BAND_TOP, F.lit("Low"))
        .when(a < MEDIUM_BAND_TOP, F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def risk_badge(risk: Column | str) -> Column:
    """Dashboard badge: 'high' for HIGH, 'medium' for MEDIUM, 'low' otherwise."""
    r = _col(risk)
    return (
        F.when(r == F.lit("HIGH"), F.lit("high"))
        .when(r == F.lit("MEDIUM"), F.lit("medium"))
        .otherwise(F.lit("low"))
    )
