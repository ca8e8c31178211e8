"""Column-level building blocks: every function returns a ``Column``."""

from aerorisk.functions.codes import weather_category, weather_description
from aerorisk.functions.jsontext import is_json_object
from aerorisk.functions.risk import assess, assess_max_severity, risk_factors
from aerorisk.functions.text import clean_callsign, js_fixed, py_fixed, py_repr
from aerorisk.functions.units import (
    FEET_PER_METRE,
    MPH_PER_MS_FACTOR,
    MPH_PER_MS_STREAM,
    altitude_band,
    risk_badge,
)

__all__ = [
    "FEET_PER_METRE",
    "MPH_PER_MS_FACTOR",
    "MPH_PER_MS_STREAM",
    "altitude_band",
    "assess",
    "assess_max_severity",
    "clean_callsign",
    "is_json_object",
    "js_fixed",
    "py_fixed",
    "py_repr",
    "risk_badge",
    "risk_factors",
    "weather_category",
    "weather_description",
]
