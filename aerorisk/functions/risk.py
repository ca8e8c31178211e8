"""Delay-risk rules over weather measures.

Seven ordered rules; each rule that fires appends a factor message and
overwrites the level, so the *last* firing rule decides (heavy rain can
lower a wind-driven HIGH to MEDIUM).  ``assess_max_severity`` is the
alternative policy that keeps the most severe level instead.

Comparisons are strict.  A NULL or NaN in clouds, wind speed, gusts,
snowfall, or in rain when the category is Rain, makes the whole
assessment NULL rather than a misleading LOW.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerorisk.functions.text import py_fixed, py_repr
from aerorisk.functions.units import MPH_PER_MS_FACTOR

HIGH, MEDIUM, LOW = "HIGH", "MEDIUM", "LOW"
# Delay probability per level.
DELAY_PROBABILITY = {HIGH: 0.7, MEDIUM: 0.3, LOW: 0.1}


@dataclass(frozen=True)
class RiskThresholds:
    """Rule thresholds; the defaults are the production rules."""

    clouds_pct: float = 90
    wind_ms: float = 15
    wind_high_ms: float = 20
    gusts_ms: float = 20
    rain_mm: float = 5
    snowfall_mm: float = 0


DEFAULT_THRESHOLDS = RiskThresholds()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c.cast("double"))


class _Rules:
    def __init__(self, clouds, wind_speed, wind_gusts, category, rain, snowfall, t: RiskThresholds):
        self.clouds = _col(clouds)
        self.w = _col(wind_speed)
        self.g = _col(wind_gusts)
        self.cat = _col(category)
        self.rain = _col(rain)
        self.snow = _col(snowfall)
        cat = self.cat
        self.invalid = (
            _missing(self.clouds)
            | _missing(self.w)
            | _missing(self.g)
            | _missing(self.snow)
            | (F.coalesce(cat == F.lit("Rain"), F.lit(False)) & _missing(self.rain))
        )
        self.f1 = self.clouds > t.clouds_pct
        self.f2 = self.w > t.wind_ms
        self.f2_high = self.w > t.wind_high_ms
        self.f3 = self.g > t.gusts_ms
        self.f4 = F.coalesce(cat.isin("Thunderstorm", "Snow"), F.lit(False))
        self.f5 = F.coalesce(cat == F.lit("Rain"), F.lit(False)) & (self.rain > t.rain_mm)
        self.f6 = F.coalesce(cat == F.lit("Fog"), F.lit(False))
        self.f7 = self.snow > t.snowfall_mm

    def factors(self) -> Column:
        w, g = self.w, self.g
        msgs = [
            (self.f1, F.concat(F.lit("Heavy cloud cover: "), self.clouds.cast("string"), F.lit("%"))),
            (self.f2, F.concat(F.lit("High winds: "), py_fixed(w, 1), F.lit("m/s ("),
                               py_fixed(w * MPH_PER_MS_FACTOR, 0), F.lit("mph)"))),
            (self.f3, F.concat(F.lit("Wind gusts: "), py_fixed(g, 1), F.lit("m/s ("),
                               py_fixed(g * MPH_PER_MS_FACTOR, 0), F.lit("mph)"))),
            (self.f4, F.concat(F.lit("Severe weather: "), self.cat)),
            (self.f5, F.concat(F.lit("Heavy rain: "), py_repr(self.rain), F.lit("mm/h"))),
            (self.f6, F.lit("Low visibility: Fog")),
            (self.f7, F.concat(F.lit("Snowfall: "), py_repr(self.snow), F.lit("mm"))),
        ]
        return F.array_compact(F.array(*[F.when(f, m) for f, m in msgs]))

    def last_wins_level(self) -> Column:
        return (
            F.when(self.f7, F.lit(HIGH))
            .when(self.f6, F.lit(HIGH))
            .when(self.f5, F.lit(MEDIUM))
            .when(self.f4, F.lit(HIGH))
            .when(self.f3, F.lit(HIGH))
            .when(self.f2, F.when(self.f2_high, F.lit(HIGH)).otherwise(F.lit(MEDIUM)))
            .when(self.f1, F.lit(MEDIUM))
            .otherwise(F.lit(LOW))
        )

    def max_severity_level(self) -> Column:
        high = (self.f2 & self.f2_high) | self.f3 | self.f4 | self.f6 | self.f7
        medium = self.f1 | self.f2 | self.f5
        return F.when(high, F.lit(HIGH)).when(medium, F.lit(MEDIUM)).otherwise(F.lit(LOW))


def delay_probability(level: Column | str) -> Column:
    lv = _col(level)
    return (
        F.when(lv == F.lit(HIGH), F.lit(DELAY_PROBABILITY[HIGH]))
        .when(lv == F.lit(MEDIUM), F.lit(DELAY_PROBABILITY[MEDIUM]))
        .when(lv == F.lit(LOW), F.lit(DELAY_PROBABILITY[LOW]))
    )


def _assessment(rules: _Rules, level: Column) -> Column:
    lv = F.when(~rules.invalid, level)
    return F.when(
        ~rules.invalid,
        F.struct(
            lv.alias("risk_level"),
            rules.factors().alias("risk_factors"),
            delay_probability(lv).alias("delay_probability"),
        ),
    )


def assess(
    clouds: Column | str = "clouds",
    wind_speed: Column | str = "wind_speed",
    wind_gusts: Column | str = "wind_gusts",
    category: Column | str = "weather_main",
    rain: Column | str = "rain",
    snowfall: Column | str = "snowfall",
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
) -> Column:
    """Struct ``<risk_level, risk_factors, delay_probability>``; the last firing rule wins."""
    r = _Rules(clouds, wind_speed, wind_gusts, category, rain, snowfall, thresholds)
    return _assessment(r, r.last_wins_level())


def assess_max_severity(
    clouds: Column | str = "clouds",
    wind_speed: Column | str = "wind_speed",
    wind_gusts: Column | str = "wind_gusts",
    category: Column | str = "weather_main",
    rain: Column | str = "rain",
    snowfall: Column | str = "snowfall",
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
) -> Column:
    """As :func:`assess`, but the level is the most severe any fired rule sets."""
    r = _Rules(clouds, wind_speed, wind_gusts, category, rain, snowfall, thresholds)
    return _assessment(r, r.max_severity_level())


def risk_factors(
    clouds: Column | str = "clouds",
    wind_speed: Column | str = "wind_speed",
    wind_gusts: Column | str = "wind_gusts",
    category: Column | str = "weather_main",
    rain: Column | str = "rain",
    snowfall: Column | str = "snowfall",
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
) -> Column:
    """Only the factor messages, in rule order (empty when none fire)."""
    return _Rules(clouds, wind_speed, wind_gusts, category, rain, snowfall, thresholds).factors()
