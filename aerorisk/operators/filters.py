"""Row filters over decoded flight states.

Two airborne predicates exist on purpose: the streaming jobs keep only
``on_ground == false`` (a NULL is dropped), while enrichment keeps anything
not known to be on the ground (a NULL is kept) and also needs a position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BoundingBox:
    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float


# The continental box the position feed is polled with.
USA_BOX = BoundingBox(24.396308, 49.384358, -125.0, -66.93457)


def is_airborne(on_ground: Column | str = "on_ground") -> Column:
    """``on_ground`` is false; NULL is not airborne."""
    c = F.col(on_ground) if isinstance(on_ground, str) else on_ground
    return F.coalesce(c == F.lit(False), F.lit(False))


def airborne(df: DataFrame) -> DataFrame:
    return df.where(is_airborne())


def is_enrichable(zero_is_missing: bool = True) -> Column:
    """Not on the ground (NULL counts as not) with both coordinates present.

    With ``zero_is_missing`` a coordinate of exactly 0.0 counts as missing.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    cond = ~F.coalesce(F.col("on_ground"), F.lit(False)) & lat.isNotNull() & lon.isNotNull()
    if zero_is_missing:
        cond = cond & (lat != F.lit(0.0)) & (lon != F.lit(0.0))
    return cond


def enrichable(df: DataFrame, zero_is_missing: bool = True) -> DataFrame:
    return df.where(is_enrichable(zero_is_missing))


def within_box(df: DataFrame, box: BoundingBox = USA_BOX) -> DataFrame:
    """Positions inside the box, edges included; a NULL coordinate is outside."""
    lat, lon = F.col("latitude"), F.col("longitude")
    cond = lat.between(box.min_lat, box.max_lat) & lon.between(box.min_lon, box.max_lon)
    return df.where(F.coalesce(cond, F.lit(False)))
