"""Reusable DataFrame operators: filters, sampling, joins, keyed picks,
running totals, segmentation, ordering and window statistics."""

from aerorisk.operators.filters import USA_BOX, BoundingBox, airborne, enrichable, is_airborne, within_box
from aerorisk.operators.joins import (
    join_weather_asof,
    join_weather_exact,
    latest_at_points,
    lookups_at_points,
)
from aerorisk.operators.running import running_totals
from aerorisk.operators.sampling import stride_sample
from aerorisk.operators.segments import flight_segments

__all__ = [
    "USA_BOX",
    "BoundingBox",
    "airborne",
    "enrichable",
    "flight_segments",
    "is_airborne",
    "join_weather_asof",
    "join_weather_exact",
    "latest_at_points",
    "lookups_at_points",
    "running_totals",
    "stride_sample",
    "within_box",
]
