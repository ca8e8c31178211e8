"""Points within a great-circle distance of a few named places.

The globe is cut into cells of one degree. Each place lists the cells that its
circle can touch, so a point meets only places near it. Cells go round the date
line, and a circle that holds a pole lists all cells around it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere, exact for small distances too."""
    half = [F.pow(F.sin(F.radians(a - b) / 2), F.lit(2)) for a, b in ((lat1, lat2), (lon1, lon2))]
    chord = half[0] + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half[1]
    return F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_KM)


def _row(latitude: Column) -> Column:
    return F.floor(latitude).cast("int")


def _column(longitude: Column) -> Column:
    return F.pmod(F.floor(longitude), F.lit(360)).cast("int")


def covered_cells(places: DataFrame, radius_km: float) -> DataFrame:
    """``places`` (latitude, longitude), once for each cell within reach."""
    reach = math.degrees(radius_km / EARTH_KM) + 1e-9
    south, north = F.col("latitude") - reach, F.col("latitude") + reach
    # A circle is widest where meridians touch it; none does if it holds a pole.
    ratio = F.sin(F.lit(math.radians(min(reach, 90.0)))) / F.cos(F.radians("latitude"))
    holds_pole = (south <= -90) | (north >= 90) | (ratio >= 1)
    width = F.when(holds_pole, F.lit(180.0)).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + 1e-9)
    rows = F.sequence(_row(F.greatest(south, F.lit(-90.0))), _row(F.least(north, F.lit(90.0))))
    west, east = F.floor(F.col("longitude") - width), F.floor(F.col("longitude") + width)
    columns = F.array_distinct(F.transform(F.sequence(west, east), _column))
    return places.withColumn("_row", F.explode(rows)).withColumn("_column", F.explode(columns))


def within_reach(points: DataFrame, places: DataFrame, key: str, radius_km: float) -> DataFrame:
    """``points`` (latitude, longitude) with the ``key`` of each place within ``radius_km``: as many rows as there are such places."""
    finite = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 360)
    placed = points.where(finite).withColumns({"_row": _row(F.col("latitude")), "_column": _column(F.col("longitude"))})
    cells = covered_cells(places.select(key, "latitude", "longitude"), radius_km)
    cells = cells.select(key, "_row", "_column", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    return placed.join(cells, ["_row", "_column"]).where(distance <= radius_km).select(*points.columns, key)
