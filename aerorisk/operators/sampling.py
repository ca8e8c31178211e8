"""Front-biased stride sampling of each poll's eligible flights.

Per group of N rows ordered by position: ``k = min(n, N)``,
``step = max(1, N div k)``; keep 0-based ranks with ``rank mod step = 0`` and
``rank < step * k``.  The result has ``min(n, N)`` rows per group.  The
strict form yields nothing for a group with ``N < n``.

The window is partitioned by the poll, whose size is bounded by one feed
response, so no task holds more than one poll's states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stride_sample(
    df: DataFrame,
    n: int,
    group: str = "poll_id",
    order: str = "position",
    strict: bool = False,
) -> DataFrame:
    """Rows of ``df`` kept by the stride rule, with their 0-based ``rank``."""
    if n <= 0:
        raise ValueError("sample size n must be positive")
    ordered = Window.partitionBy(group).orderBy(order)
    whole = Window.partitionBy(group)
    ranked = df.withColumn("rank", (F.row_number().over(ordered) - 1).cast("int")).withColumn(
        "_n", F.count(F.lit(1)).over(whole)
    )
    k = F.least(F.lit(n), F.col("_n"))
    step = F.greatest(F.lit(1), F.floor(F.col("_n") / k))
    keep = (F.pmod(F.col("rank"), step) == 0) & (F.col("rank") < step * k)
    if strict:
        keep = keep & (F.col("_n") >= F.lit(n))
    return ranked.where(keep).drop("_n")
