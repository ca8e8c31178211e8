"""Running totals without a single-partition window.

A running sum over a global order would put every row in one task.  Here
rows are bucketed (for example by day), each bucket's sums are computed by a
normal aggregation, the prefix over buckets is taken on that tiny table
(one row per bucket), and the within-bucket running sum is a window
partitioned by bucket.  Work and memory per task are bounded by a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    inclusive: bool = True,
    prefix: str = "running_",
) -> DataFrame:
    """Add ``<prefix><value>``: the sum of ``value`` over rows ordered before
    this one (and this row too when ``inclusive``) by ``order``.

    ``order`` must be a total order and ``bucket`` must be monotone in it
    (rows of a lower bucket come first).
    """
    b = df.withColumn("_bucket", bucket)
    per_bucket = b.groupBy("_bucket").agg(*[F.sum(v).alias(f"_bsum_{v}") for v in values])
    before_bucket = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_bucket",
        *[F.coalesce(F.sum(f"_bsum_{v}").over(before_bucket), F.lit(0)).alias(f"_boff_{v}") for v in values],
    )
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    out = b.join(offsets, "_bucket")
    for v in values:
        out = out.withColumn(
            f"{prefix}{v}",
            (F.col(f"_boff_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0))).cast("bigint"),
        )
    return out.drop("_bucket", *[f"_boff_{v}" for v in values])
