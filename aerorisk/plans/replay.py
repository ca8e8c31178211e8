"""Replay of the newest collector snapshot into the enriched topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLAY_BATCH = 5


def snapshot_risk_breakdown(records: DataFrame, batch_size: int = REPLAY_BATCH) -> DataFrame:
    """Records of the newest snapshot counted per (replay batch, risk level)."""
    batch = F.floor(F.col("position") / F.lit(batch_size)).cast("int")
    return records.groupBy(batch.alias("batch_id"), "risk_level").agg(F.count(F.lit(1)).alias("record_count"))
