"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerorisk.session import run_folder


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return it as read back.

    This cuts the lineage: a lost executor costs the tasks that read the
    table, not the work that made it. The folder is new for every call and
    lies under ``spark.checkpoint.dir``, whose clean-up policy covers it,
    because lazy results may still read it after the operator returns.
    """
    folder = run_folder(df.sparkSession, f"llm-{name}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
