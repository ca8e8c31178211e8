"""Reading the landed tables.

Each landed table is a Parquet dataset ``<root>/<name>.parquet`` (a file or a
directory of files).  Reads use the explicit schema, so column pruning and
filter pushdown reach the Parquet scan and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerorisk.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of a landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed table (file source) with its declared schema.

    In production the topics come from Kafka (see ``sources.topics.read_kafka``);
    landed Parquet files of the same columns drive the same jobs for
    backfills and tests.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The file source needs a directory or a glob; a one-character class
    # matches exactly the table's own name, whether it is a file or a folder.
    path = table_path(root, name)
    return reader.load(path[:-1] + "[" + path[-1] + "]")
