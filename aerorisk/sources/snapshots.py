"""Snapshot files written by the batch collector.

Snapshot files are named ``enriched_flights_<anything>.json`` and hold a JSON
array of enriched records.  The replay feed loads the newest one, chosen as
the greatest file name in byte order.  The choice is a global max over the
names (a partial + final aggregate), then a join back to fetch only that
file's body, so no body passes through the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerorisk.functions.jsontext import parse_array
from aerorisk.functions.variant import field

SNAPSHOT_NAME = r"^enriched_flights_.*\.json$"

# What is read of a record: column, place in the record, type.
RECORD = {
    "icao24": ("$.icao24", T.StringType()),
    "callsign": ("$.callsign", T.StringType()),
    "origin_country": ("$.origin_country", T.StringType()),
    "latitude": ("$.latitude", T.DoubleType()),
    "longitude": ("$.longitude", T.DoubleType()),
    "baro_altitude": ("$.baro_altitude", T.DoubleType()),
    "timestamp": ("$.timestamp", T.LongType()),
    "temperature": ("$.weather.temperature", T.DoubleType()),
    "wind_speed": ("$.weather.wind_speed", T.DoubleType()),
    "wind_gusts": ("$.weather.wind_gusts", T.DoubleType()),
    "weather_main": ("$.weather.weather_main", T.StringType()),
    "risk_level": ("$.delay_assessment.risk_level", T.StringType()),
    "delay_probability": ("$.delay_assessment.delay_probability", T.DoubleType()),
}


def snapshot_files(files: DataFrame) -> DataFrame:
    """Rows of ``files`` whose name is a snapshot name (case-sensitive)."""
    return files.where(F.col("file_name").rlike(SNAPSHOT_NAME))


def latest_snapshot_file(files: DataFrame) -> DataFrame:
    """The snapshot file with the greatest name (0 or 1 rows).

    Names compare as binary so the order is byte order, not collation.
    """
    snaps = snapshot_files(files)
    newest = snaps.agg(F.max(F.col("file_name").cast("binary")).alias("_newest"))
    return snaps.join(newest, snaps["file_name"].cast("binary") == newest["_newest"]).drop("_newest")


def array_elements(files: DataFrame) -> DataFrame:
    """file_name, position and ``r``, the element, for each element of the files' JSON arrays; other bodies give none."""
    return files.select("file_name", F.posexplode(parse_array("body")).alias("position", "r"))


def latest_snapshot_records(files: DataFrame) -> DataFrame:
    """Records of the newest snapshot, one row per array element, in order.

    A body that is not a JSON array gives no rows.  Values that are absent
    or of the wrong JSON type are NULL; ``risk_level`` reads 'UNKNOWN' when
    the record carries no assessment level at all.
    """
    level = F.try_variant_get("r", "$.delay_assessment.risk_level", "variant")
    values = {name: field(F.col("r"), path, dtype) for name, (path, dtype) in RECORD.items() if name != "wind_gusts"}
    values["risk_level"] = F.when(level.isNull(), F.lit("UNKNOWN")).otherwise(values["risk_level"])
    return array_elements(latest_snapshot_file(files)).select("file_name", "position", *[v.alias(name) for name, v in values.items()])


def snapshot_elements(files: DataFrame) -> DataFrame:
    """Every element of all files, one row each, as written."""
    values = [field(F.col("r"), path, dtype).alias(name) for name, (path, dtype) in RECORD.items() if name != "wind_speed"]
    return array_elements(files).select("file_name", "position", *values)


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``body`` (text) as a file named ``file_name`` in a new folder; returns how many.

    Tasks write the files. Each goes to a name of its own first and is then
    renamed, so a repeated task leaves whole files and no others. The folder
    must be one that driver and executors share.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root)
        for batch in batches:
            for name, body in zip(batch["file_name"].to_pylist(), batch["body"].to_pylist(), strict=True):
                unfinished = f"{root}/_{uuid.uuid4().hex}"
                with store.open_output_stream(unfinished) as out:
                    out.write(body.encode())
                store.move(unfinished, f"{root}/{name}")
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)])], ["files"])

    return files.select("file_name", "body").mapInArrow(write, "files long").agg(F.sum("files")).first()[0] or 0


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder as file_name, written_at and body, as ``latest_snapshot_records`` reads them."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    return found.select(F.regexp_extract("path", "[^/]*$", 0).alias("file_name"), F.col("modificationTime").alias("written_at"), F.col("content").cast("string").alias("body"))
