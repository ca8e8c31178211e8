"""The lasting history of everything that was landed.

Each feed has a typed table, a quarantine table for its damaged items and a log
of what was landed, all by UTC day of landing. An item is a message, a poll or
a lookup; it may be landed any number of times. Loading adds only items that
the store does not have, so the same rows can be loaded again, also after a
load that broke off.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerorisk.functions.timeutil import utc_date
from aerorisk.sources.polls import decode_position_polls, quarantine_position_polls
from aerorisk.sources.topics import MESSAGE_KEY, decode_enriched_messages, decode_flight_messages, quarantine_messages
from aerorisk.sources.weather import decode_weather_responses

# One row per item of a feed may hold several records, or none.
RECORD = "record_no"


@dataclass(frozen=True)
class Feed:
    """How a landed table becomes records and rejected items. Both carry ``key`` and ``landed_at``."""

    key: list[str]
    landed_at: str
    records: Callable[[DataFrame], DataFrame]
    rejected: Callable[[DataFrame], DataFrame]


def _flights(messages: DataFrame) -> DataFrame:
    return _messages(messages, decode_flight_messages)


def _enriched(messages: DataFrame) -> DataFrame:
    return _messages(messages, decode_enriched_messages)


def _messages(messages: DataFrame, decode: Callable[..., DataFrame]) -> DataFrame:
    """Decodable messages. The topic stays, as offsets count within it."""
    records = decode(messages.withColumn("partition", F.struct("topic", "partition")), keep_valid_flag=True, where=F.col("decodable"))
    return records.select("partition.*", *[c for c in records.columns if c not in ("partition", "decodable")], F.lit(1).alias(RECORD))


def _polls(polls: DataFrame) -> DataFrame:
    states = decode_position_polls(polls, keep_empty=True, keep_request=True)
    return states.withColumn(RECORD, F.col("position") + 1)


def _lookups_left_out(responses: DataFrame) -> DataFrame:
    decoded = decode_weather_responses(responses).select("request_id")
    left = responses.join(decoded, responses["request_id"].eqNullSafe(decoded["request_id"]), "left_anti")
    return left.dropDuplicates(["request_id"])


def _rejected_messages(messages: DataFrame) -> DataFrame:
    return quarantine_messages(messages)


FEEDS = {
    "flight_messages": Feed(MESSAGE_KEY, "arrival_time", _flights, _rejected_messages),
    "enriched_messages": Feed(MESSAGE_KEY, "arrival_time", _enriched, _rejected_messages),
    "position_polls": Feed(["poll_id"], "requested_at", _polls, quarantine_position_polls),
    "weather_responses": Feed(["request_id"], "requested_at", lambda r: decode_weather_responses(r).withColumn(RECORD, F.lit(1)), _lookups_left_out),
}


def load(landed: dict[str, DataFrame], store: str) -> None:
    """Add landed tables, named as in ``FEEDS``, to the history under ``store``."""
    for source, rows in landed.items():
        feed = FEEDS[source]
        _add(feed.records(rows), feed, f"{store}/{source}")
        _add(feed.rejected(rows), feed, f"{store}/quarantine/{source}")
        at = "timestamp" if feed.landed_at == "arrival_time" else feed.landed_at
        counts = rows.groupBy(utc_date(at).alias("day")).agg(F.count("*").alias("landed"))
        counts.write.mode("append").parquet(f"{store}/landed/{source}")


def _add(items: DataFrame, feed: Feed, table: str) -> None:
    """Append the items that the table lacks; only the days of new items are looked through."""
    items = items.withColumn("day", utc_date(feed.landed_at))
    held = _read(items.sparkSession, table)
    if held is not None:
        same = reduce(and_, [items[c].eqNullSafe(held[c]) for c in ("day", *feed.key)])
        items = items.join(held.select("day", *feed.key), same, "left_anti")
    # Rows of a day go to a few tasks, not all of a day to one and not each task to every day.
    items.repartition("day", F.pmod(F.xxhash64(*feed.key), F.lit(8))).write.mode("append").partitionBy("day").parquet(table)


def _read(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def balance(spark: SparkSession, store: str) -> DataFrame:
    """Per source and day: rows landed, items, items stored and rejected, and the stored items' records.

    ``landed`` grows with every load; the rest counts each item once.
    """
    parts = []
    for source, feed in FEEDS.items():
        day = F.col("day").cast("date").alias("day")
        none = F.lit(0).cast("bigint")
        tables = {
            f"{store}/{source}": [none.alias("landed"), F.count_distinct(F.struct(*feed.key)).alias("stored"), none.alias("rejected"), F.count(RECORD).alias("records")],
            f"{store}/quarantine/{source}": [none.alias("landed"), none.alias("stored"), F.count("*").alias("rejected"), none.alias("records")],
            f"{store}/landed/{source}": [F.sum("landed").alias("landed"), none.alias("stored"), none.alias("rejected"), none.alias("records")],
        }
        for table, counts in tables.items():
            held = _read(spark, table)
            if held is not None:
                parts.append(held.groupBy(day).agg(*counts).withColumn("source", F.lit(source)))
    sums = {c: F.sum(c).cast("bigint").alias(c) for c in ("landed", "stored", "rejected", "records")}
    total = reduce(DataFrame.unionByName, parts).groupBy("source", "day").agg(*sums.values())
    return total.select("source", "day", "landed", (F.col("stored") + F.col("rejected")).alias("items"), "stored", "rejected", "records")
