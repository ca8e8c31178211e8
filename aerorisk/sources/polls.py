"""Landed position-feed responses: decode states, quarantine failed polls.

A poll body is ``{"time": <epoch s>, "states": [[17 positional values], ...]}``.
States are heterogeneous JSON arrays, so the body is parsed once into Spark's
``VARIANT`` type, which keeps each element's JSON type: a number written as
text is NULL in a numeric column, ``85.0`` does not fit an integer column,
integers fit doubles.  Everything stays in JVM expressions; the explode is
per poll, so work spreads with the number of polls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerorisk.functions.variant import typed_value
from aerorisk.functions.jsontext import parse_object
from aerorisk.functions.text import clean_callsign
from aerorisk.sources.schemas import STATE_FIELDS

OK_STATUS = 200
BODY = T.StructType([T.StructField("time", T.LongType()), T.StructField("states", T.ArrayType(T.VariantType()))])


def parse_polls(polls: DataFrame) -> DataFrame:
    """One row per poll_id with its parsed body and a rejection reason.

    Adds ``states_v`` (array<variant> or NULL), ``poll_time`` and ``reason``:
    'status', 'empty', 'malformed', 'no_states' or NULL for a decodable poll
    (an empty states list included).  Each body is parsed once, in its own
    projection, and only for polls with status 200.
    """
    unique = polls.dropDuplicates(["poll_id"])
    ok = F.col("status_code") == F.lit(OK_STATUS)
    parsed = unique.select(
        "poll_id", "requested_at", "status_code",
        (F.col("body").isNull() | F.col("body").rlike(r"^\s*$")).alias("_blank"),
        F.when(ok, parse_object("body", BODY)).alias("_v"),
    )
    parsed = parsed.select(
        "poll_id", "requested_at", "status_code", "_blank", "_v",
        F.col("_v").isNotNull().alias("_is_object"),
    )
    is_object = F.col("_is_object")
    states_v = F.when(is_object, F.try_variant_get(F.col("_v.states"), "$", "array<variant>"))
    poll_time = F.when(is_object, typed_value(F.col("_v.time"), T.LongType()))
    parsed = parsed.select(
        "poll_id", "requested_at", "status_code", "_blank", "_is_object",
        states_v.alias("states_v"), poll_time.alias("poll_time"),
    )
    reason = (
        F.when(~ok, F.lit("status"))
        .when(F.col("_blank"), F.lit("empty"))
        .when(~F.col("_is_object"), F.lit("malformed"))
        .when(F.col("states_v").isNull(), F.lit("no_states"))
    )
    # No filter on the result moves below ``inline``, where it would repeat the parse.
    return parsed.select("poll_id", "requested_at", "status_code", F.inline(F.array(F.struct("states_v", "poll_time", reason.alias("reason")))))


def decode_position_polls(
    polls: DataFrame, fetch_time: Column | None = None, keep_empty: bool = False, keep_request: bool = False
) -> DataFrame:
    """One typed row per reported state of every decodable poll.

    Columns: poll_id, position, the 17 state fields (callsign cleaned),
    timestamp (the body's time) and fetch_time (the processing clock as
    zone-less ISO text unless another column is given).  With ``keep_empty`` a
    poll with an empty states list gives one row without a position, and with
    ``keep_request`` each row keeps its poll's requested_at.
    """
    poll = ["poll_id", "requested_at"] if keep_request else ["poll_id"]
    parsed = parse_polls(polls).where(F.col("reason").isNull())
    exploded = parsed.select(
        *poll,
        F.col("poll_time").alias("timestamp"),
        (F.posexplode_outer if keep_empty else F.posexplode)("states_v").alias("position", "state_v"),
    )
    # The state's element list once per state, then one typed read per field.
    elements = exploded.select(
        *poll, "timestamp", "position",
        F.try_variant_get(F.col("state_v"), "$", "array<variant>").alias("_arr"),
    )
    cols = []
    for i, (name, dtype) in enumerate(STATE_FIELDS):
        value = typed_value(F.get(F.col("_arr"), i), dtype)
        if name == "callsign":
            value = clean_callsign(value)
        cols.append(value.alias(name))
    clock = fetch_time if fetch_time is not None else F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return elements.select(
        *poll,
        F.col("position").cast("int").alias("position"),
        *cols,
        F.col("timestamp"),
        clock.alias("fetch_time"),
    )


def quarantine_position_polls(polls: DataFrame) -> DataFrame:
    """Polls that yield no flight rows, with the first reason that applies."""
    return parse_polls(polls).where(F.col("reason").isNotNull()).select(
        "poll_id", "requested_at", "status_code", "reason"
    )
