"""UTC calendar helpers computed from epoch values.

They do not depend on the session time zone, so a day, an hour or a clock
label is the same whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def epoch_time(seconds: Column | str) -> Column:
    """Epoch seconds as a timestamp; NULL outside the years 1 to 9999, as of a time sent in microseconds."""
    return F.when(_col(seconds).between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(_col(seconds)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_date_of_epoch(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)) * F.lit(3600))


def utc_clock_label(ts: Column | str) -> Column:
    """'HH:MM:SS' of a timestamp in UTC."""
    s = F.pmod(F.unix_seconds(_col(ts)), F.lit(86400))
    hours = F.floor(s / 3600)
    minutes = F.floor(F.pmod(s, F.lit(3600)) / 60)
    seconds = F.pmod(s, F.lit(60))
    return F.concat_ws(":", *[F.lpad(v.cast("string"), 2, "0") for v in (hours, minutes, seconds)])
