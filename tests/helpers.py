"""Comparison helpers: normalise Spark rows and Python rows to one form."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rows(df: DataFrame, columns: list[str] | None = None) -> list[dict]:
    """Collect with timestamps as epoch microseconds and dates as ISO text."""
    cols = []
    for f in df.schema.fields:
        if columns is not None and f.name not in columns:
            continue
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [r.asDict(recursive=True) for r in df.select(*cols).collect()]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def as_multiset(items: list[dict], columns: list[str]) -> Counter:
    return Counter(tuple(norm(r.get(c)) for c in columns) for r in items)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(actual: list[dict], expected: list[dict], columns: list[str]) -> None:
    """Equal as multisets; floats equal to 9 significant digits, or within a
    relative 1e-8 when summation order moved the last digit."""
    a, e = as_multiset(actual, columns), as_multiset(expected, columns)
    missing = e - a
    extra = a - e
    for row in list(missing.elements()):
        match = next((x for x in extra.elements() if _close(x, row)), None)
        if match is not None:
            missing[row] -= 1
            extra[match] -= 1
            missing, extra = +missing, +extra
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"missing sample {list(missing)[:3]}; extra sample {list(extra)[:3]}"
    )
