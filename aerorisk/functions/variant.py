"""Typed reads from ``VARIANT`` values that respect the JSON type.

``try_variant_get`` alone casts (a JSON string "7.5" would read as 7.5);
these helpers first check the stored JSON type, so a number written as text
is NULL in a numeric column and ``85.0`` does not fit an integer column,
while integers still fit doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBERS = ("TI", "SM", "IN", "BI", "DO", "FL", "DE")  # how the names of number types begin; DECIMAL has many forms


def typed_value(v: Column, dtype: T.DataType) -> Column:
    """Value of variant ``v`` as ``dtype`` when its JSON type fits, else NULL."""
    t = F.schema_of_variant(v)
    if isinstance(dtype, T.StringType):
        return F.when(t == F.lit("STRING"), F.try_variant_get(v, "$", "string"))
    if isinstance(dtype, T.BooleanType):
        return F.when(t == F.lit("BOOLEAN"), F.try_variant_get(v, "$", "boolean"))
    if isinstance(dtype, T.DoubleType):
        return F.when(F.left(t, F.lit(2)).isin(*_NUMBERS), F.try_variant_get(v, "$", "double"))
    if isinstance(dtype, T.LongType):
        return F.when(t.isin(*_INTEGRAL), F.try_variant_get(v, "$", "bigint"))
    if isinstance(dtype, T.IntegerType):
        return F.when(t.isin(*_INTEGRAL), F.try_variant_get(v, "$", "int"))
    if isinstance(dtype, T.ArrayType):
        elements = F.try_variant_get(v, "$", "array<variant>")
        fits = F.forall(elements, lambda e: e.isNull() | F.is_variant_null(e) | typed_value(e, dtype.elementType).isNotNull())
        return F.when(t.startswith("ARRAY") & fits, F.transform(elements, lambda e: typed_value(e, dtype.elementType)))
    raise TypeError(f"unsupported type {dtype}")


def field(v: Column, path: str, dtype: T.DataType) -> Column:
    """Typed value at JSON ``path`` of ``v`` (NULL when absent or ill-typed)."""
    return typed_value(F.try_variant_get(v, path, "variant"), dtype)
