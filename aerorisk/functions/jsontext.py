"""Reading text that is one JSON object, with every field's JSON type kept.

A text is usable when it is a single JSON object: ``{}`` counts; cut text,
``{bad``, single-quoted text, arrays, scalars, empty text and anything after
the object do not. ``NaN`` and ``Infinity`` number tokens and repeated keys
are accepted, as the producers' JSON library accepts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def _untyped(schema: T.StructType) -> T.StructType:
    """``schema`` with VARIANT in place of every value, so that nothing is converted while parsing."""
    return T.StructType([T.StructField(f.name, _untyped(f.dataType) if isinstance(f.dataType, T.StructType) else T.VariantType()) for f in schema.fields])


def parse_object(text: Column | str, schema: T.StructType) -> Column:
    """The fields of ``schema`` as VARIANT values, or NULL when ``text`` is not one JSON object.

    The parser stops after the first value. The text is therefore parsed as
    the first element of a list of two: text after the object breaks the list.
    """
    t = F.col(text) if isinstance(text, str) else text
    pair = F.from_json(F.concat(F.lit("["), t, F.lit("\n,{}]")), T.ArrayType(_untyped(schema)), _OPTIONS)
    core = F.btrim(t, F.lit(" \t\n\r"))
    # The lambda's argument keeps the parse from being repeated for each use of it.
    only = F.get(F.transform(F.array(pair), lambda found: F.when(F.size(found) == 2, F.get(found, F.lit(0)))), F.lit(0))
    return F.when(core.startswith("{") & core.endswith("}"), only)


def is_json_object(text: Column | str) -> Column:
    """True when ``text`` is one JSON object, False otherwise (never NULL)."""
    return parse_object(text, T.StructType([T.StructField("probe", T.StringType())])).isNotNull()


def parse_array(text: Column | str) -> Column:
    """The elements of a JSON array as VARIANT values, or NULL when ``text`` is no array."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(F.btrim(t, F.lit(" \t\n\r")).startswith("["), F.from_json(t, T.ArrayType(T.VariantType()), _OPTIONS))


# Numbers that may be NaN or infinite.
REAL_KEYS = [
    "longitude", "latitude", "baro_altitude", "velocity", "true_track", "vertical_rate", "geo_altitude", "temperature",
    "humidity", "pressure", "surface_pressure", "wind_speed", "wind_direction", "wind_gusts", "clouds", "precipitation",
    "rain", "snowfall", "delay_probability",
]


def json_text(record: Column) -> Column:
    """``record`` as JSON with every key present; NaN and Infinity are number tokens, not text."""
    text = F.to_json(record, {"ignoreNullFields": "false"})
    return F.regexp_replace(text, rf'"({"|".join(REAL_KEYS)})":"(NaN|-?Infinity)"', '"$1":$2')
