"""Text helpers that reproduce the project's printed number formats.

Reports and factor messages were specified with Python-style formats:
``{x:.Nf}`` (fixed decimals, rounding the exact binary value half to even)
and a bare ``{x}`` (the shortest text that reads back as ``x``, keeping a
trailing ``.0``).  The dashboard formats with JavaScript ``toFixed`` (exact
binary value, ties away from zero).  All three are built from JVM-side
expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blanks, tabs, newlines and the other characters Python's str.strip removes.
_STRIP_CLASS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_callsign(c: Column | str) -> Column:
    """NULL or '' -> 'N/A'; otherwise leading/trailing white space removed.

    An all-blank callsign therefore becomes '' (not 'N/A').
    """
    c = _col(c)
    stripped = F.regexp_replace(c, f"^{_STRIP_CLASS}+|{_STRIP_CLASS}+$", "")
    return F.when(c.isNull() | (c == F.lit("")), F.lit("N/A")).otherwise(stripped)


def _format(c: Column, pattern: str) -> Column:
    """``format_number`` with a ``DecimalFormat`` pattern (no grouping)."""
    return F.call_function("format_number", c, F.lit(pattern))


def _special(c: Column) -> Column | None:
    return (
        F.when(F.isnan(c), F.lit("nan"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
    )


def py_fixed(c: Column | str, decimals: int) -> Column:
    """``f"{x:.{decimals}f}"``: exact binary value, half-to-even, no grouping.

    ``format_number`` with a plain pattern uses ``DecimalFormat`` which
    formats the exact binary value with HALF_EVEN rounding.
    """
    c = _col(c).cast("double")
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return _special(c).otherwise(_format(c, pattern))


def py_repr(c: Column | str) -> Column:
    """Python ``repr(float(x))``: shortest round-trip digits, '.0' kept.

    Inside Python's positional range (0 and 1e-4 <= |x| < 1e16)
    ``DecimalFormat`` with optional fraction digits prints the same shortest
    digits.  Outside it Python switches to exponent form (``1e-05``,
    ``1.5e+16``), rebuilt here from Spark's own ``1.0E-5`` spelling.
    """
    c = _col(c).cast("double")
    a = F.abs(c)
    positional = _format(c, "0.0" + "#" * 24)
    s = c.cast("string")
    mant = F.regexp_extract(s, r"^-?([0-9.]+)E", 1)
    e = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).cast("int")
    digits_raw = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), "0+$", "")
    digits = F.when(digits_raw == "", F.lit("0")).otherwise(digits_raw)
    sci = F.concat(
        F.when(c < 0, F.lit("-")).otherwise(F.lit("")),
        digits.substr(F.lit(1), F.lit(1)),
        F.when(F.length(digits) > 1, F.concat(F.lit("."), digits.substr(F.lit(2), F.lit(400)))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(e) < 10, F.concat(F.lit("0"), F.abs(e).cast("string"))).otherwise(F.abs(e).cast("string")),
    )
    in_range = (c == F.lit(0.0)) | ((a >= F.lit(1e-4)) & (a < F.lit(1e16)))
    return _special(c).when(in_range, positional).otherwise(sci)


def js_fixed(c: Column | str, decimals: int) -> Column:
    """JavaScript ``x.toFixed(decimals)``: exact binary value, ties away from zero.

    Away from ties this equals the half-even formatting of the exact binary
    value.  A tie at ``d`` decimals happens exactly when ``x * 2**(d+1)`` is
    an odd integer (a scaling by a power of two, so it is computed exactly);
    those values are rounded away from zero explicitly.
    """
    c = _col(c).cast("double")
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    scaled = c * F.lit(float(2 ** (decimals + 1)))
    is_tie = (scaled == F.floor(scaled)) & (F.pmod(F.floor(scaled), F.lit(2)) == 1)
    step = F.lit(float(10**decimals))
    away = F.signum(c) * (F.floor(F.abs(c) * step) + 1) / step
    return (
        F.when(F.isnan(c), F.lit("NaN"))
        .when(c == F.lit(0.0), _format(F.lit(0.0), pattern))
        .when(is_tie, _format(away, pattern))
        .otherwise(_format(c, pattern))
    )
