"""Parse numbers from strings.

Spark's casts are both too lenient (``1d``, ``NaN`` and ``inf`` are valid doubles) and too strict (``2020.0``
is not a valid integer), so every string-to-number cast here is guarded by a regex.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    btrim,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    trim,
    try_divide,
    when,
)

from tallyhouse.functions.names import ColumnOrName
from tallyhouse.functions.text import build_padded_pattern

_NUMBER = build_padded_pattern(r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?")
_INTEGER = build_padded_pattern(r"[+-]?\d++")
_ZERO = build_padded_pattern(r"[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?\d++)?")

# Fast path for common formats, which cannot overflow and can be cast directly.
_PLAIN_NUMBER = r"\A\d{1,18}+(?:\.\d*+)?+ *+\z"
_PLAIN_INTEGER = r"\A\d{1,18}+\z"


def to_number(text: ColumnOrName) -> Column:
    """Parse a trimmed decimal literal as a double; return null for invalid or non-finite values."""
    value = _extract_numeric_literal(text).try_cast("double")
    finite_value = when(_matches(text, _NUMBER), when(F.abs(value) < math.inf, value))
    return coalesce(
        when(_matches(text, _PLAIN_NUMBER), trim(text)).try_cast("double"), finite_value
    )


def to_integer(text: ColumnOrName) -> Column:
    """Parse trimmed, optionally signed digits as a bigint; return null for ``7.0``, ``1e3`` or 64-bit overflow."""
    return when(_matches(text, _INTEGER), _extract_numeric_literal(text)).try_cast(
        "bigint"
    )


def to_whole_number(text: ColumnOrName) -> Column:
    """Parse a trimmed decimal literal with a 64-bit integer value (``+7``, ``07``, ``7.0``, ``7e0``) as a bigint.

    The check is exact at any precision: a value is integral when it has the same significant digits as
    the nearest integer. Casting through a double would incorrectly accept ``7.0000000000000001``.
    """
    literal = _extract_numeric_literal(text)
    abs_at_least_one = when(
        _matches(text, _NUMBER), F.abs(literal.try_cast("double")) >= 1
    )
    rounded = literal.try_cast("decimal(19,0)").cast("string")
    is_integral = btrim(rounded, lit("-0")) == _significant_digits(text)
    digits = coalesce(
        when(_matches(text, _PLAIN_INTEGER), trim(text)),
        when(abs_at_least_one, when(is_integral, rounded)),
        when(_matches(text, _ZERO), "0"),
    )
    return digits.try_cast("bigint")


def percent(part: Column, total: Column, places: int | None = None) -> Column:
    """Return ``100 * part / total``, or null when ``total`` is zero.

    When ``places`` is set, use decimal division and half-even rounding so that exact ties such as 0.135
    are not affected by floating-point error.
    """
    if places is None:
        return try_divide(part * 100.0, total)
    decimal_percent = try_divide(
        (part * 100).cast("decimal(18,0)"), total.cast("decimal(18,0)")
    )
    return bround(decimal_percent, places).cast("double")


def _matches(text: ColumnOrName, pattern: str) -> Column:
    return rlike(text, lit(pattern))


def _extract_numeric_literal(text: ColumnOrName) -> Column:
    return regexp_extract(text, _NUMBER, 1)


def _significant_digits(literal: ColumnOrName) -> Column:
    return btrim(regexp_replace(literal, r"[eE].*|\D", ""), lit("0"))
