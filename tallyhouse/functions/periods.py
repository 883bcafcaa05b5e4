"""Validate and convert monthly periods in ``YYYY:MM`` format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, format_string, lit, pmod, rlike, substring

from tallyhouse.functions.names import ColumnOrName

_PERIOD = r"\A\d{4}:(?:0[1-9]|1[0-2])\z"


def is_period(text: ColumnOrName) -> Column:
    """Check whether text is exactly ``YYYY:MM`` with a month from 01 to 12. There are 120,000 valid values."""
    return rlike(text, lit(_PERIOD))


def period_to_month_index(period: ColumnOrName) -> Column:
    """Convert a period to months since January of year 0. The input must satisfy :func:`is_period`."""
    return (
        substring(period, 1, 4).try_cast("int") * 12
        + substring(period, 6, 2).try_cast("int")
        - 1
    )


def month_index_to_period(index: Column) -> Column:
    """Format a month index as ``YYYY:MM``; the inverse of :func:`period_to_month_index`."""
    return format_string("%04d:%02d", floor(index / 12), pmod(index, lit(12)) + 1)
