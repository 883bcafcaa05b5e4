"""Equality filters built from plain values, pushed down to the Parquet scan where the column type allows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegralType, StringType

from tallyhouse.functions.names import named
from tallyhouse.functions.numbers import to_whole_number


def matches_text_filters(df: DataFrame, filters: Mapping[str, object]) -> Column:
    """Build a predicate that every filtered column equals its filter value when both are cast to string.

    Names that do not exactly match a column are ignored, and a null on either side never matches.
    """
    predicate = lit(True)
    for field in df.schema:
        if field.name not in filters:
            continue
        filter_text = lit(filters[field.name]).cast("string")
        predicate &= named(field.name).cast("string") == filter_text
        if isinstance(field.dataType, IntegralType):
            # The string comparison cannot be pushed down to the scan, so add a redundant typed one that can.
            predicate = (
                named(field.name) == filter_text.try_cast(field.dataType)
            ) & predicate
    return predicate


def filter_any_column(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Keep the rows that satisfy :func:`matches_text_filters`."""
    return df.filter(matches_text_filters(df, filters))


def filter_optional_typed(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    """Keep the rows that match every filter value, skipping filters set to ``None``.

    An integer is compared with a string column numerically, so 2021 matches ``" 2021"`` and ``"2021.0"``.
    """
    for name, value in filters.items():
        if value is None:
            continue
        compare_as_number = isinstance(value, int) and isinstance(
            df.schema[name].dataType, StringType
        )
        df = df.filter(
            (to_whole_number(named(name)) if compare_as_number else named(name))
            == lit(value)
        )
    return df


def lookup_by_id(
    df: DataFrame, row_id: int, id_column: str = "id", strict: bool = False
) -> DataFrame:
    """Return the row with the given id. If there is none, return no rows, or raise ``KeyError`` if ``strict``."""
    matched_df = df.filter(named(id_column) == row_id)
    if strict and matched_df.isEmpty():
        raise KeyError(f"no row has {id_column} {row_id}")
    return matched_df
