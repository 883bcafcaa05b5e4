"""Type inference for string values, based on a full scan rather than a sample."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    rlike,
    when,
)

from tallyhouse.functions.dates import to_timestamp
from tallyhouse.functions.names import ColumnOrName, quoted
from tallyhouse.functions.numbers import to_integer, to_number, to_whole_number
from tallyhouse.operators.profiling import cells

Parsers = Mapping[str, Callable[[ColumnOrName], Column]]

# Ordered from the narrowest type to the widest; the fallback type is text.
STRICT_PARSERS: Parsers = {
    "integer": to_integer,
    "number": to_number,
    "timestamp": to_timestamp,
}
LENIENT_PARSERS: Parsers = {**STRICT_PARSERS, "integer": to_whole_number}

# Cheap prefilter that avoids running the parsers on most free text.
_STARTS_LIKE_NUMBER = r"\A\p{IsWhite_Space}*+[-+.\d]"


def is_typed(text: ColumnOrName) -> Column:
    """Check whether a string parses as a number or a date."""
    return isnotnull(to_number(text)) | isnotnull(to_timestamp(text))


def infer_types(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    parsers: Parsers = STRICT_PARSERS,
    min_match_ratio: float = 1.0,
) -> DataFrame:
    """Return each group's ``non_null`` count and the first type that parses at least ``min_match_ratio`` of its values."""
    is_candidate = rlike(value_col, lit(_STARTS_LIKE_NUMBER))
    match_counts = [
        count(when(is_candidate, parse(value_col))).alias(f"_{type_name}")
        for type_name, parse in parsers.items()
    ]
    counts_df = df.groupBy(*group_cols).agg(
        count(value_col).alias("non_null"), *match_counts
    )
    min_matches = greatest(col("non_null") * min_match_ratio, lit(1))
    inferred_type = coalesce(
        *(
            when(col(f"_{type_name}") >= min_matches, type_name)
            for type_name in parsers
        ),
        lit("text"),
    )
    return counts_df.select(
        *group_cols, "non_null", inferred_type.alias("inferred_type")
    )


def infer_column_types(
    df: DataFrame, parsers: Parsers = STRICT_PARSERS, min_match_ratio: float = 1.0
) -> dict[str, str]:
    """Return the inferred type of each column, omitting those that remain text. Triggers a full table scan."""
    types_df = infer_types(
        cells(df), ["column_name"], "column_value", parsers, min_match_ratio
    )
    return dict(
        types_df.filter("inferred_type <> 'text'")
        .select("column_name", "inferred_type")
        .collect()
    )


def apply_types(
    df: DataFrame, types: Mapping[str, str], parsers: Parsers = STRICT_PARSERS
) -> DataFrame:
    """Convert string columns to the types returned by :func:`infer_column_types`."""
    return df.withColumns(
        {name: parsers[type_name](quoted(name)) for name, type_name in types.items()}
    )
