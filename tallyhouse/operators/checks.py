"""Data quality checks at the row, key and table level."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from tallyhouse.functions.names import named, quoted


class KeyViolationError(ValueError):
    """Raised when rows about to be written have a null or duplicate key."""


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the rules whose failure condition is true, in order, or null if none."""
    return nullif(
        concat_ws(",", *(when(is_failed, name) for name, is_failed in rules.items())),
        lit(""),
    )


def missing_fields(fields: Sequence[str], string_fields: Sequence[str]) -> Column:
    """Return the required fields that are null or empty strings, formatted as in :func:`failed_rules`.

    Zero, negative numbers and whitespace-only strings do not count as missing.
    """
    values = {name: quoted(name) for name in fields}
    values |= {
        name: nullif(quoted(name), lit("")) for name in fields if name in string_fields
    }
    return failed_rules({name: isnull(value) for name, value in values.items()})


def validate_required_fields(
    df: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid DataFrames. Invalid rows list their missing fields in ``missing_names``."""
    missing = missing_fields(
        fields, [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return df.filter(isnull(missing)), df.filter(isnotnull(missing)).withColumn(
        "missing_names", missing
    )


def is_out_of_range(column: str, low: float, high: float) -> Column:
    """Return whether a value is outside the inclusive bounds. Nulls yield null and never count as violations."""
    return ~named(column).between(low, high)


def check_range(column: str, low: float, high: float) -> Column:
    """Build a check for :func:`run_checks` that counts values outside the inclusive bounds."""
    return count_if(is_out_of_range(column, low, high))


def check_totals(group_column: str, value_column: str) -> Column:
    """Build a check for :func:`run_checks` that reconciles the counts per non-null group with the total row count.

    The difference equals the number of rows where either column is null, so no grouping is needed.
    """
    return count_if(isnull(quoted(group_column)) | isnull(quoted(value_column)))


def check_has_rows() -> Column:
    """Build a check for :func:`run_checks` that reports one violation if the table is empty."""
    return when(count("*") == 0, 1).otherwise(0)


def run_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Evaluate violation-count aggregates in one scan and return ``check_name``, ``violations`` and ``passed``."""
    counts_df = df.agg(
        *(violations.cast("bigint").alias(name) for name, violations in checks.items())
    )
    results_df = counts_df.unpivot(
        [], [quoted(name) for name in checks], "check_name", "violations"
    )
    return results_df.withColumn("passed", col("violations") == 0)


def find_key_violations(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys and keys containing a null, with ``row_count``, any ``extra_aggs`` and ``violation``."""
    has_null_key = array_contains(array(*(isnull(quoted(key)) for key in keys)), True)
    violation = when(has_null_key, "null_key").when(
        col("row_count") > 1, "repeated_key"
    )
    counts_df = df.groupBy(*map(quoted, keys)).agg(
        count("*").alias("row_count"), *extra_aggs
    )
    return counts_df.withColumn("violation", violation).filter(isnotnull("violation"))


def enforce_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`KeyViolationError` with a sample of the null or duplicate keys."""
    violations = find_key_violations(df, keys).take(5)
    if violations:
        raise KeyViolationError(
            f"{list(keys)} is not a key, for example: {[row.asDict() for row in violations]}"
        )
    return df
