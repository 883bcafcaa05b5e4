"""Exact profiles of a table's columns and keys. Each profile covers all of its columns in the same scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    equal_null,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tallyhouse.functions.names import named, quoted
from tallyhouse.functions.numbers import percent
from tallyhouse.operators.checks import find_key_violations
from tallyhouse.operators.cleaning import TIME_TYPES
from tallyhouse.operators.joins import join_lookup, build_bloom_predicate
from tallyhouse.operators.ranking import top_k, top_k_groups
from tallyhouse.sources.scratch import materialize

# Maximum rows per key to compare in a single task. Matches Spark's default in-memory window buffer threshold.
_MOST_ROWS_TOGETHER = 4096


def cells(df: DataFrame) -> DataFrame:
    """Unpivot a table to one row per non-null value, with ``column_name`` and a string ``column_value``."""
    string_df = df.withColumns(
        {
            name: named(name).cast("string")
            for name, dtype in df.dtypes
            if dtype != "string"
        }
    )
    return string_df.unpivot([], None, "column_name", "column_value").filter(
        isnotnull("column_value")
    )


def profile_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``column_count``."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, data type, datetime flag, row count, non-null count, min and max.

    Min and max are returned as strings, and only for numeric and datetime columns.
    """

    def build_column_profile(position: int, name: str, dtype: str) -> Column:
        has_min_max = dtype in TIME_TYPES or isinstance(
            df.schema[name].dataType, NumericType
        )
        min_max = (
            (F.min(quoted(name)), F.max(quoted(name)))
            if has_min_max
            else (lit(None), lit(None))
        )
        metadata_cols = map(lit, (name, position, dtype, dtype in TIME_TYPES))
        return struct(*metadata_cols, row_count, count(quoted(name)), *min_max).cast(
            profile_schema
        )

    row_count = count("*")
    profile_schema = (
        "struct<column_name: string, col_position: int, data_type: string, is_datetime: boolean,"
        " row_count: bigint, non_null: bigint, min_value: string, max_value: string>"
    )
    profiles = [
        build_column_profile(position, *column)
        for position, column in enumerate(df.dtypes, 1)
    ]
    return df.agg(array(*profiles).alias("_columns")).select(inline("_columns"))


def profile_min_max(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with ``min_NAME`` and ``max_NAME`` for each column, preserving the column's type."""
    agg_funcs = {"min": F.min, "max": F.max}
    return df.agg(
        *(
            agg_func(quoted(name)).alias(f"{prefix}_{name}")
            for name in columns
            for prefix, agg_func in agg_funcs.items()
        )
    )


def count_nulls(
    df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` and ``null_count`` per group and ``column_name``."""
    non_null_counts = create_map(
        *(expr for name in columns for expr in (lit(name), count(quoted(name))))
    )
    counts_df = df.groupBy(*groups).agg(
        count("*").alias("row_count"), non_null_counts.alias("_filled")
    )
    exploded_df = counts_df.select(
        "*", explode("_filled").alias("column_name", "_values")
    )
    return exploded_df.selectExpr(
        *groups, "column_name", "row_count", "row_count - _values AS null_count"
    )


def profile_null_rates(df: DataFrame, top_n: int = 25) -> DataFrame:
    """Return the columns with the most nulls, ranked by exact count in ``place``, with ``null_percent`` to two decimals."""
    ranked_df = top_k(
        count_nulls(df, df.columns), [desc("null_count"), asc("column_name")], top_n
    )
    null_percent = percent(col("null_count"), col("row_count"), places=2)
    return ranked_df.select("column_name", "place", null_percent.alias("null_percent"))


def probe_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Report whether each name exactly matches a column and, if so, that column's ``null_percent``."""
    row_count = count("*")

    def probe_column(name: str) -> Column:
        is_present = name in df.columns
        null_count = (
            count_if(isnull(quoted(name))) if is_present else lit(None).cast("bigint")
        )
        return struct(
            lit(name).alias("column_name"),
            lit(is_present).alias("is_present"),
            percent(null_count, row_count, places=2).alias("null_percent"),
        )

    return df.agg(array(*map(probe_column, names)).alias("_probes")).select(
        inline("_probes")
    )


def profile_value_counts(df: DataFrame, column: str, top_n: int = 15) -> DataFrame:
    """Return the most frequent non-null values of a column."""
    return top_k_groups(df.filter(isnotnull(quoted(column))), column, top_n)


def profile_frequent_values(df: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the most frequent non-null values of every column, as strings."""
    counts_df = (
        cells(df)
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("row_count"))
    )
    return top_k(
        counts_df, [desc("row_count"), asc("column_value")], top_n, ["column_name"]
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and ``column_value`` for a table of string columns.

    Every column gets a row for null, even with a count of 0, so that no column is missing from a profile.
    """
    unpivoted_df = df.unpivot([], None, "column_name", "column_value").withColumn(
        "_rows", lit(1)
    )
    null_placeholders_df = df.sparkSession.sql("SELECT 0 AS _rows").withColumn(
        "column_name", explode(lit(df.columns))
    )
    grouped = unpivoted_df.unionByName(
        null_placeholders_df, allowMissingColumns=True
    ).groupBy("column_name", "column_value")
    return grouped.agg(F.sum("_rows").alias("row_count"))


def profile_key_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return one row with the distinct key count, row count and their difference. Null keys count as duplicates."""
    counts_df = df.agg(
        count_distinct(quoted(key)).alias("distinct_ids"), count("*").alias("row_count")
    )
    return counts_df.selectExpr("*", "row_count - distinct_ids AS duplicate_rows")


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return the row count, distinct row count and differing columns for each duplicated non-null key.

    Duplicate keys are found from the key column alone, and a size-capped Bloom filter drops most other rows during
    the scan. The remaining rows are shuffled once by key, except for those of hot keys, which are spread across tasks.
    """
    duplicate_keys_df = (
        find_key_violations(df, [key])
        .filter("violation = 'repeated_key'")
        .select(quoted(key), "row_count")
    )
    duplicate_keys_df = materialize(duplicate_keys_df, "keys")
    hot_keys_df = materialize(
        duplicate_keys_df.filter(col("row_count") > _MOST_ROWS_TOGETHER).select(
            quoted(key)
        ),
        "hot-keys",
    )
    candidates_df = df.filter(
        isnotnull(quoted(key))
        & build_bloom_predicate(duplicate_keys_df, xxhash64(quoted(key)))
    )
    non_skewed_df, skewed_df = (
        join_lookup(candidates_df, hot_keys_df, [key], how)
        for how in ("left_anti", "left_semi")
    )
    return _conflicts_by_neighbours(non_skewed_df, key).union(
        _find_conflicts_by_min_max(skewed_df, key)
    )


def _conflicts_by_neighbours(rows: DataFrame, key: str) -> DataFrame:
    """Find conflicts by sorting each key's rows and comparing each with the previous one. Single-row keys are dropped.

    Totals are also computed with window functions and taken from each key's second row, because a ``groupBy`` would
    hold hash tables in memory alongside the sort.
    """
    value_cols = [name for name in rows.columns if name != key]
    key_window = Window.partitionBy(quoted(key))
    ordered_window = key_window.orderBy(*map(quoted, rows.columns))
    change_flags = [
        (~equal_null(named(name), lag(quoted(name)).over(ordered_window))).alias(name)
        for name in value_cols
    ]
    changes_df = rows.select(
        quoted(key), *change_flags, row_number().over(ordered_window).alias("_place")
    ).filter("_place > 1")
    has_change = array_contains(array(lit(False), *map(quoted, value_cols)), True)
    differing_cols = [
        when(bool_or(quoted(name)).over(key_window), name) for name in value_cols
    ]
    totals_df = changes_df.select(
        quoted(key),
        "_place",
        (count("*").over(key_window) + 1).alias("row_count"),
        (count_if(has_change).over(key_window) + 1).alias("variant_count"),
        concat_ws(",", *differing_cols).alias("differing_columns"),
    )
    return totals_df.filter("_place = 2").drop("_place")


def _find_conflicts_by_min_max(rows: DataFrame, key: str) -> DataFrame:
    """Find conflicts among duplicate keys without shuffling all of a key's rows to one task.

    A column differs if its min and max differ or if it is null in only some rows. This check uses constant memory
    regardless of the row count.
    """
    variants_df = rows.groupBy(*map(quoted, rows.columns)).agg(
        count("*").alias("_rows")
    )
    variant_count = count("*")

    def get_name_if_differing(name: str) -> Column:
        is_partially_null = count(quoted(name)).between(1, variant_count - 1)
        return when(
            (F.min(quoted(name)) != F.max(quoted(name))) | is_partially_null, name
        )

    return variants_df.groupBy(quoted(key)).agg(
        F.sum("_rows").alias("row_count"),
        variant_count.alias("variant_count"),
        concat_ws(
            ",", *(get_name_if_differing(name) for name in rows.columns if name != key)
        ).alias("differing_columns"),
    )
