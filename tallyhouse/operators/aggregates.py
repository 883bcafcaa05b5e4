"""Counts, averages, subtotals and deduplication by key. All use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    grouping,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    nullif,
    sort_array,
    struct,
    transform,
    try_add,
    try_divide,
    when,
)

from tallyhouse.functions.names import quoted
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import top_k_groups


def count_by(
    df: DataFrame,
    group_column: str,
    value_column: str,
    alias: str,
    dropna: bool = False,
) -> DataFrame:
    """Count the non-null values of ``value_column`` per group. Null keys form a group unless ``dropna`` is set."""
    filtered_df = df.filter(isnotnull(quoted(group_column))) if dropna else df
    return filtered_df.groupBy(quoted(group_column)).agg(
        count(quoted(value_column)).alias(alias)
    )


def count_rows(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(count("*").alias(alias))


def average(df: DataFrame, column: str, alias: str = "average") -> DataFrame:
    """Return a single row with the mean of the column's non-null values, or null if there are none."""
    return df.agg(avg(quoted(column)).alias(alias))


def table_stats(
    df: DataFrame,
    measure: str,
    group_column: str,
    k: int = 3,
    count_name: str = "row_count",
) -> DataFrame:
    """Return a single row with ``total_rows``, the ``average`` of ``measure`` and the ranked array ``top_groups``."""
    top_k_df = top_k_groups(df, group_column, k, count_name)
    sorted_groups = sort_array(
        collect_list(struct("place", quoted(group_column), count_name))
    )
    top_groups_df = top_k_df.agg(
        transform(sorted_groups, lambda group: group.dropFields("place"))
    )
    totals_df = df.agg(
        count("*").alias("total_rows"), avg(quoted(measure)).alias("average")
    )
    return totals_df.withColumn("top_groups", top_groups_df.scalar())


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *extra_aggs: Column,
    earliest: bool = False,
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (the first if ``earliest`` is set), plus any ``extra_aggs``."""
    value_columns = [name for name in df.columns if name not in keys]
    agg_func = min_by if earliest else max_by
    latest = agg_func(
        struct(*map(quoted, value_columns)), struct(*map(quoted, order_by))
    ).alias("_latest")
    deduplicated_df = df.groupBy(*map(quoted, keys)).agg(latest, *extra_aggs)
    original_columns = [
        quoted(name) if name in keys else f"_latest.{quoted(name)}"
        for name in df.columns
    ]
    return deduplicated_df.select(
        *original_columns, *map(quoted, deduplicated_df.columns[len(keys) + 1 :])
    )


def compute_subtotals(
    df: DataFrame, dimensions: Mapping[str, str], *aggregates: Column
) -> DataFrame:
    """Aggregate over the cube of ``dimensions``, a mapping from column name to label.

    ``grain`` concatenates the labels of the dimensions a row is grouped by, or is ``total`` for the grand total.
    It distinguishes a rolled-up dimension from a group whose value is actually null.
    """
    grain_labels = [
        when(grouping(column) == 0, label) for column, label in dimensions.items()
    ]
    cube_df = df.cube(*dimensions).agg(
        concat_ws("_", *grain_labels).alias("_labels"), *aggregates
    )
    grain = coalesce(nullif("_labels", lit("")), lit("total"))
    return cube_df.select(grain.alias("grain"), "*").drop("_labels")


def with_shares(
    counts_df: DataFrame, count_column: str, shares: Mapping[str, str]
) -> DataFrame:
    """Add each row's share of its group's total count. ``shares`` maps output columns to grouping columns."""
    result_df = counts_df
    for alias, group_column in shares.items():
        totals_df = counts_df.groupBy(quoted(group_column)).agg(
            F.sum(count_column).alias(alias)
        )
        result_df = join_lookup(result_df, totals_df, [group_column]).withColumn(
            alias, try_divide(count_column, alias)
        )
    return result_df


def with_previous_value(
    df: DataFrame, keys: Sequence[str], step_column: str, value_column: str, alias: str
) -> DataFrame:
    """Add the key's value at exactly ``step_column - 1``. Expects integer steps and one row per key and step.

    Each row is also emitted at the next step, and the copies are then aggregated. This scans the input once,
    where a self-join would scan it twice, and avoids a window over an entire group.
    """
    current_step = struct(col(step_column).alias("_step"), lit(True).alias("_own"))
    next_step = struct(
        try_add(step_column, lit(1)).alias("_step"), lit(False).alias("_own")
    )
    exploded_df = df.select("*", inline(array(current_step, next_step))).filter(
        "_own OR _step IS NOT NULL"
    )
    paired_df = exploded_df.groupBy(*keys, "_step").agg(
        F.max(when(col("_own"), struct(*map(quoted, df.columns)))).alias("_row"),
        F.max(when(~col("_own"), col(value_column))).alias(alias),
    )
    return paired_df.filter(isnotnull("_row")).select("_row.*", alias)
