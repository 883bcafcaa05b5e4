"""Exact order statistics per group.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module builds a
histogram first and computes cumulative counts across range partitions instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, isnotnull, when

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.numbering import with_running_total
from tallyhouse.sources.scratch import materialize


def order_statistics(
    df: DataFrame,
    groups: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Select values by their 1-based rank among each group's non-null values in ascending order.

    ``rank_fns`` maps each output column to a function that takes the value count and returns the target rank.
    """
    histogram = (
        df.filter(isnotnull(value_col))
        .groupBy(*groups, value_col)
        .agg(count("*").alias("_rows"))
    )
    running_total = col("running_total")
    group_total = col("group_total")
    value = col(value_col)
    agg_exprs = [
        F.min(when(running_total >= fn(group_total), value)).alias(name)
        for name, fn in rank_fns.items()
    ]
    return (
        with_running_total(histogram, groups, value_col, "_rows")
        .groupBy(*groups)
        .agg(*agg_exprs)
    )


def exact_median(
    df: DataFrame, groups: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of each group with a non-null value, averaging the two middle values for even counts."""
    middle_ranks = {"_low": lambda n: ceil(n / 2), "_high": lambda n: floor(n / 2) + 1}
    middle_values = order_statistics(df, groups, value_col, middle_ranks)
    return middle_values.select(
        *groups, (col("_low") / 2 + col("_high") / 2).alias(output_col)
    )


def find_iqr_outliers(
    df: DataFrame,
    groups: Sequence[str],
    value_col: str,
    iqr_multiplier: float = 1.5,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return the rows outside their group's Tukey fences, with both quartiles and the outlier's ``side``.

    The fences lie ``iqr_multiplier`` interquartile ranges beyond the quartiles. A value within ``tolerance`` of
    a fence is not an outlier, which prevents false positives from floating-point error.
    """
    quartile_ranks = {
        "lower_quartile": lambda n: ceil(n / 4),
        "upper_quartile": lambda n: ceil(n * 3 / 4),
    }
    lower = col("lower_quartile")
    upper = col("upper_quartile")
    value = col(value_col)
    margin = (upper - lower) * iqr_multiplier
    side = when(lower - margin - value > tolerance, "low")
    side = side.when(value - (upper + margin) > tolerance, "high")
    # Materialize the quartiles so their size is known and they can be broadcast when there are few groups.
    quartiles = materialize(
        order_statistics(df, groups, value_col, quartile_ranks), "quartiles"
    )
    joined_df = join_lookup(df, quartiles, groups)
    return joined_df.withColumn("side", side).filter(isnotnull("side"))
