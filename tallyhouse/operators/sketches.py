"""Approximate profiling with fixed-size sketches, in a single scan and without shuffling raw values.

Each scan task builds its own sketches. They are merged in two stages, because on a very large table a
single task would otherwise receive hundreds of thousands of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_arrays,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.names import quoted
from tallyhouse.operators.profiling import cells

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch that tracks m items has a count error of at most 3.5 / m of the row count.
_MAX_ERROR_FACTOR = 3.5

# A KLL sketch is exact up to this many values; beyond that its rank error is about 0.15%.
_QUANTILE_SKETCH_SIZE = 2048

_TASKS_PER_MERGE = 512


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into an HLL sketch that can be merged with ``hll_union_agg``.

    Values are hashed first, because the sketch supports few data types and ignores empty strings.
    """
    return hll_sketch_agg(
        when(isnotnull(quoted(column)), xxhash64(quoted(column))), _REGISTER_BITS
    )


def distinct_estimate(sketch_col: str, count_col: str) -> Column:
    """Return a sketch's distinct count estimate, capped at the exact value count in ``count_col``."""
    return least(hll_sketch_estimate(sketch_col), count_col).alias("distinct_estimate")


def approx_distinct(df: DataFrame) -> DataFrame:
    """Return the exact ``non_null`` count and the ``distinct_estimate`` for each column."""
    partial_sketches = df.groupBy(_merge_group_id()).agg(
        *(
            count(quoted(name)).alias(f"_values_{i}")
            for i, name in enumerate(df.columns)
        ),
        *(
            distinct_sketch(name).alias(f"_sketch_{i}")
            for i, name in enumerate(df.columns)
        ),
    )
    summaries = [
        struct(
            lit(name).alias("column_name"),
            zeroifnull(F.sum(f"_values_{i}")).alias("non_null"),
            hll_union_agg(f"_sketch_{i}").alias("_sketch"),
        )
        for i, name in enumerate(df.columns)
    ]
    sketches = partial_sketches.agg(array(*summaries).alias("_columns")).select(
        inline("_columns")
    )
    return sketches.select(
        "column_name", "non_null", distinct_estimate("_sketch", "non_null")
    )


def approx_frequent_values(df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return, per column, every value with a relative frequency of at least ``min_share``, and none below half that.

    The sketch is sized for an error well under a quarter of ``min_share``, and results are filtered at
    three quarters of it.
    """
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(_MAX_ERROR_FACTOR / (min_share / 6))
    sketches = _sketch_and_merge(
        cells(df),
        ["column_name"],
        expr(f"approx_top_k_accumulate(column_value, {max_tracked})"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(_sketch, {max_tracked}), {k}) AS _heaviest"
        ),
    )
    counts = sketches.select(
        "column_name",
        inline("_heaviest").alias("column_value", "count_estimate"),
        "non_null",
    )
    return counts.filter(col("count_estimate") >= col("non_null") * (min_share * 0.75))


def approx_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return ``value_count`` and ``estimate`` (an observed value) for each group, double column and percentile."""
    unpivoted_df = df.unpivot(
        list(groups), [quoted(name) for name in columns], "column_name", "_value"
    )
    sketches = _sketch_and_merge(
        unpivoted_df.filter(isnotnull("_value")),
        [*groups, "column_name"],
        expr(f"kll_sketch_agg_double(_value, {_QUANTILE_SKETCH_SIZE})"),
        expr("kll_merge_agg_double(_sketch) AS _sketch"),
    )
    estimates = kll_sketch_get_quantile_double(
        "_sketch", lit([p / 100 for p in percentiles])
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), estimates))
    exploded = sketches.select("*", by_percentile.alias("percent_point", "estimate"))
    return exploded.select(
        *groups,
        "column_name",
        "percent_point",
        col("non_null").alias("value_count"),
        "estimate",
    )


def _sketch_and_merge(
    df: DataFrame, groups: Sequence[str], sketch_agg: Column, merge_agg: Column
) -> DataFrame:
    """Build partial sketches as ``_sketch``, merge them per group with ``merge_agg`` and count rows as ``non_null``."""
    partials = df.groupBy(*groups, _merge_group_id()).agg(
        count("*").alias("_rows"), sketch_agg.alias("_sketch")
    )
    return partials.groupBy(*groups).agg(F.sum("_rows").alias("non_null"), merge_agg)


def _merge_group_id() -> Column:
    return expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE}")
