"""Top-k selection and sampling, globally or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    least,
    lit,
    row_number,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.names import quoted
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize

_CANDIDATES_PER_DRAW = 20


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, globally or per group, with their 1-based rank in ``place``.

    Each map task emits only its local top ``k`` rows per group, so skewed groups are pruned before the shuffle.
    For grouped input, Spark applies this for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    candidates = df if groups else df.orderBy(*order_by).limit(k)
    rank = row_number().over(
        Window.partitionBy(*map(quoted, groups)).orderBy(*order_by)
    )
    other_cols = [name for name in df.columns if name not in groups]
    ranked_df = candidates.select(
        *map(quoted, groups), rank.alias("place"), *map(quoted, other_cols)
    )
    return ranked_df.filter(col("place") <= k)


def top_k_groups(
    df: DataFrame, column: str, k: int = 3, count_name: str = "row_count"
) -> DataFrame:
    """Return the ``k`` most frequent values, including null. Ties are broken in ascending order, nulls last."""
    counts = df.groupBy(quoted(column)).agg(count("*").alias(count_name))
    return top_k(counts, [desc(count_name), asc_nulls_last(quoted(column))], k)


def tail_summary(
    df: DataFrame,
    key: str,
    groups: Sequence[str] = (),
    rows: int = 5,
    count_name: str = "row_count",
) -> DataFrame:
    """Return the rows with the highest keys in key order, with the total row count, globally or per group."""
    tail_df = top_k(df, [desc(quoted(key))], rows, groups).drop("place")
    counts = df.groupBy(*map(quoted, groups)).agg(count("*").alias(count_name))
    summary_df = (
        join_lookup(tail_df, counts, groups)
        if groups
        else tail_df.withColumn(count_name, counts.scalar())
    )
    return summary_df.orderBy(*map(quoted, [*groups, key]))


def stratified_sample(
    df: DataFrame, groups: Sequence[str], row_key: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, adding a 1-based ``draw_no`` and ``group_rows``.

    Selects the rows whose unique ``row_key`` has the lowest seeded hash, so the sample is uniform and
    independent of partitioning and retries. Rows are prefiltered by a hash threshold to reduce sorting; if
    that leaves any group with too few rows, the sample is recomputed from the full input.
    """
    group_sizes = materialize(
        df.groupBy(*map(quoted, groups)).agg(count("*").alias("group_rows")), "sizes"
    )
    joined_df = join_lookup(df, group_sizes, groups)
    row_hash = xxhash64(lit(seed), quoted(row_key))

    def take_sample(rows: DataFrame) -> DataFrame:
        return top_k(
            rows, [row_hash, asc(quoted(row_key))], size, groups
        ).withColumnRenamed("place", "draw_no")

    expected_rank = (row_hash / 2.0**64 + 0.5) * col("group_rows")
    sample_df = materialize(
        take_sample(
            joined_df.filter(expected_rank <= _CANDIDATES_PER_DRAW * (size + 1))
        ),
        "sample",
    )
    [expected_count] = group_sizes.agg(
        zeroifnull(F.sum(least("group_rows", lit(size))))
    ).first()
    return sample_df if sample_df.count() == expected_count else take_sample(joined_df)
