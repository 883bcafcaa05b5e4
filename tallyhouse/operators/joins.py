"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_or,
    call_function,
    col,
    collect_list,
    expr,
    get,
    last,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    zeroifnull,
)

from tallyhouse.functions.names import quoted

# The Bloom filter uses one 64-bit word per row up to this cap. Additional rows only raise the false positive rate.
_MOST_FILTER_WORDS = 2**21


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with one row per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small enough and otherwise splits skewed partitions across
    tasks. However, it skips skew handling when a join shares its partitioning with an upstream or downstream
    aggregation. A null-safe join partitions on derived expressions, so its partitioning is never shared.
    """
    key_aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    join_condition = expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def join_by_id(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a single integer key. Faster than :func:`join_lookup`, but null keys never match.

    Joining on the bitwise complement also gives the join its own partitioning, while the join key still fits
    in a single machine word.
    """
    join_condition = expr(f"~{quoted(key)} = ~_lookup_id")
    return rows.join(
        lookup_df.withColumnRenamed(key, "_lookup_id"), join_condition, how
    ).drop("_lookup_id")


def build_bloom_predicate(rows: DataFrame, key_hash: Column) -> Column:
    """Build a Bloom filter predicate on a 64-bit hash that matches all of ``rows``, with about 0.1% false positives.

    Use it to prefilter a large table map-side, so that a subsequent exact join shuffles little data.
    """
    num_words = min(rows.count() + 1, _MOST_FILTER_WORDS)
    word_index = pmod(shiftright(key_hash, 12), num_words)
    one = lit(1).cast("bigint")
    first_bit, second_bit = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    bit_mask = call_function("shiftleft", one, first_bit).bitwiseOR(
        call_function("shiftleft", one, second_bit)
    )
    words_df = rows.groupBy(word_index.alias("id")).agg(bit_or(bit_mask).alias("bits"))
    sorted_words = sort_array(
        collect_list(struct("id", zeroifnull("bits").alias("bits")))
    )["bits"]
    bloom_filter = (
        rows.sparkSession.range(num_words)
        .join(words_df, "id", "left")
        .agg(sorted_words)
        .scalar()
    )
    return get(bloom_filter, word_index.cast("int")).bitwiseAND(bit_mask) == bit_mask


def asof_join(
    left_df: DataFrame,
    releases_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    release_date_col: str,
) -> DataFrame:
    """Join each left row to the latest release for its key on or before its date, or to nulls if there is none.

    ``date_col`` and ``release_date_col`` are date columns. The distinct lookup dates are unioned with the
    releases, so a key's window has at most two rows per calendar day regardless of how often the key occurs,
    and left rows are never joined to all of their key's releases.
    """
    release_cols = [
        release_date_col,
        *(
            name
            for name in releases_df.columns
            if name not in (*keys, release_date_col)
        ),
    ]
    daily_releases_df = releases_df.groupBy(
        *keys, col(release_date_col).alias(date_col)
    ).agg(F.max(struct(*release_cols)).alias("_release"))
    lookup_dates_df = (
        left_df.select(*keys, date_col)
        .dropna()
        .distinct()
        .withColumn("_asked", lit(True))
    )
    forward_fill_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, asc_nulls_first("_asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_releases_df = (
        daily_releases_df.unionByName(lookup_dates_df, allowMissingColumns=True)
        .withColumn(
            "_release", last("_release", ignorenulls=True).over(forward_fill_window)
        )
        .filter("_asked")
        .select(*keys, date_col, "_release.*")
    )
    return join_lookup(left_df, latest_releases_df, [*keys, date_col], "left")
