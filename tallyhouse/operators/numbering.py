"""Consecutive row numbers and running totals without sorting a whole table or group in a single task.

Both range-partition the rows by sort key, compute a subtotal per partition, and add the total of the
preceding partitions as an offset to the cumulative value within each partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import IntegralType

from tallyhouse.functions.names import named, quoted
from tallyhouse.sources.scratch import checkpoint_partitions

# monotonically_increasing_id stores the row index within the partition in this many low bits.
_ROW_INDEX_BITS = 33

# Smaller range partitions are merged, so that a small table is not written as hundreds of files.
MIN_SLICE_ROWS = 4096


def assign_row_id(
    df: DataFrame, order_by: Sequence[str], id_col: str = "id", start: int = 0
) -> DataFrame:
    """Assign consecutive ids in ascending order of ``order_by``, whose columns must form a unique key.

    Ids are deterministic: they depend only on the key values, not on partitioning or task retries. The result
    is sorted, so each output file holds one contiguous range of ids.
    """
    if len(order_by) == 1 and isinstance(df.schema[order_by[0]].dataType, IntegralType):
        partitioned_df = _range_partition_by_position(df, order_by[0])
    else:
        partitioned_df = _range_partition_by_key(df, order_by)
    return partitioned_df.select(
        *map(quoted, df.columns),
        (col("_earlier") + col("_place") + start).alias(id_col),
    )


def get_rows_at_positions(
    df: DataFrame, position_col: str, positions: Sequence[int], id_col: str = "id"
) -> DataFrame:
    """Return the rows at a small set of positions, with the ids that :func:`assign_row_id` would assign.

    A row's id is the number of lower positions. Counting those reads only the position column and shuffles no data rows.
    """
    bounds = sorted(positions)
    prefix_df = df.filter(
        (named(position_col) <= max(bounds, default=0)) | isnull(named(position_col))
    )
    partition_sizes = dict(
        _with_range_partition_id(prefix_df, position_col, bounds)
        .groupBy("_slice")
        .count()
        .collect()
    )
    ids = _integer_array(
        list(
            accumulate(
                partition_sizes.get(partition_id, 0)
                for partition_id in range(len(bounds))
            )
        )
    )
    matched_df = _with_range_partition_id(
        df.filter(named(position_col).isin(bounds)), position_col, bounds
    )
    return matched_df.select(
        *map(quoted, df.columns), get(ids, col("_slice") - 1).alias(id_col)
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: str, weight_col: str
) -> DataFrame:
    """Add each row's ``running_total`` of ``weight_col`` within its group, and the ``group_total``.

    A large group can span multiple range partitions. Null is treated as a regular group key.
    """
    keys = ["_group", "_slice"]
    partitioned_df = _materialize_partitions(
        df.repartitionByRange(*group_cols, order_by)
    ).withColumn("_group", struct(*group_cols))
    subtotals_df = partitioned_df.groupBy(*keys).agg(F.sum(weight_col).alias("count"))
    offsets_df = subtotals_df.select(
        *keys,
        _partition_offset("_group"),
        F.sum("count").over(Window.partitionBy("_group")).alias("group_total"),
    )
    partition_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("_earlier") + F.sum(weight_col).over(partition_window)
    return (
        partitioned_df.join(offsets_df, keys)
        .withColumn("running_total", running_total)
        .drop(*keys, "_earlier")
    )


def _range_partition_by_position(df: DataFrame, position_col: str) -> DataFrame:
    """Range-partition using bounds and sizes from the position column alone, with one row shuffle and no checkpoint."""
    bounds, offsets = _compute_partition_bounds(df, position_col)
    partitioned_df = _with_range_partition_id(df, position_col, bounds).repartitionById(
        len(bounds) + 1, "_slice"
    )
    partition_offset = get(_integer_array([0, *offsets]), "_slice")
    sorted_df = partitioned_df.sortWithinPartitions(quoted(position_col))
    return sorted_df.withColumns(
        {"_place": _row_index_in_partition(), "_earlier": partition_offset}
    )


def _compute_partition_bounds(
    df: DataFrame, position_col: str
) -> tuple[list[int], list[int]]:
    """Return the lower bound and row offset of every range partition except the first."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.select(quoted(position_col)).repartitionByRange(
        num_partitions, quoted(position_col)
    )
    partition_stats_df = partitioned_df.groupBy(spark_partition_id()).agg(
        F.min(quoted(position_col)), count("*")
    )
    bounds, offsets, total_rows = [], [0], 0
    for _, min_position, row_count in sorted(partition_stats_df.collect()):
        if total_rows - offsets[-1] >= MIN_SLICE_ROWS:
            bounds.append(min_position)
            offsets.append(total_rows)
        total_rows += row_count
    return bounds, offsets[1:]


def _range_partition_by_key(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    sort_cols = [quoted(name) for name in order_by]
    sorted_df = _materialize_partitions(
        df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    )
    indexed_df = sorted_df.withColumn("_place", _row_index_in_partition())
    offsets_df = (
        indexed_df.groupBy("_slice").count().select("_slice", _partition_offset())
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of table size.
    return indexed_df.join(broadcast(offsets_df), "_slice")


def _with_range_partition_id(
    df: DataFrame, position_col: str, bounds: Sequence[int]
) -> DataFrame:
    """Add ``_slice``, the number of ascending ``bounds`` at or below the position, using binary search."""
    result_df = df.withColumn("_slice", lit(0))
    for power in reversed(range(len(bounds).bit_length())):
        candidate_id = col("_slice") + 2**power
        reaches_bound = try_element_at(_integer_array(bounds), candidate_id) <= named(
            position_col
        )
        result_df = result_df.withColumn(
            "_slice", when(reaches_bound, candidate_id).otherwise(col("_slice"))
        )
    return result_df


def _integer_array(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})").cast("array<bigint>")


def _materialize_partitions(partitioned_df: DataFrame) -> DataFrame:
    """Add partition ids and checkpoint, because range bounds are sampled and can differ between evaluations."""
    return checkpoint_partitions(
        partitioned_df.withColumn("_slice", spark_partition_id())
    )


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)


def _partition_offset(*group_cols: str) -> Column:
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("count").over(preceding_window), lit(0)).alias("_earlier")
