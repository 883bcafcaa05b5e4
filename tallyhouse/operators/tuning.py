"""Performance helpers that change the query plan without changing its results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    inline,
    spark_partition_id,
    struct,
    try_divide,
    zeroifnull,
)

# The default of spark.sql.files.openCostInBytes, below which Spark does not split a file.
_SMALLEST_SPLIT_BYTES = 4 * 2**20

# At this many input bytes per core, no row group or single row is large enough to cause a straggler task.
_PLENTY_BYTES = 256 * 2**20


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines an ordinary column's expression into every filter and lambda that references it,
    which would parse a document repeatedly. Wrapping the expressions in a generator prevents this.
    """
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total input size as reported by ``explain("cost")``. Unknown sizes are treated as very large."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )


def repartition_if_small(
    df: DataFrame, *keys: str, uneven_rows: bool = False
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large tables are never shuffled.

    A compressed file of a few megabytes is read by a single task regardless of its row count, as is each row
    group of a larger file. A medium-sized input is therefore repartitioned if one task would get more than
    twice its share of the rows, or if ``uneven_rows`` marks row sizes as skewed, as when rows hold whole files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    bytes_per_core = estimate_input_bytes(df) // num_cores
    if bytes_per_core >= _PLENTY_BYTES:
        return df
    if (
        bytes_per_core < _SMALLEST_SPLIT_BYTES
        or uneven_rows
        or _estimate_largest_task_share(df) > 2 / num_cores
    ):
        return df.repartition(num_cores, *keys)
    return df


def _estimate_largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition. For Parquet input, only the footers are read."""
    partition_counts = df.groupBy(spark_partition_id()).count()
    return partition_counts.agg(
        zeroifnull(try_divide(F.max("count"), F.sum("count")))
    ).first()[0]
