"""Sorting and offset/limit pagination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from tallyhouse.functions.names import named, quoted
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.numbering import assign_row_id

# Pages up to this depth use a per-task top-N; deeper pages use distributed row numbering.
SHALLOW_PAGE_ROWS = 1_000


def is_shallow_page(offset: int, limit: int | None) -> bool:
    """Check whether a page ends within the first :data:`SHALLOW_PAGE_ROWS` rows."""
    return limit is not None and offset + limit <= SHALLOW_PAGE_ROWS


def paginate(
    df: DataFrame, order_by: Sequence[str], offset: int = 0, limit: int | None = None
) -> DataFrame:
    """Skip ``offset`` rows and return the next ``limit``, or all the rest. ``order_by`` must form a unique key.

    Spark's built-in offset collects every row up to the end of the page in one task, so it is used only for
    shallow pages. The result is not guaranteed to be ordered; sort it when writing.
    """
    if offset < 0:
        raise ValueError(f"offset is negative: {offset}")
    if limit is not None and limit < 0:
        raise ValueError(f"limit is negative: {limit}")
    if is_shallow_page(offset, limit):
        return (
            fetch_ordered(
                _filter_to_key_bound(df, order_by[0], offset + limit), order_by
            )
            .offset(offset)
            .limit(limit)
        )
    if limit is None and offset <= SHALLOW_PAGE_ROWS:
        skipped_keys_df = fetch_ordered(
            df.select(*map(quoted, order_by)), order_by
        ).limit(offset)
        return join_lookup(df, skipped_keys_df, order_by, "left_anti") if offset else df
    index_in_page = col("_row") - offset
    remaining_df = assign_row_id(df, order_by, "_row").filter(index_in_page >= 0)
    return (
        remaining_df if limit is None else remaining_df.filter(index_in_page < limit)
    ).drop("_row")


def limit_rows(df: DataFrame, order_by: Sequence[str], limit: int = 100) -> DataFrame:
    """Return the first ``limit`` rows in the given order."""
    return paginate(df, order_by, limit=limit)


def fetch_ordered(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return all rows in ascending order, using a range-partitioned sort."""
    return df.orderBy(*map(quoted, order_by))


def _filter_to_key_bound(df: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Drop the rows whose key exceeds the largest key among the first ``num_rows`` in sort order.

    The bound is computed from the key column alone and then pushed down to the scan, which skips row groups
    that start above it. This avoids decoding an entire wide table for one page.
    """
    if df.columns == [key]:
        return df
    upper_bound = (
        fetch_ordered(df.select(quoted(key)), [key])
        .limit(num_rows)
        .agg(F.max(quoted(key)))
        .scalar()
    )
    return df.filter((named(key) <= upper_bound) | isnull(named(key)))
