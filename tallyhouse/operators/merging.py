"""Change detection and merges between a keyed table and a new snapshot of its data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, isnull, lit, struct, when

from tallyhouse.functions.dates import DateTimeLike, timestamp_literal
from tallyhouse.functions.names import quoted
from tallyhouse.operators.joins import join_lookup


def add_lineage_columns(
    df: DataFrame, vintage: Column | str, loaded_at: DateTimeLike | None = None
) -> DataFrame:
    """Add ``source_vintage``, from a literal or a column, and a constant ``loaded_at`` that defaults to now."""
    return df.withColumns(
        {
            "source_vintage": lit(vintage).cast("string"),
            "loaded_at": timestamp_literal(loaded_at),
        }
    )


def filter_new_keys(
    incoming_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in the target. Assumes unique keys in both DataFrames."""
    return incoming_df.join(
        target_df.select(*map(quoted, keys)), list(keys), "left_anti"
    )


def upsert(
    target_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert incoming rows into the target by key. Incoming values overwrite existing ones, even when null."""
    return filter_new_keys(target_df, incoming_df, keys).unionByName(incoming_df)


def replace_groups(
    target_df: DataFrame, incoming_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Overwrite the groups present in the incoming data and keep the target's other groups."""
    retained_df = join_lookup(
        target_df,
        incoming_df.select(*map(quoted, group_cols)).distinct(),
        group_cols,
        "left_anti",
    )
    return retained_df.unionByName(incoming_df)


def compare_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Diff two snapshots by key, returning ``old_NAME`` and ``new_NAME`` per value column and a ``change_kind``.

    ``change_kind`` is ``added``, ``removed``, ``unchanged`` or ``revised``. A key whose values are all null
    still counts as present, and values are compared with null-safe equality.
    """

    def pack_values(snapshot_df: DataFrame, side: str) -> DataFrame:
        return snapshot_df.select(
            *map(quoted, keys), struct(*map(quoted, value_cols)).alias(f"_{side}")
        )

    change_kind = (
        when(isnull("_old"), "added")
        .when(isnull("_new"), "removed")
        .when(equal_null("_old", "_new"), "unchanged")
        .otherwise("revised")
    )
    comparison_cols = [
        col(f"_{side}")[name].alias(f"{side}_{name}")
        for name in value_cols
        for side in ("old", "new")
    ]
    joined_df = pack_values(old_df, "old").join(
        pack_values(new_df, "new"), list(keys), "full_outer"
    )
    return joined_df.select(
        *map(quoted, keys), *comparison_cols, change_kind.alias("change_kind")
    )


def get_changed_rows(
    incoming_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the incoming rows that would change the target, with a ``change_kind`` of ``added`` or ``revised``."""
    value_struct = struct(*map(quoted, value_cols))
    joined_df = incoming_df.join(
        target_df.select(*map(quoted, keys), value_struct.alias("_stored")),
        list(keys),
        "left",
    )
    change_kind = when(isnull("_stored"), "added").otherwise("revised")
    return (
        joined_df.filter(~equal_null(value_struct, "_stored"))
        .withColumn("change_kind", change_kind)
        .drop("_stored")
    )
