"""Load a snapshot into a keyed table by append, truncate-and-reload or upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.checks import enforce_primary_key
from tallyhouse.operators.merging import filter_new_keys, replace_groups, upsert
from tallyhouse.sources.tables import Table, conform_to_schema

LOAD_METHODS = ("append", "trunc", "inc")


def require_method(method: str) -> str:
    """Return ``method`` if it is a supported load method, otherwise raise ``ValueError``."""
    if method not in LOAD_METHODS:
        raise ValueError(
            f"{method!r} is no load method; choose from {list(LOAD_METHODS)}"
        )
    return method


def load_into_table(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    method: str,
    groups: Sequence[str] = (),
    check_keys: bool = True,
) -> DataFrame:
    """Load rows into a keyed table, preserving its schema, and return the full updated table.

    ``append`` inserts rows with new keys. ``trunc`` overwrites each group present in the source, or the whole
    table if ``groups`` is empty. ``inc`` upserts and never deletes. Only ``append`` avoids rewriting the
    table. All methods are idempotent, and a failed load leaves the table unchanged.

    Null or duplicate source keys raise an error. Pass ``check_keys=False`` if they have already been validated.
    """
    require_method(method)
    target_df = table.read() if table.exists() else None
    if target_df is not None:
        source_df = conform_to_schema(source_df, target_df.schema)
    if check_keys:
        enforce_primary_key(source_df, keys)
    if target_df is None:
        return table.replace(source_df)
    if method == "trunc":
        return table.replace(
            replace_groups(target_df, source_df, groups) if groups else source_df
        )
    if method == "inc":
        return table.replace(
            conform_to_schema(upsert(target_df, source_df, keys), target_df.schema)
        )
    table.append(filter_new_keys(source_df, target_df, keys))
    return table.read()
