"""Load the current vintages into the series tables by append, full reload or upsert.

Each load writes a ``TABLE_report`` with one row per series, giving the vintage loaded or the reason it was skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tallyhouse.functions.dates import DateTimeLike, as_datetime
from tallyhouse.operators.merging import (
    get_changed_rows,
    compare_snapshots,
    add_lineage_columns,
)
from tallyhouse.operators.numbering import assign_row_id
from tallyhouse.operators.ranking import tail_summary
from tallyhouse.plans.prices.vintages import KEY, SERIES_SCHEMA, Snapshot, VintageSource
from tallyhouse.session import run_concurrently
from tallyhouse.sources.loading import load_into_table, require_method
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import Table, Warehouse

# Each load method writes to its own table.
TABLE_BY_METHOD = {"append": "cpi_append", "trunc": "cpi_trunc", "inc": "cpi_inc"}
INITIAL_REPORT_TABLE = "cpi_initial_report"
INITIAL_PULL_DATE = "2024-01-15"


@dataclass(frozen=True)
class LoadResult:
    """The table rows and the report after a load, both read back from storage."""

    rows: DataFrame
    report: DataFrame


def get_series_table(warehouse: Warehouse, table_name: str) -> Table:
    """Return one of the three series tables by name, raising ``ValueError`` for any other name."""
    if table_name not in TABLE_BY_METHOD.values():
        raise ValueError(
            f"{table_name!r} is no series table; choose from {list(TABLE_BY_METHOD.values())}"
        )
    return warehouse.table(table_name, SERIES_SCHEMA)


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing series tables. A load also creates its target table if needed."""
    tables = [
        get_series_table(warehouse, table_name)
        for table_name in TABLE_BY_METHOD.values()
    ]
    run_concurrently(warehouse.spark, *(table.create_if_absent for table in tables))


def read_tables(warehouse: Warehouse) -> DataFrame:
    """Return the union of the three series tables, with a ``table_name`` column identifying the source."""
    table_dfs = [
        get_series_table(warehouse, table_name)
        .read()
        .select(lit(table_name).alias("table_name"), "*")
        for table_name in TABLE_BY_METHOD.values()
    ]
    return reduce(DataFrame.union, table_dfs)


def load_sound_rows(table: Table, rows: DataFrame, method: str) -> DataFrame:
    """Load rows that already have lineage columns and validated keys. A reload overwrites only the series in ``rows``."""
    return load_into_table(
        table, rows, KEY, method, groups=["series_id"], check_keys=False
    )


@scratch_scope()
def initialize_tables(
    source: VintageSource,
    warehouse: Warehouse,
    pull_date: DateTimeLike = INITIAL_PULL_DATE,
    loaded_at: DateTimeLike | None = None,
) -> LoadResult:
    """Reset every loadable series to the same vintage in all three tables, creating any that are missing."""
    snapshot = _fetch_snapshot(source, pull_date)
    rows = snapshot.stamped(loaded_at)
    tables = [
        get_series_table(warehouse, table_name)
        for table_name in TABLE_BY_METHOD.values()
    ]
    run_concurrently(
        warehouse.spark,
        *(partial(load_sound_rows, table, rows, "trunc") for table in tables),
    )
    return LoadResult(
        read_tables(warehouse),
        warehouse.table(INITIAL_REPORT_TABLE).replace(snapshot.report),
    )


@scratch_scope()
def load(
    method: str,
    source: VintageSource,
    warehouse: Warehouse,
    pull_date: DateTimeLike,
    loaded_at: DateTimeLike | None = None,
) -> LoadResult:
    """Load the vintages as of ``pull_date`` into the method's table. ``loaded_at`` defaults to the current time.

    ``append`` inserts new months only, ``trunc`` replaces each series with its vintage, and ``inc``
    upserts the months in the vintage without deleting withdrawn ones.
    """
    return _load_snapshot(
        require_method(method), _fetch_snapshot(source, pull_date), warehouse, loaded_at
    )


@scratch_scope()
def load_all(
    source: VintageSource,
    warehouse: Warehouse,
    pull_date: DateTimeLike,
    loaded_at: DateTimeLike | None = None,
) -> LoadResult:
    """Read the current vintages once and :func:`load` them into all three tables, using each table's method."""
    snapshot = _fetch_snapshot(source, pull_date)
    load_time = as_datetime(loaded_at)
    jobs = [
        partial(_load_snapshot, method, snapshot, warehouse, load_time)
        for method in TABLE_BY_METHOD
    ]
    first_result, *_ = run_concurrently(warehouse.spark, *jobs)
    return LoadResult(read_tables(warehouse), first_result.report)


@scratch_scope()
def load_changes(
    source: VintageSource,
    warehouse: Warehouse,
    pull_date: DateTimeLike,
    loaded_at: DateTimeLike | None = None,
) -> LoadResult:
    """Upsert only new and revised values, so that each row's lineage records when it last changed.

    The report also includes ``inserted_rows`` and ``revised_rows`` counts per series.
    """
    table_name = TABLE_BY_METHOD["inc"]
    snapshot = _fetch_snapshot(source, pull_date)
    table = get_series_table(warehouse, table_name).create_if_absent()
    changes = materialize(
        get_changed_rows(snapshot.rows, table.read(), KEY, ["cpi"]), "changes"
    )
    rows = load_sound_rows(
        table, add_lineage_columns(changes, col("source_vintage"), loaded_at), "inc"
    )
    counts = _count_changes(
        changes, {"added": "inserted_rows", "revised": "revised_rows"}
    )
    report = snapshot.report.join(counts, "series_id", "left").fillna(
        0, ["inserted_rows", "revised_rows"]
    )
    return LoadResult(rows, warehouse.table(f"{table_name}_report").replace(report))


def preview_load(
    source: VintageSource, stored: DataFrame, pull_date: DateTimeLike
) -> DataFrame:
    """Dry-run a load, counting the new, revised, unchanged and withdrawn keys for each loadable series."""
    snapshot = source.as_of(pull_date)
    alias_by_kind = {
        "added": "new_keys",
        "revised": "revised_keys",
        "unchanged": "unchanged_keys",
        "removed": "withdrawn_keys",
    }
    counts = _count_changes(
        compare_snapshots(stored, snapshot.rows, KEY, ["cpi"]), alias_by_kind
    )
    return snapshot.sound_series().join(counts, "series_id")


@scratch_scope()
def compare_methods(
    source: VintageSource,
    warehouse: Warehouse,
    first_pull: DateTimeLike,
    later_pull: DateTimeLike,
) -> DataFrame:
    """Initialize the tables, load a later vintage with each method, and return the last rows per table and series.

    Append and upsert run twice as an idempotency check, raising ``RuntimeError`` if the row count changes.
    """
    _, snapshot = run_concurrently(
        warehouse.spark,
        lambda: initialize_tables(source, warehouse, first_pull),
        lambda: _fetch_snapshot(source, later_pull),
    )
    rows = snapshot.stamped()

    def load_and_check_idempotency(method: str, table_name: str) -> None:
        table = get_series_table(warehouse, table_name)
        loaded = load_sound_rows(table, rows, method)
        if (
            method != "trunc"
            and load_sound_rows(table, rows, method).count() != loaded.count()
        ):
            raise RuntimeError(
                f"repeating the {method} load changed the size of {table_name}"
            )

    run_concurrently(
        warehouse.spark,
        *(
            partial(load_and_check_idempotency, *entry)
            for entry in TABLE_BY_METHOD.items()
        ),
    )
    return tail_summary(
        read_tables(warehouse),
        "dates",
        ["table_name", "series_id"],
        count_name="series_rows",
    )


def write_table_listing(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Write a series table to ``TABLE_listing``, sorted by key within and across files, with a 1-based ``line_no``."""
    rows = get_series_table(warehouse, table_name).read()
    listing = assign_row_id(rows, KEY, "line_no", start=1).select(
        "line_no", *rows.columns
    )
    return warehouse.table(f"{table_name}_listing").replace(listing)


def _load_snapshot(
    method: str,
    snapshot: Snapshot,
    warehouse: Warehouse,
    loaded_at: DateTimeLike | None,
) -> LoadResult:
    table_name = TABLE_BY_METHOD[method]
    rows = load_sound_rows(
        get_series_table(warehouse, table_name), snapshot.stamped(loaded_at), method
    )
    return LoadResult(
        rows, warehouse.table(f"{table_name}_report").replace(snapshot.report)
    )


def _fetch_snapshot(source: VintageSource, pull_date: DateTimeLike) -> Snapshot:
    snapshot = source.as_of(pull_date)
    if snapshot.report.filter("outcome <> 'no_release'").isEmpty():
        raise ValueError(f"no series has a release on or before {pull_date}")
    return snapshot


def _count_changes(changes: DataFrame, alias_by_kind: dict[str, str]) -> DataFrame:
    counts = [
        count_if(col("change_kind") == kind).alias(alias)
        for kind, alias in alias_by_kind.items()
    ]
    return changes.groupBy("series_id").agg(*counts)
