"""Price index jobs that run on the ``cpi_*`` datasets in a directory.

Load jobs operate on a copy of ``cpi_store`` in a new scratch warehouse. They use the pull date as the
load timestamp so that their results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import DateTimeLike
from tallyhouse.operators.cleaning import normalize_series
from tallyhouse.operators.merging import filter_new_keys
from tallyhouse.operators.paging import fetch_ordered
from tallyhouse.operators.ranking import tail_summary
from tallyhouse.plans.prices import audits, command_log, loads, revisions, trends
from tallyhouse.plans.prices.backfill import backfill
from tallyhouse.plans.prices.deliveries import FILES_SCHEMA, Deliveries, read_deliveries
from tallyhouse.plans.prices.loads import INITIAL_PULL_DATE, TABLE_BY_METHOD
from tallyhouse.plans.prices.vintages import (
    KEY,
    SERIES_SCHEMA,
    Catalog,
    join_releases_as_of,
)
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.loading import load_into_table
from tallyhouse.sources.tables import Warehouse

PULL_DATE = "2025-02-15"
FILES_PULL_DATE = "2025-11-15"
ARCHIVE_TIME = "2025-07-01"


def _read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog.from_folder(spark, data_dir)


def _read_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return Deliveries(read_dataset(spark, data_dir, "cpi_files", FILES_SCHEMA))


def _read_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "cpi_pulls", command_log.PULLS_SCHEMA)


def _read_stored_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "cpi_store", SERIES_SCHEMA)


def _create_seeded_warehouse(
    spark: SparkSession, data_dir: str, method: str
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    loads.get_series_table(warehouse, TABLE_BY_METHOD[method]).replace(
        _read_stored_series(spark, data_dir)
    )
    return warehouse


def _run_load(
    spark: SparkSession, data_dir: str, method: str, pull_date: DateTimeLike
) -> DataFrame:
    warehouse = _create_seeded_warehouse(spark, data_dir, method)
    return loads.load(
        method,
        _read_catalog(spark, data_dir),
        warehouse,
        pull_date,
        loaded_at=pull_date,
    ).rows


def initialize_tables(
    spark: SparkSession, data_dir: str, pull_date: DateTimeLike = INITIAL_PULL_DATE
) -> DataFrame:
    """Initialize all three tables with the same vintages; only ``cpi_inc`` exists beforehand."""
    warehouse = _create_seeded_warehouse(spark, data_dir, "inc")
    return loads.initialize_tables(
        _read_catalog(spark, data_dir), warehouse, pull_date, loaded_at=pull_date
    ).rows


def load_append(
    spark: SparkSession, data_dir: str, pull_date: DateTimeLike = PULL_DATE
) -> DataFrame:
    """Append the months missing from the stored table, leaving existing rows unchanged."""
    return _run_load(spark, data_dir, "append", pull_date)


def load_truncate(
    spark: SparkSession, data_dir: str, pull_date: DateTimeLike = PULL_DATE
) -> DataFrame:
    """Truncate and reload each loadable series in the stored table from its current vintage."""
    return _run_load(spark, data_dir, "trunc", pull_date)


def load_upsert(
    spark: SparkSession, data_dir: str, pull_date: DateTimeLike = PULL_DATE
) -> DataFrame:
    """Upsert the current vintages into the stored table without deleting any rows."""
    return _run_load(spark, data_dir, "inc", pull_date)


def upsert_changed_only(
    spark: SparkSession, data_dir: str, pull_date: DateTimeLike = PULL_DATE
) -> DataFrame:
    """Upsert the current vintages, preserving the lineage of unchanged values."""
    warehouse = _create_seeded_warehouse(spark, data_dir, "inc")
    return loads.load_changes(
        _read_catalog(spark, data_dir), warehouse, pull_date, loaded_at=pull_date
    ).rows


def load_from_files(
    spark: SparkSession, data_dir: str, pull_date: DateTimeLike = FILES_PULL_DATE
) -> DataFrame:
    """Upsert each series' latest delivered file into the stored table."""
    warehouse = _create_seeded_warehouse(spark, data_dir, "inc")
    return loads.load(
        "inc",
        _read_deliveries(spark, data_dir),
        warehouse,
        pull_date,
        loaded_at=pull_date,
    ).rows


def load_preview(
    spark: SparkSession, data_dir: str, pull_date: DateTimeLike = PULL_DATE
) -> DataFrame:
    """Dry-run a load and report the changes it would make to the stored table."""
    return loads.preview_load(
        _read_catalog(spark, data_dir), _read_stored_series(spark, data_dir), pull_date
    )


def load_all_methods_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same two vintages with each method and return the last rows of each series for comparison."""
    tails = loads.compare_methods(
        _read_catalog(spark, data_dir),
        Warehouse.scratch(spark),
        INITIAL_PULL_DATE,
        PULL_DATE,
    )
    return tails.drop("loaded_at")


def load_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three tables by replaying the logged load commands."""
    return command_log.run_commands(
        _read_pulls(spark, data_dir),
        _read_catalog(spark, data_dir),
        Warehouse.scratch(spark),
    ).rows


def load_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row counts of each logged load command, or the reason it was skipped."""
    return command_log.build_load_journal(
        _read_pulls(spark, data_dir), _read_catalog(spark, data_dir)
    )


def backfill_with_restart(
    spark: SparkSession, data_dir: str, stop_after: DateTimeLike = INITIAL_PULL_DATE
) -> DataFrame:
    """Backfill in two runs: the first runs through ``stop_after``, and the second resumes from the ledger."""
    catalog = _read_catalog(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    backfill(catalog, warehouse, through=stop_after)
    return backfill(catalog, warehouse)


def show_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored table sorted by series and month, with line numbers."""
    return loads.write_table_listing(
        _create_seeded_warehouse(spark, data_dir, "inc"), TABLE_BY_METHOD["inc"]
    )


def file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header and report whether the file is readable."""
    return (
        _read_deliveries(spark, data_dir)
        .headers()
        .select("file_id", "header_names", "outcome")
    )


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months and values from all readable delivered files."""
    return read_deliveries(
        _read_deliveries(spark, data_dir), Warehouse.scratch(spark)
    ).drop("arrived_at")


def asof_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged pull to the latest release as of its pull date."""
    resolved = join_releases_as_of(
        _read_pulls(spark, data_dir), _read_catalog(spark, data_dir).releases
    )
    return resolved.select(
        "pull_id", "series_id", "pull_day", "release_id", "source_vintage"
    )


def archive_vintages(
    spark: SparkSession, data_dir: str, loaded_at: DateTimeLike = ARCHIVE_TIME
) -> DataFrame:
    """Archive all catalogued lines, normalized and with lineage columns, partitioned by release date."""
    return revisions.archive_vintages(
        _read_catalog(spark, data_dir), Warehouse.scratch(spark), loaded_at
    )


def compare_vintages(
    spark: SparkSession,
    data_dir: str,
    old_pull: DateTimeLike = INITIAL_PULL_DATE,
    new_pull: DateTimeLike = PULL_DATE,
) -> DataFrame:
    """Compare each month's value between two pull dates."""
    return revisions.compare_vintages(
        _read_catalog(spark, data_dir), old_pull, new_pull
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history table of monthly values and their validity intervals."""
    history = revisions.build_revision_history(_read_catalog(spark, data_dir))
    return Warehouse.scratch(spark).table(revisions.HISTORY_TABLE).replace(history)


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes each release made to its series."""
    return revisions.count_release_changes(_read_catalog(spark, data_dir))


def first_versus_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's first estimate with its latest value."""
    return revisions.compare_first_and_latest(_read_catalog(spark, data_dir))


def method_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far append and upsert loads drift from a full reload for each series."""
    return revisions.compute_load_method_drift(_read_catalog(spark, data_dir))


def value_known_at_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value as of each logged pull, along with that month's current value."""
    return revisions.get_value_as_of_pull(
        _read_pulls(spark, data_dir), _read_catalog(spark, data_dir)
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null and duplicate keys that prevent a release from being loaded."""
    return audits.unloadable_keys(_read_catalog(spark, data_dir))


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog with the delivered lines for each release."""
    return audits.audit_catalog(_read_catalog(spark, data_dir))


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manual edits and incorrect lineage in the stored table."""
    return audits.audit_lineage(
        _read_stored_series(spark, data_dir), _read_catalog(spark, data_dir)
    )


def stale_series(
    spark: SparkSession, data_dir: str, day: DateTimeLike = PULL_DATE
) -> DataFrame:
    """Report the freshness of each series to identify those that need a load."""
    return audits.find_stale_series(
        _read_stored_series(spark, data_dir),
        _read_catalog(spark, data_dir).releases,
        day,
    )


def period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of months with no value in the stored series."""
    return trends.find_period_gaps(_read_stored_series(spark, data_dir))


def inflation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year inflation for the stored series."""
    return trends.compute_inflation_rates(_read_stored_series(spark, data_dir))


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stored series' next value as a baseline for validating the next release."""
    return trends.forecast_trend(_read_stored_series(spark, data_dir))


def forecast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the first new value in each delivered file against the stored series' trend before loading."""
    return trends.check_against_forecast(
        _read_stored_series(spark, data_dir), _read_deliveries(spark, data_dir).parsed()
    )


def normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed month and numeric value of every delivered line."""
    return normalize_series(
        _read_catalog(spark, data_dir).raw_lines, key="date_text", value="cpi_text"
    )


def current_vintages(
    spark: SparkSession, data_dir: str, pull_date: DateTimeLike = PULL_DATE
) -> DataFrame:
    """Return the source rows shared by all load methods, with lineage columns."""
    return _read_catalog(spark, data_dir).as_of(pull_date).stamped(loaded_at=pull_date)


def unseen_months(
    spark: SparkSession, data_dir: str, pull_date: DateTimeLike = PULL_DATE
) -> DataFrame:
    """Return the rows of the current vintages whose keys are missing from the stored table."""
    return filter_new_keys(
        current_vintages(spark, data_dir, pull_date),
        _read_stored_series(spark, data_dir),
        KEY,
    )


def replace_whole_table(
    spark: SparkSession, data_dir: str, pull_date: DateTimeLike = PULL_DATE
) -> DataFrame:
    """Overwrite the entire stored table with the current vintages, dropping any series that has none."""
    table = loads.get_series_table(
        _create_seeded_warehouse(spark, data_dir, "trunc"), TABLE_BY_METHOD["trunc"]
    )
    return load_into_table(
        table, current_vintages(spark, data_dir, pull_date), KEY, "trunc"
    )


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the two missing tables alongside the existing ``cpi_inc`` and return all three."""
    warehouse = _create_seeded_warehouse(spark, data_dir, "inc")
    loads.create_tables(warehouse)
    return loads.read_tables(warehouse)


def stored_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored table sorted by series and month."""
    return fetch_ordered(_read_stored_series(spark, data_dir), KEY)


def stored_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five months and the row count of each stored series as a post-load sanity check."""
    return tail_summary(
        _read_stored_series(spark, data_dir),
        "dates",
        ["series_id"],
        count_name="series_rows",
    )
