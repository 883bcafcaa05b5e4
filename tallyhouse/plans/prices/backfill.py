"""Backfill a series table from all historical releases in resumable batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.dates import DateTimeLike, date_literal, timestamp_literal
from tallyhouse.operators.aggregates import get_latest_per_key
from tallyhouse.operators.merging import add_lineage_columns
from tallyhouse.plans.prices.vintages import (
    KEY,
    RELEASES_SCHEMA,
    SERIES_SCHEMA,
    Catalog,
    format_vintage_label,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import Table, Warehouse

BACKFILL_TABLE = "cpi_backfill"
LEDGER_TABLE = "cpi_backfill_ledger"
LEDGER_SCHEMA = f"{RELEASES_SCHEMA}, finding string, done_at timestamp_ntz"


def backfill(
    catalog: Catalog,
    warehouse: Warehouse,
    through: DateTimeLike | None = None,
    dates_per_step: int = 366,
) -> DataFrame:
    """Merge releases not yet in the ledger, up to and including ``through``, and return the updated table.

    Each batch merges all releases for the next ``dates_per_step`` release dates before checkpointing them in
    the ledger. Invalid releases are recorded with their ``finding`` but not loaded. Each month takes its value
    from the latest release, so the merge is idempotent and a batch interrupted before its checkpoint can be rerun.
    """
    table, ledger = run_concurrently(
        warehouse.spark,
        warehouse.table(BACKFILL_TABLE, SERIES_SCHEMA).create_if_absent,
        warehouse.table(LEDGER_TABLE, LEDGER_SCHEMA).create_if_absent,
    )
    pending = catalog.releases.join(ledger.read(), "release_id", "left_anti")
    if through is not None:
        pending = pending.filter(col("release_date") <= date_literal(through))
    # Safe to collect: the number of distinct dates is bounded regardless of the number of series.
    release_dates = sorted(
        row.release_date for row in pending.select("release_date").distinct().collect()
    )
    for start in range(0, len(release_dates), dates_per_step):
        batch_dates = release_dates[start : start + dates_per_step]
        _merge_batch(
            catalog,
            pending.filter(
                col("release_date").between(batch_dates[0], batch_dates[-1])
            ),
            table,
            ledger,
        )
    return table.read()


@scratch_scope()
def _merge_batch(
    catalog: Catalog, releases: DataFrame, table: Table, ledger: Table
) -> None:
    findings = materialize(catalog.only(releases).findings(), "step")
    stored = table.read()
    incoming = add_lineage_columns(
        catalog.lines_of(findings.filter("finding = 'ok'")), format_vintage_label()
    )
    table.replace(
        get_latest_per_key(
            stored.unionByName(incoming.select(stored.columns)), KEY, ["source_vintage"]
        )
    )
    ledger.append(findings.withColumn("done_at", timestamp_literal(None)))
