"""Stateless streaming jobs that validate and process CPI vintage files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.aggregates import get_latest_per_key
from tallyhouse.operators.merging import upsert
from tallyhouse.plans.prices.deliveries import FILES_SCHEMA, Deliveries
from tallyhouse.plans.prices.vintages import KEY, SERIES_SCHEMA
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.runner import Inbox, MicroBatch, run_available_now

MERGED_TABLE = "cpi_merged"
SKIPPED_FILES_TABLE = "cpi_skipped_files"
ALERTS_TABLE = "cpi_revision_alerts"
ALERTS_SCHEMA = (
    "file_id bigint, series_id bigint, dates string, stored_cpi double, new_cpi double"
)


def merge_files(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Upsert valid files into the merged table, record skipped files with a reason, and return the merged table.

    Each month keeps the value from the latest vintage regardless of arrival order. Ties go to the highest
    ``file_id``, which is stored in the table. Every micro-batch rewrites the table, so prefer large batches.
    """
    table = warehouse.table(
        MERGED_TABLE, f"{SERIES_SCHEMA}, file_id bigint"
    ).create_if_absent()

    def write_batch(batch: MicroBatch) -> None:
        validated = Deliveries(batch.rows).vet()
        stored = table.read()
        batch.append(
            warehouse.table(SKIPPED_FILES_TABLE, validated.report.schema),
            validated.report.filter("outcome <> 'ok'"),
        )
        incoming_df = validated.rows.selectExpr(
            *KEY, "cpi", "source_vintage", "arrived_at AS loaded_at", "file_id"
        )
        candidates_df = incoming_df.unionByName(
            stored.join(incoming_df.select(KEY).distinct(), KEY, "left_semi")
        )
        batch.replace(
            table,
            upsert(
                stored,
                get_latest_per_key(candidates_df, KEY, ["source_vintage", "file_id"]),
                KEY,
            ),
        )

    run_available_now(
        inbox.read(warehouse.spark, FILES_SCHEMA), warehouse, MERGED_TABLE, write_batch
    )
    return table.read().drop("file_id")


def alert_on_revisions(
    inbox: Inbox, warehouse: Warehouse, stored: DataFrame
) -> DataFrame:
    """Append an alert for each row of a valid file whose CPI differs from the stored value for that month."""
    alerts_table = warehouse.table(ALERTS_TABLE, ALERTS_SCHEMA)
    stored_cpi_df = stored.selectExpr(*KEY, "cpi AS stored_cpi")

    def write_batch(batch: MicroBatch) -> None:
        incoming_df = (
            Deliveries(batch.rows).vet().rows.withColumnRenamed("cpi", "new_cpi")
        )
        batch.append(
            alerts_table,
            incoming_df.join(stored_cpi_df, KEY).filter(
                "new_cpi IS DISTINCT FROM stored_cpi"
            ),
        )

    run_available_now(
        inbox.read(warehouse.spark, FILES_SCHEMA), warehouse, ALERTS_TABLE, write_batch
    )
    return alerts_table.create_if_absent().read()
