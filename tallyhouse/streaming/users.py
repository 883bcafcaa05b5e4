"""Streaming sign-up validation. Each request is counted once, even with duplicate or late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from tallyhouse.plans.users.signups import (
    REJECTED_TABLE,
    REQUESTS_SCHEMA,
    select_valid_requests,
    validate_requests,
    select_rejected_requests,
)
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.runner import (
    Inbox,
    MicroBatch,
    run_available_now,
    deduplicate_stream,
)

SIGNUPS_TABLE = "users_signed_up"
COUNTRY_STATS_TABLE = "users_by_country"
COUNTRY_STATS_SCHEMA = "country string, user_count bigint, average_age double, last_received_at timestamp_ntz, age_sum bigint"


def register(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Append valid requests to the sign-ups table and invalid ones, with a reason, to the rejected table."""
    validated_df = deduplicate_stream(
        validate_requests(inbox.read(warehouse.spark, REQUESTS_SCHEMA))
    )
    signups_table = warehouse.table(
        SIGNUPS_TABLE, select_valid_requests(validated_df).schema
    )
    rejected_table = warehouse.table(
        REJECTED_TABLE, select_rejected_requests(validated_df).schema
    )

    def write_batch(batch: MicroBatch) -> None:
        requests_df = batch.rows.persist()
        try:
            batch.append(signups_table, select_valid_requests(requests_df))
            batch.append(rejected_table, select_rejected_requests(requests_df))
        finally:
            requests_df.unpersist()

    run_available_now(validated_df, warehouse, SIGNUPS_TABLE, write_batch, "update")
    return signups_table.create_if_absent().read()


def track_countries(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Incrementally update each country's user count, average age and latest sign-up time from running totals."""
    new_users_df = deduplicate_stream(
        select_valid_requests(
            validate_requests(inbox.read(warehouse.spark, REQUESTS_SCHEMA))
        )
    )
    table = warehouse.table(
        COUNTRY_STATS_TABLE, COUNTRY_STATS_SCHEMA
    ).create_if_absent()

    def write_batch(batch: MicroBatch) -> None:
        increments_df = batch.rows.selectExpr(
            "country",
            "1L AS user_count",
            "received_at AS last_received_at",
            "age AS age_sum",
        )
        totals_df = (
            increments_df.unionByName(table.read().drop("average_age"))
            .groupBy("country")
            .agg(
                F.sum("user_count").alias("user_count"),
                F.max("last_received_at").alias("last_received_at"),
                F.sum("age_sum").alias("age_sum"),
            )
        )
        batch.replace(
            table,
            totals_df.withColumn("average_age", try_divide("age_sum", "user_count")),
        )

    run_available_now(
        new_users_df, warehouse, COUNTRY_STATS_TABLE, write_batch, "update"
    )
    return table.read().drop("age_sum")
