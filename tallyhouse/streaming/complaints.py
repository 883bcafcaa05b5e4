"""Streaming jobs that maintain complaint summaries and a deduplicated complaints table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    sha2,
    to_json,
    unhex,
    xxhash64,
)

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.operators.cleaning import require_columns
from tallyhouse.operators.joins import build_bloom_predicate
from tallyhouse.operators.merging import filter_new_keys
from tallyhouse.operators.tuning import with_columns_evaluated_once
from tallyhouse.plans.complaints.quality import build_row_rules, with_year_and_month
from tallyhouse.plans.complaints.schema import (
    FIELDS,
    ID,
    RECORD_DATE,
    STORED_SCHEMA,
    complaint_year,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.runner import Inbox, MicroBatch, run_available_now

BY_YEAR_TABLE = "complaints_by_year"
DAILY_QUALITY_TABLE = "complaints_daily_quality"
DISTINCT_TABLE = "complaints_distinct"

_COUNT_COLUMN_BY_RULE = {
    "id_missing": "null_ids",
    "year_missing": "null_years",
    "year_range": "bad_years",
    "month_range": "bad_months",
}


def count_by_year(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Maintain yearly counts of non-null complaint IDs and of all rows. State is one row per year."""
    by_year = _read_validated_stream(warehouse.spark, inbox).groupBy(complaint_year())
    summary_df = by_year.agg(
        count(ID).alias("complaint_count"), count("*").alias("row_count")
    )
    return _maintain_summary_table(summary_df, warehouse, BY_YEAR_TABLE)


def monitor_daily_quality(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Maintain counts of row-level rule violations per record date. State is one row per calendar day."""
    by_day = with_year_and_month(
        _read_validated_stream(warehouse.spark, inbox)
    ).groupBy(to_calendar_date(RECORD_DATE).alias("record_day"))
    violation_counts = [
        count_if(rule).alias(_COUNT_COLUMN_BY_RULE[name])
        for name, rule in build_row_rules().items()
    ]
    return _maintain_summary_table(
        by_day.agg(count("*").alias("row_count"), *violation_counts),
        warehouse,
        DAILY_QUALITY_TABLE,
    )


def drop_repeats(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    """Append each distinct record once, no matter how late its duplicates arrive.

    No streaming state is used. The table stores a SHA-256 ``digest`` with each record. Each micro-batch is
    deduplicated and then checked against that column only.
    """
    records_df = _read_validated_stream(warehouse.spark, inbox).select(*FIELDS)
    digest = unhex(sha2(to_json(array(*FIELDS)), 256))
    table = warehouse.table(
        DISTINCT_TABLE, records_df.withColumn("digest", digest).schema
    ).create_if_absent()

    def write_batch(batch: MicroBatch) -> None:
        batch.append(table, _deduplicate_new_records(batch.rows, table.read(), digest))

    run_available_now(records_df, warehouse, DISTINCT_TABLE, write_batch)
    return table.read().drop("digest")


def _deduplicate_new_records(
    records_df: DataFrame, stored: DataFrame, digest: Column
) -> DataFrame:
    """Return the distinct records whose ``digest`` is not in ``stored``, including the digest column.

    For most records only a 64-bit hash of the digest is shuffled: a record with a unique hash is new. Bounded-size
    Bloom filters select the remaining records for deduplication, and the subset of those to look up in the table. Both
    steps are exact, so a hash collision or a saturated filter increases shuffle volume but never drops a record.
    """
    short_hash = xxhash64("digest").alias("hash")
    incoming_df = materialize(
        with_columns_evaluated_once(records_df, digest=digest), "batch"
    ).select("*", short_hash)
    stored_digests_df = stored.select("digest", short_hash)
    hashes_df = incoming_df.selectExpr("hash", "false AS stored").union(
        stored_digests_df.selectExpr("hash", "true AS stored")
    )
    hash_counts_df = hashes_df.groupBy("hash").agg(
        count("*").alias("uses"), bool_or("stored").alias("stored")
    )
    duplicate_hashes_df = materialize(
        hash_counts_df.filter("uses > 1").drop("uses"), "hashes"
    )
    may_be_duplicate = build_bloom_predicate(duplicate_hashes_df, col("hash"))
    may_be_stored = build_bloom_predicate(
        duplicate_hashes_df.filter("stored"), col("hash")
    )

    def deduplicate_where(condition: Column) -> DataFrame:
        return with_columns_evaluated_once(
            incoming_df.filter(condition).select(records_df.columns).distinct(),
            digest=digest,
        )

    unique_df = incoming_df.filter(~may_be_duplicate).drop("hash")
    deduplicated_df = deduplicate_where(may_be_duplicate & ~may_be_stored)
    confirmed_new_df = filter_new_keys(
        deduplicate_where(may_be_duplicate & may_be_stored),
        stored_digests_df.filter(may_be_stored),
        ["digest"],
    )
    return unique_df.unionByName(deduplicated_df).unionByName(confirmed_new_df)


def _read_validated_stream(spark: SparkSession, inbox: Inbox) -> DataFrame:
    """Validate the files' schema, then open the stream. An explicit schema would read missing columns as null."""
    try:
        require_columns(spark.read.parquet(str(inbox.path)), FIELDS)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    return inbox.read(spark, STORED_SCHEMA)


def _maintain_summary_table(
    summary_df: DataFrame, warehouse: Warehouse, table_name: str
) -> DataFrame:
    table = warehouse.table(table_name, summary_df.schema)
    run_available_now(
        summary_df,
        warehouse,
        table_name,
        lambda batch: batch.replace(table, batch.rows),
        "complete",
    )
    return table.create_if_absent().read()
