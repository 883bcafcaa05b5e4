"""Queries that replay a full dataset through each streaming job, with one restart from the checkpoint."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.prices.vintages import SERIES_SCHEMA
from tallyhouse.sources.datasets import dataset_path, read_dataset
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming import complaints, prices, users
from tallyhouse.streaming.replay import StreamingJob, replay


def _replay_dataset(
    spark: SparkSession, data_dir: str, dataset: str, job: StreamingJob
) -> DataFrame:
    return replay(dataset_path(data_dir, dataset), job, Warehouse.scratch(spark))


def complaints_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly complaint counts after all complaints are processed."""
    return _replay_dataset(spark, data_dir, "complaints", complaints.count_by_year)


def complaints_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of missing IDs and invalid years and months per record date."""
    return _replay_dataset(
        spark, data_dir, "complaints", complaints.monitor_daily_quality
    )


def complaints_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated complaint records."""
    return _replay_dataset(spark, data_dir, "complaints", complaints.drop_repeats)


def users_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated sign-ups."""
    return _replay_dataset(spark, data_dir, "user_requests", users.register)


def users_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sign-up statistics per country after all requests are processed."""
    return _replay_dataset(spark, data_dir, "user_requests", users.track_countries)


def cpi_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest CPI value for each month in the delivered files."""
    return _replay_dataset(spark, data_dir, "cpi_files", prices.merge_files)


def cpi_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming CPI values that differ from the stored table."""
    stored_df = read_dataset(spark, data_dir, "cpi_store", SERIES_SCHEMA)
    return _replay_dataset(
        spark,
        data_dir,
        "cpi_files",
        partial(prices.alert_on_revisions, stored=stored_df),
    )
