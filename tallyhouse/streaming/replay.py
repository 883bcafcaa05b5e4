"""Replay a stored dataset through a streaming job to backfill its tables."""

from __future__ import annotations

import glob
import math
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row

from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.runner import Inbox

StreamingJob = Callable[[Inbox, Warehouse], DataFrame]


def replay(path: str, job: StreamingJob, warehouse: Warehouse) -> DataFrame:
    """Stream all Parquet files at a path through a job, and return the job's final table.

    The job runs on the first file only, stops, then resumes from its checkpoint for the remaining files,
    so a job that cannot write or resume fails fast. A folder is streamed in place; a single file is
    first split into several, since a file stream advances one whole file at a time.
    """
    spark = warehouse.spark
    stored = spark.read.parquet(path)
    first_file, last_file, row_count = _get_file_stats(stored)
    if first_file == last_file:
        path = new_scratch_path(spark, "inbox")
        stored.write.option("maxRecordsPerFile", math.ceil(row_count / 2)).parquet(path)
        first_file, _, _ = _get_file_stats(
            spark.read.schema(stored.schema).parquet(path)
        )
    if first_file:
        job(Inbox(path, pattern=glob.escape(unquote(first_file))), warehouse)
    return job(Inbox(path), warehouse)


def _get_file_stats(stored: DataFrame) -> Row:
    """Return the min and max names of the non-empty files, and the total row count."""
    return stored.selectExpr(
        "min(_metadata.file_name)", "max(_metadata.file_name)", "count(*)"
    ).first()
