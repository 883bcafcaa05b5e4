"""Read input datasets, each stored as a ``NAME.parquet`` file or directory under the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet dataset. Passing an explicit schema avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(dataset_path(data_dir, name))
