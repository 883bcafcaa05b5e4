"""Streaming utilities: a file source, deduplication and exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from tallyhouse.functions.names import quoted
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import Table, Warehouse

# Defaults that the session can override. State that grows with the input must be kept off the JVM heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Inbox:
    """A streaming Parquet source, defined by its folder, maximum bytes per micro-batch and file name glob."""

    path: str
    batch_bytes: int = 256 * 2**30
    pattern: str = "*"

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Open the stream. ``maxFileAge`` is raised because Spark silently skips files a week older than the newest."""
        options = {
            "maxBytesPerTrigger": self.batch_bytes,
            "pathGlobFilter": self.pattern,
            "maxFileAge": "36500d",
        }
        return (
            spark.readStream.schema(schema).options(**options).parquet(str(self.path))
        )


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, with idempotent table writes.

    After a restart Spark retries the last batch with the same ``tag``, so writes that already committed are
    skipped and the rest are applied.
    """

    rows: DataFrame
    tag: str

    def append(self, table: Table, df: DataFrame) -> None:
        self._write_once(table, table.append, df)

    def replace(self, table: Table, df: DataFrame) -> None:
        self._write_once(table, table.replace, df)

    def _write_once(
        self, table: Table, write_fn: Callable[..., DataFrame], df: DataFrame
    ) -> None:
        if table.has_write(self.tag):
            # Spark only commits a batch's state once the batch is consumed, so force it with a no-op write.
            self.rows.write.format("noop").mode("overwrite").save()
        else:
            write_fn(df, tag=self.tag)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires output mode ``update``.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines them
    map-side first. In a stream, ``current_timestamp`` is the batch's logged timestamp, so a row is new if and
    only if its first-seen and last-seen timestamps are equal.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    seen_df = timestamped_df.groupBy(*map(quoted, stream_df.columns)).agg(
        F.min("_batch_time").alias("_first_seen"),
        F.max("_batch_time").alias("_last_seen"),
    )
    return seen_df.filter("_first_seen = _last_seen").drop("_first_seen", "_last_seen")


def run_available_now(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    write_fn: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> None:
    """Call ``write_fn`` on each micro-batch of the available input, checkpointing under ``checkpoint_name``."""
    spark = warehouse.spark

    @scratch_scope()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_fn(MicroBatch(batch_df, f"{query_id}.{batch_id}"))

    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    with _temporary_conf_defaults(
        spark, LARGE_STATE_SETTINGS if output_mode == "update" else {}
    ):
        query = writer.option(
            "checkpointLocation", warehouse.path(f"progress/{checkpoint_name}")
        ).start()
    query.awaitTermination()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the session config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
