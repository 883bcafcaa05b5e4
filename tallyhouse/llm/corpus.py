"""Document keys and checkpointing helpers shared by the corpus operators.

A document is keyed by its id and a hash of its text. Null ids are therefore valid, rows with the same id but
different text are processed separately, and rows with the same id and text get the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, struct, transform, xxhash64

from tallyhouse.functions.names import named
from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import session_settings
from tallyhouse.sources.scratch import materialize, materialize_with_cleanup

# Delete shuffle files once a result is written, and use shuffled hash joins to avoid sorting small partitions.
_STAGING_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def document_key(id_column: str, text_column: str) -> Column:
    """Build the composite key column ``doc``, which sorts by id with nulls first."""
    return struct(
        named(id_column).alias("id"), xxhash64(named(text_column)).alias("digest")
    ).alias("doc")


def select_keyed_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only ``doc`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return documents.select(
        document_key(id_column, text_column), named(text_column).alias("text")
    )


def join_document_results(
    documents: DataFrame,
    results_df: DataFrame,
    id_column: str,
    text_column: str,
    how: str,
) -> DataFrame:
    """Join documents, each wrapped in a ``row`` struct, to an operator's results on the ``doc`` key."""
    keyed_df = documents.select(
        struct("*").alias("row"), document_key(id_column, text_column)
    )
    return join_lookup(keyed_df, results_df, ["doc"], how)


def drop_documents(
    documents: DataFrame, excluded_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Drop documents whose ``doc`` key appears in ``excluded_df``, preserving all input columns."""
    return join_document_results(
        documents, excluded_df.select("doc"), id_column, text_column, "left_anti"
    ).select("row.*")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def checkpoint_to_storage(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and read it back."""
    with session_settings(df.sparkSession, _STAGING_SPARK_CONF):
        return materialize(df, label)


def checkpoint_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Checkpoint the result of ``build_df``, then delete its intermediate checkpoints and shuffle files."""
    with session_settings(
        spark, {**_STAGING_SPARK_CONF, "spark.sql.parquet.compression.codec": "zstd"}
    ):
        return materialize_with_cleanup(build_df, label)
