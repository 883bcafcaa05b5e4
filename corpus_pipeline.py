"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

The data directory contains the ``documents``, ``labels`` and ``benchmark`` datasets. Every stage except the last
preserves its input columns. Null ids are valid, null text is treated as empty, and empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.corpus import checkpoint_with_cleanup
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import (
    MAX_HAMMING_DISTANCE,
    SHINGLE_SIZE,
    SITE_COLUMNS,
    train_quality_classifier,
    build_packing_manifest,
)
from tallyhouse.llm.simhash_dedup import drop_near_duplicates
from tallyhouse.session import build_session
from tallyhouse.sources.datasets import read_dataset


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents using a classifier trained on the labeled subset."""
    return drop_low_quality(
        docs, train_quality_classifier(docs, sf_dir), **SITE_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and recompute ``n_chars``. A fully duplicated document is kept with empty text."""
    return dedup_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Duplicate rows form a cluster, as do all empty texts."""
    return drop_near_duplicates(docs, SHINGLE_SIZE, MAX_HAMMING_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's checkpoint is retained until the next one is written."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_dataset(spark, sf_dir, "documents")
        *upstream_stages, (name, stage_fn) = stages
        return checkpoint_with_cleanup(
            spark, lambda: stage_fn(spark, run_stages(upstream_stages), sf_dir), name
        )

    return run_stages(STAGES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
