"""Tests for distributing the package to executors and chunking text batches for Python workers."""

import subprocess
import sys
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles

from tallyhouse.llm.workers import distribute_package, iter_text_chunks, texts_of


def test_package_is_distributed_once_and_importable_from_zip(spark):
    distribute_package(spark)
    distribute_package(spark)
    [archive_name] = [
        Path(uri).name for uri in spark.sparkContext.listFiles if uri.endswith(".zip")
    ]
    script = "import sys; sys.path.insert(0, sys.argv[1]); import tallyhouse.llm.quality as q; print(q.__file__)"
    module_path = subprocess.check_output(
        [sys.executable, "-c", script, SparkFiles.get(archive_name)], text=True
    )
    assert module_path.startswith(SparkFiles.get(archive_name))


def test_chunking_does_not_split_texts():
    batch = pa.record_batch({"text": ["ab", None, "c" * 50, "", "de", "f"]})
    chunks = [
        texts_of(chunk)
        for chunk in iter_text_chunks([batch, batch.slice(0, 0)], size=10)
    ]
    assert chunks == [["ab", "", "c" * 50], ["", "de", "f"]]
