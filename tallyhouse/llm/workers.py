"""Helpers for running Python over text chunks on executors. Not used by operators built on native Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough for vectorized operations on a chunk to stay within the CPU cache.
CHUNK_BYTES = 2**19

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_distribution_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package's source to all current and future executors, once per application.

    Does nothing if the package was imported from an archive, since ``--py-files`` already distributes it.
    """
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE_DIR.name}-source.zip"
    )
    with _distribution_lock:
        if archive_path.exists() or not _PACKAGE_DIR.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with ZipFile(archive_path, "x") as zip_file:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                zip_file.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        spark.sparkContext.addPyFile(archive_path.as_uri())


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of at most ``size`` bytes of ``text``, not counting the last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, offsets, lengths = np.unique(
            (np.cumsum(sizes) - sizes) // size, return_index=True, return_counts=True
        )
        yield from map(batch.slice, offsets, lengths)


def texts_of(chunk: pa.RecordBatch) -> list[str]:
    """Return the ``text`` column as a list, replacing nulls with empty strings."""
    return chunk["text"].fill_null("").to_pylist()


def map_texts(
    df: DataFrame, func: Callable[[list[str]], Mapping[str, object]], fields_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``fields_ddl``. ``func`` maps a list of texts to one value per text each."""
    distribute_package(df.sparkSession)
    added_schema = StructType.fromDDL(fields_ddl)
    arrow_schema = to_arrow_schema(added_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            values = func(texts_of(chunk))
            output_batch = chunk.drop_columns("text")
            for field in arrow_schema:
                output_batch = output_batch.append_column(
                    field, pa.array(values[field.name], field.type)
                )
            yield output_batch

    return df.mapInArrow(
        process_batches, StructType([*df.drop("text").schema, *added_schema])
    )
