"""Read whole files from a folder into ``csv_text``, one row per file, for jobs that validate each file separately.

All files are read regardless of extension, and ``file_name`` is the path relative to the folder. Compressed files are
decompressed. As elsewhere in Spark, names starting with a dot or an underscore are treated as metadata and skipped.
Each file must fit in one task's memory; read larger ones with :func:`tallyhouse.sources.csv_files.scan_csv`.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, islice
from threading import Lock
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    pmod,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.session import run_concurrently, session_settings
from tallyhouse.sources.folders import Storage
from tallyhouse.sources.scratch import materialize

# Spark holds a scan's file listing in driver memory, so folders are read in batches of about this many files.
FILES_PER_SCAN = 20_000

# Tasks sharing a reader contend to copy its Hadoop configuration for every file, so each scan uses several readers.
_PATHS_PER_READER = 2_500

# Up to this many subfolders are expanded before being assigned to scans, since each may contain a very large number of files.
_FEW_FOLDERS = 1_000

# Matches paths with an empty segment or a segment that Spark excludes from file listings.
_HIDDEN_PATH_PATTERN = re.compile(
    r"(?:\A|/)(?:\.[^/]*|_[^/=]*|[^/]*\._COPYING_|)(?:/|\Z)"
)
_GLOB_METACHAR_PATTERN = re.compile(r"[{}\[\]*?\\]")

# Scans modify the session configuration, so they must not run concurrently.
_scan_lock = Lock()


class TextFolder:
    """Reader for a folder of text files. Each file is read once and materialized in the checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._storage = Storage(spark, path)
        if not self._storage.folders and not self._storage.files:
            raise FileNotFoundError(f"no CSV input at {path}")
        self._depth = self._storage.depth()

    def everything(self) -> DataFrame:
        """Return all files without passing their contents through a join."""
        scanned_df = reduce(DataFrame.union, map(self._scan, self._portions()))
        return _add_unscanned_files(
            scanned_df, scanned_df.where("_present").select("file_name")
        )

    def numbered(self, first_id: int = 1) -> DataFrame:
        """Return all files with a sequential ``file_id`` assigned in file name order."""
        with _scan_lock, session_settings(self._spark, self._scan_settings()):
            name_chunks = [
                self._names_in(self._reader(paths))
                for paths in self._portions()
                if paths
            ]
        names = pa.chunked_array(name_chunks, pa.string()).sort()
        ids = pa.array(range(first_id, first_id + len(names)), pa.int64())
        return self.with_texts(
            self._frame(pa.table({"file_name": names, "file_id": ids}))
        )

    def with_texts(self, requested_df: DataFrame) -> DataFrame:
        """Add the contents of each row's ``file_name``, or null if missing. No other file is listed or opened."""
        requested_df = materialize(requested_df, "wanted")
        num_scans = requested_df.count() // FILES_PER_SCAN + 1

        def scan_bucket(bucket: int) -> DataFrame:
            rows = requested_df.where(
                pmod(F.hash("file_name"), lit(num_scans)) == bucket
            )
            names = (
                rows.select("file_name")
                .toArrow()["file_name"]
                .drop_null()
                .unique()
                .to_pylist()
            )
            return self._scan(self._paths_of(names), rows)

        return _add_unscanned_files(
            reduce(DataFrame.union, map(scan_bucket, range(num_scans))), requested_df
        )

    def _paths_of(self, names: Sequence[str]) -> list[str]:
        """Resolve file names to the absolute paths of existing files."""
        visible_names = {
            name for name in names if not _HIDDEN_PATH_PATTERN.search(name)
        }
        candidate_paths = [
            f"{folder}/{name}"
            for folder in self._storage.folders
            for name in sorted(visible_names)
        ]
        return self._storage.files_among(candidate_paths) + [
            path for path in self._storage.files if _basename(path) in visible_names
        ]

    def _portions(self) -> Iterator[list[str]]:
        """Return one batch of file and subfolder paths per scan. There is always at least one batch."""
        batches = _batch_paths(
            chain(
                _filter_hidden_paths(self._storage.files),
                self._entries(self._storage.folders),
            )
        )
        return chain([next(batches, [])], batches)

    def _entries(self, folders: Sequence[str]) -> Iterator[str]:
        for paths in _batch_paths(
            _filter_hidden_paths(
                chain.from_iterable(map(self._storage.entries, folders))
            )
        ):
            files = self._storage.files_among(paths)
            subfolders = sorted({*paths} - {*files})
            yield from files
            yield from (
                self._entries(subfolders)
                if len(subfolders) <= _FEW_FOLDERS
                else subfolders
            )

    def _scan(self, paths: Sequence[str], rows: DataFrame | None = None) -> DataFrame:
        """Read the files at or under ``paths``, joined to ``rows`` on ``file_name`` if given.

        Spark scans skip empty files, so every listed file also gets a marker row with ``_present`` set.
        """
        path_chunks = [
            paths[start : start + _PATHS_PER_READER]
            for start in range(0, len(paths), _PATHS_PER_READER)
        ]
        with _scan_lock, session_settings(
            self._spark, self._scan_settings(len(path_chunks) or 1)
        ):
            if path_chunks:
                readers = run_concurrently(
                    self._spark,
                    *(partial(self._reader, chunk) for chunk in path_chunks),
                )
                names = pa.concat_arrays([self._names_in(reader) for reader in readers])
                columns = self._file_name(), make_valid_utf8("value").alias("csv_text")
                texts_df = reduce(
                    DataFrame.union, (reader.select(*columns) for reader in readers)
                )
            else:
                names = pa.array([], pa.string())
                texts_df = self._frame(
                    pa.table({"file_name": names, "csv_text": names})
                )
            if rows is not None:
                texts_df = texts_df.join(broadcast(rows), "file_name")
            listing_df = (
                self._frame(pa.table({"file_name": names}))
                .coalesce(1)
                .withColumn("_present", lit(True))
            )
            return materialize(
                texts_df.unionByName(listing_df, allowMissingColumns=True), "texts"
            )

    def _scan_settings(self, num_readers: int = 1) -> dict[str, str]:
        """Override Spark's defaults, which cache every listing, use one listing task per path and read 32 files per task."""
        parallelism = self._spark.sparkContext.defaultParallelism
        return {
            "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                parallelism
            ),
            "spark.sql.files.openCostInBytes": "32k",
            "spark.sql.files.minPartitionNum": str(
                math.ceil(parallelism / num_readers)
            ),
        }

    def _reader(self, paths: Sequence[str]) -> DataFrame:
        escaped_paths = [
            self._storage.origin + _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", path)
            for path in paths
        ]
        return self._spark.read.text(
            escaped_paths, wholetext=True, recursiveFileLookup=True
        )

    def _names_in(self, reader: DataFrame) -> pa.Array:
        """Return the file names from Spark's listing, which, unlike a scan, includes empty files."""
        # DataFrame.inputFiles would fetch the URIs from the JVM one by one.
        uris = self._spark._jvm.org.apache.hadoop.util.StringUtils.join(
            " ", reader._jdf.inputFiles()
        )
        paths = (unquote(urlsplit(uri).path) for uri in uris.split(" ") if uri)
        return pa.array(
            [path.split("/", self._depth + 1)[-1] for path in paths], pa.string()
        )

    def _file_name(self) -> Column:
        """Derive ``file_name`` by stripping the scheme, host and folder prefix from the file's URI."""
        relative_path = regexp_replace(
            "_metadata.file_path",
            rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{0,{self._depth}}}/",
            "",
        )
        return url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias(
            "file_name"
        )

    def _frame(self, rows: pa.Table) -> DataFrame:
        return self._spark.createDataFrame(
            rows, from_arrow_schema(rows.schema, prefer_timestamp_ntz=True)
        )


def _add_unscanned_files(scanned_df: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Add the requested rows that the scan skipped, with empty text for empty files and null for missing ones."""
    texts_df = scanned_df.where("_present IS NULL").drop("_present")
    unscanned_df = requested_df.join(
        texts_df.select("file_name"), "file_name", "left_anti"
    )
    unscanned_df = unscanned_df.join(
        scanned_df.where("_present").select("file_name", "_present").distinct(),
        "file_name",
        "left",
    )
    return texts_df.unionByName(
        unscanned_df.withColumn("csv_text", when(col("_present"), "")).drop("_present")
    )


def _batch_paths(paths: Iterator[str]) -> Iterator[list[str]]:
    return iter(lambda: list(islice(paths, FILES_PER_SCAN)), [])


def _filter_hidden_paths(paths: Iterable[str]) -> Iterator[str]:
    return (path for path in paths if not _HIDDEN_PATH_PATTERN.search(_basename(path)))


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
