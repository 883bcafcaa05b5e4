"""Parquet tables with atomic writes.

Spark's ``overwrite`` mode deletes a table before writing the new rows, and ``append`` exposes partial output
if a job fails while committing. Here, each write goes to a new numbered directory and is considered committed
only once Spark has written its ``_SUCCESS`` marker::

    cpi_inc/00000001-full/    full snapshot
    cpi_inc/00000002-added/   rows appended after the snapshot

Nothing is ever deleted, so a job can read the table it is replacing and concurrent readers are unaffected.
A single writer per table is assumed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.functions.names import named
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import new_scratch_path

_FULL, _ADDED = "full", "added"
_COMMIT_NAME_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>[a-z]+)(?:-(?P<tag>[\w.-]+))?"
)


class Table:
    """A table stored at ``path``. An explicit ``schema`` is required to create an empty or partitioned table."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @property
    def path(self) -> str:
        return self._folder.path

    def exists(self) -> bool:
        return bool(self._current_writes())

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the returned DataFrame."""
        commits = self._current_writes()
        if not commits:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._scan(commits, self._schema)

    def create_if_absent(self) -> Table:
        """Create an empty table if it does not already exist."""
        if self._schema is None:
            raise ValueError(
                f"the table at {self.path} needs a declared schema to be created empty"
            )
        if not self.exists():
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            self.replace(self.spark.range(0).select(null_cols))
        return self

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), tag: str | None = None
    ) -> DataFrame:
        """Create or overwrite the table and read it back.

        Rows are cast to the declared schema if there is one; otherwise the table takes the schema of ``df``.
        """
        return self._write(
            conform_to_schema(df, self._schema or df.schema), _FULL, tag, partition_by
        )

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append rows to an unpartitioned table, creating it if necessary, and read back the appended rows."""
        if not self.exists():
            return self.replace(df, tag=tag)
        return self._write(
            conform_to_schema(df, self._schema or self.read().schema), _ADDED, tag
        )

    def compact(self) -> DataFrame:
        """Compact any appends into a single snapshot of well-sized files and read the table back."""
        df = self.read()
        return (
            self.replace(df.hint("rebalance"))
            if len(self._current_writes()) > 1
            else df
        )

    def has_write(self, tag: str) -> bool:
        """Return whether a write with this tag was committed, so that a retried step can be skipped."""
        return any(
            commit["tag"] == tag and self._succeeded(commit)
            for commit in self._all_writes()
        )

    def superseded_paths(self) -> list[str]:
        """Return the directories older than the latest full snapshot, which a retention job may delete.

        Deleting a directory also removes its tag, so retain it for as long as the tagged step may be retried.
        """
        snapshot_name = min(
            (commit.string for commit in self._current_writes()), default=""
        )
        return [
            self._folder.child(commit.string)
            for commit in self._all_writes()
            if commit.string < snapshot_name
        ]

    def _all_writes(self) -> list[re.Match]:
        return [
            commit
            for commit in map(_COMMIT_NAME_PATTERN.fullmatch, self._folder.names())
            if commit
        ]

    def _succeeded(self, commit: re.Match) -> bool:
        return self._folder.holds(f"{commit.string}/_SUCCESS")

    def _current_writes(self) -> list[re.Match]:
        committed_dirs = self._folder.names_holding("_SUCCESS")
        commits = [
            commit
            for commit in map(_COMMIT_NAME_PATTERN.fullmatch, sorted(committed_dirs))
            if commit
        ]
        return commits[
            max(
                (
                    index
                    for index, commit in enumerate(commits)
                    if commit["kind"] == _FULL
                ),
                default=0,
            ) :
        ]

    def _write(
        self,
        df: DataFrame,
        kind: str,
        tag: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        next_version = (
            max((int(commit["number"]) for commit in self._all_writes()), default=0) + 1
        )
        commit = _COMMIT_NAME_PATTERN.fullmatch(
            f"{next_version:08d}-{kind}" + (f"-{tag}" if tag else "")
        )
        if not commit:
            raise ValueError(
                f"{tag!r} cannot name a write; use letters, digits, dots and dashes"
            )
        df.write.parquet(
            self._folder.child(commit.string), partitionBy=list(partition_by) or None
        )
        if not self._succeeded(commit):
            raise RuntimeError(
                "tables need the output committer's _SUCCESS marker, which is switched off"
            )
        return self._scan([commit], df.schema)

    def _scan(
        self, commits: Sequence[re.Match], schema: StructType | None
    ) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        df = reader.parquet(*(self._folder.child(commit.string) for commit in commits))
        # Restore the column order, since Spark moves partition columns to the end.
        return conform_to_schema(df, schema) if schema else df


class Warehouse:
    """The root directory for a job's tables, reports and exports, each addressed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        return Table(self.spark, self.path(name), schema)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``, dropping any that are not in it."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(
        [named(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )
