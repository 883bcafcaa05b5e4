"""Read vintages delivered as whole CSV files, either in a folder or as rows of a table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_position,
    col,
    get,
    inline,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.csv_text import split_fields, split_records
from tallyhouse.functions.dates import DateTimeLike, as_datetime, date_literal
from tallyhouse.functions.numbers import to_number
from tallyhouse.functions.text import header_name, strip
from tallyhouse.operators.csv_records import with_header
from tallyhouse.operators.joins import join_by_id, build_bloom_predicate
from tallyhouse.operators.tuning import (
    with_columns_evaluated_once,
    repartition_if_small,
)
from tallyhouse.plans.prices.vintages import (
    KEY,
    Snapshot,
    classify_key_status,
    format_vintage_label,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Warehouse
from tallyhouse.sources.text_files import TextFolder

UNREADABLE_FILES_TABLE = "cpi_unreadable_files"

MANIFEST_NAME = "manifest.csv"
RELEASE_MAP_SCHEMA = "series_id bigint, release_date date, file_name string"
_FILE_METADATA_SCHEMA = (
    "file_id bigint, series_id bigint, release_date date, arrived_at timestamp_ntz"
)
MANIFEST_SCHEMA = f"{_FILE_METADATA_SCHEMA}, file_name string"
FILES_SCHEMA = f"{_FILE_METADATA_SCHEMA}, csv_text string"


@dataclass(frozen=True)
class Deliveries:
    """Vintage files, one per row. ``csv_text`` is null for a missing file."""

    files: DataFrame

    def headers(self) -> DataFrame:
        """Return each file's normalized ``header_names`` and its ``outcome``: ``ok``, or why it is unreadable."""
        checked = _check_header(self.files).withColumn(
            "header_names", array_join("names", ",")
        )
        return checked.drop("csv_text", "names")

    def parsed(self) -> DataFrame:
        """Replace each file's text with an array of parsed ``lines``, and add the ``outcome`` of the header check."""

        def parse_line(fields: Column) -> Column:
            month, value = (
                get(fields, col(f"{name}_at") - 1) for name in ("date", "cpi")
            )
            return struct(
                when(month != "", strip(month)).alias("dates"),
                to_number(value).alias("cpi"),
            )

        positions = {
            f"{name}_at": array_position("names", name).cast("int")
            for name in ("date", "cpi")
        }
        checked = with_columns_evaluated_once(
            _check_header(repartition_if_small(self.files, uneven_rows=True)),
            **positions,
        )
        records = F.filter(split_records("csv_text"), lambda _, index: index > 0)
        lines = when(
            col("outcome") == "ok",
            transform(transform(records, lambda r: split_fields(r)), parse_line),
        )
        return with_columns_evaluated_once(checked, lines=lines).drop(
            "csv_text", "names", *positions
        )

    def lines(self) -> DataFrame:
        """Return ``dates`` and ``cpi`` for each line of the readable files, along with the file's metadata columns."""
        return _explode_lines(self.parsed())

    def vet(self) -> Snapshot:
        """Validate each file's header and keys within its row, and return the valid files' lines and all outcomes."""
        counts = {
            "line_count": size("lines"),
            "filled_keys": size(array_compact("lines.dates")),
            "distinct_keys": size(array_distinct("lines.dates")),
        }
        outcome = (
            when(col("outcome") == "ok", classify_key_status())
            .otherwise(col("outcome"))
            .alias("outcome")
        )
        output_cols = [
            *self.files.drop("csv_text").columns,
            format_vintage_label(),
            outcome,
            "lines",
        ]
        files = materialize(
            self.parsed().withColumns(counts).select(output_cols), "files"
        )
        return Snapshot(_explode_lines(files), files.drop("lines"))

    def as_of(self, pull_date: DateTimeLike) -> Snapshot:
        """Return the snapshot as of ``pull_date``, using the highest ``file_id`` if a release has several files.

        Files are selected with a Bloom filter so that their contents never go through a join.
        """
        latest_files = materialize(
            _get_latest_files(
                self.files.select("series_id", "release_date", "file_id"), pull_date
            )
        )
        validated = Deliveries(
            self.files.filter(build_bloom_predicate(latest_files, xxhash64("file_id")))
        ).vet()
        false_positives = validated.report.join(latest_files, "file_id", "left_anti")
        rows, report = (
            join_by_id(df, false_positives, "file_id", "left_anti")
            for df in (validated.rows, validated.report)
        )
        return _with_unreleased_series(Snapshot(rows, report), latest_files)


@dataclass(frozen=True)
class DeliveryFolder:
    """A folder of vintage files, and its ``releases``: ``series_id``, ``release_date`` and ``file_name``."""

    path: str
    releases: DataFrame

    @classmethod
    def of_series(
        cls,
        spark: SparkSession,
        path: str,
        file_names: Mapping[DateTimeLike, str],
        series_id: int = 1,
    ) -> DeliveryFolder:
        """Create an instance for a single series from a mapping of release date to file name."""
        release_dates = [
            as_datetime(release_date).date() for release_date in file_names
        ]
        releases = pa.table(
            {
                "series_id": [series_id] * len(release_dates),
                "release_date": release_dates,
                "file_name": [*file_names.values()],
            }
        )
        return cls(path, spark.createDataFrame(releases, RELEASE_MAP_SCHEMA))

    @classmethod
    def announced_in(
        cls, spark: SparkSession, path: str, release_map: str | None = None
    ) -> DeliveryFolder:
        """The files that a CSV release map names, or else the folder's own ``manifest.csv``."""
        manifest_path = release_map or f"{path}/{MANIFEST_NAME}"
        schema = RELEASE_MAP_SCHEMA if release_map else MANIFEST_SCHEMA
        return cls(
            path,
            spark.read.csv(
                manifest_path,
                schema,
                header=True,
                escape='"',
                enforceSchema=False,
                mode="FAILFAST",
            ),
        )

    def open(self, releases: DataFrame | None = None) -> Deliveries:
        """Read the files for the given releases, or for all releases by default."""
        selected_releases = self.releases if releases is None else releases
        return Deliveries(
            TextFolder(selected_releases.sparkSession, self.path).with_texts(
                selected_releases
            )
        )

    def as_of(self, pull_date: DateTimeLike) -> Snapshot:
        """Return the snapshot as of ``pull_date``, reading only the files selected from the release metadata."""
        latest_files = _get_latest_files(self.releases, pull_date)
        return _with_unreleased_series(
            self.open(latest_files.dropna(subset="release_date")).vet(), latest_files
        )


def read_deliveries(deliveries: Deliveries, warehouse: Warehouse) -> DataFrame:
    """Record the files that are missing or have an invalid header, and return the lines of the remaining files."""
    parsed = materialize(deliveries.parsed(), "files")
    warehouse.table(UNREADABLE_FILES_TABLE).replace(
        parsed.filter("outcome <> 'ok'").drop("lines")
    )
    return _explode_lines(parsed)


def _explode_lines(parsed: DataFrame) -> DataFrame:
    return (
        parsed.filter("outcome = 'ok'")
        .select("*", inline("lines"))
        .drop("outcome", "lines")
    )


def _get_latest_files(releases: DataFrame, pull_date: DateTimeLike) -> DataFrame:
    """Return each series' latest release on or before ``pull_date``, or nulls if it has none.

    Ties are broken by the highest values in the remaining columns.
    """
    release_struct = struct(
        "release_date", *releases.drop("series_id", "release_date").columns
    )
    latest = F.max(
        when(col("release_date") <= date_literal(pull_date), release_struct)
    ).alias("latest")
    return releases.groupBy("series_id").agg(latest).select("series_id", "latest.*")


def _with_unreleased_series(snapshot: Snapshot, latest_files: DataFrame) -> Snapshot:
    unreleased = latest_files.filter(isnull("release_date")).withColumn(
        "outcome", lit("no_release")
    )
    report = snapshot.report.unionByName(unreleased, allowMissingColumns=True)
    return Snapshot(snapshot.rows.select(*KEY, "cpi", "source_vintage"), report)


def _check_header(files: DataFrame) -> DataFrame:
    normalized = with_columns_evaluated_once(
        with_header(files), names=transform("header", header_name)
    ).drop("header")
    return normalized.selectExpr(
        "*",
        """CASE WHEN csv_text IS NULL THEN 'missing_file'
                WHEN names IS NULL THEN 'no_header'
                WHEN size(array_distinct(names)) < size(names) THEN 'name_collision'
                WHEN NOT (array_contains(names, 'date') AND array_contains(names, 'cpi')) THEN 'missing_column'
                ELSE 'ok' END AS outcome""",
    )
