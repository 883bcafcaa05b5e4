"""The release catalog, its data lines, and point-in-time vintage selection."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lead,
    nvl2,
    row_number,
    shiftright,
    struct,
    when,
)

from tallyhouse.functions.dates import DateTimeLike, date_literal
from tallyhouse.functions.numbers import to_number
from tallyhouse.functions.periods import (
    is_period,
    period_to_month_index,
    month_index_to_period,
)
from tallyhouse.functions.text import strip
from tallyhouse.operators.joins import asof_join, join_by_id
from tallyhouse.operators.merging import add_lineage_columns
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.scratch import materialize

KEY = ["series_id", "dates"]
SERIES_SCHEMA = "series_id bigint, dates string, cpi double, source_vintage string, loaded_at timestamp_ntz"
RELEASES_SCHEMA = "release_id bigint, series_id bigint, release_date date"
LINES_SCHEMA = "release_id bigint, line_no int, date_text string, cpi_text string"


@dataclass(frozen=True)
class Snapshot:
    """The vintages that were current as of a given date.

    ``rows`` holds ``series_id``, ``dates``, ``cpi`` and ``source_vintage`` for the valid vintages. ``report`` has
    one row per series with its ``source_vintage`` and an ``outcome``: ``ok``, or the reason it was skipped.
    """

    rows: DataFrame
    report: DataFrame

    def stamped(self, loaded_at: DateTimeLike | None = None) -> DataFrame:
        """Add lineage columns to match the series table schema; ``loaded_at`` defaults to the current time."""
        return add_lineage_columns(self.rows, col("source_vintage"), loaded_at)

    def sound_series(self) -> DataFrame:
        return self.report.filter("outcome = 'ok'").select(
            "series_id", "source_vintage"
        )


class VintageSource(Protocol):
    def as_of(self, pull_date: DateTimeLike) -> Snapshot:
        """Return each series' latest release on or before ``pull_date``, with no fallback if it is invalid."""


@dataclass(frozen=True)
class Catalog:
    """The releases of all series and the raw lines of their files."""

    releases: DataFrame
    raw_lines: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Catalog:
        """Read the ``cpi_releases`` and ``cpi_rows`` datasets from a directory."""
        releases = read_dataset(spark, data_dir, "cpi_releases", RELEASES_SCHEMA)
        return cls(releases, read_dataset(spark, data_dir, "cpi_rows", LINES_SCHEMA))

    def lines(self) -> DataFrame:
        """Return all lines, catalogued or not, with trimmed ``dates`` and numeric ``cpi``."""
        return normalize_lines(self.raw_lines)

    def lines_of(self, releases: DataFrame) -> DataFrame:
        """Return the :meth:`lines` of the given releases, joined with the release columns."""
        return normalize_lines(join_by_id(self.raw_lines, releases, "release_id"))

    def only(self, releases: DataFrame) -> Catalog:
        """Filter the catalog to the given releases so that no other lines are parsed or validated."""
        return Catalog(
            releases, join_by_id(self.raw_lines, releases, "release_id", "left_semi")
        )

    def as_of(self, pull_date: DateTimeLike) -> Snapshot:
        eligible_release = when(
            col("release_date") <= date_literal(pull_date),
            struct("release_date", "release_id"),
        )
        latest_per_series = self.releases.groupBy("series_id").agg(
            F.max(eligible_release).alias("latest")
        )
        selected_releases = latest_per_series.select(
            "series_id",
            "latest.release_id",
            format_vintage_label("latest.release_date"),
        )
        lines = materialize(
            self.lines_of(selected_releases).select(*KEY, "cpi", "source_vintage"),
            "vintages",
        )

        outcome = when(isnull("release_id"), "no_release").otherwise(
            classify_key_status()
        )
        report = selected_releases.join(
            summarize_vintages(lines, "series_id"), "series_id", "left"
        )
        report = materialize(
            report.select("series_id", "source_vintage", outcome.alias("outcome")),
            "choice",
        )
        return Snapshot(
            join_by_id(
                lines, report.filter("outcome <> 'ok'"), "series_id", "left_anti"
            ),
            report,
        )

    def findings(self) -> DataFrame:
        """Return the catalogued releases with their ``line_count`` and :func:`classify_key_status` result."""
        release_stats = self.releases.join(
            summarize_vintages(self.lines(), "release_id"), "release_id", "left"
        )
        return release_stats.select(
            *self.releases.columns, "line_count", classify_key_status().alias("finding")
        )

    def timeline(self) -> DataFrame:
        """Return the valid releases, sequenced per series with ``vintage_no``, ``vintage_count`` and ``next_date``.

        A series has at most one release per day, which bounds the size of its window partition.
        """
        valid_releases = summarize_vintages(self.lines(), "release_id").filter(
            classify_key_status() == "ok"
        )
        series_window = Window.partitionBy("series_id")
        release_window = series_window.orderBy("release_date", "release_id")
        return self.releases.join(valid_releases, "release_id", "left_semi").select(
            "*",
            row_number().over(release_window).alias("vintage_no"),
            count("*").over(series_window).alias("vintage_count"),
            lead("release_date").over(release_window).alias("next_date"),
        )


def format_vintage_label(release_date: str = "release_date") -> Column:
    """Format a release date as a ``source_vintage`` string (``yyyy-MM-dd``)."""
    return col(release_date).cast("string").alias("source_vintage")


def normalize_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse ``date_text`` and ``cpi_text`` into ``dates`` and ``cpi``, dropping the raw columns."""
    parsed = raw_lines.withColumns(
        {"dates": strip("date_text"), "cpi": to_number("cpi_text")}
    )
    return parsed.drop("date_text", "cpi_text")


def summarize_vintages(lines: DataFrame, vintage_col: str) -> DataFrame:
    """Compute each vintage's key range, ``null_values`` and the counts used by :func:`classify_key_status`.

    A distinct count of keys would shuffle every line. Instead, each task aggregates its months into 64-bit
    bitmasks, and only those are shuffled. Each non-month key gets its own bitmask, so the count is exact.
    Spark prunes any columns that the caller does not use.
    """
    lines_with_month = lines.withColumn(
        "month", when(is_period("dates"), period_to_month_index("dates"))
    )
    # Use an empty string instead of null for valid months, since null keys bypass Spark's fast hash map.
    non_month_key = when(isnull("month"), col("dates")).otherwise("").alias("odd_key")
    bucket_stats = lines_with_month.groupBy(
        vintage_col, shiftright("month", 6), non_month_key
    ).agg(
        count("*").alias("line_count"),
        count("dates").alias("filled_keys"),
        expr(
            "bit_count(bit_or(shiftleft(1L, coalesce(month, 0) & 63))) AS distinct_keys"
        ),
        count_if(isnull("cpi")).alias("null_values"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )

    def format_key(month_col: str) -> Column:
        return nvl2(month_col, month_index_to_period(col(month_col)), "odd_key")

    return bucket_stats.groupBy(vintage_col).agg(
        *(
            F.sum(name).alias(name)
            for name in ("line_count", "filled_keys", "distinct_keys", "null_values")
        ),
        F.min(format_key("first_month")).alias("first_dates"),
        F.max(format_key("last_month")).alias("last_dates"),
    )


def classify_key_status() -> Column:
    """Return ``ok`` for a valid vintage, or the first failed check: ``no_rows``, ``null_key`` or ``repeated_key``."""
    return expr("""CASE WHEN coalesce(line_count, 0) = 0 THEN 'no_rows'
                WHEN filled_keys < line_count THEN 'null_key'
                WHEN distinct_keys < line_count THEN 'repeated_key'
                ELSE 'ok' END""")


def join_releases_as_of(pulls: DataFrame, releases: DataFrame) -> DataFrame:
    """Add ``pull_day`` to each pull and as-of join its series' latest release, with nulls if there is none."""
    pulls_with_day = pulls.withColumn("pull_day", col("pull_date").cast("date"))
    return asof_join(
        pulls_with_day, releases, ["series_id"], "pull_day", "release_date"
    ).select("*", format_vintage_label())
