"""Data quality checks for the release catalog, and reconciliation of loaded tables against it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, count, isnull, lit, when

from tallyhouse.functions.dates import DateTimeLike, date_literal
from tallyhouse.operators.checks import find_key_violations
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.prices.vintages import (
    KEY,
    Catalog,
    classify_key_status,
    summarize_vintages,
    format_vintage_label,
)
from tallyhouse.sources.scratch import materialize


def unloadable_keys(catalog: Catalog) -> DataFrame:
    """Return the null and duplicate months in each release, with their first and last line numbers.

    Invalid releases are identified first so that only their lines are shuffled.
    """
    invalid_releases = summarize_vintages(catalog.lines(), "release_id").filter(
        classify_key_status() != "ok"
    )
    lines = catalog.lines_of(
        materialize(invalid_releases.select("release_id"), "unsound")
    )
    line_range_aggs = [
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    ]
    return find_key_violations(
        lines, ["release_id", "dates"], *line_range_aggs
    ).selectExpr(
        "release_id",
        "dates",
        "violation",
        "row_count AS line_count",
        "first_line",
        "last_line",
    )


def audit_catalog(catalog: Catalog) -> DataFrame:
    """Return the counts, month range and ``finding`` for each release that is in the catalog or has lines."""
    release_stats = summarize_vintages(catalog.lines(), "release_id")
    count_cols = ["line_count", "null_values"]
    finding = when(isnull("series_id"), "not_in_catalog").otherwise(
        classify_key_status()
    )
    audited = catalog.releases.join(release_stats, "release_id", "full_outer").fillna(
        0, count_cols
    )
    return audited.select(
        "release_id",
        "series_id",
        "release_date",
        *count_cols,
        "first_dates",
        "last_dates",
        finding.alias("finding"),
    )


def audit_lineage(stored: DataFrame, catalog: Catalog) -> DataFrame:
    """Return stored rows that do not reconcile with their ``source_vintage``. Only referenced vintages are parsed."""
    stored_vintages = stored.select("series_id", "source_vintage").distinct()
    referenced_releases = catalog.releases.select("*", format_vintage_label()).join(
        stored_vintages, stored_vintages.columns, "left_semi"
    )
    release_statuses = (
        catalog.only(referenced_releases)
        .findings()
        .select(*stored_vintages.columns, col("finding").alias("soundness"))
    )
    published = catalog.lines_of(referenced_releases).groupBy(*KEY, "source_vintage")
    published = published.agg(
        F.max("cpi").alias("source_cpi"), lit(True).alias("published")
    )
    joined = stored.join(published, [*KEY, "source_vintage"], "left")
    findings = join_lookup(
        joined, release_statuses, ["series_id", "source_vintage"], "left"
    ).selectExpr(
        "*",
        """CASE WHEN source_vintage IS NULL THEN 'no_lineage'
                WHEN soundness IS NULL THEN 'unknown_release'
                WHEN soundness <> 'ok' THEN 'unsound_release'
                WHEN published IS NULL THEN 'key_absent'
                WHEN cpi IS DISTINCT FROM source_cpi THEN 'value_differs' END AS finding""",
    )
    return findings.dropna(subset="finding").selectExpr(
        *KEY,
        "source_vintage",
        "cpi AS stored_cpi",
        "if(finding = 'value_differs', source_cpi, NULL) AS source_cpi",
        "finding",
    )


def find_stale_series(
    stored: DataFrame, releases: DataFrame, as_of_date: DateTimeLike
) -> DataFrame:
    """Report each series' freshness by comparing its latest stored release with the latest as of ``as_of_date``."""
    stored_vintages = (
        stored.select("series_id", "source_vintage")
        .distinct()
        .withColumn("in_use", lit(True))
    )
    joined = releases.select("*", format_vintage_label()).join(
        stored_vintages, ["series_id", "source_vintage"], "full_outer"
    )
    release_date = col("release_date")
    # A series has at most one release per day, so the collected list is bounded.
    series_stats = joined.groupBy("series_id").agg(
        count(release_date).alias("releases"),
        collect_list(
            when(release_date <= date_literal(as_of_date), release_date)
        ).alias("available"),
        F.max(when(col("in_use"), release_date)).alias("stored_release"),
    )
    return series_stats.withColumn(
        "available_release", array_max("available")
    ).selectExpr(
        "series_id",
        "available_release",
        "stored_release",
        "bigint(size(filter(available, day -> stored_release IS NULL OR day > stored_release))) AS releases_behind",
        """CASE WHEN releases = 0 THEN 'not_in_catalog'
                WHEN available_release IS NULL THEN 'not_released'
                WHEN stored_release IS NULL THEN 'never_loaded'
                WHEN stored_release < available_release THEN 'behind'
                WHEN stored_release = available_release THEN 'current'
                ELSE 'ahead' END AS freshness""",
    )
