"""Track revisions to published values across releases. Invalid releases are excluded from all analyses.

Every window partition in this module has at most one row per release date of a series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    expr,
    isnull,
    lag,
    max_by,
    min_by,
    when,
)

from tallyhouse.functions.dates import DateTimeLike
from tallyhouse.functions.periods import (
    is_period,
    period_to_month_index,
    month_index_to_period,
)
from tallyhouse.operators.joins import join_by_id
from tallyhouse.operators.merging import compare_snapshots, add_lineage_columns
from tallyhouse.operators.tuning import with_columns_evaluated_once
from tallyhouse.plans.prices.vintages import (
    KEY,
    SERIES_SCHEMA,
    Catalog,
    VintageSource,
    normalize_lines,
    join_releases_as_of,
    format_vintage_label,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table, Warehouse

HISTORY_TABLE = "cpi_history"
ARCHIVE_TABLE = "cpi_archive"
UNCATALOGUED_LINES_TABLE = "cpi_uncatalogued_lines"
ARCHIVE_SCHEMA = f"release_id bigint, line_no int, {SERIES_SCHEMA}"


def get_archive_table(warehouse: Warehouse) -> Table:
    return warehouse.table(ARCHIVE_TABLE, ARCHIVE_SCHEMA)


def archive_vintages(
    catalog: Catalog, warehouse: Warehouse, loaded_at: DateTimeLike | None = None
) -> DataFrame:
    """Overwrite the archive with all catalogued lines, valid or not, and quarantine the uncatalogued ones.

    The archive is partitioned by release date. Rebalancing handles skew: a date on which most series
    release is split across many files, while a low-volume date is written as a single file.
    """
    catalogued_lines = join_by_id(catalog.raw_lines, catalog.releases, "release_id")
    archive_rows = normalize_lines(
        add_lineage_columns(catalogued_lines, format_vintage_label(), loaded_at).hint(
            "rebalance", "source_vintage"
        )
    )
    uncatalogued_lines = catalog.raw_lines.join(
        catalog.releases, "release_id", "left_anti"
    )
    archive, _ = run_concurrently(
        warehouse.spark,
        lambda: get_archive_table(warehouse).replace(
            archive_rows, partition_by=["source_vintage"]
        ),
        lambda: warehouse.table(UNCATALOGUED_LINES_TABLE).replace(uncatalogued_lines),
    )
    return archive


def compare_vintages(
    source: VintageSource, old_pull: DateTimeLike, new_pull: DateTimeLike
) -> DataFrame:
    """Classify each month's change between two pull dates, for series that are loadable on both dates."""
    old = source.as_of(old_pull)
    new = source.as_of(new_pull)
    common_series = old.sound_series().join(
        new.sound_series(), "series_id", "left_semi"
    )
    return join_by_id(
        compare_snapshots(old.rows, new.rows, KEY, ["cpi"]),
        common_series,
        "series_id",
        "left_semi",
    )


def build_revision_history(catalog: Catalog) -> DataFrame:
    """Build an SCD Type 2 history with one row per month and validity interval; ``valid_to`` is exclusive."""
    cumulative_window = (
        Window.partitionBy(*KEY)
        .orderBy("vintage_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    runs = _classify_changes(catalog).withColumn(
        "run", count_if(col("change_kind") != "unchanged").over(cumulative_window)
    )
    intervals = runs.groupBy(*KEY, "run").agg(
        F.min("release_date").alias("valid_from"),
        max_by("next_date", "vintage_no").alias("valid_to"),
        F.min("cpi").alias("cpi"),
    )
    return intervals.drop("run")


def count_release_changes(catalog: Catalog) -> DataFrame:
    """Count the months added, removed, revised and unchanged in each release relative to the previous one."""
    change_kinds = ("added", "revised", "unchanged")
    count_columns = [
        count_if(col("change_kind") == kind).alias(f"{kind}_keys")
        for kind in change_kinds
    ]
    counts = (
        _classify_changes(catalog)
        .groupBy("series_id", "release_date")
        .agg(count("*").alias("keys"), *count_columns)
    )
    release_window = Window.partitionBy("series_id").orderBy("release_date")
    return counts.select(
        "series_id",
        "release_date",
        lag("release_date").over(release_window).alias("previous_date"),
        "added_keys",
        (
            lag("keys", default=0).over(release_window)
            - expr("revised_keys + unchanged_keys")
        ).alias("removed_keys"),
        "revised_keys",
        "unchanged_keys",
    )


def compare_first_and_latest(catalog: Catalog) -> DataFrame:
    """Return each month's first and latest non-null values and the number of revisions between them."""
    previous_cpi = lag("cpi").over(Window.partitionBy(*KEY).orderBy("vintage_no"))
    lines = with_columns_evaluated_once(
        catalog.lines_of(catalog.timeline()), value=col("cpi")
    )
    published_values = lines.dropna(subset="value").selectExpr(
        *KEY, "vintage_no", "release_date", "value AS cpi"
    )
    revision_stats = (
        published_values.withColumn("revised", col("cpi") != previous_cpi)
        .groupBy(*KEY)
        .agg(
            F.min("release_date").alias("first_release"),
            min_by("cpi", "vintage_no").alias("first_cpi"),
            F.max("release_date").alias("latest_release"),
            max_by("cpi", "vintage_no").alias("latest_cpi"),
            count_if("revised").alias("revision_count"),
        )
    )
    return revision_stats.selectExpr("*", "latest_cpi - first_cpi AS total_revision")


def compute_load_method_drift(catalog: Catalog) -> DataFrame:
    """Compute, per series, how tables loaded by append and upsert would differ from a full reload."""
    values_by_method = (
        catalog.lines_of(catalog.timeline())
        .groupBy(*KEY, "vintage_count")
        .agg(
            min_by("cpi", "vintage_no").alias("appended"),
            max_by("cpi", "vintage_no").alias("reloaded"),
            expr("max(vintage_no) = vintage_count AS in_last"),
        )
    )
    return values_by_method.groupBy("series_id", "vintage_count").agg(
        expr("count_if(in_last) AS reload_rows"),
        expr("count_if(NOT in_last) AS leftover_keys"),
        expr(
            "count_if(in_last AND appended IS DISTINCT FROM reloaded) AS missed_revisions"
        ),
        expr("max(abs(appended - reloaded)) FILTER (WHERE in_last) AS largest_miss"),
    )


def get_value_as_of_pull(pulls: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the latest monthly value published as of each pull date, along with that month's current value.

    Values are computed once per release and then looked up, which avoids joining pulls directly to lines.
    """
    timeline = materialize(catalog.timeline(), "timeline")
    monthly_lines = with_columns_evaluated_once(
        catalog.lines(),
        month=when(is_period("dates"), period_to_month_index("dates")),
        value=col("cpi"),
    )
    latest_per_release = (
        monthly_lines.dropna(subset=["month", "value"])
        .groupBy("release_id")
        .agg(
            month_index_to_period(F.max("month")).alias("dates"),
            max_by("value", "month").alias("cpi_then"),
        )
    )
    current_values = catalog.lines_of(timeline.filter(isnull("next_date"))).selectExpr(
        *KEY, "cpi AS cpi_now"
    )
    release_values = timeline.join(latest_per_release, "release_id", "left").join(
        current_values, KEY, "left"
    )
    pull_values = join_releases_as_of(
        pulls, release_values.select("release_date", *KEY, "cpi_then", "cpi_now")
    )
    return pull_values.select(
        "pull_id", "series_id", "source_vintage", "dates", "cpi_then", "cpi_now"
    )


def _classify_changes(catalog: Catalog) -> DataFrame:
    """Label each valid release's lines as ``added``, ``revised`` or ``unchanged`` relative to the previous release."""
    key_window = Window.partitionBy(*KEY).orderBy("vintage_no")
    in_previous_vintage = equal_null(
        lag("vintage_no").over(key_window), col("vintage_no") - 1
    )
    has_same_value = equal_null(lag("cpi").over(key_window), "cpi")
    change_kind = (
        when(~in_previous_vintage, "added")
        .when(has_same_value, "unchanged")
        .otherwise("revised")
    )
    return catalog.lines_of(catalog.timeline()).withColumn("change_kind", change_kind)
