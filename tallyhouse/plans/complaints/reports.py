"""Searches and summaries over the stored complaints. Each parses only the fields it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bool_or,
    coalesce,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    trunc,
    try_divide,
)

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.functions.text import strip, strip_to_null
from tallyhouse.operators.aggregates import count_by, with_shares
from tallyhouse.operators.filtering import filter_optional_typed
from tallyhouse.operators.paging import limit_rows
from tallyhouse.operators.ranking import stratified_sample, top_k
from tallyhouse.operators.tuning import with_columns_evaluated_once
from tallyhouse.plans.complaints.schema import (
    ID,
    POSITION,
    RECORD_DATE,
    YEAR,
    YEAR_RANGE,
    complaint_year,
    parse_precinct,
)
from tallyhouse.sources.exports import write_result


def search(
    complaints: DataFrame,
    year: int | None = None,
    county: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the first ``limit`` raw complaints in ingestion order, optionally filtered by year and county."""
    filters = {"county": county, YEAR: None if year is None else int(year)}
    return limit_rows(filter_optional_typed(complaints, filters), [POSITION], limit)


def count_by_year(complaints: DataFrame, dropna: bool = False) -> DataFrame:
    """Count rows with a non-null id per year. Unparseable years form one null group unless ``dropna`` is set."""
    parsed = with_columns_evaluated_once(complaints, complaint_year=complaint_year())
    return count_by(parsed, "complaint_year", ID, "complaint_count", dropna)


def write_yearly_counts(complaints: DataFrame, output_path: str) -> DataFrame:
    """Write the yearly counts as a JSON array by ascending year, nulls last, and read them back."""
    return write_result(
        count_by_year(complaints), output_path, [asc_nulls_last("complaint_year")]
    )


def compute_monthly_trend(complaints: DataFrame) -> DataFrame:
    """Count complaints per precinct and record month, with prior-year and trailing 12-month counts."""
    parsed = with_columns_evaluated_once(
        complaints.dropna(subset=ID),
        month_start=trunc(to_calendar_date(RECORD_DATE), "month"),
    )
    valid_df = parsed.filter(F.year("month_start").between(*YEAR_RANGE))
    counts = valid_df.groupBy(parse_precinct(), "month_start").agg(
        count("*").alias("complaint_count")
    )
    # Window partitions are bounded: after aggregation, a precinct has at most one row per month in YEAR_RANGE.
    window = Window.partitionBy("precinct").orderBy(
        expr("year(month_start) * 12 + month(month_start)")
    )
    total = F.sum("complaint_count")
    return counts.select(
        "*",
        coalesce(total.over(window.rangeBetween(-12, -12)), lit(0)).alias(
            "year_earlier_count"
        ),
        total.over(window.rangeBetween(-11, 0)).alias("trailing_year_count"),
    )


def compute_arrest_coverage(complaints: DataFrame) -> DataFrame:
    """Count distinct complaints with an arrest id, and with an arrest date, per year and law category."""
    law_category = strip("law_code_category_description").alias("law_category")
    arrest_columns = ("arrest_id", "arrest_date")
    per_complaint = (
        complaints.dropna(subset=ID)
        .groupBy(complaint_year(), law_category, ID)
        .agg(
            *(
                bool_or(isnotnull(strip_to_null(name))).alias(name)
                for name in arrest_columns
            )
        )
    )
    coverage = per_complaint.groupBy("complaint_year", "law_category").agg(
        count("*").alias("complaint_ids"),
        *(count_if(name).alias(f"with_{name}") for name in arrest_columns),
    )
    return coverage.withColumn(
        "arrest_share", try_divide("with_arrest_id", "complaint_ids")
    )


def count_by_category_and_motive(complaints: DataFrame) -> DataFrame:
    """Count rows per offense category and bias motive, with each pair's share of its category and its motive."""
    category_col = "offense_category"
    motive_col = "bias_motive_description"
    grouped = complaints.groupBy(
        strip(category_col).alias(category_col), strip(motive_col).alias(motive_col)
    )
    counts = grouped.agg(count("*").alias("row_count"))
    return with_shares(
        counts,
        "row_count",
        {"share_of_category": category_col, "share_of_motive": motive_col},
    )


def rank_offenses_by_precinct(complaints: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` offenses per precinct by distinct complaint count."""
    parsed = with_columns_evaluated_once(
        complaints, precinct=parse_precinct(), offense=strip("offense_description")
    )
    non_null_df = parsed.select("precinct", "offense", ID).dropna()
    counts = non_null_df.groupBy("precinct", "offense").agg(
        count_distinct(ID).alias("complaint_ids")
    )
    return top_k(counts, [desc("complaint_ids"), asc("offense")], k, ["precinct"])


def sample_for_review(
    complaints: DataFrame, size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample, stratified by offense category, for manual review."""
    candidates = complaints.select(
        strip("offense_category").alias("category"),
        POSITION,
        ID,
        "bias_motive_description",
    )
    sampled = stratified_sample(candidates, ["category"], POSITION, size, seed)
    return sampled.select("category", "draw_no", "group_rows", *candidates.columns[1:])
