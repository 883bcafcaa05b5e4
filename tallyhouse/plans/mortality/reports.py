"""Summary reports over the mortality records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, isnull, max_by

from tallyhouse.functions.numbers import to_number
from tallyhouse.functions.text import strip
from tallyhouse.operators.aggregates import compute_subtotals
from tallyhouse.operators.cleaning import coerce_numeric
from tallyhouse.operators.profiling import profile_frequent_values
from tallyhouse.operators.quantiles import find_iqr_outliers
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.sketches import approx_quantiles
from tallyhouse.operators.tuning import with_columns_evaluated_once
from tallyhouse.plans.mortality.records import POSITION, clean_records

# Deduplication key: records that share it describe the same deaths, and later ones supersede earlier ones.
RECORD_KEY = ("district_id", "report_year", "leading_cause", "sex", "race_ethnicity")
MEASURES = ("deaths", "death_rate", "age_adjusted_death_rate")
PERCENTILES = (1, 25, 50, 75, 99)


def get_latest_death_counts(raw: DataFrame) -> DataFrame:
    """Return ``deaths`` from the latest record for each key, or null if it is suppressed or unparseable."""
    records = coerce_numeric(clean_records(raw), ["deaths"], whole=True)
    return records.groupBy(*RECORD_KEY).agg(max_by("deaths", POSITION).alias("deaths"))


def rank_leading_causes(raw: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top causes by total deaths per year, sex and race/ethnicity, across all districts."""
    group_cols = ["report_year", "sex", "race_ethnicity"]
    valid_counts = get_latest_death_counts(raw).dropna(
        subset=["deaths", "leading_cause"]
    )
    totals = valid_counts.groupBy(*group_cols, "leading_cause").agg(_sum_deaths())
    return top_k(
        totals, [desc("total_deaths"), asc("leading_cause")], top_n, group_cols
    )


def compute_death_totals(raw: DataFrame) -> DataFrame:
    """Aggregate deaths by district and year with all subtotals, and count the records with null ``deaths``."""
    return compute_subtotals(
        get_latest_death_counts(raw),
        {"district_id": "district", "report_year": "year"},
        count("*").alias("record_count"),
        count_if(isnull("deaths")).alias("unknown_count"),
        _sum_deaths(),
    )


def compute_filter_facets(raw: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the most frequent values of each filterable column, as the strings that filters match against."""
    facets = profile_frequent_values(clean_records(raw.drop(POSITION)), top_n)
    return facets.withColumnsRenamed(
        {"column_value": "filter_value", "row_count": "record_count"}
    )


def find_rate_outliers(raw: DataFrame) -> DataFrame:
    """Return the records whose death rate is an IQR outlier for their leading cause."""
    parsed = with_columns_evaluated_once(
        raw, cause=strip("leading_cause"), rate=to_number("death_rate")
    )
    rates = parsed.selectExpr(POSITION, "cause AS leading_cause", "rate AS death_rate")
    return find_iqr_outliers(
        rates.dropna(subset=["leading_cause", "death_rate"]),
        ["leading_cause"],
        "death_rate",
    )


def compute_yearly_quantiles(raw: DataFrame) -> DataFrame:
    """Compute approximate percentiles of deaths and both death rates per year."""
    return approx_quantiles(
        coerce_numeric(raw, MEASURES), ["report_year"], MEASURES, PERCENTILES
    )


def _sum_deaths() -> Column:
    """Sum deaths as a decimal so extreme values cannot fail the job; a total that overflows bigint becomes null."""
    return (
        F.sum(col("deaths").cast("decimal(19,0)"))
        .try_cast("bigint")
        .alias("total_deaths")
    )
