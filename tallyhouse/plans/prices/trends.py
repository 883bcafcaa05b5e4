"""Monthly time series analyses of the loaded series.

Only keys in the exact format ``YYYY:MM`` are included. They are unique within a series and have 120,000
possible values, which bounds the size of every window partition in this module.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    count,
    exp,
    expr,
    isnotnull,
    isnull,
    lag,
    log,
    max_by,
    regr_slope,
    row_number,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.periods import (
    is_period,
    period_to_month_index,
    month_index_to_period,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.tuning import with_columns_evaluated_once
from tallyhouse.plans.prices.vintages import KEY

MIN_TREND_POINTS = 3


def compute_inflation_rates(stored: DataFrame) -> DataFrame:
    """Compute the percentage change from exactly one and exactly twelve months earlier."""

    def percent_change(lag_months: int) -> Column:
        lagged_cpi = F.max("cpi").over(
            Window.partitionBy("series_id")
            .orderBy("month")
            .rangeBetween(-lag_months, -lag_months)
        )
        return (col("cpi") / lagged_cpi - 1) * 100

    rates = {"monthly_percent": percent_change(1), "yearly_percent": percent_change(12)}
    return _filter_positive_finite(stored).withColumns(rates).drop("month")


def find_period_gaps(stored: DataFrame) -> DataFrame:
    """Find ranges of missing or null months between two months with non-null values."""
    month_window = Window.partitionBy("series_id").orderBy("month")
    non_null_months = (
        _select_monthly_values(stored)
        .withColumn("row", row_number().over(month_window))
        .filter(isnotnull("cpi"))
    )
    month = col("month")
    previous_month = lag("month").over(month_window)
    gaps = non_null_months.select(
        "series_id",
        month_index_to_period(previous_month + 1).alias("gap_start"),
        month_index_to_period(month - 1).alias("gap_end"),
        (month - previous_month - 1).alias("gap_months"),
        (col("row") - lag("row").over(month_window) - 1).alias("null_rows"),
    )
    return gaps.filter("gap_months > 0")


def forecast_trend(stored: DataFrame) -> DataFrame:
    """Fit a log-linear trend to each series by least squares and forecast one month ahead."""
    log_cpi = log("cpi")
    regression_stats = (
        _filter_positive_finite(stored)
        .groupBy("series_id")
        .agg(
            count("*").alias("point_count"),
            regr_slope(log_cpi, "month").alias("slope"),
            avg(log_cpi).alias("mean_level"),
            avg("month").alias("mean_month"),
            (F.max("month") + 1).alias("next_month"),
        )
    )
    return regression_stats.filter(col("point_count") >= MIN_TREND_POINTS).select(
        "series_id",
        "point_count",
        exp("slope").alias("monthly_factor"),
        month_index_to_period(col("next_month")).alias("next_dates"),
        expr("exp(mean_level + slope * (next_month - mean_month)) AS forecast_cpi"),
    )


def check_against_forecast(
    stored: DataFrame, files: DataFrame, tolerance_percent: float = 5.0
) -> DataFrame:
    """Compare each parsed file's first month after its stored series with a forecast and assign a ``verdict``.

    The forecast extrapolates the last stored value at the series' fitted growth rate, and the tolerance scales with
    the square root of the forecast horizon in months. A value outside the tolerance is ``implausible``: it may be
    rebased or mistyped. Returns one row per file; the other verdicts are ``plausible``, ``no_value``,
    ``no_new_month``, ``no_history`` and ``unreadable``.
    """
    baselines = (
        _filter_positive_finite(stored)
        .groupBy("series_id")
        .agg(
            F.max("month").alias("last_month"),
            max_by("cpi", "month").alias("last_cpi"),
            zeroifnull(regr_slope(log("cpi"), "month")).alias("slope"),
        )
    )
    new_lines = F.filter(
        "lines",
        lambda line: is_period(line.dates)
        & (line.dates > month_index_to_period(col("last_month"))),
    )
    first_new_lines = with_columns_evaluated_once(
        join_lookup(files, baselines, ["series_id"], "left"), first=array_min(new_lines)
    )
    months_ahead = period_to_month_index("dates") - col("last_month")
    verdict = (
        when(isnull("lines"), "unreadable")
        .when(isnull("last_month"), "no_history")
        .when(isnull("dates"), "no_new_month")
        .when(isnull("cpi"), "no_value")
        .when(
            F.abs("off_percent") <= tolerance_percent * sqrt(months_ahead), "plausible"
        )
        .otherwise("implausible")
    )
    return (
        first_new_lines.select("*", "first.*")
        .withColumn("forecast_cpi", col("last_cpi") * exp(col("slope") * months_ahead))
        .withColumn("off_percent", (try_divide("cpi", "forecast_cpi") - 1) * 100)
        .select(
            "file_id",
            *KEY,
            "cpi",
            "forecast_cpi",
            "off_percent",
            verdict.alias("verdict"),
        )
    )


def _select_monthly_values(stored: DataFrame) -> DataFrame:
    return stored.filter(is_period("dates")).select(
        "series_id", "dates", "cpi", period_to_month_index("dates").alias("month")
    )


def _filter_positive_finite(stored: DataFrame) -> DataFrame:
    """Keep positive, finite monthly values. Spark sorts NaN above infinity, so the upper bound excludes both."""
    return _select_monthly_values(stored).filter("cpi > 0 AND cpi < double('Infinity')")
