"""Data profiling for the complaints table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    create_map,
    explode,
    expr,
    hll_union_agg,
    lit,
    when,
)

from tallyhouse.functions.dates import to_timestamp
from tallyhouse.functions.numbers import percent, to_whole_number
from tallyhouse.operators.aggregates import compute_subtotals, with_previous_value
from tallyhouse.operators.cleaning import require_columns
from tallyhouse.operators.paging import limit_rows
from tallyhouse.operators.profiling import (
    count_nulls,
    profile_value_counts,
    value_counts,
)
from tallyhouse.operators.sketches import distinct_estimate, distinct_sketch
from tallyhouse.operators.tuning import repartition_if_small
from tallyhouse.plans.complaints.reports import count_by_year
from tallyhouse.plans.complaints.schema import (
    FIELDS,
    ID,
    POSITION,
    RECORD_DATE,
    INTEGER_FIELDS,
    complaint_year,
    parse_precinct,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import Warehouse

REPORT_FOLDER = "complaints_profile"
ID_SKETCHES_TABLE = "complaints_id_sketches"


def write_profile_report(
    complaints: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Write the profile report as one table per section and return the stored tables by section name."""
    require_columns(complaints, FIELDS)

    def write_section(name: str, df: DataFrame) -> dict[str, DataFrame]:
        return {name: warehouse.table(f"{REPORT_FOLDER}/{name}").replace(df)}

    def write_columns_and_ids() -> dict[str, DataFrame]:
        written = write_section("columns", profile_columns(complaints))
        id_profile = written["columns"].filter(
            f"stage = 'raw' AND column_name = '{ID}'"
        )
        metrics = [
            "distinct_values AS distinct_ids",
            "row_count",
            "row_count - distinct_values AS duplicate_rows",
        ]
        return written | write_section("id_duplicates", id_profile.selectExpr(*metrics))

    sections = run_concurrently(
        warehouse.spark,
        write_columns_and_ids,
        lambda: write_section("first_rows", limit_rows(complaints, [POSITION], 5)),
        lambda: write_section(
            "top_categories", profile_value_counts(complaints, "offense_category")
        ),
        lambda: write_section(
            "earliest_years",
            count_by_year(complaints, dropna=True).orderBy("complaint_year").limit(10),
        ),
    )
    return {name: df for written in sections for name, df in written.items()}


def profile_columns(complaints: DataFrame) -> DataFrame:
    """Profile every column at the ``raw`` and ``clean`` stages in a single scan.

    Both stages are derived from the raw value counts, so each distinct value is parsed only once.
    """
    name = col("column_name")
    raw_value = col("column_value")
    parsed_type = when(name.isin(*INTEGER_FIELDS), "integer").when(
        name == RECORD_DATE, "timestamp"
    )
    clean_type = parsed_type.otherwise("text")
    counts = value_counts(
        repartition_if_small(complaints, POSITION).select(*FIELDS)
    ).withColumns(
        {
            "as_integer": when(clean_type == "integer", to_whole_number(raw_value)),
            "as_time": when(clean_type == "timestamp", to_timestamp(raw_value)),
        }
    )
    counts = counts.selectExpr(
        "*", "coalesce(string(as_integer), string(as_time)) AS parsed"
    )
    column_stats = counts.groupBy("column_name").agg(
        expr("sum(row_count) AS row_count"),
        expr("sum(nvl2(column_value, row_count, 0)) AS stored_values"),
        expr("sum(nvl2(parsed, row_count, 0)) AS parsed_values"),
        expr("count(column_value) AS stored_distinct"),
        expr("count(DISTINCT parsed) AS parsed_distinct"),
        expr("coalesce(string(min(as_integer)), string(min(as_time))) AS lowest"),
        expr("coalesce(string(max(as_integer)), string(max(as_time))) AS highest"),
    )
    type_by_stage = create_map(lit("raw"), lit("text"), lit("clean"), clean_type)
    position = array_position(lit(list(FIELDS)), name).cast("int").alias("col_position")
    return column_stats.select(
        "*", position, explode(type_by_stage).alias("stage", "data_type")
    ).selectExpr(
        "stage",
        "column_name",
        "col_position",
        "data_type",
        "row_count",
        "if(data_type = 'text', stored_values, parsed_values) AS non_null",
        "if(data_type = 'text', stored_distinct, parsed_distinct) AS distinct_values",
        "try_divide(100D * (row_count - non_null), row_count) AS null_percent",
        "if(data_type = 'text', NULL, lowest) AS min_value",
        "if(data_type = 'text', NULL, highest) AS max_value",
    )


def compute_null_rate_drift(complaints: DataFrame) -> DataFrame:
    """Return each column's null percentage per year alongside the previous year's."""
    counts = count_nulls(
        complaints.select(complaint_year(), *FIELDS), FIELDS, ["complaint_year"]
    )
    null_rates = counts.withColumn(
        "null_percent", percent(col("null_count"), col("row_count"))
    )
    return with_previous_value(
        null_rates,
        ["column_name"],
        "complaint_year",
        "null_percent",
        "previous_percent",
    )


def store_id_sketches(complaints: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write one mergeable HLL sketch of the complaint ids per precinct and year."""
    grouped = complaints.dropna(subset=ID).groupBy(parse_precinct(), complaint_year())
    sketches = grouped.agg(
        count("*").alias("row_count"), distinct_sketch(ID).alias("sketch")
    )
    return warehouse.table(ID_SKETCHES_TABLE).replace(sketches)


def roll_up_id_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct id count at every grain using only the stored sketches."""
    merged_df = compute_subtotals(
        sketches,
        {"precinct": "precinct", "complaint_year": "year"},
        F.sum("row_count").alias("row_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return merged_df.select(
        "grain",
        "precinct",
        "complaint_year",
        "row_count",
        distinct_estimate("sketch", "row_count"),
    )
