"""Query plan properties that matter only at scale: pushdown, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tallyhouse.operators import filtering, tuning
from tallyhouse.operators.joins import join_by_id, join_lookup
from tallyhouse.operators.numbering import assign_row_id, with_running_total
from tallyhouse.operators.ranking import top_k
from tallyhouse.plans.complaints.reports import count_by_year
from tallyhouse.plans.mortality.records import clean_records, find_records
from tallyhouse.plans.prices.vintages import summarize_vintages
from tallyhouse.plans.users import signups
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.scratch import materialize
from tests.helpers import physical_plan, rows


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling automatic broadcast joins and lowering AQE partition size thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_filters_are_pushed_down_to_scan(spark):
    df = materialize(spark.range(3).selectExpr("id", "'x' AS label"))
    assert "EqualTo(id,2)" in physical_plan(
        filtering.filter_any_column(df, {"id": "2"})
    )
    assert "EqualTo(label,x)" in physical_plan(
        filtering.filter_optional_typed(df, {"label": "x", "id": None})
    )
    assert "EqualTo(id,2)" in physical_plan(filtering.lookup_by_id(df, 2))


def test_count_by_year_prunes_unused_columns(spark, sample_dir):
    plan = physical_plan(count_by_year(read_dataset(spark, sample_dir, "complaints")))
    assert (
        "ReadSchema: struct<full_complaint_id:string,complaint_year_number:string>"
        in plan
    )


def test_clean_records_uses_whole_stage_codegen(spark, sample_dir):
    assert physical_plan(
        clean_records(read_dataset(spark, sample_dir, "mortality_records"))
    ).startswith("*(1) Project")


def test_filtering_valid_requests_parses_json_once(spark, sample_dir):
    valid_df = signups.select_valid_requests(
        signups.validate_requests(read_dataset(spark, sample_dir, "user_requests"))
    )
    assert physical_plan(valid_df).count("from_json(ArrayType") == 1


def test_join_lookup_handles_skew_between_aggregations_on_join_key(spark, as_if_large):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined = join_lookup(df, df.groupBy("key").count(), ["key"])
    result = (
        joined.groupBy("key")
        .agg(F.max("value").alias("most"), F.max("count").alias("rows"))
        .filter("rows > 1")
    )
    assert [row.rows for row in result.collect()] == [30_000]
    assert "skew=true" in physical_plan(result)


def test_top_k_applies_partial_group_limit_before_shuffle(spark):
    plan = physical_plan(
        top_k(spark.range(9).selectExpr("id % 2 AS g", "id"), [desc("id")], 3, ["g"])
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_assign_row_id_distributes_dense_positions_across_partitions(
    spark, as_if_large
):
    numbered = assign_row_id(spark.range(1_000_000).toDF("pos"), ["pos"])
    assert largest_partition_fraction(numbered.filter("id = pos")) < 0.25


def test_running_total_distributes_skewed_group_across_partitions(spark, as_if_large):
    df = spark.range(20_000).selectExpr("'hot' AS g", "id", "1 AS weight")
    totals = with_running_total(df, ["g"], "id", "weight").filter(
        "running_total = id + 1"
    )
    assert totals.count() == 20_000 and largest_partition_fraction(totals) < 0.25


def test_month_bitmasks_give_exact_distinct_key_count(frame):
    months = [
        f"{year:04d}:{month:02d}"
        for year in (0, *range(1990, 2010), 9999)
        for month in range(1, 13)
    ]
    keys = [*months, *months[:70], "", "2000:13", "2000:13", "TOTAL"]
    summary = summarize_vintages(
        frame("v int, dates string, cpi double", *((1, key, None) for key in keys)), "v"
    )
    assert rows(summary) == [
        (1, len(keys), len(keys), len(set(keys)), len(keys), "", "TOTAL")
    ]


def test_join_by_id_handles_skew(spark, as_if_large):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined = join_by_id(df, df.groupBy("key").count(), "key")
    result = (
        joined.groupBy("key")
        .agg(F.max("value").alias("most"), F.max("count").alias("rows"))
        .filter("rows > 1")
    )
    assert [row.rows for row in result.collect()] == [30_000]
    assert "skew=true" in physical_plan(result)


def test_repartitions_only_small_underpartitioned_inputs(spark, monkeypatch):
    monkeypatch.setattr(tuning, "_SMALLEST_SPLIT_BYTES", 0)
    cores = spark.sparkContext.defaultParallelism
    single_partition_df, balanced_df = (
        spark.range(0, 10_000, 1, num_partitions) for num_partitions in (1, cores)
    )
    assert tuning.repartition_if_small(balanced_df, "id") is balanced_df
    assert (
        cores <= 2
        or largest_partition_fraction(
            tuning.repartition_if_small(single_partition_df, "id")
        )
        < 2 / cores
    )
    monkeypatch.setattr(tuning, "_PLENTY_BYTES", 1)
    assert (
        tuning.repartition_if_small(single_partition_df, "id", uneven_rows=True)
        is single_partition_df
    )


def test_find_records_shuffles_once_and_skips_shuffle_for_small_page(spark, sample_dir):
    raw_df = read_dataset(spark, sample_dir, "mortality_records")
    assert (
        physical_plan(find_records(raw_df, {"sex": "Male"}, offset=3)).count("Exchange")
        == 1
    )
    page_plan = physical_plan(find_records(raw_df, {"sex": "Male"}, offset=3, limit=2))
    assert "Exchange" not in page_plan and "PushedFilters: [In(row_pos" in page_plan
