"""Test the generic operators on small DataFrames."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql.functions import asc_nulls_last

from tallyhouse.operators import (
    aggregates,
    checks,
    cleaning,
    filtering,
    paging,
    profiling,
    ranking,
)
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import asof_join
from tallyhouse.operators.numbering import assign_row_id
from tallyhouse.operators.quantiles import exact_median
from tallyhouse.sources.loading import load_into_table
from tests.helpers import assert_same_rows, rows


@pytest.fixture
def many_partitions(configure, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.numbering.MIN_SLICE_ROWS", 1)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_require_columns_is_case_sensitive_and_sorts_missing_names(frame):
    df = frame("a int, County int")
    assert cleaning.require_columns(df, ["a"]) is df
    with pytest.raises(ValueError, match=r"\['b', 'county'\]"):
        cleaning.require_columns(df, ["county", "b", "a"])


def test_normalize_category_maps_synonyms_case_insensitively_and_preserves_nulls(frame):
    df = frame("sex string", (" m",), ("F",), ("NOT stated",), (None,))
    normalized_df = cleaning.normalize_category(df, "sex", {"M": "Male"})
    assert rows(normalized_df) == [("Male",), ("F",), ("Not Stated",), (None,)]
    assert rows(cleaning.normalize_category(df, "sex", {}))[0] == ("M",)
    assert cleaning.normalize_category(df, "Sex", {}) is df


def test_normalize_headers_rejects_name_collisions(frame):
    assert cleaning.normalize_headers(
        frame("a int, b int").toDF("\ufeff DATE ", "Cpi")
    ).columns == ["date", "cpi"]
    with pytest.raises(ValueError, match="collide"):
        cleaning.normalize_headers(frame("a int, b int").toDF("CPI", "cpi "))


def test_cleaning_is_idempotent(frame):
    def clean(df):
        return cleaning.clean_typed_columns(
            df, whole_numbers=["n"], numbers=["x"], timestamps=["t"]
        )

    clean_df = clean(
        frame(
            "n string, x string, t string, other string",
            (" 7.0", "1e7", "3/9/2025", " kept "),
            ("?",) * 4,
        )
    )
    assert (
        rows(clean_df)
        == rows(clean(clean_df))
        == [(7, 1e7, dt.datetime(2025, 3, 9), " kept "), (None, None, None, "?")]
    )


def test_column_names_with_dots_spaces_and_backticks(frame):
    name = "Rate p.`a`"
    df = cleaning.trim_strings(frame("a string", (" 1 ",), (None,)).toDF(name))
    assert rows(filtering.filter_any_column(df, {name: "1"})) == [("1",)]
    assert rows(profiling.profile_null_rates(df)) == [(name, 1, 50.0)]
    assert rows(profiling.profile_frequent_values(df)) == [(name, 1, "1", 1)]
    typed_df = cleaning.coerce_numeric(df, [name], whole=True)
    assert rows(profiling.profile_columns(typed_df)) == [
        (name, 1, "bigint", False, 2, 1, "1", "1")
    ]


@pytest.mark.parametrize(
    ("filters", "ids"),
    [
        ({}, [1, 2, 3]),
        ({"year": "2021", "label": "a"}, [1]),
        ({"year": 2021}, [1, 2]),
        ({"year": "02021"}, []),
        ({"year": "junk"}, []),
        ({"rate": "2"}, []),
        ({"rate": "2.0"}, [1]),
        ({"Label": "x", "unknown": "x"}, [1, 2, 3]),
        ({"label": None}, []),
        ({"label": "a' OR '1'='1"}, []),
    ],
)
def test_filters_compare_values_as_strings(frame, filters, ids):
    records = [(1, 2021, 2.0, "a"), (2, 2021, 3.0, "A"), (3, None, None, None)]
    df = frame("id int, year int, rate double, label string", *records)
    assert [row.id for row in filtering.filter_any_column(df, filters).collect()] == ids


def test_lookup_by_id(spark):
    assert rows(filtering.lookup_by_id(spark.range(3), 2, strict=True)) == [(2,)]
    assert rows(filtering.lookup_by_id(spark.range(3), 3)) == []
    with pytest.raises(KeyError):
        filtering.lookup_by_id(spark.range(3), 3, strict=True)


@pytest.mark.parametrize(
    ("offset", "limit"),
    [
        (0, None),
        (3, None),
        (3, 0),
        (3, 4),
        (11_000, 5),
        (11_990, None),
        (5, 2**62),
        (2**62, 1),
    ],
)
def test_paginate_matches_list_slicing(spark, offset, limit):
    page_df = paging.paginate(
        spark.range(12_000).selectExpr("-1000 * id AS key"), ["key"], offset, limit
    )
    assert (
        sorted(row.key for row in page_df.collect())
        == list(range(-11_999_000, 1, 1000))[offset:][:limit]
    )


def test_paginate_rejects_negative_offset_before_negative_limit(spark):
    with pytest.raises(ValueError, match="offset"):
        paging.paginate(spark.range(1), ["id"], -1, -1)
    with pytest.raises(ValueError, match="limit"):
        paging.paginate(spark.range(1), ["id"], 0, -1)


def test_assign_row_id_orders_by_integer_keys_of_any_magnitude(frame, many_partitions):
    rng = random.Random(1)
    positions = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (8, 22, 44, 63)
        for _ in range(200)
    }
    numbered_df = assign_row_id(
        frame("pos bigint", *zip(positions)).repartition(5), ["pos"]
    )
    assert_same_rows(
        numbered_df, [(position, n) for n, position in enumerate(sorted(positions))]
    )


def test_assign_row_id_orders_by_composite_keys_with_skewed_prefix(
    frame, many_partitions
):
    keys = [(max(n, 400), str(n)) for n in range(600)]
    numbered_df = assign_row_id(
        frame("a int, b string", *keys).repartition(5), ["a", "b"], start=1
    )
    assert rows(numbered_df) == [(*key, n) for n, key in enumerate(sorted(keys), 1)]


def test_exact_median_handles_groups_spanning_partitions(frame, many_partitions):
    rng = random.Random(2)
    groups = {
        "hot": [rng.random() for _ in range(900)],
        None: [3.0, 1.0, 1.0],
        "pair": [1.0, 2.0],
    }
    df = frame(
        "g string, v double",
        ("none", None),
        *((g, v) for g in groups for v in groups[g]),
    )
    assert_same_rows(
        exact_median(df, ["g"], "v", "median"),
        [(g, statistics.median(groups[g])) for g in groups],
    )


def test_top_groups_break_ties_ascending_with_nulls_last(frame):
    df = frame(
        "country string, age int", *zip([None, "b", "a", "c", "c"], [1, 2, None, 0, 1])
    )
    [(total, average, top_groups)] = rows(aggregates.table_stats(df, "age", "country"))
    assert (total, average, list(map(tuple, top_groups))) == (
        5,
        1.0,
        [("c", 2), ("a", 1), ("b", 1)],
    )


def test_tail_summary_without_grouping(spark):
    assert_same_rows(
        ranking.tail_summary(spark.range(8), "id", rows=2), [(6, 8), (7, 8)]
    )


def test_required_fields_accept_zero_and_whitespace(frame):
    df = frame("name string, age int", (" ", 0), ("", None), (None, -1))
    valid_df, invalid_df = checks.validate_required_fields(df, ["name", "age"])
    assert (rows(valid_df), rows(invalid_df)) == (
        [(" ", 0)],
        [("", None, "name,age"), (None, -1, "name")],
    )


def test_range_and_totals_checks(frame):
    df = frame("month int, id int", (1, 1), (12, None), (None, 1))
    checks_by_name = {
        "range": checks.check_range("month", 1, 12),
        "sum": checks.check_totals("month", "id"),
    }
    results_df = checks.run_checks(df, checks_by_name)
    assert rows(results_df) == [("range", 0, True), ("sum", 2, False)]


def test_asof_join_includes_exact_date_matches(frame):
    days = [dt.date(2024, 1, day) for day in range(1, 6)]
    releases_df = frame(
        "k int, released date, label string", (1, days[1], "old"), (1, days[3], "new")
    )
    left_df = frame(
        "k int, day date", *((1, day) for day in [*days, None]), (2, days[4])
    )
    joined_df = asof_join(left_df, releases_df, ["k"], "day", "released").orderBy(
        "k", asc_nulls_last("day")
    )
    assert [row.label for row in joined_df.collect()] == [
        None,
        "old",
        "old",
        "new",
        "new",
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("append", [(1, 1.0), (2, 2.0), (3, 3.0)]),
        ("trunc", [(2, None), (3, 3.0)]),
        ("inc", [(1, 1.0), (2, None), (3, 3.0)]),
    ],
)
def test_load_methods_are_idempotent_and_reject_duplicate_or_null_keys(
    frame, warehouse, method, expected
):
    table = warehouse.table("t")
    table.replace(frame("k bigint, v double", (1, 1.0), (2, 2.0)))
    for _ in range(2):
        load_into_table(table, frame("v int, k int", (None, 2), (3, 3)), ["k"], method)
    for keys in (["4", "04"], [None]):
        with pytest.raises(checks.KeyViolationError):
            load_into_table(
                table,
                frame("k string, v double", *((key, 0.0) for key in keys)),
                ["k"],
                method,
            )
    assert_same_rows(table.read(), expected)


def test_connected_components_of_long_chain_and_star_graph(frame):
    chain = random.Random(3).sample(range(500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
    ]
    expected = [
        *((node, 0) for node in range(1, 500)),
        *((node, 1000) for node in [*range(1001, 1300), 2000]),
    ]
    assert_same_rows(
        find_connected_components(frame("a int, b int", *edges), "a", "b"), expected
    )
