"""Test conflict detection for duplicate keys: edge-case results and shuffle volume."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import joins, profiling
from tests.helpers import assert_same_rows, rows, count_shuffled_rows_with_column

SCHEMA = "`the.key` string, a string, `b.c` string"


@pytest.mark.parametrize(
    ("most_together", "filter_words"), [(100, 100), (100, 1), (2, 100), (1, 1)]
)
def test_handles_null_empty_and_duplicate_values(
    frame, monkeypatch, most_together, filter_words
):
    monkeypatch.setattr(profiling, "_MOST_ROWS_TOGETHER", most_together)
    monkeypatch.setattr(joins, "_MOST_FILTER_WORDS", filter_words)
    rows_by_key = {
        None: [("x", "y"), ("z", "y"), ("z", "y")],
        "single": [("x", "y")],
        "single ": [(None, None)],
        "": [(None, None), (None, None)],
        "blank": [("", "y"), (None, "y")],
        "swapped": [("x", None), (None, "x"), ("x", None)],
        "case": [("x", "y"), ("x", "Y"), ("x", "y "), ("x", "y")],
    }
    df = frame(
        SCHEMA,
        *((key, *row) for key, key_rows in rows_by_key.items() for row in key_rows),
    )
    expected = [
        ("", 2, 1, ""),
        ("blank", 2, 2, "a"),
        ("swapped", 3, 2, "a,b.c"),
        ("case", 4, 3, "b.c"),
    ]
    assert_same_rows(profiling.find_key_conflicts(df, "the.key"), expected)


def test_handles_empty_unique_and_key_only_tables(frame):
    assert rows(profiling.find_key_conflicts(frame(SCHEMA), "the.key")) == []
    assert (
        rows(profiling.find_key_conflicts(frame(SCHEMA, ("k", "x", "y")), "the.key"))
        == []
    )
    assert rows(
        profiling.find_key_conflicts(frame("k int", (1,), (1,), (2,)), "k")
    ) == [(1, 2, 1, "")]


def test_shuffles_only_duplicate_key_rows_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    df = spark.range(50_000).selectExpr(
        "xxhash64(id % 45000) AS key", "string(id) AS note"
    )
    conflicts_df = profiling.find_key_conflicts(df, "key")
    assert 10_000 <= count_shuffled_rows_with_column(conflicts_df, "note") < 11_000
    assert [row[1:] for row in rows(conflicts_df)] == [(2, 2, "note")] * 5_000


def test_hot_keys_bypass_per_key_sort(spark, monkeypatch):
    max_group_sizes = []
    original_compare = profiling._conflicts_by_neighbours

    def compare_spy(non_skewed_df, key):
        max_group_sizes.append(
            non_skewed_df.groupBy(key).count().agg(F.max("count")).first()[0]
        )
        return original_compare(non_skewed_df, key)

    monkeypatch.setattr(profiling, "_conflicts_by_neighbours", compare_spy)
    df = spark.range(10_002).selectExpr(
        "if(id < 2, 'usual', 'hot') AS key", "id % 1000 AS note"
    )
    expected = [("usual", 2, 2, "note"), ("hot", 10_000, 1_000, "note")]
    assert_same_rows(profiling.find_key_conflicts(df, "key"), expected)
    assert max_group_sizes == [2]
