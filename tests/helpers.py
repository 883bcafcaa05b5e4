"""Test helpers for building DataFrames, comparing rows and inspecting query plans."""

import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_frame(spark, schema, data):
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in data], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def rows(df):
    """Collect a DataFrame's rows as tuples, preserving order."""
    return [tuple(row) for row in df.collect()]


def read_dataset_rows(data_dir, name):
    """Read a dataset's rows as dictionaries without using Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def assert_same_rows(actual, expected):
    """Assert that a DataFrame's rows match the expected tuples, ignoring order and comparing floats approximately."""

    def sort_rows(tuples):
        return sorted(
            tuples,
            key=lambda row: [
                f"{v:.6e}" if isinstance(v, float) else repr(v) for v in row
            ],
        )

    actual_rows = sort_rows(rows(actual))
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual, sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def read_part_files(folder):
    """Return the contents of a folder's part files, sorted by file name."""
    return [path.read_bytes().decode() for path in sorted(Path(folder).glob("part-*"))]


def physical_plan(df):
    """Return the physical plan as a string. After an action on the DataFrame, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_columns(df):
    """Return the names of all columns shuffled in the DataFrame's plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )


def count_shuffled_rows_with_column(df, column):
    """Execute a DataFrame and count the records written by shuffles that include the given column."""

    def count_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return node_records + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())
