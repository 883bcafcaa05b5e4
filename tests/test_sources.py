"""Tests for tables, scratch storage, CSV readers and exports."""

import csv
import datetime as dt
import io
import json
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import lit, spark_partition_id

from tallyhouse.session import run_concurrently
from tallyhouse.sources import csv_files, exports, scratch
from tallyhouse.sources.loading import load_into_table
from tests.helpers import assert_same_rows, read_part_files, rows

EDGE_CASE_STRINGS = [
    'a "b", c',
    " padded\t",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\",
    '\\"',
    "#x",
    "é😀",
    "null",
    "}",
]


def test_replace_overwrites_rows_and_schema_with_snapshot_isolation(warehouse, frame):
    table = warehouse.table("t")
    snapshot = table.replace(frame("a int", (1,)))
    table.replace(table.read().selectExpr("string(a + 1) AS b"))
    assert (rows(snapshot), rows(table.read()), table.read().columns) == (
        [(1,)],
        [("2",)],
        ["b"],
    )
    assert [Path(path).name for path in table.superseded_paths()] == ["00000001-full"]


def test_append_preserves_schema_and_duplicates(warehouse, frame):
    table = warehouse.table("t")
    table.append(frame("a bigint, b string", (1, "x")))
    assert rows(table.append(frame("b string, a int", ("x", 1)))) == [(1, "x")]
    assert rows(table.read()) == [(1, "x"), (1, "x")]


def test_create_if_absent_preserves_existing_table(warehouse, frame):
    table = warehouse.table("t", "a bigint").create_if_absent()
    assert (rows(table.read()), warehouse.table("t").read().dtypes) == (
        [],
        [("a", "bigint")],
    )
    table.append(frame("a int", (1,)))
    assert rows(table.create_if_absent().read()) == [(1,)]


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.table("t")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        getattr(table, write)(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id"),
            tag="broken",
        )
    assert not table.has_write("broken")
    table.append(spark.range(1))
    assert_same_rows(table.read(), [(0,), (0,), (1,)])


def test_mixed_load_methods_keep_one_row_per_key(frame, warehouse):
    rng, table, expected = random.Random(1), warehouse.table("t"), {}
    for step, method in enumerate(["inc", "append", "trunc"] * 5):
        batch = {
            key: step
            for key in rng.sample([(g, k) for g in range(8) for k in range(3)], 4)
        }
        if method == "trunc":
            expected = {
                key: value
                for key, value in expected.items()
                if key[0] not in {g for g, _ in batch}
            }
        expected = batch | expected if method == "append" else expected | batch
        incoming = frame(
            "v int, g int, k int", *((value, *key) for key, value in batch.items())
        )
        loaded = load_into_table(
            table, incoming, ["g", "k"], method, ["g"], check_keys=False
        )
        assert_same_rows(loaded, [(value, *key) for key, value in expected.items()])
    assert table.superseded_paths()
    assert_same_rows(table.compact(), rows(loaded))


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    existing_file = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope():
        [scoped_file] = run_concurrently(
            spark, lambda: get_first_input_file(scratch.materialize(spark.range(3)))
        )
        assert scoped_file.exists()
    assert existing_file.exists() and not scoped_file.parent.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_scan_csv_infers_types_and_missing_values(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text(
        '\ufeffn,x.y,day,text\n 1,NA,1/2/2020,"a ""b"", c"\n2,1e1,,1d\n',
        encoding="utf-8",
    )
    df = csv_files.scan_csv(spark, path)
    assert df.dtypes == [
        ("n", "bigint"),
        ("x.y", "double"),
        ("day", "timestamp_ntz"),
        ("text", "string"),
    ]
    assert rows(df) == [
        (1, None, dt.datetime(2020, 1, 2), 'a "b", c'),
        (2, 10.0, None, "1d"),
    ]


def test_scan_csv_numbers_records_across_splits_and_files(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    for name, values in (("a.csv", range(50)), ("b.csv", range(50, 400))):
        (tmp_path / name).write_text("\n".join(["n", *map(str, values)]))
    assert_same_rows(
        csv_files.scan_csv(spark, tmp_path, position="row_pos"),
        [(n, n) for n in range(400)],
    )


def test_scan_snapshot(spark, tmp_path):
    (tmp_path / "v.csv").write_text(
        "\ufeff Date ,flag,CPI\n 1990:01,x,127.5 \n1990:02,y,.\n", encoding="utf-8"
    )
    assert rows(csv_files.scan_snapshot(spark, tmp_path / "v.csv")) == [
        ("1990:01", 127.5),
        ("1990:02", None),
    ]
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        csv_files.scan_snapshot(spark, tmp_path / "absent.csv")


def test_create_table_from_csv_replaces_schema(warehouse, tmp_path):
    for content in ("a\n1\n", "b,c\nNA,2.5\n"):
        (tmp_path / "in.csv").write_text(content)
        csv_files.create_table_from_csv(warehouse.table("t"), tmp_path / "in.csv")
    assert [row.asDict() for row in warehouse.table("t").read().collect()] == [
        {"b": "NA", "c": 2.5}
    ]


@pytest.fixture
def many_files(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_csv_export_is_ordered_standard_csv(frame, tmp_path, many_files):
    records = [
        (value, row_id)
        for row_id, value in enumerate([*EDGE_CASE_STRINGS, "", None] * 3)
    ]
    exported_df = exports.write_result(
        frame("text string, id int", *records[::-1]),
        str(tmp_path / "out"),
        ["id"],
        "CsV",
    )
    files = [
        list(csv.reader(io.StringIO(part, newline="")))
        for part in read_part_files(tmp_path / "out")
    ]
    assert len(files) > 1 and all(file[0] == ["text", "id"] for file in files)
    assert [line for file in files for line in file[1:]] == [
        [value or "", str(row_id)] for value, row_id in records
    ]
    assert_same_rows(
        exported_df, [(value or None, row_id) for value, row_id in records]
    )


def test_csv_export_round_trips_special_characters(frame, tmp_path):
    rng, alphabet = random.Random(1), [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "#",
        "\0",
        "\ufeff",
        "😀",
    ]
    records = [
        (n, "".join(rng.choices(alphabet, k=rng.randint(1, 4)))) for n in range(5000)
    ]
    assert_same_rows(
        exports.write_result(
            frame("id int, text string", *records), str(tmp_path / "out"), [], "csv"
        ),
        records,
    )


@pytest.mark.parametrize("size", [0, 1, 39])
def test_json_export_is_single_ordered_array(frame, tmp_path, many_files, size):
    records = [
        (value, row_id)
        for row_id, value in enumerate([None, "", *EDGE_CASE_STRINGS] * 3)
    ][:size]
    exported_df = exports.write_result(
        frame("text string, id int", *records[::-1]),
        str(tmp_path / "out"),
        ["id"],
        "unknown",
    )
    assert json.loads("".join(read_part_files(tmp_path / "out"))) == [
        {"text": value, "id": n} for value, n in records
    ]
    assert_same_rows(exported_df, records)


def test_json_lines_preserve_nulls_and_microseconds(spark, frame, tmp_path):
    df = frame(
        "text string, at timestamp_ntz", (None, dt.datetime(2025, 3, 9, 2, 30, 0, 7))
    )
    exports.write_json_lines(df, str(tmp_path / "out"))
    assert rows(
        exports.audit_json_lines(spark, str(tmp_path / "out"), df.schema)
    ) == rows(df.withColumn("members", lit(2)))


def test_export_raises_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException):
        exports.write_csv(spark.range(1), str(tmp_path))


def test_large_single_partition_csv_export_is_read_back_in_parallel(spark, tmp_path):
    df = spark.range(0, 450_000, 1, 1).withColumn("note", lit("two\nlines"))
    exported_df = exports.write_result(df, str(tmp_path / "out"), [], "csv")
    partition_sizes = [
        count for _, count in rows(exported_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 450_000 and max(partition_sizes) <= 250_000
    records = [
        record
        for text in read_part_files(tmp_path / "out")
        for record in csv.DictReader(io.StringIO(text))
    ]
    assert records == [
        {"id": str(row_id), "note": "two\nlines"} for row_id in range(450_000)
    ]
