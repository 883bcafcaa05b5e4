"""Tests for reading files from disk, checked against the standard library's CSV reader. Edge cases are synthetic."""

import csv
import datetime as dt
import gzip
import io
import random

import pytest

from tallyhouse.functions.csv_text import split_fields
from tallyhouse.operators.csv_records import explode_records, with_header
from tallyhouse.plans.complaints import discovery
from tallyhouse.sources import csv_files, text_files
from tallyhouse.sources.delimited import load_folder
from tallyhouse.sources.text_files import TextFolder
from tests import brute_force
from tests.helpers import assert_same_rows, rows, shuffled_columns


@pytest.fixture
def folder(tmp_path):
    def write_files(file_contents, dir_name="in 100%"):
        for file_name, text in file_contents.items():
            path = tmp_path / dir_name / file_name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(
                gzip.compress(text.encode())
                if file_name.endswith(".gz")
                else text.encode()
            )
        return str(tmp_path / dir_name)

    return write_files


def make_ambiguous_records(count, line_endings=("\n", "\r\n", "\n\n", "\r\n\r\n")):
    """Generate CSV text where a line read in isolation could be either a record or part of a quoted field."""
    rng = random.Random(count)
    fields = [
        "a",
        "",
        " é😀 ",
        '5" nail',
        '""',
        '"\n"',
        '"a,b\r\nc,d"',
        '"\n""\n"",""x\n"',
        '"' + "😀,y\n\n" * 9 + '"',
    ]
    return "".join(
        ",".join(rng.choices(fields, k=3)) + rng.choice(line_endings)
        for _ in range(count)
    )


def test_scan_handles_mixed_line_endings_and_same_file_name_across_partitions(
    spark, folder
):
    file_contents = {
        "p=1/a.csv": "\ufeffx,y,z\r\n" + make_ambiguous_records(300),
        "p=2/a.csv": "x,y,z\n" + make_ambiguous_records(200) + "1,2,3",
    }
    df = csv_files.scan_csv(spark, folder(file_contents), position="row_pos")
    assert df.columns == ["x", "y", "z", "p", "row_pos"]
    expected = [
        (*record, p)
        for p, text in enumerate(file_contents.values(), 1)
        for record in brute_force.parse_csv(text)[1]
    ]
    assert_same_rows(df, [(*record, n) for n, record in enumerate(expected)])


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize(
    "text", ["k,v\r1,a\r2,b\r", "k;v\r\n1;a\n2;b\r\n", "k\tv\n1\ta\r\n\r\n2\tb"]
)
def test_handles_varied_line_endings_and_delimiters(
    warehouse, folder, text, multi_line
):
    df = csv_files.create_table_from_csv(
        warehouse.table("t"), folder({"a.csv.gz": text}), multi_line
    )
    assert (df.columns, rows(df)) == (["k", "v"], [(1, "a"), (2, "b")])


def test_delimiter_detection_ignores_quoted_column_names(spark, folder):
    assert csv_files.scan_csv(spark, folder({"a.csv": '"a;b;c",d\n1,2'})).columns == [
        "a;b;c",
        "d",
    ]


def test_rejects_mismatched_headers(spark, folder):
    with pytest.raises(ValueError, match="different headers"):
        csv_files.scan_csv(spark, folder({"a.csv": "x,y\n1,2", "b.csv": "y,x\n1,2"}))


def test_snapshot_scan_handles_quoted_line_breaks(spark, folder):
    path = folder(
        {"v.csv": 'DATE,CPI,note\n"2020:01\n",1.5,x\n2020:02,2,"two\nlines"\n'}
    )
    assert rows(csv_files.scan_snapshot(spark, path)) == [
        ("2020:01", 1.5),
        ("2020:02", 2.0),
    ]


def test_file_contents_are_joined_without_being_shuffled(
    spark, frame, folder, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(text_files, "FILES_PER_SCAN", 2)
    file_contents = {
        "a b+c%20é'.csv": "\ufeffx,y,z\n" + make_ambiguous_records(150),
        "sub/late_header.txt": "\n" * 7
        + '"x\n\n",y,z\r\n'
        + make_ambiguous_records(40)
        + "last,without,break",
        "packed.csv.gz": "n\n1",
        "empty.csv": "",
    }
    path = folder(
        {**file_contents, "unwanted.bz2": "this is no archive, so opening it fails"}
    )
    files_df = TextFolder(spark, path).with_texts(
        frame("file_name string", *zip([*file_contents, "lost.csv", None]))
    )
    assert_same_rows(
        files_df, [*file_contents.items(), ("lost.csv", None), (None, None)]
    )
    assert shuffled_columns(files_df) == {"file_name", "_present"}

    expected = []
    for name, text in file_contents.items():
        records = [
            record
            for record in csv.reader(io.StringIO(text.lstrip("\ufeff"), newline=""))
            if record
        ]
        expected += [
            (name, records[0], record_no, record)
            for record_no, record in enumerate(records)
        ]
    records_df = explode_records(with_header(files_df))
    assert_same_rows(
        records_df.select("file_name", "header", "record_no", split_fields("record")),
        expected,
    )


def test_unknown_layout_files_load_regardless_of_extension(folder, warehouse):
    notes = ["plain"] * 4 + ["a;b|c,d", "it's\ntwo lines", 'say "hi"']
    records = [(n, notes[n % len(notes)]) for n in range(1, 60)]
    file_contents = {"4.csv": ""}
    for name, delimiter, quote in [
        ("1.txt", ";", "'"),
        ("2.tsv", "\t", '"'),
        ("3.csv.gz", ",", '"'),
    ]:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter, quotechar=quote).writerows(
            [("n", "note"), *records]
        )
        file_contents[name] = buffer.getvalue() + "ragged"
    df = discovery.ingest_unknown_layout(folder(file_contents), warehouse)
    assert_same_rows(
        df,
        [(file_id, n, n, note, None) for file_id in (1, 2, 3) for n, note in records],
    )
    assert_same_rows(
        warehouse.table("complaints_detected_layouts").read().select("file_name"),
        zip(file_contents),
    )


def test_load_folder_merges_arbitrary_schemas_into_one_typed_table(folder, warehouse):
    load_folder(folder({"old.csv": "gone\n1"}, "earlier"), warehouse, "t")
    file_contents = {
        "a.dat": "\ufeff N ;Level;Seen;Record_No\r\n07;1;2020-01-31; x,y \nshort\n\n2;;;NA",
        "b.tsv": "level\tn\tus.day\n1e1\t\t1/31/2020",
        "c.csv": "a,A\n1,2",
        "d.csv": "a|\n1|2",
        "e.csv": "",
    }
    df = load_folder(folder(file_contents), warehouse, "t")
    expected_types = {
        "n": "bigint",
        "level": "double",
        "seen": "timestamp_ntz",
        "us.day": "string",
        "record_no": "string",
    }
    assert (
        df.columns[:2] == ["file_name", "_record_no"]
        and dict(df.dtypes[2:]) == expected_types
    )
    assert_same_rows(
        df.select("file_name", "_record_no", *(f"`{name}`" for name in expected_types)),
        [
            ("a.dat", 1, 7, 1.0, dt.datetime(2020, 1, 31), None, " x,y "),
            ("a.dat", 2, 2, None, None, None, "NA"),
            ("b.tsv", 1, None, 10.0, None, "1/31/2020", None),
        ],
    )
    expected_outcomes = zip(
        file_contents, ["ok", "ok", "repeated_name", "blank_name", "empty"]
    )
    assert_same_rows(
        warehouse.table("t_files").read().select("file_name", "outcome"),
        expected_outcomes,
    )
    assert rows(warehouse.table("t_ragged_records").read()) == [("a.dat", 2, "short")]


@pytest.fixture
def listings(spark, monkeypatch):
    """Record the number of input files in each text scan created during a test."""
    file_counts = []
    original_read_text = type(spark.read).text

    def read_text_spy(*args, **kwargs):
        df = original_read_text(*args, **kwargs)
        file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(type(spark.read), "text", read_text_spy)
    return file_counts


@pytest.fixture(params=["mounted", "remote"])
def address(request, configure, tmp_path):
    """Return a function that leaves a local path unchanged or maps it to a viewfs URI only Hadoop can open."""
    mount_table = f"store{abs(hash(tmp_path))}"
    configure({f"fs.viewfs.mounttable.{mount_table}.link./in": tmp_path.as_uri()})
    return lambda path: (
        path
        if request.param == "mounted"
        else path.replace(str(tmp_path), f"viewfs://{mount_table}/in")
    )


def test_only_requested_files_are_listed(spark, frame, folder, listings, address):
    file_contents = {"a[1]{x,y}*.csv": "a", "sub/b.csv": "b", "empty.csv": ""}
    path = folder(
        {
            **file_contents,
            "_notes.csv": "n",
            **{f"other/{n}.csv": "x" for n in range(40)},
        }
    )
    unmatched_names = [
        "lost.csv",
        "sub",
        "_notes.csv",
        "sub/../sub/b.csv",
        "other/*",
        "",
    ]
    files_df = TextFolder(spark, address(path)).with_texts(
        frame(
            "file_name string", *zip([*file_contents, *file_contents, *unmatched_names])
        )
    )
    assert_same_rows(
        files_df,
        [
            *file_contents.items(),
            *file_contents.items(),
            *((name, None) for name in unmatched_names),
        ],
    )
    assert listings == [len(file_contents)]


def test_many_small_files_are_listed_in_batches_and_read_by_few_tasks(
    spark, folder, listings, address, monkeypatch
):
    monkeypatch.setattr(text_files, "FILES_PER_SCAN", 250)
    monkeypatch.setattr(text_files, "_FEW_FOLDERS", 5, raising=False)
    file_contents = {f"year/{n}/part.txt": "x" * (n % 7) for n in range(600)}
    path = address(folder({**file_contents, "_SUCCESS": "", ".hidden/a.txt": "x"}))
    tracker = spark.sparkContext.statusTracker()
    prior_job_ids = set(tracker.getJobIdsForGroup())
    assert_same_rows(TextFolder(spark, path).everything(), file_contents.items())
    assert listings == [250, 250, 100]
    stage_ids = [
        stage_id
        for job_id in {*tracker.getJobIdsForGroup()} - prior_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    task_counts = [
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    ]
    assert max(task_counts) <= 4 * spark.sparkContext.defaultParallelism + 8
