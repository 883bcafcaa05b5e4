"""Tests for CSV export ingestion and schema inference, using the standard library's CSV reader as the reference."""

import csv
import datetime as dt
import io
from collections import Counter

import pytest

from tallyhouse.plans.complaints import discovery, ingest, queries
from tallyhouse.plans.complaints.schema import ID, REQUIRED_HEADERS, STORED_SCHEMA
from tests import brute_force
from tests.helpers import assert_same_rows, rows, shuffled_columns, read_dataset_rows
from tests.odd_data import HEADER, make_complaint, make_export_line

FILES_SCHEMA = "file_id bigint, csv_text string"
ALL_HEADERS = ",".join(sorted(REQUIRED_HEADERS))


@pytest.fixture
def files(data_dir):
    return read_dataset_rows(data_dir, "complaint_files")


@pytest.fixture
def folder(tmp_path):
    """Write export files with synthetic defects and return their directory."""
    file_contents = {
        "a good.csv": "\n".join(
            [
                HEADER,
                make_export_line("1"),
                make_export_line("1"),
                make_export_line(""),
                "too,short",
            ]
        ),
        "b_empty.csv": "",
        "c_renamed.csv": HEADER.replace("County", "Region").replace(
            "Arrest Id", "ARREST ID"
        ),
        "notes.txt": "not an export",
    }
    (tmp_path / "exports").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "exports" / name).write_text(text)
    return str(tmp_path / "exports")


def test_schema_check(spark, data_dir, files):
    def check_header(file):
        header = brute_force.parse_csv(file["csv_text"])[0]
        missing_columns = ",".join(sorted(set(REQUIRED_HEADERS) - set(header)))
        passed = all(header.count(name) == 1 for name in REQUIRED_HEADERS)
        return (
            file["file_id"],
            len(header),
            missing_columns,
            sum(name not in REQUIRED_HEADERS for name in header),
            passed,
        )

    assert_same_rows(queries.schema_check(spark, data_dir), map(check_header, files))


def test_ingest(spark, data_dir, files):
    assert_same_rows(
        queries.ingest_csv(spark, data_dir), brute_force.parse_export_records(files)
    )


def test_append_skips_existing_and_null_ids(spark, data_dir, files):
    excluded_ids = {
        None,
        *(row[ID] for row in read_dataset_rows(data_dir, "complaints")),
    }
    new_records = [
        record
        for record in brute_force.parse_export_records(files)
        if record[1] not in excluded_ids
    ]
    assert_same_rows(queries.append_new_exports(spark, data_dir), new_records)


def test_summary_counts_complaints_by_year(spark, data_dir, files):
    counts = Counter()
    for _, complaint_id, year, *_ in brute_force.parse_export_records(files):
        counts[brute_force.whole(year)] += complaint_id is not None
    del counts[None]
    assert_same_rows(queries.files_to_summary(spark, data_dir), counts.items())


def test_inferred_types(spark, data_dir, files):
    expected = []
    for file in files:
        header, records = brute_force.parse_csv(file["csv_text"])
        for index, name in enumerate(header):
            values = [
                record[index]
                for record in records
                if len(record) == len(header) and record[index]
            ]
            expected.append(
                (
                    file["file_id"],
                    index + 1,
                    name or None,
                    len(values),
                    brute_force.infer_column_type(values),
                )
            )
    assert_same_rows(queries.infer_types(spark, data_dir), expected)


def test_folder_ingest_reports_rejects_and_is_idempotent(folder, warehouse):
    for _ in range(2):
        df = ingest.ingest_exports(folder, warehouse)
    assert_same_rows(
        df.select("file_id", "record_no", ID), [(1, 1, "1"), (1, 2, "1"), (1, 3, None)]
    )
    assert_same_rows(
        warehouse.table(ingest.REJECTED_FILES_TABLE)
        .read()
        .select("file_name", "missing_columns"),
        [
            ("b_empty.csv", ALL_HEADERS),
            ("c_renamed.csv", "Arrest Id,County"),
            ("notes.txt", ALL_HEADERS),
        ],
    )
    assert rows(warehouse.table(ingest.QUARANTINED_RECORDS_TABLE).read()) == [
        (1, 4, "too,short", "field_count")
    ]


def test_empty_folder_produces_empty_table(tmp_path, warehouse):
    (tmp_path / "nothing").mkdir()
    assert rows(ingest.ingest_exports(str(tmp_path / "nothing"), warehouse)) == []


def test_append_is_idempotent(folder, warehouse, frame):
    ingest.ingest_exports(
        frame(FILES_SCHEMA, (9, f"{HEADER}\n{make_export_line('0')}")), warehouse
    )
    assert [ingest.append_new_exports(folder, warehouse).count() for _ in range(2)] == [
        2,
        0,
    ]
    assert_same_rows(
        warehouse.table(ingest.COMPLAINTS_TABLE).read().select(ID),
        [("0",), ("1",), ("1",)],
    )
    quarantined_df = warehouse.table(ingest.QUARANTINED_RECORDS_TABLE).read()
    assert_same_rows(
        quarantined_df.select("record_no", "reason"),
        [(3, "id_missing"), (4, "field_count")],
    )


def test_append_preserves_stored_schema_and_continues_from_max_row_pos(
    folder, warehouse, frame
):
    table = warehouse.table(ingest.COMPLAINTS_TABLE)
    original_df = frame(STORED_SCHEMA, make_complaint(40, full_complaint_id="0"))
    table.replace(original_df)
    appended_batches = [
        rows(
            ingest.append_new_exports(folder, warehouse).select(
                "row_pos", "file_id", ID
            )
        )
        for _ in range(2)
    ]
    assert [sorted(batch) for batch in appended_batches] == [
        [(41, 1, "1"), (42, 1, "1")],
        [],
    ]
    assert table.read().dtypes == original_df.dtypes
    assert_same_rows(
        ingest.read_complaints(warehouse).select("row_pos", ID),
        [(40, "0"), (41, "1"), (42, "1")],
    )


def test_summary_writes_reconciliation_check(folder, warehouse):
    assert rows(ingest.summarize_exports(folder, warehouse)) == [(2025, 2)]
    assert rows(warehouse.table(ingest.SUMMARY_CHECK_TABLE).read()) == [(3, 2, False)]


def test_mixed_layouts_load_into_one_table(frame, warehouse):
    column_names = ["Case No", "Score", "Seen", "Note"]
    notes = ["plain", "a,b;c", "tab\tand|bar", 'say "hi"', "it's\ntwo lines"]
    records = [[n, n + 0.5, f"1/{n}/2025", note] for n, note in enumerate(notes, 1)]
    layouts = [
        (delimiter, quote, has_header)
        for delimiter in ",;\t|"
        for quote in "\"'"
        for has_header in (True, False)
    ]

    def render_csv(delimiter, quote, has_header):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter, quotechar=quote).writerows(
            [column_names] * has_header + records
        )
        return buffer.getvalue()

    df = discovery.ingest_unknown_layout(
        frame(FILES_SCHEMA, *enumerate(render_csv(*layout) for layout in layouts)),
        warehouse,
    )
    expected_types = [
        ("case_no", "bigint"),
        ("score", "double"),
        ("seen", "timestamp_ntz"),
        ("note", "string"),
    ]
    assert df.dtypes[2:] == [*expected_types, ("unreadable_values", "string")]
    typed_records = [
        (n, n, score, dt.datetime(2025, 1, n), note, None)
        for n, score, _, note in records
    ]
    assert_same_rows(
        df, [(file_id, *record) for file_id in range(16) for record in typed_records]
    )
    layouts_df = (
        warehouse.table("complaints_detected_layouts").read().orderBy("file_id")
    )
    assert rows(layouts_df.select("delimiter", "quote", "has_header")) == layouts


def test_layout_detection_preserves_unparseable_values_and_ragged_records(
    frame, warehouse
):
    text = "\n".join(
        ["N;n;File ID", *(f"{n};x;y" for n in range(20)), "many;x;y", "ragged"]
    )
    df = discovery.ingest_unknown_layout(
        frame(FILES_SCHEMA, (1, text), (2, None), (3, "")), warehouse
    )
    assert df.dtypes[2:-1] == [
        ("n", "bigint"),
        ("n__2", "string"),
        ("file_id__2", "string"),
    ]
    assert rows(df.dropna(subset="unreadable_values")) == [
        (1, 21, None, "x", "y", '{"n":"many"}')
    ]
    assert rows(warehouse.table("complaints_detected_ragged_records").read()) == [
        (1, 22, "ragged")
    ]


def test_layout_detection_loads_all_well_formed_records(spark, sample_dir):
    expected = []
    for file in read_dataset_rows(sample_dir, "complaint_files"):
        header, records = brute_force.parse_csv(file["csv_text"])
        for record_no, record in enumerate(records, 1):
            if len(record) == len(header):
                values = dict(
                    reversed(
                        list(zip((name.strip().lower() for name in header), record))
                    )
                )
                year = brute_force.whole(values.get("complaint year number"))
                expected.append(
                    (
                        file["file_id"],
                        record_no,
                        year,
                        values.get("pd code description"),
                    )
                )
    df = queries.ingest_unknown_layout(spark, sample_dir)
    assert_same_rows(
        df.select(
            "file_id", "record_no", "complaint_year_number", "pd_code_description"
        ),
        expected,
    )


def test_layout_detection_handles_empty_input(spark, empty_dir):
    assert rows(queries.ingest_unknown_layout(spark, empty_dir)) == []


def test_ambiguous_dates_resolve_by_column_values_then_same_named_columns(frame):
    files_df = frame(
        FILES_SCHEMA,
        (1, "seen,code\n03/04/2025,2024\n25/04/2025,1/1/2020\n26/04/2025,x\npending,y"),
        (2, "seen\n03/04/2025\n04/25/2025\n4 Mar 2025"),
        (3, "seen,other\n03/04/2025,03/04/2025"),
    )
    parsed_df = discovery.parse_export_dates(files_df).selectExpr(
        "file_id", "column_name", "date_format", "month(parsed_at)"
    )
    assert_same_rows(
        parsed_df,
        [(1, "seen", "d/M/yyyy", 4)] * 3
        + [(1, "seen", None, None)]
        + [
            (2, "seen", "M/d/yyyy", 3),
            (2, "seen", "M/d/yyyy", 4),
            (2, "seen", "d MMM yyyy", 3),
        ]
        + [(3, "seen", "d/M/yyyy", 4), (3, "other", "M/d/yyyy", 3)],
    )


def test_parses_dates_across_delimiters_and_formats(frame, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected = {
        "01/31/2020 12:00:00 AM": ("M/d/yyyy h:mm:ss a", dt.datetime(2020, 1, 31)),
        "January 31, 2020": ("MMMM d, yyyy", dt.datetime(2020, 1, 31)),
        "2020-01-31 10:00": ("yyyy-M-d H:mm", dt.datetime(2020, 1, 31, 10)),
        "2020-01-31T10:00:05.25": (
            "yyyy-M-d'T'H:mm:ss.SS",
            dt.datetime(2020, 1, 31, 10, 0, 5, 250000),
        ),
        "03.04.2020": ("d.M.yyyy", dt.datetime(2020, 4, 3)),
    }
    files = [
        (n, "note;when\n" + f"plain, text;{value}\n" * 5)
        for n, value in enumerate(expected)
    ]
    # The first column determines the day/month order for the ambiguous second column.
    files.append((9, "sent|read\n25-04-2020|05-06-2020"))
    expected |= {
        "25-04-2020": ("d-M-yyyy", dt.datetime(2020, 4, 25)),
        "05-06-2020": ("d-M-yyyy", dt.datetime(2020, 6, 5)),
    }
    parsed_df = discovery.parse_export_dates(frame(FILES_SCHEMA, *files))
    assert {
        row.raw_value: (row.date_format, row.parsed_at) for row in parsed_df.collect()
    } == expected
    assert not {"csv_text", "records"} & shuffled_columns(parsed_df)
    join_input_df = parsed_df.sparkSession.read.parquet(*parsed_df.inputFiles())
    assert {row.column_name for row in join_input_df.collect()} == {
        "when",
        "sent",
        "read",
    }


def test_inferred_date_formats_match_known_format_parsing(spark, sample_dir):
    inferred_rows = queries.guess_date_formats(spark, sample_dir).collect()
    assert {row.column_name.strip().lower() for row in inferred_rows} == {
        "record create date",
        "arrest date",
    }
    assert [row.parsed_at for row in inferred_rows] == [
        brute_force.timestamp(row.raw_value) for row in inferred_rows
    ]


def test_finds_duplicate_files(frame, files):
    line_a = make_export_line("a")
    line_b = make_export_line("b")
    csv_texts = [
        f"{HEADER}\n{line_a}\n{line_b}",
        f"\ufeff{HEADER}\r\n{line_a}\r\n\r\n{line_b}\r\n",
        HEADER,
        HEADER,
    ]
    csv_texts += [
        f"{HEADER}\n{line_b}\n{line_a}",
        *(file["csv_text"] for file in files),
        csv_texts[0],
    ]
    parsed_files = [brute_force.parse_csv(text) for text in csv_texts]
    duplicates = [
        (n, parsed_files.index(file), len(file[1]))
        for n, file in enumerate(parsed_files)
        if file in parsed_files[:n]
    ]
    expected = [duplicate for duplicate in duplicates if duplicate[2]]
    assert_same_rows(
        ingest.find_duplicate_files(frame(FILES_SCHEMA, *enumerate(csv_texts))),
        expected,
    )
