"""Test the tables and files that the complaint, mortality and user jobs write in addition to their returned rows."""

import csv
import datetime as dt
import json

import pytest

from tallyhouse.plans.complaints import profile, quality, reports
from tallyhouse.plans.complaints.schema import RECORD_DATE, STORED_SCHEMA, YEAR
from tallyhouse.plans.mortality import records
from tallyhouse.plans.mortality.reports import compute_death_totals
from tallyhouse.plans.mortality.request_log import lookup_records
from tallyhouse.plans.users import signups
from tallyhouse.plans.users.reports import compute_user_stats
from tallyhouse.sources.exports import write_json_lines
from tests.helpers import assert_same_rows, read_part_files, rows
from tests.odd_data import NOON, make_complaint


@pytest.fixture
def complaints(frame):
    valid = dict(
        full_complaint_id="a",
        complaint_year_number="2021.0",
        month_number="12",
        record_create_date="1/2/2022",
    )
    return frame(
        STORED_SCHEMA,
        make_complaint(1, **valid, county="O'Vale", offense_category="x"),
        make_complaint(2, **valid),
        make_complaint(3, month_number="13"),
    )


def test_cleaning_preserves_extra_columns_and_reports_missing_columns(
    complaints, warehouse
):
    clean_df = quality.publish_clean(
        complaints.selectExpr("*", "' x' AS extra"), warehouse
    )
    assert rows(clean_df.filter("row_pos = 1").select(YEAR, RECORD_DATE, "extra")) == [
        (2021, dt.datetime(2022, 1, 2), " x")
    ]
    with pytest.raises(ValueError, match=r"\['arrest_id', 'county'\]"):
        quality.publish_clean(complaints.drop("county", "arrest_id"), warehouse)


def test_quality_gate_passes_valid_rows_and_reports_all_failed_checks(
    complaints, warehouse
):
    assert quality.run_quality_gate(complaints.filter("row_pos < 3"), warehouse).passed
    result = quality.run_quality_gate(complaints.drop(YEAR), warehouse)
    assert not result.passed
    failed_df = (
        warehouse.table(quality.CHECKS_TABLE).read().filter("NOT passed").drop("passed")
    )
    assert_same_rows(
        failed_df, [("required_columns", 1), ("month_range", 1), ("totals_match", 3)]
    )


def test_quarantine_writes_valid_and_invalid_rows(complaints, warehouse):
    invalid_df = quality.quarantine_invalid_rows(complaints, warehouse)
    assert rows(invalid_df.select("month_number", "reasons")) == [
        ("13", "id_missing,year_missing,month_range")
    ]
    assert_same_rows(
        warehouse.table(quality.PASSED_TABLE).read().select("row_pos", YEAR),
        [(1, 2021), (2, 2021)],
    )


def test_deduplication_writes_rows_without_id_to_separate_table(complaints, warehouse):
    latest_df = quality.keep_latest_per_id(complaints, warehouse)
    assert rows(latest_df.select("row_pos", "county", "row_count")) == [(2, None, 2)]
    assert rows(warehouse.table(quality.WITHOUT_ID_TABLE).read().select("row_pos")) == [
        (3,)
    ]


def test_profile_report_sections(complaints, warehouse):
    sections = {
        name: rows(section)
        for name, section in profile.write_profile_report(complaints, warehouse).items()
    }
    assert len(sections.pop("columns")) == 28
    assert sections == {
        "first_rows": rows(complaints),
        "top_categories": [(1, "x", 1)],
        "id_duplicates": [(1, 3, 2)],
        "earliest_years": [(2021, 2)],
    }


@pytest.mark.parametrize(
    ("arguments", "positions"),
    [
        ({}, [1, 2, 3]),
        ({"year": "2021"}, [1, 2]),
        ({"county": "O'Vale"}, [1]),
        ({"year": 2021, "limit": 1}, [1]),
    ],
)
def test_search_arguments_are_optional(complaints, arguments, positions):
    assert [
        row.row_pos for row in reports.search(complaints, **arguments).collect()
    ] == positions


def test_yearly_counts_are_written_with_null_years_last(complaints, tmp_path):
    assert rows(reports.write_yearly_counts(complaints, str(tmp_path / "out"))) == [
        (2021, 2),
        (None, 0),
    ]
    assert json.loads("".join(read_part_files(tmp_path / "out"))) == [
        {"complaint_year": 2021, "complaint_count": 2},
        {"complaint_year": None, "complaint_count": 0},
    ]


def test_records_published_from_csv_paginate_as_json_and_csv(warehouse, tmp_path):
    csv_content = 'Year,Leading Cause,Sex\n2021," Fever, ""dry""",f\n2020,Fall,M\n2021,NA, FEMALE\n'
    (tmp_path / "deaths.csv").write_text(csv_content)
    published_df = records.publish_records(str(tmp_path / "deaths.csv"), warehouse)

    records.list_records(
        published_df, str(tmp_path / "json"), {"Sex": "Female"}, offset=1
    )
    assert [json.loads(text) for text in read_part_files(tmp_path / "json")] == [
        [{"Year": 2021, "Leading Cause": "NA", "Sex": "Female", "id": 2}]
    ]
    records.list_records(
        published_df, str(tmp_path / "csv"), limit=2, output_format="CSV"
    )
    assert read_part_files(tmp_path / "csv") == [
        'Year,Leading Cause,Sex,id\n2021,"Fever, ""dry""",Female,0\n2020,Fall,Male,1\n'
    ]


def test_publish_from_csv_preserves_row_positions_and_keeps_measures_as_strings(
    warehouse, tmp_path
):
    (tmp_path / "deaths.csv").write_text(
        "row_pos,report_year,deaths,death_rate,code\n10,2021,07,1.50,01\n9,,8,2,2\n"
    )
    published_df = records.publish_records(str(tmp_path / "deaths.csv"), warehouse)
    assert_same_rows(
        published_df, [(9, None, "8", "2", "2", 0), (10, 2021, "07", "1.50", "01", 1)]
    )


def test_publish_does_not_require_sex_column(frame, warehouse):
    assert rows(
        records.publish_records(
            frame("row_pos bigint, note string", (7, " m ")), warehouse
        )
    ) == [(7, "m", 0)]


def test_register_creates_table_and_logs_rejected_requests(frame, warehouse, tmp_path):
    # The user is synthetic test data.
    body = '{"username": "sam", "age": 0, "country": "Vale"}'
    requests_df = frame(
        signups.REQUESTS_SCHEMA,
        (1, NOON, body),
        (1, NOON, body),
        (2, NOON, body),
        (3, NOON, "{"),
    )
    users_df = signups.register(requests_df, warehouse)
    assert rows(users_df) == [("sam", 0, "Vale")] * 2
    assert rows(warehouse.table(signups.REJECTED_TABLE).read()) == [
        (3, NOON, "not_json", None, "{")
    ]

    write_json_lines(compute_user_stats(users_df), str(tmp_path / "stats"))
    assert json.loads("".join(read_part_files(tmp_path / "stats"))) == {
        "total_users": 2,
        "average_age": 0.0,
        "top_countries": [{"country": "Vale", "user_count": 2}],
    }


@pytest.mark.parametrize(
    ("filters", "offset", "limit"),
    [
        ({"sex": "Male"}, 2, 3),
        ({"sex": "Male"}, 2, None),
        ({}, 2500, 9),
        ({"id": "7"}, 0, None),
        ({}, 3000, None),
    ],
)
def test_raw_records_are_exported_in_id_order_across_files(
    spark, tmp_path, monkeypatch, filters, offset, limit
):
    monkeypatch.setattr("tallyhouse.operators.numbering.MIN_SLICE_ROWS", 500)
    raw_df = (
        spark.range(3000)
        .selectExpr("id * id AS row_pos", "if(id % 3 = 0, ' m', 'f') AS sex")
        .repartition(4)
    )
    all_records = [
        {"sex": "Female" if n % 3 else "Male", "id": str(n)} for n in range(3000)
    ]
    records.list_records(raw_df, str(tmp_path / "out"), filters, offset, limit, "csv")
    written = [
        record
        for text in read_part_files(tmp_path / "out")
        for record in csv.DictReader(text.splitlines())
    ]
    assert (
        written
        == [record for record in all_records if filters.items() <= record.items()][
            offset:
        ][:limit]
    )


def test_death_totals_handle_bigint_overflow(frame):
    counts = [(1, 2**63 - 1), (1, 2**63 - 1), (2, 1 - 2**63)]
    schema = "row_pos int, district_id int, deaths string, leading_cause string, report_year int, sex string"
    data = [
        (n, district, str(deaths), str(n))
        for n, (district, deaths) in enumerate(counts)
    ]
    totals_df = compute_death_totals(
        frame(f"{schema}, race_ethnicity string", *data)
    ).filter("grain IN ('district', 'total')")
    assert_same_rows(
        totals_df.select("district_id", "total_deaths"),
        [(1, None), (2, 1 - 2**63), (None, 2**63 - 1)],
    )


def test_lookup_results_match_for_raw_and_published_records(frame, warehouse):
    raw_df = frame("row_pos bigint, sex string", (70, "f "), (9, None))
    requests_df = frame(
        "request_id int, record_id bigint", *enumerate([1, 1, 0, 2, None])
    )
    expected = [
        (0, 1, True, "Female"),
        (1, 1, True, "Female"),
        (2, 0, True, None),
        (3, 2, False, None),
    ]
    for source_df in (raw_df, records.publish_records(raw_df, warehouse)):
        assert_same_rows(lookup_records(source_df, requests_df), expected)
