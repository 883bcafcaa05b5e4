"""Small test cases with hand-computed expected results."""

import datetime as dt
from functools import partial

import pytest

from tallyhouse.operators import joins
from tallyhouse.operators.ranking import tail_summary
from tallyhouse.plans.mortality import request_log
from tallyhouse.plans.prices import audits, command_log, queries, revisions, trends
from tallyhouse.plans.prices.vintages import (
    LINES_SCHEMA,
    RELEASES_SCHEMA,
    SERIES_SCHEMA,
    Catalog,
)
from tests.helpers import assert_same_rows, rows, read_dataset_rows

JAN, FEB, MAR, APR = (dt.date(2025, month, 1) for month in range(1, 5))


@pytest.fixture
def catalog(frame):
    """February is invalid (duplicate key). March updates a, deletes b and inserts c; April restores a and b."""
    vintages = {
        JAN: "a=1 b=2 n=.",
        FEB: "a=8 a=9",
        MAR: "a=1.5 c=3 n=.",
        APR: "a=1.0 b=2 c=3 n=.",
    }
    releases = [(release_id, 1, day) for release_id, day in enumerate(vintages)]
    files = enumerate(text.split() for text in vintages.values())
    lines = [
        (release_id, line_no, *line.split("="))
        for release_id, file in files
        for line_no, line in enumerate(file)
    ]
    return Catalog(frame(RELEASES_SCHEMA, *releases), frame(LINES_SCHEMA, *lines))


def test_revision_history(catalog):
    intervals = [
        ("a", JAN, MAR, 1.0),
        ("a", MAR, APR, 1.5),
        ("a", APR, None, 1.0),
        ("b", JAN, MAR, 2.0),
    ]
    intervals += [("b", APR, None, 2.0), ("c", MAR, None, 3.0), ("n", JAN, None, None)]
    assert_same_rows(
        revisions.build_revision_history(catalog),
        [(1, *interval) for interval in intervals],
    )


def test_release_changes(catalog):
    expected = [
        (1, JAN, None, 3, 0, 0, 0),
        (1, MAR, JAN, 1, 1, 1, 1),
        (1, APR, MAR, 1, 0, 1, 2),
    ]
    assert_same_rows(revisions.count_release_changes(catalog), expected)


def test_load_journal(frame, catalog):
    commands = [
        ("inc", JAN, "loaded", "2025-01-01", 3, 0, 0),
        ("inc", FEB, "unsound", None, 0, 0, 0),
        ("inc", MAR, "loaded", "2025-03-01", 1, 2, 0),
        ("append", MAR, "loaded", "2025-03-01", 3, 0, 0),
        ("append", JAN, "loaded", "2025-01-01", 1, 0, 0),
        ("trunc", APR, "loaded", "2025-04-01", 4, 0, 0),
        ("trunc", MAR, "loaded", "2025-03-01", 3, 0, 4),
        ("trunc", dt.date(2024, 12, 31), "no_release", None, 0, 0, 0),
        ("INC", APR, "unknown_method", None, 0, 0, 0),
    ]
    issued_at = dt.datetime(2025, 6, 1)
    at_9am = partial(dt.datetime.combine, time=dt.time(9))
    pulls = [
        (n, 1, method, at_9am(day), issued_at)
        for n, (method, day, *_) in enumerate(commands)
    ]
    journal = command_log.build_load_journal(
        frame(command_log.PULLS_SCHEMA, *pulls), catalog
    )
    assert_same_rows(journal, [(n, *command[2:]) for n, command in enumerate(commands)])


def test_stale_series(frame):
    releases = [
        (10 * series_id + n, series_id, day)
        for series_id in range(1, 5)
        for n, day in enumerate([JAN, FEB, MAR])
    ]
    labels = {
        1: "2025-01-01",
        2: "2025-02-01",
        3: "2025-03-01",
        4: "manual",
        6: "2025-02-01",
    }
    series_df = frame(
        SERIES_SCHEMA,
        *((series_id, "a", 1.0, label) for series_id, label in labels.items()),
    )
    assert_same_rows(
        audits.find_stale_series(
            series_df, frame(RELEASES_SCHEMA, *releases, (50, 5, APR)), "2025-02-15"
        ),
        [
            (1, FEB, JAN, 1, "behind"),
            (2, FEB, FEB, 0, "current"),
            (3, FEB, MAR, 0, "ahead"),
            (4, FEB, None, 2, "never_loaded"),
            (5, None, None, 0, "not_released"),
            (6, None, None, 0, "not_in_catalog"),
        ],
    )


def test_period_gaps_and_inflation_rates(frame):
    cpi_by_period = {
        "2023:11": 100.0,
        "2023:12": 110.0,
        "2024:02": None,
        "2024:10": 0.0,
        "2024:11": 125.0,
        "2024:13": 1.0,
    }
    series_df = frame(
        SERIES_SCHEMA,
        *((1, *item) for item in cpi_by_period.items()),
        (1, "2025:03", None),
    )
    assert rows(trends.find_period_gaps(series_df)) == [(1, "2024:01", "2024:09", 9, 1)]
    expected_rates = [
        (1, "2023:11", 100.0, None, None),
        (1, "2023:12", 110.0, 10.0, None),
        (1, "2024:11", 125.0, None, 25.0),
    ]
    assert_same_rows(trends.compute_inflation_rates(series_df), expected_rates)


@pytest.mark.parametrize("filter_words", [1, 2**21])
def test_page_requests(frame, monkeypatch, filter_words):
    monkeypatch.setattr(joins, "_MOST_FILTER_WORDS", filter_words)
    records = frame(
        "id bigint, sex string, year bigint",
        *((n, "FM"[n % 2], 2020 + n % 5) for n in range(200)),
    )
    cases = [
        (None, None, None, "ok", 200, 0, 199),
        ([("Sex", "F")], 10, 195, "ok", 5, 195, 199),
        ([("sex", "M"), ("sex", "F")], 3, 31, "ok", 3, 63, 67),
        ([("year", "2021"), ("sex", "F")], None, 1, "ok", 19, 16, 196),
        ([("id", "7"), ("sex", "M")], None, None, "ok", 1, 7, 7),
        ([("id", "7"), ("sex", "F")], None, None, "ok", 0, None, None),
        ([("year", "2021.0")], None, None, "ok", 0, None, None),
        ([("sex", None)], None, None, "ok", 0, None, None),
        ([], -1, -1, "bad_offset", None, None, None),
    ]
    schema = "request_id bigint, record_id bigint, filters array<struct<col_name string, wanted string>>"
    schema += ", page_limit bigint, page_offset bigint"
    requests = frame(schema, *((n, None, *case[:3]) for n, case in enumerate(cases)))
    assert_same_rows(
        request_log.resolve_pages(records, requests),
        [(n, *case[3:]) for n, case in enumerate(cases)],
    )


def test_stored_rows_and_tail_summary_are_sorted_by_key(spark, frame, odd_dir):
    keys = sorted(
        (row["series_id"], row["dates"])
        for row in read_dataset_rows(odd_dir, "cpi_store")
    )
    assert [row[:2] for row in rows(queries.stored_in_order(spark, odd_dir))] == keys
    months_df = frame(
        "g int, dates string",
        *((g, f"2023:{month}") for month in (11, 12, 10) for g in (2, 1)),
    )
    tail_rows = rows(tail_summary(months_df, "dates", ["g"], rows=2))
    assert tail_rows == [
        (1, "2023:11", 3),
        (1, "2023:12", 3),
        (2, "2023:11", 3),
        (2, "2023:12", 3),
    ]
