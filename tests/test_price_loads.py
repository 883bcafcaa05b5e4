"""Test loading vintages from the catalog and from delivered files."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators import joins
from tallyhouse.plans.prices import (
    backfill,
    command_log,
    loads,
    queries,
    revisions,
    trends,
)
from tallyhouse.plans.prices.deliveries import (
    UNREADABLE_FILES_TABLE,
    Deliveries,
    DeliveryFolder,
    read_deliveries,
)
from tallyhouse.plans.prices.vintages import (
    LINES_SCHEMA,
    RELEASES_SCHEMA,
    SERIES_SCHEMA,
    Catalog,
)
from tallyhouse.sources.tables import Table, Warehouse
from tests import brute_force
from tests.helpers import assert_same_rows, physical_plan, rows, read_dataset_rows

OLD, NEW = "2024-01-01", "2025-02-01"


@pytest.fixture
def catalog(frame):
    """Return a catalog of three series.

    The new vintage of series 1 has one deleted, one unchanged, one revised and one added month. The new vintage
    of series 2 has a duplicate key. Series 3 has no release until after both dates.
    """
    vintages = {
        (1, OLD): [("2023:10", "1 "), ("2023:11", "2 "), ("2023:12", "3.9 ")],
        (1, NEW): [("2023:11", "2.0"), ("2023:12", "3.7 "), ("2024:01", "4 ")],
        (2, OLD): [("2023:12", "5")],
        (2, NEW): [("2023:12", "6"), ("2023:12", "7")],
        (3, "2026-01-01"): [],
    }
    releases = [
        (n, series, dt.date.fromisoformat(day))
        for n, (series, day) in enumerate(vintages)
    ]
    lines = [
        (n, line_no, *line)
        for n, vintage in enumerate(vintages.values())
        for line_no, line in enumerate(vintage, 2)
    ]
    return Catalog(
        frame(RELEASES_SCHEMA, *releases),
        frame(LINES_SCHEMA, *lines, (99, 2, "2023:12", "8")),
    )


def first_series_rows(df):
    return rows(
        df.filter("series_id = 1").orderBy("dates").select("cpi", "source_vintage")
    )


def test_load_methods_differ_on_revised_and_deleted_months(catalog, warehouse):
    loads.initialize_tables(catalog, warehouse)
    results = {
        method: loads.load(method, catalog, warehouse, f"{NEW} 18:00:00")
        for method in loads.TABLE_BY_METHOD
    }
    assert {
        method: first_series_rows(result.rows) for method, result in results.items()
    } == {
        "append": [(1.0, OLD), (2.0, OLD), (3.9, OLD), (4.0, NEW)],
        "trunc": [(2.0, NEW), (3.7, NEW), (4.0, NEW)],
        "inc": [(1.0, OLD), (2.0, NEW), (3.7, NEW), (4.0, NEW)],
    }
    for result in results.values():
        assert rows(result.rows.filter("series_id = 2").select("cpi")) == [(5.0,)]
        assert_same_rows(
            result.report,
            [(1, NEW, "ok"), (2, NEW, "repeated_key"), (3, None, "no_release")],
        )


def test_upsert_of_older_vintage_overwrites_newer_values(catalog, warehouse):
    loads.load("inc", catalog, warehouse, NEW)
    df = loads.load("inc", catalog, warehouse, OLD).rows
    assert first_series_rows(df) == [(1.0, OLD), (2.0, OLD), (3.9, OLD), (4.0, NEW)]


def test_invalid_arguments_raise_before_writing(catalog, warehouse):
    with pytest.raises(ValueError, match="no load method"):
        loads.load("merge", catalog, warehouse, NEW)
    with pytest.raises(ValueError, match="no series has a release"):
        loads.load("inc", catalog, warehouse, "2023-12-31")
    with pytest.raises(ValueError, match="no series table"):
        loads.write_table_listing(warehouse, "../users")
    assert not Path(warehouse.root).exists()


def test_load_changes_reports_counts_and_is_idempotent(catalog, warehouse):
    loads.load("inc", catalog, warehouse, OLD)
    first, second = (loads.load_changes(catalog, warehouse, NEW) for _ in range(2))
    assert first_series_rows(first.rows) == [
        (1.0, OLD),
        (2.0, OLD),
        (3.7, NEW),
        (4.0, NEW),
    ]
    assert_same_rows(second.rows, rows(first.rows))
    counts = [
        rows(run.report.selectExpr("sum(inserted_rows)", "sum(revised_rows)"))
        for run in (first, second)
    ]
    assert counts == [[(1, 1)], [(0, 0)]]


def test_command_log_replay_matches_sequential_loads(catalog, warehouse, frame):
    commands = [(method, day) for day in (NEW, OLD) for method in loads.TABLE_BY_METHOD]
    log = [
        (n, 1, method, dt.datetime.fromisoformat(day), dt.datetime(2025, 6, n))
        for n, (method, day) in enumerate(commands, 1)
    ]
    single_series_catalog = Catalog(
        catalog.releases.filter("series_id = 1"), catalog.raw_lines
    )
    sequential_warehouse = Warehouse.scratch(warehouse.spark)
    for _, _, method, pull_date, issued_at in log:
        loads.load(
            method, single_series_catalog, sequential_warehouse, pull_date, issued_at
        )

    now = dt.datetime(2025, 7, 1)
    rejected = [
        (7, 1, "Inc", now, now),
        (8, 3, "inc", now, now),
        (9, 2, "inc", now, now),
    ]
    command_log.run_commands(
        frame(command_log.PULLS_SCHEMA, *log[:2]), catalog, warehouse
    )
    result = command_log.run_commands(
        frame(command_log.PULLS_SCHEMA, *log[2:], *rejected), catalog, warehouse
    )
    assert_same_rows(result.rows, rows(loads.read_tables(sequential_warehouse)))
    reasons = [(7, "unknown_method"), (8, "no_release"), (9, "unsound")]
    assert_same_rows(result.report.select("pull_id", "outcome"), reasons)


def test_backfill_resumes_after_failure_between_data_write_and_ledger_update(
    catalog, warehouse, monkeypatch
):
    initial_rows = rows(
        backfill.backfill(catalog, warehouse, through=OLD).filter("dates = '2023:10'")
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", raise_interrupted)
        backfill.backfill(catalog, warehouse, dates_per_step=1)
    df = backfill.backfill(catalog, warehouse, dates_per_step=1)

    assert first_series_rows(df) == [(1.0, OLD), (2.0, NEW), (3.7, NEW), (4.0, NEW)]
    assert rows(df.filter("dates = '2023:10'")) == initial_rows
    assert_same_rows(backfill.backfill(catalog, warehouse), rows(df))
    ledger_df = (
        warehouse.table(backfill.LEDGER_TABLE).read().select("release_id", "finding")
    )
    assert_same_rows(
        ledger_df, enumerate(["ok", "ok", "ok", "repeated_key", "no_rows"])
    )


def test_archive_read_prunes_partitions_by_release_date(catalog, warehouse):
    for _ in range(2):
        revisions.archive_vintages(catalog, warehouse)
    partition_df = (
        revisions.get_archive_table(warehouse)
        .read()
        .filter(f"source_vintage = '{OLD}'")
    )
    assert partition_df.count() == 4
    assert "PartitionFilters: [isnotnull(source_vintage" in physical_plan(partition_df)
    assert rows(warehouse.table(revisions.UNCATALOGUED_LINES_TABLE).read()) == [
        (99, 2, "2023:12", "8")
    ]


def test_table_listing_is_sorted_by_key_across_files(frame, warehouse, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys = [(n % 3, str(n)) for n in range(300)]
    loads.get_series_table(warehouse, "cpi_inc").replace(frame(SERIES_SCHEMA, *keys))
    files = sorted(loads.write_table_listing(warehouse, "cpi_inc").inputFiles())
    written = [row for file in files for row in pq.read_table(file).to_pylist()]
    actual = [(row["line_no"], row["series_id"], row["dates"]) for row in written]
    assert len(files) > 1 and actual == [
        (n, *key) for n, key in enumerate(sorted(keys), 1)
    ]


def test_file_headers_matches_reference(spark, data_dir):
    headers = {
        file["file_id"]: brute_force.parse_vintage_header(file["csv_text"])
        for file in read_dataset_rows(data_dir, "cpi_files")
    }
    expected = [
        (file_id, ",".join(names) if names else None, outcome)
        for file_id, (names, outcome) in headers.items()
    ]
    assert_same_rows(queries.file_headers(spark, data_dir), expected)


def test_read_files_matches_reference(spark, data_dir):
    expected = [
        (file["file_id"], file["series_id"], file["release_date"], *line)
        for file in read_dataset_rows(data_dir, "cpi_files")
        for line in brute_force.parse_vintage_rows(file["csv_text"])
    ]
    assert_same_rows(queries.read_files(spark, data_dir), expected)


@pytest.mark.parametrize("filter_words", [1, 2**21])
def test_load_from_files_matches_reference(spark, odd_dir, monkeypatch, filter_words):
    monkeypatch.setattr(joins, "_MOST_FILTER_WORDS", filter_words)
    pulled_at = dt.datetime(2025, 11, 15)
    sorted_files = sorted(
        read_dataset_rows(odd_dir, "cpi_files"),
        key=lambda file: (file["release_date"], file["file_id"]),
    )
    expected = {
        (row["series_id"], row["dates"]): tuple(row.values())
        for row in read_dataset_rows(odd_dir, "cpi_store")
    }
    for series, file in {
        file["series_id"]: file
        for file in sorted_files
        if file["release_date"] <= pulled_at.date()
    }.items():
        for month, value in brute_force.parse_valid_vintage(file["csv_text"]).items():
            expected[series, month] = (
                series,
                month,
                value,
                str(file["release_date"]),
                pulled_at,
            )
    assert_same_rows(queries.load_from_files(spark, odd_dir), expected.values())


def test_delivery_folder_reports_missing_and_invalid_files_by_name(
    spark, warehouse, tmp_path
):
    contents = {
        "good.csv": "\ufeffDATE,CPI\n2023:12,3.9 \n",
        "empty.csv": "",
        "twice.csv": "date,cpi\nx,1\nx,2",
        "lost.csv": None,
    }
    folder = tmp_path / "delivery"
    folder.mkdir()
    manifest_lines = [
        f"{n},{n},{OLD},{OLD} 08:00:00,{name}" for n, name in enumerate(contents, 1)
    ]
    contents["manifest.csv"] = "\n".join(
        ["file_id,series_id,release_date,arrived_at,file_name", *manifest_lines]
    )
    for name, text in contents.items():
        if text is not None:
            (folder / name).write_text(text, encoding="utf-8")

    deliveries = DeliveryFolder.announced_in(spark, str(folder))
    unreadable = [("empty.csv", "no_header"), ("lost.csv", "missing_file")]
    assert read_deliveries(deliveries.open(), warehouse).count() == 3
    assert_same_rows(
        warehouse.table(UNREADABLE_FILES_TABLE).read().select("file_name", "outcome"),
        unreadable,
    )
    result = loads.load("inc", deliveries, warehouse, NEW)
    assert first_series_rows(result.rows) == [(3.9, OLD)] and result.rows.count() == 1
    outcomes = [("good.csv", "ok"), ("twice.csv", "repeated_key"), *unreadable]
    assert_same_rows(result.report.select("file_name", "outcome"), outcomes)


def test_folder_without_manifest_uses_date_mapping_and_reads_only_selected_files(
    spark, warehouse, tmp_path
):
    file_names = {OLD: "old.csv", "2024-06-01": "skipped.csv.gz", NEW: "new.csv"}
    contents = [
        "date,cpi\na,1\nb,2",
        "this is no archive, so opening it fails",
        "date,cpi\nb,3\nc,4",
    ]
    (tmp_path / "vintages").mkdir()
    for name, text in zip(file_names.values(), contents):
        (tmp_path / "vintages" / name).write_text(text)
    source = DeliveryFolder.of_series(spark, str(tmp_path / "vintages"), file_names)
    with pytest.raises(ValueError, match="no series has a release"):
        loads.initialize_tables(source, warehouse, "2023-12-31")
    loads.initialize_tables(source, warehouse, OLD)
    loaded_df = loads.load_all(source, warehouse, NEW).rows.select("table_name", "cpi")
    expected = {
        "cpi_append": [1.0, 2.0, 4.0],
        "cpi_trunc": [3.0, 4.0],
        "cpi_inc": [1.0, 3.0, 4.0],
    }
    assert_same_rows(
        loaded_df, [(name, value) for name in expected for value in expected[name]]
    )


def test_files_are_checked_against_forecast_from_last_stored_value(frame):
    # The fitted trend doubles each month, but the last value is below the fitted line.
    history_df = frame(
        SERIES_SCHEMA,
        (1, "2023:10", 100.0),
        (1, "2023:11", 300.0),
        (1, "2023:12", 400.0),
    )
    cases = [
        (1, "2024:02,1\n2023:12,1\n2024:01,820", "2024:01", 800.0, "plausible"),
        (1, "2024:04,7000", "2024:04", 6400.0, "plausible"),
        (1, "2024:01,875", "2024:01", 800.0, "implausible"),
        (1, "2024:01,.", "2024:01", 800.0, "no_value"),
        (1, "2023:12,400\nTOTAL,1", None, None, "no_new_month"),
        (2, "2024:01,1", None, None, "no_history"),
        (1, None, None, None, "unreadable"),
    ]
    files = [
        (n, series, lines and f"date,cpi\n{lines}")
        for n, (series, lines, *_) in enumerate(cases)
    ]
    parsed = Deliveries(
        frame("file_id bigint, series_id bigint, csv_text string", *files)
    ).parsed()
    result_df = trends.check_against_forecast(history_df, parsed).select(
        "file_id", "dates", "forecast_cpi", "verdict"
    )
    assert_same_rows(result_df, [(n, *case[2:]) for n, case in enumerate(cases)])
