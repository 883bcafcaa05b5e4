"""Tests for streaming jobs across micro-batches, late data and restarts."""

import datetime as dt
import json
import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators import joins
from tallyhouse.plans.complaints.schema import STORED_SCHEMA
from tallyhouse.plans.prices.deliveries import FILES_SCHEMA
from tallyhouse.plans.users.signups import REJECTED_TABLE, REQUESTS_SCHEMA
from tallyhouse.sources.tables import Table
from tallyhouse.streaming import complaints, prices, queries, users
from tallyhouse.streaming.replay import replay
from tallyhouse.streaming.runner import Inbox, MicroBatch
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    rows,
    count_shuffled_rows_with_column,
    read_dataset_rows,
)
from tests.odd_data import NOON, make_complaint


@pytest.fixture
def inbox(tmp_path):
    """Return a file source that reads one file per micro-batch."""
    (tmp_path / "inbox").mkdir()
    return Inbox(str(tmp_path / "inbox"), batch_bytes=1)


@pytest.fixture
def deliver(frame, inbox):
    return (
        lambda schema, *records: frame(schema, *records)
        .coalesce(1)
        .write.parquet(inbox.path, mode="append")
    )


@pytest.fixture
def stop_after_first_write(monkeypatch):
    """Fail a job after a micro-batch's first table write succeeds but before Spark commits the batch."""

    def fail_after(write):
        def wrapper(table, *args, **kwargs):
            result = write(table, *args, **kwargs)
            if kwargs.get("tag"):
                raise InterruptedError
            return result

        return wrapper

    @contextmanager
    def inject_failure():
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Table, "append", fail_after(Table.append))
            patch.setattr(Table, "replace", fail_after(Table.replace))
            yield

    return inject_failure


def make_signup(request_id, age):
    """Build a sign-up request row for a synthetic user."""
    return (
        request_id,
        NOON,
        json.dumps({"username": "sam", "age": age, "country": "Vale"}),
    )


def test_count_by_year_recovers_after_failure(
    inbox, deliver, warehouse, stop_after_first_write
):
    assert rows(complaints.count_by_year(inbox, warehouse)) == []
    deliver(
        STORED_SCHEMA,
        make_complaint(1, full_complaint_id="a", complaint_year_number="2025"),
    )
    with stop_after_first_write():
        complaints.count_by_year(inbox, warehouse)
    assert rows(warehouse.table(complaints.BY_YEAR_TABLE).read()) == [(2025, 1, 1)]
    deliver(
        STORED_SCHEMA,
        make_complaint(2, complaint_year_number="2025.0"),
        make_complaint(3, complaint_year_number="1999"),
    )
    assert_same_rows(
        complaints.count_by_year(inbox, warehouse), [(2025, 1, 2), (1999, 0, 1)]
    )


def test_stream_fails_to_start_without_required_columns(inbox, deliver, warehouse):
    deliver("row_pos bigint", (1,))
    with pytest.raises(ValueError, match="arrest_date"):
        complaints.count_by_year(inbox, warehouse)


def test_deduplicates_across_batches_and_restart(
    inbox, deliver, warehouse, stop_after_first_write
):
    deliver(
        STORED_SCHEMA,
        make_complaint(1),
        make_complaint(2),
        make_complaint(3, county="a"),
    )
    with stop_after_first_write():
        complaints.drop_repeats(inbox, warehouse)
    deliver(
        STORED_SCHEMA, make_complaint(4, county="a"), make_complaint(5, county="a ")
    )
    deliver(
        STORED_SCHEMA,
        make_complaint(6),
        make_complaint(7, county="a "),
        make_complaint(8, county=""),
    )
    assert_same_rows(
        complaints.drop_repeats(inbox, warehouse).select("county"),
        zip([None, "a", "a ", ""]),
    )


def test_deduplication_shuffles_full_rows_only_for_duplicates(
    inbox, deliver, warehouse, configure, monkeypatch
):
    shuffled_counts = []
    original_append = MicroBatch.append

    def append_spy(batch, table, records):
        shuffled_counts.append(count_shuffled_rows_with_column(records, "county"))
        original_append(batch, table, records)

    monkeypatch.setattr(MicroBatch, "append", append_spy)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for ids in (range(1_000), [*range(990, 2_000), *range(1_990, 2_000)]):
        deliver(
            STORED_SCHEMA, *(make_complaint(n, full_complaint_id=str(n)) for n in ids)
        )
    assert_same_rows(
        complaints.drop_repeats(inbox, warehouse).select("full_complaint_id"),
        zip(map(str, range(2_000))),
    )
    assert 0 < sum(shuffled_counts) < 100


@pytest.mark.parametrize("filter_words", [1, joins._MOST_FILTER_WORDS])
def test_deduplicates_edge_cases_regardless_of_filter_saturation(
    inbox, deliver, warehouse, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "_MOST_FILTER_WORDS", filter_words)
    values = [None, "", " ", "a", "A", "a ", "null", '","']
    records = [
        make_complaint(0, full_complaint_id=a, county=b, arrest_id=c)
        for a in values
        for b in values
        for c in values
    ]
    for batch in (
        [],
        records[:300] + records[:1] * 200,
        records[150:] + records[400:],
        records,
    ):
        deliver(STORED_SCHEMA, *batch)
    assert_same_rows(
        complaints.drop_repeats(inbox, warehouse), [record[1:] for record in records]
    )


def test_register_is_exactly_once_after_failure_between_table_writes(
    inbox, deliver, warehouse, stop_after_first_write
):
    deliver(REQUESTS_SCHEMA, make_signup(1, 30), make_signup(2, None))
    with stop_after_first_write():
        users.register(inbox, warehouse)
    deliver(
        REQUESTS_SCHEMA, make_signup(1, 30), make_signup(2, None), make_signup(3, 30)
    )
    assert_same_rows(
        users.register(inbox, warehouse).select("request_id"), [(1,), (3,)]
    )
    assert rows(
        warehouse.table(REJECTED_TABLE).read().select("request_id", "reason")
    ) == [(2, "missing_fields")]


def test_country_stats_do_not_double_count_retried_batch(
    inbox, deliver, warehouse, stop_after_first_write
):
    deliver(REQUESTS_SCHEMA, make_signup(1, 30))
    with stop_after_first_write():
        users.track_countries(inbox, warehouse)
    deliver(REQUESTS_SCHEMA, make_signup(1, 30), make_signup(2, 41))
    assert rows(users.track_countries(inbox, warehouse)) == [("Vale", 2, 35.5, NOON)]


def test_late_arriving_older_release_only_inserts_missing_keys(
    inbox, deliver, warehouse, stop_after_first_write
):
    def make_file_row(file_id, month, lines):
        return file_id, 1, dt.date(2025, month, 1), NOON, f"date,cpi\n{lines}"

    deliver(
        FILES_SCHEMA, make_file_row(5, 9, "a,5\nb,"), make_file_row(9, 12, "a,9\na,9")
    )
    with stop_after_first_write():
        prices.merge_files(inbox, warehouse)
    deliver(FILES_SCHEMA, make_file_row(6, 8, "a,6\nb,6\nc,6"))
    deliver(FILES_SCHEMA, make_file_row(4, 9, "a,4"))
    assert_same_rows(
        prices.merge_files(inbox, warehouse).select("dates", "cpi"),
        [("a", 5.0), ("b", None), ("c", 6.0)],
    )
    assert_same_rows(
        warehouse.table(prices.MERGED_TABLE).read().select("dates", "file_id"),
        zip("abc", [5, 5, 6]),
    )
    skipped_df = warehouse.table(prices.SKIPPED_FILES_TABLE).read()
    assert rows(skipped_df.select("file_id", "outcome")) == [(9, "repeated_key")]


def test_cpi_upsert(spark, data_dir):
    expected = {}
    for file in sorted(
        read_dataset_rows(data_dir, "cpi_files"),
        key=lambda file: (file["release_date"], file["file_id"]),
    ):
        for month, value in brute_force.parse_valid_vintage(file["csv_text"]).items():
            expected[file["series_id"], month] = (
                value,
                str(file["release_date"]),
                file["arrived_at"],
            )
    assert_same_rows(
        queries.cpi_upsert(spark, data_dir),
        [key + values for key, values in expected.items()],
    )


def test_revision_alerts(spark, data_dir):
    stored_cpi = {
        (row["series_id"], row["dates"]): row["cpi"]
        for row in read_dataset_rows(data_dir, "cpi_store")
    }
    expected = [
        (
            file["file_id"],
            file["series_id"],
            month,
            stored_cpi[file["series_id"], month],
            value,
        )
        for file in read_dataset_rows(data_dir, "cpi_files")
        for month, value in brute_force.parse_valid_vintage(file["csv_text"]).items()
        if stored_cpi.get((file["series_id"], month), value) != value
    ]
    assert_same_rows(queries.cpi_revision_alerts(spark, data_dir), expected)


def test_new_file_with_old_modification_time_is_processed(inbox, deliver, warehouse):
    deliver(STORED_SCHEMA, make_complaint(1))
    complaints.count_by_year(inbox, warehouse)
    existing_files = set(Path(inbox.path).iterdir())
    deliver(STORED_SCHEMA, make_complaint(2))
    for file in set(Path(inbox.path).iterdir()) - existing_files:
        os.utime(file, (10**9, 10**9))
    assert rows(complaints.count_by_year(inbox, warehouse)) == [(None, 0, 2)]


def test_replay_reads_directory_in_place_with_restart(inbox, deliver, warehouse):
    runs = []

    def job(source, target):
        summary = complaints.count_by_year(source, target)
        runs.append((source.path, summary.first().row_count))
        return summary

    for position in range(3):
        deliver(STORED_SCHEMA, make_complaint(position))
    replay(inbox.path, job, warehouse)
    assert runs == [(inbox.path, 1), (inbox.path, 3)]
