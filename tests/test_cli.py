"""End-to-end CLI tests, from CSV input to query output. All records and users are synthetic."""

import json

import pytest

from tallyhouse import cli
from tallyhouse.plans.users.signups import REQUESTS_SCHEMA
from tests.helpers import read_part_files, rows
from tests.odd_data import HEADER, NOON, make_export_line


@pytest.fixture
def run(warehouse, capsys):
    """Run a command, check its exit status and return the lines it printed."""

    def run_command(*args, status=0):
        assert cli.main(["--warehouse", warehouse.root, *map(str, args)]) == status
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def folder(tmp_path):
    def write_csv_files(dir_name, **csv_texts):
        (tmp_path / dir_name).mkdir()
        for stem, text in csv_texts.items():
            (tmp_path / dir_name / f"{stem}.csv").write_text(text)
        return tmp_path / dir_name

    return write_csv_files


def test_complaints_commands(run, folder, tmp_path):
    first_dir = folder(
        "first", export=f"{HEADER}\n{make_export_line('b')}\n{make_export_line('c')}"
    )
    second_dir = folder(
        "second",
        export=f"{HEADER}\n{make_export_line('a', '219')}\n{make_export_line('b')}\nragged",
        other="x",
    )
    run("complaints-ingest", first_dir)
    assert len(run("complaints-check")) == 6
    assert run("complaints-ingest", second_dir, "--append") == [
        "1 records written, 1 set aside, 1 files refused"
    ]
    run("complaints-check", status=cli.CHECK_FAILED)
    assert run("complaints-quarantine") == ['{"reasons":"year_range","count":1}']
    assert len(run("complaints-profile")) == 28

    run("complaints-search", tmp_path / "found", "--county", "KELDMARROW")
    assert [
        row["full_complaint_id"]
        for row in json.loads(*read_part_files(tmp_path / "found"))
    ] == ["b", "c", "a"]
    run("complaints-by-year", tmp_path / "years")
    assert [
        tuple(row.values()) for row in json.loads(*read_part_files(tmp_path / "years"))
    ] == [(219, 1), (2025, 2)]


def test_records_commands(run, folder, tmp_path):
    run("records-publish", folder("deaths", all="Year,Sex\n2020,m\n2021,F\n"))
    assert run("records-get", 1) == ['{"Year":2021,"Sex":"Female","id":1}']
    run("records-get", 2, status=cli.BAD_REQUEST)
    run("records-list", tmp_path / "page", "--offset", -1, status=cli.BAD_REQUEST)
    run("records-list", tmp_path / "page", "--where", "Sex", "Male", "--format", "csv")
    assert read_part_files(tmp_path / "page") == ["Year,Sex,id\n2020,Male,0\n"]


def test_users_commands(run, frame, warehouse, tmp_path):
    assert run("users-stats") == [
        '{"total_users":0,"average_age":null,"top_countries":[]}'
    ]
    request = (1, NOON, '{"username": "sam", "age": 30, "country": "Vale"}')
    frame(REQUESTS_SCHEMA, request).write.parquet(str(tmp_path / "requests"))
    assert run("users-register", tmp_path / "requests") == ["1 users in the table"]
    run("stream", "users-register", tmp_path / "requests")
    assert rows(warehouse.table("users_signed_up").read()) == [
        (1, NOON, "sam", 30, "Vale")
    ]


def test_prices_commands(run, folder, odd_dir):
    manifest = [
        "file_id,series_id,release_date,arrived_at,file_name",
        "1,1,2024-01-01,2024-01-01,old.csv",
        "2,1,2025-02-01,2025-02-01,new.csv",
    ]
    source_dir = folder(
        "vintages",
        manifest="\n".join(manifest),
        old="DATE,CPI\n2023:12,1",
        new="DATE,CPI\n2024:01,2",
    )
    assert run("prices-init", "--deliveries", source_dir) == [
        '{"outcome":"ok","count":1}'
    ]
    run("prices-load", "inc", "2025-02-15", "--deliveries", source_dir)
    run(
        "prices-load", "inc", "1999-01-01", "--catalog", odd_dir, status=cli.BAD_REQUEST
    )
    assert run("prices-show", "cpi_inc") == ["2 rows listed"]
    assert run("prices-backfill", odd_dir, "--through", "1999-01-01") == [
        "0 rows in the table"
    ]


def test_prices_load_changes_and_run_log_commands(run, odd_dir, warehouse):
    run("prices-load-changes", "2025-02-15", "--catalog", odd_dir, "--loaded-at", NOON)
    assert rows(warehouse.table("cpi_inc").read().select("loaded_at").distinct()) == [
        (NOON,)
    ]
    rejection_lines = run("prices-run-log", f"{odd_dir}/cpi_pulls.parquet", odd_dir)
    assert [json.loads(line)["outcome"] for line in rejection_lines] == [
        "no_release",
        "unknown_method",
        "unsound",
    ]


def test_named_batch_registration_is_idempotent_after_compaction(run, frame, tmp_path):
    request = (1, NOON, '{"username": "sam", "age": 30, "country": "Vale"}')
    frame(REQUESTS_SCHEMA, request).write.parquet(str(tmp_path / "requests"))
    register_args = ("users-register", tmp_path / "requests", "--batch")
    assert (
        run(*register_args, "monday")
        == run(*register_args, "monday")
        == ["1 users in the table"]
    )
    assert len(run("compact", "users")) == 2
    assert run(*register_args, "monday") == ["1 users in the table"]
    assert run(*register_args, "tuesday") == ["2 users in the table"]
    run(*register_args, "../elsewhere", status=cli.BAD_REQUEST)


def test_queries_have_descriptions_and_run_by_name(run, odd_dir, warehouse, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_lines = capsys.readouterr().out.splitlines()[-len(cli.QUERIES) :]
    assert [
        line.partition(":")[0] for line in help_lines if line.endswith(".")
    ] == list(cli.QUERIES)
    assert run("query", "users.largest_countries", odd_dir) == ["3 rows written"]
    assert warehouse.table("results/users.largest_countries").read().columns == [
        "place",
        "country",
        "user_count",
    ]
    run("query", "users.unheard_of", odd_dir, status=cli.BAD_REQUEST)
    run("query", "users.stats", f"{odd_dir}/absent", status=cli.BAD_REQUEST)
