"""Run the everyday jobs against a warehouse folder."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tallyhouse.operators.filtering import lookup_by_id
from tallyhouse.plans.complaints import ingest, profile, quality, reports
from tallyhouse.plans.complaints import queries as complaint_queries
from tallyhouse.plans.complaints.schema import POSITION
from tallyhouse.plans.mortality import queries as mortality_queries
from tallyhouse.plans.mortality import records
from tallyhouse.plans.prices import command_log, loads
from tallyhouse.plans.prices import queries as price_queries
from tallyhouse.plans.prices.backfill import backfill
from tallyhouse.plans.prices.deliveries import DeliveryFolder
from tallyhouse.plans.prices.vintages import Catalog, VintageSource
from tallyhouse.plans.users import queries as user_queries
from tallyhouse.plans.users import signups
from tallyhouse.plans.users.reports import compute_user_stats
from tallyhouse.session import build_session
from tallyhouse.sources.delimited import load_folder
from tallyhouse.sources.exports import write_result, to_json_object
from tallyhouse.sources.loading import LOAD_METHODS
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming import complaints as complaint_streams
from tallyhouse.streaming import prices as price_streams
from tallyhouse.streaming import users as user_streams
from tallyhouse.streaming.runner import Inbox

CHECK_FAILED, BAD_REQUEST = 1, 2

_AREAS = {
    "complaints": complaint_queries,
    "mortality": mortality_queries,
    "prices": price_queries,
    "users": user_queries,
}
QUERIES = {
    f"{area}.{name}": function
    for area, module in _AREAS.items()
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "complaints-by-year": complaint_streams.count_by_year,
    "complaints-daily-quality": complaint_streams.monitor_daily_quality,
    "complaints-distinct": complaint_streams.drop_repeats,
    "users-register": user_streams.register,
    "users-by-country": user_streams.track_countries,
    "prices-merge": price_streams.merge_files,
    "prices-alerts": lambda inbox, warehouse: price_streams.alert_on_revisions(
        inbox,
        warehouse,
        loads.get_series_table(warehouse, loads.TABLE_BY_METHOD["inc"]).read(),
    ),
}


def complaints_ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Create or replace the complaints table from a folder of CSV exports."""
    load = ingest.append_new_exports if args.append else ingest.ingest_exports
    written = load(args.folder, warehouse).count()
    refused = warehouse.table(ingest.REJECTED_FILES_TABLE).read().count()
    set_aside = warehouse.table(ingest.QUARANTINED_RECORDS_TABLE).read().count()
    print(f"{written} records written, {set_aside} set aside, {refused} files refused")


def complaints_check(warehouse: Warehouse, _: Namespace) -> int:
    """Run the quality checks; the exit status is 1 if any fails."""
    result = quality.run_quality_gate(ingest.read_complaints(warehouse), warehouse)
    _print_records(result.checks)
    return 0 if result.passed else CHECK_FAILED


def complaints_quarantine(warehouse: Warehouse, _: Namespace) -> None:
    """Split the complaints into a cleaned table and a quarantine."""
    _print_counts(
        quality.quarantine_invalid_rows(ingest.read_complaints(warehouse), warehouse),
        "reasons",
    )


def complaints_profile(warehouse: Warehouse, _: Namespace) -> None:
    """Write the profile report and print its section on the columns."""
    sections = profile.write_profile_report(
        ingest.read_complaints(warehouse), warehouse
    )
    _print_records(sections["columns"].orderBy("col_position", desc("stage")))


def complaints_search(warehouse: Warehouse, args: Namespace) -> None:
    """Write the first complaints of a year and a county as JSON."""
    found = reports.search(
        ingest.read_complaints(warehouse), args.year, args.county, args.limit
    )
    write_result(found, args.output, [POSITION])


def complaints_by_year(warehouse: Warehouse, args: Namespace) -> None:
    """Write the complaint counts per year as JSON."""
    reports.write_yearly_counts(ingest.read_complaints(warehouse), args.output)


def records_publish(warehouse: Warehouse, args: Namespace) -> None:
    """Clean and number the mortality records of a CSV file or folder."""
    print(f"{records.publish_records(args.csv, warehouse).count()} records published")


def records_list(warehouse: Warehouse, args: Namespace) -> None:
    """Write a filtered page of the published records as JSON or CSV."""
    published = warehouse.table(records.RECORDS_TABLE).read()
    records.list_records(
        published,
        args.output,
        dict(reversed(args.where)),
        args.offset,
        args.limit,
        args.format,
    )


def records_get(warehouse: Warehouse, args: Namespace) -> None:
    """Print the published record with an id."""
    published = warehouse.table(records.RECORDS_TABLE).read().drop(records.POSITION)
    _print_records(lookup_by_id(published, args.id, strict=True))


def users_register(warehouse: Warehouse, args: Namespace) -> None:
    """Append the valid sign-ups among Parquet files of requests to the users table."""
    requests = warehouse.spark.read.schema(signups.REQUESTS_SCHEMA).parquet(
        args.requests
    )
    print(
        f"{signups.register(requests, warehouse, args.batch).count()} users in the table"
    )


def users_stats(warehouse: Warehouse, _: Namespace) -> None:
    """Print the number of users, their average age and the largest countries."""
    _print_records(
        compute_user_stats(signups.get_users_table(warehouse).create_if_absent().read())
    )


def prices_init(warehouse: Warehouse, args: Namespace) -> None:
    """Reset the three series tables to the vintages of a pull date."""
    result = loads.initialize_tables(
        _get_vintage_source(warehouse, args), warehouse, args.pull_date, args.loaded_at
    )
    _print_counts(result.report, "outcome")


def prices_load(warehouse: Warehouse, args: Namespace) -> None:
    """Load the vintages of a pull date by one method into its table."""
    result = loads.load(
        args.method,
        _get_vintage_source(warehouse, args),
        warehouse,
        args.pull_date,
        args.loaded_at,
    )
    _print_counts(result.report, "outcome")


def prices_load_changes(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert only the new and revised values of a pull date."""
    result = loads.load_changes(
        _get_vintage_source(warehouse, args), warehouse, args.pull_date, args.loaded_at
    )
    _print_counts(result.report, "outcome")


def prices_run_log(warehouse: Warehouse, args: Namespace) -> None:
    """Apply Parquet files of load commands to the three series tables, and count the refused ones."""
    commands = warehouse.spark.read.schema(command_log.PULLS_SCHEMA).parquet(
        args.commands
    )
    result = command_log.run_commands(
        commands, Catalog.from_folder(warehouse.spark, args.catalog), warehouse
    )
    _print_counts(result.report, "outcome")


def prices_backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Merge all releases that earlier runs have not finished."""
    table = backfill(
        Catalog.from_folder(warehouse.spark, args.catalog), warehouse, args.through
    )
    print(f"{table.count()} rows in the table")


def prices_show(warehouse: Warehouse, args: Namespace) -> None:
    """Write a series table in key order, as TABLE_listing."""
    print(f"{loads.write_table_listing(warehouse, args.table).count()} rows listed")


def folder_load(warehouse: Warehouse, args: Namespace) -> None:
    """Create or replace a typed table from a folder of delimited files on any subject."""
    print(f"{load_folder(args.folder, warehouse, args.table).count()} rows written")
    _print_counts(warehouse.table(f"{args.table}_files").read(), "outcome")


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Process the Parquet files that reached an inbox since the job last ran."""
    STREAMS[args.job](Inbox(args.inbox), warehouse)


def query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a query on a folder of data sets, and store its result as the table results/NAME."""
    if args.name not in QUERIES:
        raise ValueError(f"{args.name!r} is no query; see query --help")
    result = QUERIES[args.name](warehouse.spark, args.data)
    print(
        f"{warehouse.table(f'results/{args.name}').replace(result).count()} rows written"
    )


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Fold a table's appends into one folder, and print the folders that are no longer read."""
    table = warehouse.table(args.table)
    table.compact()
    for path in table.superseded_paths():
        print(path)


def argument_parser() -> ArgumentParser:
    """One subcommand per function above, named and described by it."""
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder of the tables, on shared storage"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        handler: Callable[[Warehouse, Namespace], int | None], *positionals: str
    ) -> ArgumentParser:
        purpose = handler.__doc__
        added = commands.add_parser(
            handler.__name__.replace("_", "-"), help=purpose, description=purpose
        )
        added.set_defaults(handler=handler)
        for name in positionals:
            added.add_argument(name)
        return added

    command(complaints_ingest, "folder").add_argument(
        "--append", action="store_true", help="add unseen ids instead"
    )
    command(complaints_check)
    command(complaints_quarantine)
    command(complaints_profile)
    command(complaints_by_year, "output")
    search = command(complaints_search, "output")
    search.add_argument("--year", type=int)
    search.add_argument("--county")
    search.add_argument("--limit", type=int, default=100)

    command(records_publish, "csv")
    command(records_get).add_argument("id", type=int)
    page = command(records_list, "output")
    page.add_argument(
        "--where", nargs=2, action="append", default=[], metavar=("COLUMN", "TEXT")
    )
    page.add_argument("--offset", type=int, default=0)
    page.add_argument("--limit", type=int)
    page.add_argument("--format", default="json")

    command(users_register, "requests").add_argument(
        "--batch", help="a name under which they are taken only once"
    )
    command(users_stats)

    init = command(prices_init)
    load = command(prices_load)
    load_changes = command(prices_load_changes, "pull_date")
    init.add_argument("--pull-date", default=loads.INITIAL_PULL_DATE)
    load.add_argument("method", choices=LOAD_METHODS)
    load.add_argument("pull_date")
    for loader in (init, load, load_changes):
        loader.add_argument(
            "--loaded-at", help="the load time to record, instead of now"
        )
        source = loader.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--catalog", help="a folder with the cpi_releases and cpi_rows data sets"
        )
        source.add_argument(
            "--deliveries",
            help="a folder with CSV files, and their manifest.csv if there is no map",
        )
        loader.add_argument(
            "--release-map", help="a CSV file of series_id, release_date and file_name"
        )
    command(prices_run_log, "commands", "catalog")
    command(prices_backfill, "catalog").add_argument(
        "--through", help="the last release date to merge"
    )
    command(prices_show, "table")

    command(folder_load, "folder", "table")
    streams = command(stream)
    streams.add_argument("job", choices=STREAMS)
    streams.add_argument("inbox")

    queries = command(query, "name", "data")
    queries.epilog = "\n".join(
        f"{name}: {function.__doc__}" for name, function in QUERIES.items()
    )
    queries.formatter_class = RawDescriptionHelpFormatter
    command(compact, "table")
    return parser


@scratch_scope()
def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = argument_parser().parse_args(argv)
    try:
        return args.handler(Warehouse(build_session(), args.warehouse), args) or 0
    except (AnalysisException, FileNotFoundError, KeyError, ValueError) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return BAD_REQUEST


def _get_vintage_source(warehouse: Warehouse, args: Namespace) -> VintageSource:
    if args.catalog:
        return Catalog.from_folder(warehouse.spark, args.catalog)
    return DeliveryFolder.announced_in(
        warehouse.spark, args.deliveries, args.release_map
    )


def _print_records(few_rows: DataFrame) -> None:
    """Print a result whose size does not depend on the data, as JSON lines."""
    for (line,) in few_rows.select(to_json_object(few_rows.columns)).collect():
        print(line)


def _print_counts(report: DataFrame, label: str) -> None:
    _print_records(report.groupBy(label).count().orderBy(label))
