"""Replay a log of load commands and report the row counts for each command.

The commands have sequential semantics, but their net effect is computed in bulk. For each month, append
keeps the value from the first command that supplied it and upsert keeps the value from the last. A full
reload keeps only the rows from the last command for each series.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, isnull, lit, struct, when

from tallyhouse.operators.aggregates import get_latest_per_key
from tallyhouse.operators.numbering import assign_row_id
from tallyhouse.plans.prices.loads import (
    TABLE_BY_METHOD,
    LoadResult,
    load_sound_rows,
    read_tables,
    get_series_table,
)
from tallyhouse.plans.prices.vintages import KEY, Catalog, join_releases_as_of
from tallyhouse.session import run_concurrently
from tallyhouse.sources.loading import LOAD_METHODS
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import Warehouse

REJECTED_COMMANDS_TABLE = "cpi_refused_commands"
PULLS_SCHEMA = "pull_id bigint, series_id bigint, load_method string, pull_date timestamp_ntz, issued_at timestamp_ntz"

_COMMAND_ORDER = ["issued_at", "pull_id"]


def resolve_commands(pulls: DataFrame, catalog: Catalog) -> DataFrame:
    """Add each command's release and ``outcome``: ``unknown_method``, ``no_release``, ``unsound`` or ``loaded``."""
    outcome = (
        when(
            ~equal_null(col("load_method").isin(*LOAD_METHODS), lit(True)),
            "unknown_method",
        )
        .when(isnull("release_id"), "no_release")
        .when(col("finding") != "ok", "unsound")
        .otherwise("loaded")
    )
    return materialize(
        join_releases_as_of(pulls, catalog.findings()).withColumn("outcome", outcome),
        "commands",
    )


@scratch_scope()
def run_commands(
    pulls: DataFrame, catalog: Catalog, warehouse: Warehouse
) -> LoadResult:
    """Apply the log to the three series tables, creating any that are missing. The report lists rejected commands."""
    commands = resolve_commands(pulls, catalog)

    def load_table(method: str, table_name: str) -> None:
        table = get_series_table(warehouse, table_name)
        rows = _build_net_batch(commands, catalog, method)
        # Materialize before merging into an existing table: the merge needs the batch size and reads the batch twice.
        load_sound_rows(
            table, materialize(rows, "batch") if table.exists() else rows, method
        )

    run_concurrently(
        warehouse.spark,
        *(partial(load_table, *entry) for entry in TABLE_BY_METHOD.items()),
    )
    rejected = commands.filter("outcome <> 'loaded'").select(
        *pulls.columns, "outcome", "finding"
    )
    return LoadResult(
        read_tables(warehouse),
        warehouse.table(REJECTED_COMMANDS_TABLE).replace(rejected),
    )


def build_load_journal(pulls: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the rows inserted, overwritten and deleted by each command, assuming the tables start empty."""
    commands = resolve_commands(pulls, catalog)
    loaded = commands.filter("outcome = 'loaded'")
    merges = _deduplicate_commands(
        loaded.filter("load_method <> 'trunc'"),
        ["load_method", "release_id"],
        first=True,
    )
    new_key_counts = (
        catalog.lines_of(merges)
        .groupBy("load_method", *KEY)
        .agg(F.min(struct(*_COMMAND_ORDER))["pull_id"].alias("pull_id"))
        .groupBy("pull_id")
        .agg(count("*").alias("new_keys"))
    )
    # A reload deletes the rows written by the series' previous reload. Find that reload with a self-join on
    # row id rather than a window partitioned by series, since the number of commands per series is unbounded.
    reloads = loaded.filter("load_method = 'trunc'").select(
        "series_id", *_COMMAND_ORDER, "line_count"
    )
    reloads = assign_row_id(reloads, ["series_id", *_COMMAND_ORDER], "turn")
    previous_reloads = reloads.selectExpr(
        "series_id", "turn + 1 AS turn", "line_count AS old_rows"
    )
    deleted_counts = reloads.join(previous_reloads, ["series_id", "turn"]).select(
        "pull_id", "old_rows"
    )

    journal = commands.join(new_key_counts, "pull_id", "left").join(
        deleted_counts, "pull_id", "left"
    )
    return journal.fillna(0, ["new_keys", "old_rows"]).selectExpr(
        "pull_id",
        "outcome",
        "if(outcome = 'loaded', source_vintage, NULL) AS source_vintage",
        "if(outcome = 'loaded' AND load_method = 'trunc', line_count, new_keys) AS inserted_rows",
        "if(outcome = 'loaded' AND load_method = 'inc', line_count - new_keys, 0) AS overwritten_rows",
        "old_rows AS deleted_rows",
    )


def _deduplicate_commands(
    commands: DataFrame, keys: list[str], first: bool
) -> DataFrame:
    """Keep the first or last command per key, so a release's lines are processed once rather than per command."""
    projected = commands.select(
        "load_method", "series_id", "release_id", "source_vintage", *_COMMAND_ORDER
    )
    return get_latest_per_key(projected, keys, _COMMAND_ORDER, earliest=first)


def _build_net_batch(commands: DataFrame, catalog: Catalog, method: str) -> DataFrame:
    """Build a single batch that is equivalent to running all of the method's commands in order."""
    method_commands = commands.filter(
        (col("outcome") == "loaded") & (col("load_method") == method)
    )
    keep_first = method == "append"
    if method == "trunc":
        rows = catalog.lines_of(
            _deduplicate_commands(method_commands, ["series_id"], keep_first)
        )
    else:
        candidates = catalog.lines_of(
            _deduplicate_commands(
                method_commands, ["series_id", "release_id"], keep_first
            )
        )
        rows = get_latest_per_key(
            candidates.select(*KEY, "cpi", "source_vintage", *_COMMAND_ORDER),
            KEY,
            _COMMAND_ORDER,
            earliest=keep_first,
        )
    return rows.selectExpr(*KEY, "cpi", "source_vintage", "issued_at AS loaded_at")
