"""Detect the date columns in files and parse them with inferred formats."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    flatten,
    inline,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import parse_date_candidates, looks_like_date
from tallyhouse.functions.text import strip
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.tuning import with_columns_evaluated_once
from tallyhouse.sources.scratch import materialize

# Weighted just above one vote, so that near-unanimous columns override a single value, which may be a typo.
_FILE_WEIGHT, _NAME_WEIGHT = 1.5, 1.25

# Extra non-date values tolerated in one file's column when most values under that column name are dates.
_COLUMN_NAME_BONUS = 3


def infer_dates(files_df: DataFrame) -> DataFrame:
    """Parse every value in the date columns of files that have a ``file_id``, a ``header`` and parsed ``records``.

    A column is a date column if most of its non-blank values are dates, or if it narrowly misses that threshold and
    most values under the same column name are dates. Each value gets a ``date_format`` and ``parsed_at``, both null
    if it cannot be parsed.

    A value such as ``03/04/2025`` is ambiguous, so day/month order is resolved per column by a weighted vote of the
    column's unambiguous values, the rest of its file, and all columns with the same name and separator. Ties resolve
    to month-first unless the separator is a dot. Columns are prefiltered within their file's row, so only candidate
    date columns are shuffled.
    """
    columns_df = with_columns_evaluated_once(
        files_df, columns=array_compact(transform("header", _parse_candidate_column))
    )
    columns_df = with_columns_evaluated_once(
        columns_df, file_votes=_count_date_order_votes(flatten("columns.cells"))
    )
    columns_df = columns_df.select(
        "file_id", "file_votes", inline("columns")
    ).withColumns(
        {
            "votes": _count_date_order_votes(col("cells")),
            "lead": _majority_margin(col("cells"), _is_parsed_date),
            "dotted": _majority_margin(
                col("cells"), lambda cell: cell.day_first.format.startswith("d.")
            )
            > 0,
        }
    )
    columns_df = materialize(columns_df, "columns")
    name_stats_df = columns_df.groupBy("column_name", "dotted").agg(
        F.sum("lead").alias("name_lead"),
        zeroifnull(try_divide(F.sum("votes.balance"), F.sum("votes.cast"))).alias(
            "name_vote"
        ),
    )
    other_columns_vote = (
        "(file_votes.balance - votes.balance) / (file_votes.cast - votes.cast + 1)"
    )
    day_first_score = f"votes.balance + {_FILE_WEIGHT} * {other_columns_vote} + {_NAME_WEIGHT} * name_vote"
    return (
        join_lookup(columns_df, name_stats_df, ["column_name", "dotted"])
        .filter("lead > 0 OR name_lead > 0")
        .selectExpr(
            "*",
            f"if({day_first_score} = 0, dotted, {day_first_score} > 0) AS day_leads",
        )
        .selectExpr(
            "file_id", "col_position", "column_name", "day_leads", "inline(cells)"
        )
        .withColumn("reading", expr("if(day_leads, day_first, month_first)"))
        .selectExpr(
            *("file_id", "record_no", "col_position", "column_name", "raw_value"),
            "nvl2(reading.time, reading.format, NULL) AS date_format",
            "reading.time AS parsed_at",
        )
    )


def _parse_candidate_column(name: Column, place: Column) -> Column:
    def extract_cell(record: Column, record_no: Column) -> Column:
        return struct(
            record_no.cast("bigint").alias("record_no"),
            record.fields[place].alias("raw_value"),
        )

    def parse_cell(cell: Column) -> Column:
        candidates = array(parse_date_candidates(cell.raw_value))
        return transform(
            candidates,
            lambda pair: cell.withField("month_first", pair[0]).withField(
                "day_first", pair[1]
            ),
        )[0]

    def parse_column(cells: Column) -> Column:
        is_candidate = (
            _majority_margin(cells, lambda cell: looks_like_date(cell.raw_value))
            + _COLUMN_NAME_BONUS
            >= 0
        )
        metadata_cols = (place + 1).alias("col_position"), when(name != "", name).alias(
            "column_name"
        )
        return when(
            is_candidate,
            struct(*metadata_cols, transform(cells, parse_cell).alias("cells")),
        )

    non_empty_cells = F.filter(
        transform("records", extract_cell),
        lambda cell: (cell.record_no > 0) & (cell.raw_value != ""),
    )
    return transform(array(non_empty_cells), parse_column)[0]


def _is_parsed_date(cell: Column) -> Column:
    return cell.month_first.time.isNotNull() | cell.day_first.time.isNotNull()


def _majority_margin(cells: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the number of cells matching ``predicate`` minus the number of other non-blank cells."""
    return 2 * size(F.filter(cells, predicate)) - size(
        F.filter(cells, lambda cell: strip(cell.raw_value) != "")
    )


def _count_date_order_votes(cells: Column) -> Column:
    """Count unambiguous dates: ``cast`` is the total and ``balance`` is day-first minus month-first."""
    day_first_votes = size(
        F.filter(
            cells,
            lambda cell: cell.month_first.time.isNull()
            & cell.day_first.time.isNotNull(),
        )
    )
    month_first_votes = size(
        F.filter(
            cells,
            lambda cell: cell.day_first.time.isNull()
            & cell.month_first.time.isNotNull(),
        )
    )
    return struct(
        (day_first_votes + month_first_votes).alias("cast"),
        (day_first_votes - month_first_votes).alias("balance"),
    )
