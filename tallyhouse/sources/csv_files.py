"""Read CSV files with a common header as one table, using Spark's native reader regardless of input size."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.csv_text import detect_delimiter
from tallyhouse.functions.names import named, quoted
from tallyhouse.operators.cleaning import normalize_series
from tallyhouse.operators.inference import apply_types, infer_column_types
from tallyhouse.operators.numbering import assign_row_id
from tallyhouse.sources.exports import QUOTE_ESCAPE_OPTIONS
from tallyhouse.sources.folders import read_first_bytes, missing_path_as_error
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import Table

# Strings that spreadsheet and DataFrame tools commonly write for missing values.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def scan_csv(
    spark: SparkSession,
    path: str,
    infer_types: bool = True,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multi_line: bool = True,
    position: str | None = None,
    delimiter: str | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, into a DataFrame.

    Empty fields and ``missing_tokens`` become null. ``delimiter`` defaults to the most frequent one in the header.
    Type inference requires an extra scan. Set ``multi_line=False`` if no quoted field contains a line break, so that
    Spark can split large files. If ``position`` is given, a row number column with that name is added, ordered by
    file path and then by position within the file, unless the input already has such a column.
    """
    with missing_path_as_error(path):
        lines_df = spark.read.text(str(path)).filter("value <> ''")
    unquoted_text = regexp_replace("value", '"[^"]*"?', "")
    header_info = lines_df.select(
        detect_delimiter(unquoted_text), "_metadata.file_path"
    ).first()
    if header_info is None:
        raise ValueError(f"the CSV input at {path} has no header")
    options = {
        "sep": delimiter or header_info[0],
        "multiLine": multi_line,
        **QUOTE_ESCAPE_OPTIONS,
    }
    df = spark.read.options(**options).csv(str(path), header=True, enforceSchema=False)
    data_columns = [name for name in df.columns if name not in lines_df.columns[1:]]
    if multi_line and not _uses_cr_line_endings(
        read_first_bytes(spark, header_info[1])
    ):
        df = _scan_by_line_feed(spark, str(path), data_columns, options)
    if position and position not in df.columns:
        sort_key = expr(
            "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"
        )
        df = assign_row_id(
            df.withColumn("_origin", sort_key), ["_origin"], position
        ).drop("_origin")
    if missing_tokens:
        df = df.withColumns(
            {
                name: when(~named(name).isin(*missing_tokens), named(name))
                for name in data_columns
            }
        )
    if infer_types:
        df = apply_types(df, infer_column_types(df.select(*map(quoted, data_columns))))
    return df


def scan_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read one vintage file of any size into ``dates`` and ``cpi`` columns; raise ``FileNotFoundError`` if it is missing."""
    return normalize_series(scan_csv(spark, path, infer_types=False, missing_tokens=()))


@scratch_scope()
def create_table_from_csv(
    table: Table, path: str, multi_line: bool = True
) -> DataFrame:
    """Create or replace a table, including its schema, from CSV files and read it back."""
    return table.replace(
        scan_csv(table.spark, path, missing_tokens=(), multi_line=multi_line)
    )


def _uses_cr_line_endings(first_bytes: bytes) -> bool:
    """Return whether the file's first unquoted line break is a bare carriage return."""
    return bool(re.match(rb"[^\r\n]*\r(?!\n)", re.sub(rb'"[^"]*"', b"", first_bytes)))


def _scan_by_line_feed(
    spark: SparkSession, path: str, columns: Sequence[str], options: dict
) -> DataFrame:
    """Read CSV with LF as the record separator, stripping a trailing CR from each record's last field.

    By default, Spark assumes a file uses its first line ending throughout and merges records that end differently.
    """
    schema = StructType([StructField(name, StringType()) for name in columns])

    def read_records(header: bool) -> DataFrame:
        df = spark.read.options(**options).csv(
            path, schema, header=header, lineSep="\n"
        )
        next_cols = [*map(named, columns[1:]), lit(None)]
        trimmed_cols = {
            name: when(
                named(name).endswith("\r") & next_col.isNull(), _strip_last_char(name)
            ).otherwise(named(name))
            for name, next_col in zip(columns, next_cols)
        }
        return df.filter(
            ~(named(columns[0]).eqNullSafe("\r") & next_cols[0].isNull())
        ).withColumns(trimmed_cols)

    # Spark's built-in header validation would treat the carriage return as part of the last column name.
    header_hash = min_by(xxhash64(*(lower(named(name)) for name in columns)), "_line")
    records_by_file = (
        read_records(header=False)
        .withColumn("_line", monotonically_increasing_id())
        .groupBy("_metadata.file_path")
    )
    has_multiple_files = spark.read.load(path, "binaryFile").count() > 1
    if (
        has_multiple_files
        and records_by_file.agg(header_hash.alias("header"))
        .select("header")
        .distinct()
        .count()
        > 1
    ):
        raise ValueError(f"the files at {path} have different headers")
    return read_records(header=True)


def _strip_last_char(col_name: str) -> Column:
    return nullif(left(named(col_name), length(named(col_name)) - 1), lit(""))
