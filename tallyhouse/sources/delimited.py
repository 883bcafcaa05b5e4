"""Load a directory of arbitrary delimited files, whose delimiters and columns may differ, into one typed table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower, posexplode, transform

from tallyhouse.functions.csv_text import detect_delimiter
from tallyhouse.functions.dates import to_timestamp
from tallyhouse.functions.names import quoted
from tallyhouse.functions.text import strip
from tallyhouse.operators.csv_records import (
    merge_column_names,
    union_records_by_name,
    with_header,
    with_records,
)
from tallyhouse.operators.inference import (
    STRICT_PARSERS,
    apply_types,
    infer_column_types,
)
from tallyhouse.operators.tuning import with_columns_evaluated_once
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import Warehouse
from tallyhouse.sources.text_files import TextFolder

# Day-first and month-first dates are ambiguous, so only year-first dates are inferred as timestamps.
_TYPE_PARSERS = {
    **STRICT_PARSERS,
    "timestamp": partial(to_timestamp, formats=["yyyy-MM-dd"]),
}

_OUTCOME_EXPR = """
CASE WHEN column_names IS NULL THEN 'empty'
     WHEN array_contains(column_names, '') THEN 'blank_name'
     WHEN size(array_distinct(column_names)) < size(column_names) THEN 'repeated_name'
     ELSE 'ok' END"""


@scratch_scope()
def load_folder(input_dir: str, warehouse: Warehouse, table_name: str) -> DataFrame:
    """Create or replace the table ``table_name``, including its schema, and read it back.

    Each file's delimiter is the most frequent one in its header. Files are unioned by trimmed, lowercased column
    name, and each column gets the narrowest type that fits all its values. The first two columns record lineage:
    the source file name and the row number within that file. ``<table_name>_files`` lists each file's ``outcome``,
    and ``<table_name>_ragged_records`` holds the records rejected for having the wrong number of fields.
    """
    files_df = (
        TextFolder(warehouse.spark, input_dir)
        .everything()
        .withColumn("delimiter", detect_delimiter("csv_text"))
    )
    files_df = with_columns_evaluated_once(
        with_header(files_df),
        column_names=transform("header", lambda field: lower(strip(field))),
    )
    files_df = materialize(
        with_records(files_df).withColumn("outcome", expr(_OUTCOME_EXPR)), "files"
    )

    valid_files_df = files_df.filter("outcome = 'ok'")
    columns = merge_column_names(valid_files_df)
    lineage_cols = col("file_name").alias(_make_unique_name("file_name", columns)), col(
        "place"
    ).alias(_make_unique_name("record_no", columns))
    valid_records = expr(
        "filter(records, (record, place) -> place > 0 AND record.ragged IS NULL)"
    )
    raw_df = union_records_by_name(
        valid_files_df, columns, valid_records, *lineage_cols
    )
    column_types = (
        infer_column_types(raw_df.select(*map(quoted, columns)), _TYPE_PARSERS)
        if columns
        else {}
    )

    ragged_df = valid_files_df.select(
        "file_name", posexplode("records.ragged").alias("place_in_file", "record")
    ).dropna()
    loaded_df, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(table_name).replace(
            apply_types(raw_df, column_types, _TYPE_PARSERS)
        ),
        lambda: warehouse.table(f"{table_name}_files").replace(
            files_df.select("file_name", "delimiter", "outcome")
        ),
        lambda: warehouse.table(f"{table_name}_ragged_records").replace(ragged_df),
    )
    return loaded_df


def _make_unique_name(name: str, existing_names: Sequence[str]) -> str:
    return (
        _make_unique_name(f"_{name}", existing_names)
        if name in existing_names
        else name
    )
