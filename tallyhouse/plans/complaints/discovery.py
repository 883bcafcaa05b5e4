"""Schema inference for exports of unknown format: CSV layout, column types and date formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    expr,
    isnull,
    lit,
    lower,
    map_from_entries,
    min_by,
    negative,
    nullif,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tallyhouse.functions.names import quoted
from tallyhouse.operators.csv_records import (
    explode_cells,
    repartition_files,
    merge_column_names,
    union_records_by_name,
    with_dialect,
    with_header,
    with_records,
)
from tallyhouse.operators.date_columns import infer_dates
from tallyhouse.operators.inference import (
    LENIENT_PARSERS,
    apply_types,
    infer_column_types,
    infer_types,
    is_typed,
)
from tallyhouse.operators.tuning import with_columns_evaluated_once
from tallyhouse.plans.complaints.ingest import Exports, read_exports
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import Warehouse

DETECTED_TABLE = "complaints_detected"
UNPARSED_VALUES_COLUMN = "unreadable_values"

_SOURCE_RECORD_KEY = ["file_id", "record_no"]


def infer_export_types(files: DataFrame) -> DataFrame:
    """Infer each column's type separately for each file. A single malformed value makes the column text."""
    return infer_types(
        explode_cells(repartition_files(files)),
        ["file_id", "col_position", "column_name"],
        "raw_value",
    )


def parse_export_dates(files: DataFrame) -> DataFrame:
    """Return every value in each file's date columns with its inferred format and parsed timestamp."""
    return infer_dates(_parse_files(files))


@scratch_scope()
def ingest_unknown_layout(
    exports: Exports, warehouse: Warehouse, min_match_ratio: float = 0.9
) -> DataFrame:
    """Write files of unknown layout to a single typed table and return the stored table.

    Columns are matched across files by name, ignoring case and punctuation. A column is cast to a type if at
    least ``min_match_ratio`` of its values parse as that type. Values that fail to parse are preserved in the
    row's ``unreadable_values`` JSON object. Two side tables are also written: ``_layouts`` with each file's
    detected layout, and ``_ragged_records`` with the records that have the wrong field count.
    """
    files = _detect_header(_parse_files(read_exports(warehouse.spark, exports)))
    files = _with_column_names(materialize(files, "files"))
    names = merge_column_names(files)
    data_records = expr("slice(records, if(has_header, 2, 1), size(records))")
    raw_df = union_records_by_name(
        files, names, data_records, col("file_id"), col("place").alias("record_no")
    )
    types = (
        infer_column_types(
            raw_df.drop(*_SOURCE_RECORD_KEY), LENIENT_PARSERS, min_match_ratio
        )
        if names
        else {}
    )

    ragged_df = files.select("file_id", posexplode(data_records["ragged"])).filter(
        "col IS NOT NULL"
    )
    ragged_df = ragged_df.selectExpr(
        "file_id", "pos + 1L AS record_no", "col AS record"
    )
    written_df, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(DETECTED_TABLE).replace(
            _cast_to_inferred_types(raw_df, types)
        ),
        lambda: warehouse.table(f"{DETECTED_TABLE}_layouts").replace(
            files.drop("records")
        ),
        lambda: warehouse.table(f"{DETECTED_TABLE}_ragged_records").replace(ragged_df),
    )
    return written_df


def _parse_files(files: DataFrame) -> DataFrame:
    return with_records(with_header(with_dialect(repartition_files(files))))


def _detect_header(files: DataFrame) -> DataFrame:
    """Add a ``has_header`` column.

    The first record is a header if it contains no numbers or dates and none of its values reappears in the same
    column, except where the whole record is repeated.
    """

    def partially_matches_header(record: Column) -> Column:
        matches = zip_with(
            record.fields, "header", lambda field, name: when(name != "", name == field)
        )
        return size(array_intersect(matches, lit([True, False]))) == 2

    has_partial_match = coalesce(
        exists("records", partially_matches_header), lit(False)
    )
    return files.withColumn(
        "has_header", ~(exists("header", is_typed) | has_partial_match)
    )


def _with_column_names(layouts: DataFrame) -> DataFrame:
    """Add ``column_names``, deduplicating names within a file with a suffix such as ``__2``.

    A file without a header uses the most frequent header with the same column count, or else numbered columns.
    """
    df = layouts.withColumns(
        {
            "width": array_size("header"),
            "header": when(col("has_header"), col("header")),
        }
    )
    counts = df.dropna(subset="header").groupBy("width", "header").count()
    defaults = counts.groupBy("width").agg(
        min_by("header", struct(negative("count"), "header")).alias("header")
    )
    # The map stays small: it has at most one header per width, and widths are bounded by the table's column count.
    header_by_width = defaults.agg(
        map_from_entries(collect_list(struct("width", "header")))
    ).scalar()
    header = coalesce(
        "header",
        try_element_at(header_by_width, "width"),
        array_repeat(lit(""), col("width")),
    )
    named_df = with_columns_evaluated_once(
        with_columns_evaluated_once(df, usual=header),
        _plain=transform("usual", _normalize_column_name),
    )

    def deduplicate_name(name: Column, index: Column) -> Column:
        seen_names = concat(
            lit([*_SOURCE_RECORD_KEY, UNPARSED_VALUES_COLUMN]),
            F.slice("_plain", 1, index + 1),
        )
        occurrences = size(F.filter(seen_names, lambda seen_name: seen_name == name))
        return when(occurrences > 1, concat_ws("__", name, occurrences)).otherwise(name)

    return named_df.withColumn(
        "column_names", transform("_plain", deduplicate_name)
    ).drop("header", "usual", "_plain")


def _normalize_column_name(field: Column, index: Column) -> Column:
    normalized = array_join(
        regexp_extract_all(lower(field), lit(r"[\p{L}\p{N}]++"), 0), "_"
    )
    return coalesce(
        nullif(normalized, lit("")), concat_ws("_", lit("column"), index + 1)
    )


def _cast_to_inferred_types(raw_df: DataFrame, types: dict[str, str]) -> DataFrame:
    typed_df = apply_types(
        raw_df.withColumn("_texts", struct("*")), types, LENIENT_PARSERS
    )
    unparsed_values = [
        when(isnull(quoted(name)), col("_texts")[name]).alias(name)
        for name in sorted(types)
    ]
    unparsed_json = to_json(struct(*unparsed_values), {"ignoreNullFields": "true"})
    return typed_df.withColumn(
        UNPARSED_VALUES_COLUMN, nullif(unparsed_json, lit("{}"))
    ).drop("_texts")
