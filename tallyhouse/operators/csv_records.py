"""Parse CSV files, one per row in ``csv_text``, into layouts and records without shuffling or joining file contents.

The dialect defaults to commas and double quotes unless the input has ``delimiter`` and ``quote`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    arrays_zip,
    avg,
    coalesce,
    col,
    get,
    greatest,
    lit,
    posexplode,
    regexp_count,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.functions.csv_text import (
    DELIMITERS,
    field_count,
    get_field_value,
    first_record,
    split_fields,
    split_records,
)
from tallyhouse.operators.tuning import (
    with_columns_evaluated_once,
    repartition_if_small,
)

# Candidate quote characters for dialect detection, in order of preference.
QUOTES = ('"', "'")


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a small table of files by ``file_id`` so that all cores are used."""
    return repartition_if_small(files_df, "file_id", uneven_rows=True)


def with_header(files_df: DataFrame) -> DataFrame:
    """Add ``header``, the fields of each file's first record, or null for a file without records."""
    dialect = _get_dialect_columns(files_df)
    return with_columns_evaluated_once(
        files_df, header=split_fields(first_record("csv_text", *dialect), *dialect)
    )


def explode_records(files_df: DataFrame) -> DataFrame:
    """Explode each file into one row per record, with a 0-based ``record_no`` and the raw ``record``."""
    record_cols = posexplode(
        split_records("csv_text", *_get_dialect_columns(files_df))
    ).alias("record_no", "record")
    return (
        files_df.select("*", record_cols)
        .drop("csv_text")
        .withColumn("record_no", col("record_no").cast("bigint"))
    )


def with_records(files_df: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with a ``records`` array that includes the header record. Requires a ``header`` column.

    Records with the same field count as the header populate ``fields``; the rest keep their raw text in ``ragged``.
    """
    dialect = _get_dialect_columns(files_df)

    def parse_record(record: Column) -> Column:
        def validate_fields(fields: Column) -> Column:
            is_valid = size(fields) == size("header")
            return struct(
                when(is_valid, fields).alias("fields"),
                when(~is_valid, record).alias("ragged"),
            )

        return transform(array(split_fields(record, *dialect)), validate_fields)[0]

    return with_columns_evaluated_once(
        files_df, records=transform(split_records("csv_text", *dialect), parse_record)
    ).drop("csv_text")


def explode_cells(files_df: DataFrame) -> DataFrame:
    """Return one row per field for records with the same field count as their header.

    Adds ``record_no``, a 1-based ``col_position``, ``column_name`` and ``raw_value``. The header is kept as
    record 0 with null values, so that the columns of a header-only file still appear in the output.
    """
    records_df = with_columns_evaluated_once(
        explode_records(with_header(files_df)), _fields=split_fields("record")
    )
    valid_df = records_df.filter(size("_fields") == size("header"))
    passthrough_cols = files_df.drop("csv_text").columns
    exploded_df = valid_df.select(
        *passthrough_cols, "record_no", posexplode(arrays_zip("header", "_fields"))
    )
    return exploded_df.selectExpr(
        *passthrough_cols,
        "record_no",
        "pos + 1 AS col_position",
        "nullif(col.header, '') AS column_name",
        "if(record_no > 0, nullif(col._fields, ''), NULL) AS raw_value",
    )


def with_dialect(files_df: DataFrame) -> DataFrame:
    """Detect each file's CSV dialect and add it as ``delimiter`` and ``quote``.

    A dialect is a candidate if its delimiter splits the first record and, for a non-default quote, that quote opens
    at least one field. The candidate with the largest share of records matching the first record's field count
    wins. Ties are broken by the most quoted fields, then by the highest field count.
    """
    dialects = list(product(DELIMITERS, QUOTES))

    def count_quoted_fields(delimiter: str, quote: str) -> Column:
        return regexp_count("csv_text", lit(rf"(?:\A|[{delimiter}\n]){quote}"))

    def is_candidate(delimiter: str, quote: str) -> Column:
        text = col("csv_text")
        splits_header = text.contains(delimiter) & first_record(
            text, delimiter, quote
        ).contains(delimiter)
        return (
            splits_header
            if quote == QUOTES[0]
            else text.contains(quote)
            & splits_header
            & (count_quoted_fields(delimiter, quote) > 0)
        )

    def score_dialect(delimiter: str, quote: str) -> Column:
        def score_field_counts(field_counts: Column) -> Column:
            ragged_ratio = size(array_remove(field_counts, field_counts[0])) / size(
                field_counts
            )
            return array(
                (field_counts[0] > 1).cast("double"),
                -ragged_ratio,
                count_quoted_fields(delimiter, quote),
                field_counts[0],
            )

        field_counts = transform(
            split_records("csv_text", delimiter, quote),
            lambda r: field_count(r, delimiter, quote),
        )
        return when(
            size(array_remove("_possible", False)) > 1,
            transform(array(field_counts), score_field_counts)[0],
        )

    def build_candidate(rank: int, delimiter: str, quote: str) -> Column:
        fields = {
            "fit": score_dialect(delimiter, quote),
            "preference": -rank,
            "delimiter": delimiter,
            "quote": quote,
        }
        return when(
            col("_possible")[rank],
            struct(*(lit(value).alias(name) for name, value in fields.items())),
        )

    candidates_df = with_columns_evaluated_once(
        files_df, _possible=array(*(is_candidate(*dialect) for dialect in dialects))
    )
    scored_df = with_columns_evaluated_once(
        candidates_df,
        _best=greatest(
            *(build_candidate(rank, *dialect) for rank, dialect in enumerate(dialects))
        ),
    )
    defaults = {"delimiter": DELIMITERS[0], "quote": QUOTES[0]}
    dialect_cols = {
        name: coalesce(col("_best")[name], lit(default))
        for name, default in defaults.items()
    }
    return scored_df.withColumns(dialect_cols).drop("_possible", "_best")


def merge_column_names(files_df: DataFrame) -> list[str]:
    """Merge the ``column_names`` of all files into one table schema, ordered by mean position."""
    positions_df = (
        files_df.select(posexplode("column_names"))
        .groupBy("col")
        .agg(avg("pos").alias("pos"))
    )
    return [name for _, name in sorted(positions_df.select("pos", "col").collect())]


def union_records_by_name(
    files_df: DataFrame, names: Sequence[str], records: Column, *lineage_cols: Column
) -> DataFrame:
    """Return one row per well-formed record, with ``lineage_cols`` and one string column per name.

    ``lineage_cols`` may reference ``place``, the record's 1-based position.
    """
    positions = transform(
        lit(list(names)).cast("array<string>"),
        lambda n: array_position("column_names", n),
    )
    indexed_df = with_columns_evaluated_once(
        files_df, _positions=positions.cast("array<int>")
    )
    exploded_df = indexed_df.select("*", posexplode(records)).withColumn(
        "place", (col("pos") + 1).cast("bigint")
    )
    value_cols = [
        get_field_value("col.fields", get("_positions", index)).alias(name)
        for index, name in enumerate(names)
    ]
    return exploded_df.filter("col.fields IS NOT NULL").select(
        *lineage_cols, *value_cols
    )


def _get_dialect_columns(files_df: DataFrame) -> list[Column]:
    return [col(name) for name in ("delimiter", "quote") if name in files_df.columns]
