"""CSV and JSON export writers, with matching readers for round-tripping the data.

Each export is a new directory of part files; writing to an existing directory fails instead of overwriting
it. With ``order_by``, rows are sorted within each file and across files in file name order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    endswith,
    from_json,
    inline,
    json_object_keys,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.names import ColumnOrName, quoted

# Spark's defaults would escape quotes with a backslash, trim fields and write empty strings as "".
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Reader options. Without charToEscapeQuoteEscaping, a NUL character before a quote would be dropped.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_JSON_DIALECT = {"ignoreNullFields": "false", **_TIMESTAMP_FORMAT_OPTIONS}

# Multiline CSV files are not splittable, so a single task has to read each file in full.
ROWS_PER_CSV_FILE = 200_000


def write_csv(df: DataFrame, path: str, order_by: Sequence[ColumnOrName] = ()) -> None:
    """Write UTF-8 CSV files with a header and a capped row count. Nulls and empty strings both become empty fields."""
    writer = _apply_ordering(df, order_by).write.options(
        **_CSV_DIALECT, **_TIMESTAMP_FORMAT_OPTIONS, maxRecordsPerFile=ROWS_PER_CSV_FILE
    )
    writer.csv(path, emptyValue="")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the files written by :func:`write_csv`."""
    return spark.read.options(**_CSV_DIALECT | QUOTE_ESCAPE_OPTIONS).csv(
        path, schema=schema, multiLine=True
    )


def write_json_lines(
    df: DataFrame, path: str, order_by: Sequence[ColumnOrName] = ()
) -> None:
    """Write one JSON object per line, including null fields."""
    _apply_ordering(df, order_by).write.options(**_JSON_DIALECT).json(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the files written by :func:`write_json_lines`."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def audit_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Like :func:`read_json_lines`, but add each object's ``member_count`` to distinguish null from omitted fields."""
    return spark.read.text(path).select(
        inline(array(from_json("value", schema, {"mode": "FAILFAST"}))),
        size(json_object_keys("value")).alias("member_count"),
    )


def to_json_object(columns: Sequence[str]) -> Column:
    """Serialize the given columns as a JSON object string, including null fields."""
    return to_json(struct(*map(quoted, columns)), _JSON_DIALECT)


def write_json_array(
    df: DataFrame, path: str, order_by: Sequence[ColumnOrName]
) -> None:
    """Write rows as one JSON array, one element per line.

    A small result produces a single file. A large one is written in parallel, and concatenating its
    part files in name order yields the array.
    """
    footer_df = df.sparkSession.sql("SELECT true AS _closes")
    lines_df = df.withColumn("_closes", lit(False)).unionByName(
        footer_df, allowMissingColumns=True
    )
    is_footer = col("_closes")
    prefix = (
        when(monotonically_increasing_id() == 0, "[").when(is_footer, "").otherwise(",")
    )
    line = concat(prefix, when(is_footer, "]").otherwise(to_json_object(df.columns)))
    lines_df.orderBy("_closes", *order_by).select(line).write.text(path)


def read_json_array(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the files written by :func:`write_json_array`."""
    elements_df = spark.read.text(path).filter(endswith("value", lit("}")))
    record = from_json(substr("value", lit(2)), schema, {"mode": "FAILFAST"})
    return elements_df.select(inline(array(record)))


def write_result(
    df: DataFrame,
    path: str,
    order_by: Sequence[ColumnOrName],
    output_format: str = "json",
    presorted: bool = False,
) -> DataFrame:
    """Write a query result and read it back.

    An ``output_format`` of ``csv`` (case-insensitive) writes CSV; any other value writes a JSON array. Set
    ``presorted`` to skip the sort for CSV output when the rows are already in order.
    """
    if output_format.lower() == "csv":
        write_csv(df, path, () if presorted else order_by)
        return read_csv(df.sparkSession, path, df.schema)
    write_json_array(df, path, order_by)
    return read_json_array(df.sparkSession, path, df.schema)


def _apply_ordering(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    return df.orderBy(*order_by) if order_by else df
