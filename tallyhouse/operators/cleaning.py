"""Column checks and the cleaning of names, labels and types. No step drops a row."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from tallyhouse.functions.dates import (
    DEFAULT_DATE_FORMATS,
    guess_timestamp,
    to_timestamp,
)
from tallyhouse.functions.names import named, quoted
from tallyhouse.functions.numbers import to_number, to_whole_number
from tallyhouse.functions.text import (
    BYTE_ORDER_MARK,
    WHITE_SPACE,
    normalize_label,
    strip,
)

TIME_TYPES = ("date", "timestamp", "timestamp_ntz")


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """The required names that the frame lacks, sorted. Case counts, although Spark would ignore it."""
    return sorted(set(required).difference(df.columns))


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return the frame, extra columns included, or raise ``ValueError`` naming the absent columns."""
    absent = missing_columns(df, required)
    if absent:
        raise ValueError(f"required columns are absent: {absent}")
    return df


def trim_strings(df: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """Strip every text column but those in ``skip``. Nulls stay null and other types are left alone."""
    texts = [name for name, kind in df.dtypes if kind == "string" and name not in skip]
    return df.withColumns({name: strip(quoted(name)) for name in texts})


def normalize_category(
    df: DataFrame, column: str, synonyms: Mapping[str, str]
) -> DataFrame:
    """Replace a column's labels by their synonyms or their title case, if the frame has that column."""
    if column not in df.columns:
        return df
    return df.withColumn(
        column, normalize_label(named(column).cast("string"), synonyms)
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rid column names of byte-order marks, outer white space and capitals; names must stay distinct."""
    names = [
        name.lstrip(BYTE_ORDER_MARK).strip(WHITE_SPACE).lower() for name in df.columns
    ]
    colliding = sorted(name for name, uses in Counter(names).items() if uses > 1)
    if colliding:
        raise ValueError(f"column names collide once normalized: {colliding}")
    return df.toDF(*names)


def coerce_numeric(
    df: DataFrame, columns: Sequence[str], whole: bool = False
) -> DataFrame:
    """Read columns as doubles, or with ``whole`` as bigints. Unreadable values become null."""
    parse = to_whole_number if whole else to_number
    return df.withColumns({name: parse(named(name).cast("string")) for name in columns})


def coerce_timestamp(
    df: DataFrame,
    columns: Sequence[str],
    formats: Sequence[str] | None = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """Read columns as zone-less timestamps, by any of Spark's datetime patterns. Unreadable values become null.

    With ``formats=None`` each value's format is guessed, taking the month first where that is possible.
    """
    types = dict(df.dtypes)

    def parse(name: str) -> Column:
        if types[name] in TIME_TYPES:
            return named(name).cast("timestamp_ntz")
        text = named(name).cast("string")
        return to_timestamp(text, formats) if formats else guess_timestamp(text)

    return df.withColumns({name: parse(name) for name in columns})


def clean_typed_columns(
    df: DataFrame,
    whole_numbers: Sequence[str] = (),
    numbers: Sequence[str] = (),
    timestamps: Sequence[str] = (),
) -> DataFrame:
    """Give the named columns their types and pass the others through. Cleaning twice changes nothing."""
    return coerce_timestamp(
        coerce_numeric(coerce_numeric(df, whole_numbers, whole=True), numbers),
        timestamps,
    )


def normalize_series(
    df: DataFrame,
    key: str = "date",
    value: str = "cpi",
    names: Sequence[str] = ("dates", "cpi"),
) -> DataFrame:
    """Reduce a delivered series to two columns with the given ``names``: its stripped key and its numeric value."""
    tidy = require_columns(normalize_headers(df), [key, value])
    return (
        coerce_numeric(tidy, [value])
        .select(strip(quoted(key)), quoted(value))
        .toDF(*names)
    )


def find_coercion_failures(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]], position: str
) -> DataFrame:
    """The stored values that each column's parser turns into null, with their count and first position."""
    values = df.unpivot(
        position, [quoted(name) for name in parsers], "column_name", "raw_value"
    )
    lost = values.filter(isnotnull("raw_value") & _is_parse_failure(parsers)).groupBy(
        "column_name", "raw_value"
    )
    return lost.agg(
        count("*").alias("row_count"), F.min(position).alias(f"first_{position}")
    )


def _is_parse_failure(parsers: Mapping[str, Callable[[str], Column]]) -> Column:
    """Whether the parser for a row's ``column_name`` gives null for its ``raw_value``."""
    lost = lit(False)
    for parse in dict.fromkeys(parsers.values()):
        columns = [name for name in parsers if parsers[name] is parse]
        lost |= col("column_name").isin(columns) & isnull(parse("raw_value"))
    return lost
