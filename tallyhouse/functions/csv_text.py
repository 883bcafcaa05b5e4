"""Parse records and fields from CSV file content stored in a string column.

Spark's CSV reader applies one header to all files and silently pads short records. Input files need
per-file and per-record validation, so they are split with regular expressions instead. The patterns use
possessive quantifiers to avoid backtracking and recursion, regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    contains,
    endswith,
    get,
    least,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    size,
    split,
    startswith,
    substr,
    transform,
    when,
)

from tallyhouse.functions.names import ColumnOrName
from tallyhouse.functions.text import BYTE_ORDER_MARK

# In these templates, D is a placeholder for the delimiter and Q for the quote character. A quote is special
# only at the start of a field, and a carriage return only before a line feed.
_QUOTED_FIELD_PREFIX = r"Q(?:[^Q]+|QQ)*+"
_RECORD = rf"(?:[^Q\r\n]+|(?<![^D\n]){_QUOTED_FIELD_PREFIX}Q|Q|\r(?!\n))++"
_TERMINATED_FIELD = rf"\G((?:{_QUOTED_FIELD_PREFIX}Q)?+[^D]*)[D]"

# Candidate delimiters for auto-detection, in priority order.
DELIMITERS = (",", ";", "\t", "|")


def detect_delimiter(text: ColumnOrName) -> Column:
    """Return the most frequent delimiter in the file's first non-empty line."""

    def pick_most_frequent(line: Column) -> Column:
        remaining_lengths = [
            F.length(replace(line, lit(delimiter))) for delimiter in DELIMITERS
        ]
        return get(
            lit(list(DELIMITERS)),
            array_position(array(*remaining_lengths), least(*remaining_lengths)).cast(
                "int"
            )
            - 1,
        )

    return transform(
        array(regexp_extract(_strip_bom(text), r"[^\r\n]+", 0)), pick_most_frequent
    )[0]


def split_records(
    text: ColumnOrName, delimiter: Column | str = ",", quote: Column | str = '"'
) -> Column:
    """Split file content into records, including the header and skipping the byte-order mark and empty lines."""
    return regexp_extract_all(
        _strip_bom(text), _build_dialect_pattern(_RECORD, delimiter, quote), 0
    )


def first_record(
    text: ColumnOrName, delimiter: Column | str = ",", quote: Column | str = '"'
) -> Column:
    """Return the first element of :func:`split_records`, or null if the file has no records."""
    return regexp_substr(
        _strip_bom(text), _build_dialect_pattern(_RECORD, delimiter, quote)
    )


def split_fields(
    record: ColumnOrName, delimiter: Column | str = ",", quote: Column | str = '"'
) -> Column:
    """Split a record into fields, removing enclosing quotes and unescaping doubled quotes.

    Empty fields are returned as empty strings; :func:`get_field_value` converts them to null.
    """
    quote_char = lit(quote)

    def unquote(field: Column) -> Column:
        length = F.length(field)
        is_quoted = (
            startswith(field, quote_char) & endswith(field, quote_char) & (length > 1)
        )
        content = substr(field, lit(2), length - 2)
        return when(
            is_quoted, replace(content, concat(quote_char, quote_char), quote_char)
        ).otherwise(field)

    quote_aware_fields = transform(_split_raw_fields(record, delimiter, quote), unquote)
    return coalesce(
        when(contains(record, quote_char), quote_aware_fields),
        _split_unquoted_fields(record, delimiter),
    )


def field_count(
    record: ColumnOrName, delimiter: Column | str = ",", quote: Column | str = '"'
) -> Column:
    """Return the number of fields in a record."""
    quote_aware_fields = when(
        contains(record, lit(quote)), _split_raw_fields(record, delimiter, quote)
    )
    return size(coalesce(quote_aware_fields, _split_unquoted_fields(record, delimiter)))


def get_field_value(fields: ColumnOrName, position: Column) -> Column:
    """Return the field at a 1-based position, or null if it is empty or the record is too short."""
    return nullif(get(fields, position - 1), lit(""))


def _split_raw_fields(
    record: ColumnOrName, delimiter: Column | str, quote: Column | str
) -> Column:
    return regexp_extract_all(
        concat(record, lit(delimiter)),
        _build_dialect_pattern(_TERMINATED_FIELD, delimiter, quote),
    )


def _split_unquoted_fields(record: ColumnOrName, delimiter: Column | str) -> Column:
    return split(record, concat(lit("\\"), lit(delimiter)))


def _strip_bom(text: ColumnOrName) -> Column:
    return ltrim(text, lit(BYTE_ORDER_MARK))


def _build_dialect_pattern(
    template: str, delimiter: Column | str, quote: Column | str
) -> Column:
    return replace(
        replace(lit(template), lit("D"), lit(delimiter)), lit("Q"), lit(quote)
    )
