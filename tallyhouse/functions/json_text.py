"""Strict parsing of JSON request bodies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    equal_null,
    from_json,
    get,
    isnotnull,
    lit,
    rlike,
    schema_of_variant,
    when,
    xxhash64,
)

from tallyhouse.functions.names import ColumnOrName, quoted

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NON_EMPTY_OBJECT_PREFIX = r'\A[ \t\r\n]*+\{[ \t\r\n]*+"'
_AMBIGUOUS_TYPE_PATTERN = r'\A(?:[-\d\[{"]|true\z|false\z)'


def parse_json_fields(body: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields into a struct of strings; null unless the body is a single non-empty object.

    Strings are decoded and other values keep their JSON representation. For duplicate keys, the last value is used.

    ``from_json`` ignores trailing content after the first value. To detect it, the body is wrapped in a
    two-element array whose second element is a sentinel containing the body's hash. The parser reaches
    the sentinel only if the body has no trailing content.
    """
    sentinel = xxhash64(body).cast("string")
    wrapped_json = concat(
        lit("["), body, lit(f',{{"{field_names[0]}":"'), sentinel, lit('"}]')
    )
    fields_ddl = ", ".join(f"{quoted(name)}: string" for name in field_names)
    parsed = from_json(
        wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )
    validated = F.filter(
        array(parsed), lambda pair: get(pair, 1)[field_names[0]] == sentinel
    )
    return when(rlike(body, lit(_NON_EMPTY_OBJECT_PREFIX)), get(get(validated, 0), 0))


def is_string_field(body: ColumnOrName, field_name: str, text: ColumnOrName) -> Column:
    """Check whether a field that :func:`parse_json_fields` returned as ``text`` is a JSON string.

    The body is reparsed only for rare ambiguous values, such as ``42``, that could come from another JSON type.
    """
    variant_value = from_json(
        body, f"{quoted(field_name)} variant", _STRICT_JSON_OPTIONS
    )[field_name]
    string_value = when(
        schema_of_variant(variant_value) == "STRING", variant_value.cast("string")
    )
    is_ambiguous = rlike(text, lit(_AMBIGUOUS_TYPE_PATTERN))
    return when(is_ambiguous, equal_null(string_value, text)).otherwise(isnotnull(text))
