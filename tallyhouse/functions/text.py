"""Whitespace and case normalization."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    create_map,
    initcap,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_replace,
    substring,
    try_element_at,
    when,
)

from tallyhouse.functions.names import ColumnOrName

# Characters with the Unicode White_Space property. Spark's built-in ``trim`` removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"


def build_padded_pattern(pattern: str) -> str:
    """Build an anchored regex that captures ``pattern`` as group 1 and allows surrounding whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z"


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Most values start and end with visible ASCII, so a check of the first and last bytes skips the slower trim.
    """
    value = col(text) if isinstance(text, str) else text
    last_byte = substring(value.cast("binary"), -1, 1)
    has_visible_ascii_ends = value.between("!", "~") & last_byte.between(
        lit(b"!"), lit(b"~")
    )
    return coalesce(when(has_visible_ascii_ends, value), btrim(value, lit(WHITE_SPACE)))


def strip_to_null(text: ColumnOrName) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return nullif(strip(text), lit(""))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize every run of letters, so ``non-binary`` becomes ``Non-Binary``.

    ``initcap`` splits words on spaces, so a temporary space is inserted before each run.
    """
    spaced_text = regexp_replace(text, r"\p{L}++", " $0")
    return regexp_replace(initcap(spaced_text), r" (?=\p{L})", "")


def normalize_label(text: ColumnOrName, synonyms: Mapping[str, str]) -> Column:
    """Map a trimmed label to its canonical form with a case-insensitive lookup, falling back to title case."""
    label = strip(text)
    if not synonyms:
        return title_case(label)
    canonical_labels = {
        synonym.lower(): canonical for synonym, canonical in synonyms.items()
    }
    # Also map title-cased canonical labels to themselves, since a lookup is faster than the fallback.
    canonical_labels = {
        name.lower(): name for name in canonical_labels.values() if name == name.title()
    } | canonical_labels
    lookup = create_map(
        *(lit(item) for pair in canonical_labels.items() for item in pair)
    )
    return coalesce(try_element_at(lookup, lower(label)), title_case(label))


def header_name(text: ColumnOrName) -> Column:
    """Normalize a header field by removing leading byte-order marks, trimming whitespace and lowercasing."""
    return lower(strip(ltrim(text, lit(BYTE_ORDER_MARK))))
