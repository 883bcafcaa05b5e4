"""Parse dates and timestamps from strings.

Parsing is independent of the session time zone, which would otherwise shift times that fall in a daylight-saving gap.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    replace,
    rlike,
    split,
    struct,
    substring,
    timestamp_add,
    transform,
    try_to_timestamp,
    unix_micros,
    upper,
    when,
    zeroifnull,
)

from tallyhouse.functions.names import ColumnOrName
from tallyhouse.functions.text import build_padded_pattern, strip

DateTimeLike = dt.datetime | dt.date | str

_YEAR = r"(?<year>(?!0000)\d{4})"

# The default formats are parsed with strict regexes, which is much faster than Spark's pattern parser. The ISO format
# may be followed by a space or T and HH:mm:ss.
_STRICT_FORMATS = {
    "M/d/yyyy": r"(?<month>\d{1,2})/(?<day>\d{1,2})/" + _YEAR,
    "yyyy-MM-dd": _YEAR + r"-(?<month>\d\d)-(?<day>\d\d(?:[ T]\d\d:\d\d:\d\d)?)",
}
DEFAULT_DATE_FORMATS = tuple(_STRICT_FORMATS)

_MONTH_NAMES = "january february march april may june july august september october november december".split()

# Captures three date components and their two separators, followed by optional time components.
_DATE_LIKE_PATTERN = build_padded_pattern(
    r"(\d{4}|\d{1,2}|[A-Za-z]{3,9})([-/.]|,? )(\d{1,2}|[A-Za-z]{3,9})([-/.]|,? )(\d{4}|\d{1,2})"
    r"(?:(T|,? )(\d{1,2}):(\d\d)(?::([0-5]\d)(\.\d{1,9})?)?( ?[AaPp][Mm])?)?"
)


def to_timestamp(
    text: ColumnOrName, formats: Sequence[str] = DEFAULT_DATE_FORMATS
) -> Column:
    """Parse trimmed text as ``timestamp_ntz`` using the first matching Spark datetime pattern; null if none match."""
    fast_path = [_parse_fixed_width(text)] if formats[0] == "M/d/yyyy" else []
    return coalesce(*fast_path, *(_parse_timestamp_ntz(text, fmt) for fmt in formats))


def guess_timestamp(text: ColumnOrName, day_first: bool = False) -> Column:
    """Return the :func:`parse_date_candidates` timestamp in the preferred day/month order, else in the other order."""
    preferred_index = int(day_first)
    candidates = array(parse_date_candidates(text)["time"])
    return transform(
        candidates,
        lambda times: coalesce(times[preferred_index], times[1 - preferred_index]),
    )[0]


def looks_like_date(text: ColumnOrName) -> Column:
    """Check whether text is date-like. A cheap prefilter that passes everything :func:`parse_date_candidates` parses."""
    return rlike(text, lit(_DATE_LIKE_PATTERN))


def parse_date_candidates(text: ColumnOrName) -> Column:
    """Parse text into an array of two ``(format, time)`` structs: month-first, then day-first.

    Both are identical if the year comes first or the month is an English name. The time may omit seconds or include
    fractional seconds or AM/PM. ``time`` is null for an invalid date or time; the array is null for non-date-like text.
    """

    def build_candidates(parts: Column) -> Column:
        first, first_sep, second, second_sep, third, *time_parts = (
            parts[index] for index in range(11)
        )
        time_text, time_format = _parse_time_of_day(*time_parts)

        def parse_in_order(order: str) -> Column:
            year, month, day = (
                (first, second, third)[order.index(symbol)] for symbol in "yMd"
            )
            name_position = array_position(
                lit([*_MONTH_NAMES, *(name[:3] for name in _MONTH_NAMES)]), lower(month)
            )
            month_number = when(month < "A", month).when(
                name_position > 0, ((name_position - 1) % 12 + 1).cast("string")
            )
            iso_text = when(
                year.rlike(r"(?!0000)\d{4}"),
                concat(year, lit("-"), month_number, lit("-"), day, time_text),
            )
            month_format = (
                when(month < "A", "M").when(length(month) == 3, "MMM").otherwise("MMMM")
            )
            first_format, second_format, third_format = (
                {"y": lit("yyyy"), "M": month_format, "d": lit("d")}[symbol]
                for symbol in order
            )
            inferred_format = concat(
                first_format,
                first_sep,
                second_format,
                second_sep,
                third_format,
                time_format,
            )
            return struct(
                inferred_format.alias("format"),
                iso_text.try_cast("timestamp_ntz").alias("time"),
            )

        return (
            when(first >= "A", array_repeat(parse_in_order("Mdy"), 2))
            .when(length(first) == 4, array_repeat(parse_in_order("yMd"), 2))
            .when(second >= "A", array_repeat(parse_in_order("dMy"), 2))
            .otherwise(array(parse_in_order("Mdy"), parse_in_order("dMy")))
        )

    parts = split(
        regexp_replace(
            text, _DATE_LIKE_PATTERN, ";".join(f"${group}" for group in range(2, 13))
        ),
        ";",
    )
    return when(looks_like_date(text), transform(array(parts), build_candidates)[0])


def to_calendar_date(
    text: ColumnOrName, formats: Sequence[str] = DEFAULT_DATE_FORMATS
) -> Column:
    """Parse text with :func:`to_timestamp` and cast the result to a date."""
    return to_timestamp(text, formats).cast("date")


def as_datetime(value: DateTimeLike | None) -> dt.datetime:
    """Convert a job argument to a naive datetime. ``None`` means now in UTC; aware values are converted to UTC."""
    if value is None:
        value = dt.datetime.now(dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(str(value))
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def timestamp_literal(value: DateTimeLike | None) -> Column:
    """Convert a job argument to a ``timestamp_ntz`` literal that is constant across rows and task retries."""
    return lit(as_datetime(value).isoformat()).cast("timestamp_ntz")


def date_literal(value: DateTimeLike) -> Column:
    """Convert a job argument to a date literal, dropping the time of day."""
    return lit(as_datetime(value).date().isoformat()).cast("date")


def _parse_time_of_day(
    separator: Column,
    hour: Column,
    minute: Column,
    second: Column,
    fraction: Column,
    am_pm: Column,
) -> tuple[Column, Column]:
    """Return the 24-hour time string (midnight if all parts are empty) and the input's format pattern."""
    is_12_hour = am_pm != ""
    parsed_hour = zeroifnull(hour.try_cast("int"))
    pm_flag = upper(am_pm).endswith("PM").cast("int")
    hour_24 = when(~is_12_hour, parsed_hour).when(
        parsed_hour.between(1, 12), parsed_hour % 12 + 12 * pm_flag
    )
    minutes_seconds = concat_ws(
        ":", lit(""), lpad(minute, 2, "0"), lpad(second, 2, "0")
    )
    pattern = concat(
        replace(separator, lit("T"), lit("'T'")),
        when(hour == "", "").when(is_12_hour, "h:mm").otherwise("H:mm"),
        when(second == "", "").otherwise(":ss"),
        regexp_replace(fraction, r"\d", "S"),
        regexp_replace(am_pm, r"\w+", "a"),
    )
    return concat(lit(" "), hour_24, minutes_seconds, fraction), pattern


def _parse_timestamp_ntz(text: ColumnOrName, pattern: str) -> Column:
    if pattern in _STRICT_FORMATS:
        strict_regex = lit(build_padded_pattern(_STRICT_FORMATS[pattern]))
        iso_text = regexp_replace(text, strict_regex, "${year}-${month}-${day}")
        return when(rlike(text, strict_regex), iso_text.try_cast("timestamp_ntz"))
    # Parse times without an explicit offset as UTC, which has no daylight-saving gaps.
    value = strip(text)
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        value = concat(value, lit(" Z"))
        pattern = f"{pattern} X"
    instant = try_to_timestamp(value, lit(pattern))
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), lit("1970-01-01").cast("timestamp_ntz")
    )


def _parse_fixed_width(text: ColumnOrName) -> Column:
    """Parse ``MM/dd/yyyy`` by character position, as a fast path for the most common input format."""
    iso_text = concat_ws(
        "-", substring(text, 7, 4), substring(text, 1, 2), substring(text, 4, 2)
    )
    return when(rlike(text, lit(r"\A\d\d/\d\d/[1-9]\d{3}\z")), iso_text).try_cast(
        "timestamp_ntz"
    )
