"""DuckDB expressions for cleaning and parsing raw text, shared by the ``sql`` modules."""

_WHITESPACE_PATTERN = r"[\s\x0b\x85\pZ]+"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def to_number_sql(text: str) -> str:
    value = f"TRY_CAST({strip_sql(text)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({strip_sql(text)}, '{_NUMBER_PATTERN}') AND isfinite({value}) THEN {value} END"


def whole(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({strip_sql(text)}, '[+-]?\d+') THEN TRY_CAST({strip_sql(text)} AS BIGINT)
        WHEN {to_number_sql(text)} % 1 = 0 THEN TRY_CAST({to_number_sql(text)} AS BIGINT) END"""


def to_timestamp_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({strip_sql(text)}, '{_ISO_TIMESTAMP_PATTERN}')
            THEN TRY_CAST({strip_sql(text)} AS TIMESTAMP)
        WHEN regexp_full_match({strip_sql(text)}, '\d\d?/\d\d?/\d{{4}}')
            THEN try_strptime({strip_sql(text)}, '%m/%d/%Y') END"""


def rounded_percent_sql(part: str, total: str) -> str:
    """Build SQL for a percentage rounded half to even at two decimal places, using integer arithmetic."""
    quotient = f"(10000 * {part}) // {total}"
    twice_remainder = f"2 * ((10000 * {part}) % {total})"
    should_round_up = f"{twice_remainder} > {total} OR ({twice_remainder} = {total} AND {quotient} % 2 = 1)"
    return (
        f"CASE WHEN {total} > 0 THEN ({quotient} + ({should_round_up})::INT) / 100 END"
    )
