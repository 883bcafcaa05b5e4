"""Test column expressions against pure Python reference implementations. Malformed inputs are synthetic."""

import csv
import datetime as dt
import io
import itertools
import random

import pytest
from pyspark.sql.functions import col, transform

from tallyhouse.functions import csv_text, dates, numbers, periods, text
from tallyhouse.plans.users.signups import REQUESTS_SCHEMA, validate_requests
from tests import brute_force
from tests.odd_data import NOON


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates a column expression on strings and returns an input-to-result dict."""

    def apply(expression, inputs):
        return dict(
            frame("value string", *zip(inputs))
            .select("value", expression("value"))
            .collect()
        )

    return apply


def numeric_strings():
    short = [
        "".join(chars)
        for size in range(5)
        for chars in itertools.product("017.e-+ ", repeat=size)
    ]
    suffixes = ["", ".0", "0e-1", ".4"]
    limits = [
        f"{sign}{2**63 + delta}{suffix}"
        for sign in ("", "-")
        for delta in (-1, 0, 1)
        for suffix in suffixes
    ]
    long = [
        "7." + "0" * 60,
        "7." + "0" * 60 + "1",
        "0" * 60 + "7",
        "0." + "0" * 59 + "7e60",
        "9" * 400,
    ]
    exponents = [
        "1e18",
        "1e19",
        "1e400",
        "1e-400",
        "0e999999999",
        "1e-999999999",
        "1e999999999",
        "0." + "9" * 20,
    ]
    malformed = [
        None,
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "2f",
        "0x1F",
        "1,000",
        "1_0",
        "１２",
        "\x017",
        "7\n",
        "\xa07\u3000",
    ]
    return [*short, *limits, *long, *exponents, *malformed]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_matches_reference(evaluate, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    inputs = numeric_strings()
    assert evaluate(numbers.to_number, inputs) == {
        value: brute_force.parse_number(value) for value in inputs
    }
    assert evaluate(numbers.to_whole_number, inputs) == {
        value: brute_force.whole(value) for value in inputs
    }


def test_to_integer_rejects_decimals_exponents_and_overflow(evaluate):
    expected = {
        " +07 ": 7,
        "7.0": None,
        "1e3": None,
        str(2**63): None,
        str(-(2**63)): -(2**63),
    }
    assert evaluate(numbers.to_integer, expected) == expected


def test_percent_rounds_half_to_even(frame):
    counts_df = frame(
        "part bigint, whole bigint",
        (27, 20_000),
        (29, 20_000),
        (1, 800),
        (2, 3),
        (0, 0),
    )
    percents = counts_df.select(
        numbers.percent(col("part"), col("whole"), places=2)
    ).collect()
    assert [row[0] for row in percents] == [0.14, 0.14, 0.12, 66.67, None]


def test_timestamp_parsing_matches_reference(evaluate):
    date_parts = list(
        itertools.product(
            ["0000", "1900", "2024", "24"], ["0", "2", "02", "13"], ["1", "29", "30"]
        )
    )
    times = [
        "",
        " 02:30:00",
        "T23:59:59",
        " 24:00:00",
        " 10:00:60",
        " 1:00:00",
        " 10:00",
        "T10:00:00Z",
        " 10:00:00.5",
    ]
    inputs = [
        *(f"{m}/{d}/{y}" for y, m, d in date_parts),
        *(f"{y}-{m}-{d}" for y, m, d in date_parts),
        *(day + time for day in ("2025-03-09", "3/9/2025") for time in times),
        *(None, "", "now", "2024", "\xa01/2/2020\t", "1582-10-10"),
    ]
    assert evaluate(dates.to_timestamp, inputs) == {
        value: brute_force.timestamp(value) for value in inputs
    }


def test_parses_alternative_date_formats(evaluate):
    inputs = [
        "31/1/2020",
        "2020/1/31",
        "1-31-2020",
        "31-01-2020",
        "31.1.2020",
        "31 JAN 2020",
        "Jan 31, 2020",
    ]
    formats = [
        "d/M/yyyy",
        "yyyy/M/d",
        "M-d-yyyy",
        "d-M-yyyy",
        "d.M.yyyy",
        "d MMM yyyy",
        "MMM d, yyyy",
    ]
    expected = {
        **dict.fromkeys(inputs, dt.datetime(2020, 1, 31)),
        "30 Feb 2020": None,
        "1 Foo 2020": None,
    }
    assert (
        evaluate(lambda value: dates.to_timestamp(value, formats), list(expected))
        == expected
    )
    assert evaluate(dates.guess_timestamp, list(expected)) == expected


def test_parses_times_with_explicit_and_inferred_formats(evaluate):
    # The first timestamp falls in a daylight saving gap in the session time zone.
    expected = {
        " 3/9/2025 2:30:00 AM": dt.datetime(2025, 3, 9, 2, 30),
        "01/31/2020 12:00:01 am": dt.datetime(2020, 1, 31, 0, 0, 1),
        "01/31/2020 12:00:01 PM": dt.datetime(2020, 1, 31, 12, 0, 1),
        "September 3, 2020": dt.datetime(2020, 9, 3),
        "2020-01-31 23:59": dt.datetime(2020, 1, 31, 23, 59),
        "2020-01-31T10:00:00.123": dt.datetime(2020, 1, 31, 10, 0, 0, 123000),
        **dict.fromkeys(
            [
                "01/31/2020 13:00:00 PM",
                "2020-01-31 10:60",
                "1.2.3",
                "Marching 3, 2020",
                None,
            ]
        ),
    }
    formats = [
        "M/d/yyyy h:mm:ss a",
        "MMMM d, yyyy",
        "yyyy-MM-dd HH:mm",
        "yyyy-MM-dd'T'HH:mm:ss.SSS",
    ]
    assert (
        evaluate(lambda value: dates.to_timestamp(value, formats), list(expected))
        == expected
    )
    assert evaluate(dates.guess_timestamp, list(expected)) == expected


def test_as_datetime_normalizes_to_naive_utc():
    assert dates.as_datetime("2025-01-01T01:00:00+02:00") == dt.datetime(
        2024, 12, 31, 23
    )
    assert dates.as_datetime(dt.date(2025, 1, 1)) == dt.datetime(2025, 1, 1)


def test_strip_and_title_case_match_python(evaluate):
    inputs = [
        "",
        "non-binary",
        "didn't SAY",
        "éLAN 2x",
        "a\u200bb\u200b",
        *(f"{c}a{c}b{c}" for c in text.WHITE_SPACE),
    ]
    assert evaluate(text.strip, inputs) == {value: value.strip() for value in inputs}
    assert evaluate(text.title_case, inputs) == {
        value: value.title() for value in inputs
    }


def test_period_validation_and_month_arithmetic(evaluate):
    valid = ["0000:01", "2023:12"]
    invalid = ["2023:13", "2023:1", "2023:12\n", " 2023:12", "２０２３:12"]
    assert evaluate(periods.is_period, valid + invalid) == {
        value: value in valid for value in valid + invalid
    }
    assert evaluate(
        lambda value: periods.month_index_to_period(
            periods.period_to_month_index(value) + 1
        ),
        valid,
    ) == {
        "0000:01": "0000:02",
        "2023:12": "2024:01",
    }


@pytest.mark.parametrize(("delimiter", "quote"), [(",", '"'), ("|", "'"), ("\t", '"')])
def test_csv_text_round_trip(evaluate, delimiter, quote):
    rng = random.Random(1)
    tokens = ["a", "é😀", " ", ",", "|", "\t", '"', "'", "\\", "\n", "\r\n", "%s"]
    expected = {}
    for _ in range(300):
        records = [
            [
                "".join(rng.choices(tokens, k=rng.randrange(4)))
                for _ in range(rng.randint(1, 4))
            ]
            for _ in range(4)
        ]
        buffer = io.StringIO()
        options = {
            "lineterminator": rng.choice(["\n", "\r\n", "\n\r\n"]),
            "quoting": rng.choice([0, csv.QUOTE_ALL]),
        }
        csv.writer(buffer, delimiter=delimiter, quotechar=quote, **options).writerows(
            records
        )
        expected[rng.choice(["", "\ufeff"]) + buffer.getvalue()] = records

    def parse(value):
        records = csv_text.split_records(value, delimiter, quote)
        return transform(
            records, lambda record: csv_text.split_fields(record, delimiter, quote)
        )

    assert evaluate(parse, expected) == expected


def test_csv_text_handles_huge_fields_and_wide_records(evaluate):
    huge_field = '"' + 'x""' * 200_000 + '"'
    wide_record = "," * 100_000
    counts = evaluate(
        lambda value: csv_text.field_count(csv_text.first_record(value)),
        [huge_field, wide_record],
    )
    assert counts == {huge_field: 1, wide_record: 100_001}


def test_json_body_validation_matches_reference(frame):
    values = [
        '"x"',
        '""',
        '" "',
        '"34"',
        '"[1]"',
        '"true"',
        '"\\"q"',
        "34",
        "34.0",
        "3.5",
        "0",
        "1e10",
        "1e400",
    ]
    values += ["true", "false", "null", "[]", '{"a":1,"a":2}', "NaN", "01", "'x'"]
    valid = '{"username": "a", "age": 1, "country": "b"}'
    bodies = [
        *(
            valid[:-1] + f', "{name}": {value}}}'
            for name in ("username", "age", "country", "Age")
            for value in values
        ),
        *(
            f'{{"{name}": {value}, ' + valid[1:].replace('"a"', '"7"')
            for name in ("username", "x")
            for value in values
        ),
        *(valid[:length] for length in range(len(valid))),
        *(
            valid + suffix
            for suffix in (" \n", "x", "]", "}", ",", valid, f",{valid}", f",{valid}]")
        ),
        *(
            None,
            "null",
            "7",
            '"x"',
            "{}",
            " { } ",
            f"[{valid}]",
            f"\t{valid}",
            f"\ufeff{valid}",
        ),
    ]
    requests_df = frame(
        REQUESTS_SCHEMA,
        *((request_id, NOON, body) for request_id, body in enumerate(bodies)),
    )
    reasons = {
        bodies[row.request_id]: row.reason
        for row in validate_requests(requests_df).collect()
    }
    assert reasons == {body: brute_force.get_signup_error(body) for body in bodies}
