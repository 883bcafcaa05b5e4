"""Edge-case rows for every dataset. All values, including the malformed text, are synthetic."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.plans.complaints.schema import FIELDS, REQUIRED_HEADERS

LONG_MAX = 2**63 - 1
NOON = dt.datetime(2025, 3, 9, 12)
HEADER = ",".join(REQUIRED_HEADERS)


def make_complaint(row_pos, **values):
    """Build a complaint row with the given field values and nulls for the rest."""
    return (row_pos, *(values.get(name) for name in FIELDS))


def make_export_line(complaint_id, year="2025", note=""):
    return f"{complaint_id},{year},3,03/09/2025,214,,KELDMARROW,,,{note},,,,"


def _complaints():
    boundary_values = [LONG_MAX, LONG_MAX - 1, -LONG_MAX - 1, LONG_MAX + 1]
    years = [*map(str, boundary_values), "1e400", "　2021 ", "２０２１"]
    invalid_dates = ["2/29/2023", "2024-02-29T24:00:00", "2020-1-5"]
    dates = [
        "2025-03-09 02:30:00",
        *invalid_dates,
        "12/31/2100",
        "\n1/1/2000\n",
        "1582-10-10",
    ]
    labels = ["😀", "\uffee", "", " ", "a,b", "NA", None]
    edge_cases = [
        dict(
            full_complaint_id=label,
            complaint_year_number=year,
            record_create_date=date,
            offense_category=label,
        )
        for year, date, label in zip(years, dates, labels)
    ]
    chained_ids = [
        dict(full_complaint_id=f"c{(n + 1) // 2 * 37 % 101}", arrest_id=f"a{n // 2}")
        for n in range(60)
    ]
    colliding_ids = [
        dict(full_complaint_id="a0", arrest_id="c0"),
        dict(full_complaint_id=" UNASSIGNED", arrest_id="a0"),
    ]
    hot_key_rows = [
        dict(
            full_complaint_id="hot",
            complaint_year_number="2021",
            county="KELDMARROW",
            month_number=str(n % 2),
        )
        for n in range(1000)
    ]
    positions = [-LONG_MAX - 1, LONG_MAX, *range(-2000, 0)]
    return [
        make_complaint(position, **values)
        for position, values in zip(
            positions, [{}, *edge_cases, *chained_ids, *colliding_ids, *hot_key_rows]
        )
    ]


def _complaint_files():
    reversed_header = ",".join(reversed(REQUIRED_HEADERS))
    edge_case_notes = [
        '"a ""b"", c\r\n\nd"',
        '""',
        '"\\"',
        '5" nail',
        '"' + "long, " * 20_000 + '"',
    ]
    csv_texts = [
        None,
        "",
        "\ufeff\r\n\n",
        HEADER,
        f"\n\r\n{HEADER}\r\n\r\n{make_export_line('hot')}\r\n{make_export_line('')}\r\n{make_export_line('x', 'NA')}",
        f'\ufeff"{HEADER}"\n'.replace(",", '","') + make_export_line("x", " 2019.0"),
        f"{reversed_header},,Extra\n{make_export_line('x')},1,2\n{make_export_line('short')}\n \n",
        f"{HEADER},County\n{make_export_line('x')},y\n",
        f"{HEADER.lower()}\n{make_export_line('x')}\n",
        "\n".join(
            [
                HEADER,
                *(make_export_line("noted", note=note) for note in edge_case_notes),
            ]
        ),
        f"big,small\n{LONG_MAX + 1},-{LONG_MAX}\n1,+2\n",
    ]
    return [(-index, text) for index, text in enumerate(csv_texts, 1)]


def _mortality_records():
    sexes = ["\u2003m", "F\n", "o'neil-ÉLAN 2x", "", None, "fe male"]
    causes = [
        'with "quotes", commas\nand\r\nbreaks',
        "back\\slash\\",
        "#hash",
        " ",
        "lone\rreturn",
        "😀",
    ]
    edge_cases = [
        (None, None, cause, sex, None, "1e3", "1e308", ".")
        for sex, cause in zip(sexes, causes)
    ]
    export_rows = [(7, 2021, cause, "f", "", "7.5", "-0", None) for cause in causes]
    hot_key_rows = [
        (1, 2021, "hot", "F", "hot", str(n), str(n % 7), None) for n in range(300)
    ]
    positions = [-LONG_MAX - 1, LONG_MAX, 2**42, -1, *range(2**20 - 100, 2**20 + 300)]
    return [
        (position, *values)
        for position, values in zip(
            positions, [*edge_cases, *export_rows, *hot_key_rows]
        )
    ]


def _record_requests():
    page_requests = [
        ([("sex", None)], None, None),
        ([("sex", None), ("sex", "Male")], 5, 0),
        ([None, (None, "x"), ("Sex", "x"), ("row_pos", "1")], 3, 2),
        ([("sex", "Male"), ("sex", "Female")], LONG_MAX, LONG_MAX),
        ([("sex", "")], LONG_MAX, 0),
        ([("leading_cause", "hot")], LONG_MAX, 5),
        ([("leading_cause", "hot"), ("death_rate", "3")], 20, 10),
        ([("id", "10")], 0, None),
        ([("id", "010")], None, None),
        ([("id", "10")], 1, None),
        ([], -1, -1),
        ([], -1, None),
        (None, None, 700),
    ]
    lookups = [(record_id, None, -1, -1) for record_id in (-1, 0, 0, LONG_MAX)]
    return [
        (-index, *values)
        for index, values in enumerate(
            [*((None, *page) for page in page_requests), *lookups], 1
        )
    ]


def _user_requests():
    bodies = [
        None,
        "{ }",
        '[{"username": "a", "age": 1, "country": "b"}]',
        '{"username": "a", "age": 1, "country": "b"} and more',
        '{"username": "a", "age": 1, "country": "b", "age": null}',
        '{"age": null, "username": "42", "age": " 3e1", "country": "true"}',
        '{"username": 42, "age": 1, "country": "b"}',
        '{"username": "a", "age": 2147483648, "country": "b"}',
        '{"username": "\\u00e9\\n", "age": -2147483648, "country": " "}',
        '{"other": 1}',
    ]
    redelivered = [
        (-100, NOON, '{"username": "again", "age": 30, "country": "Hotland"}')
    ] * 150
    return [(-index, NOON, body) for index, body in enumerate(bodies, 1)] + redelivered


# Series -1: values are revised, nulled, deleted and restored, with an invalid and an empty release in between.
_CPI_VINTAGES = {
    dt.date(2023, 5, 1): [("2023:01", "1"), ("2023:02", "2"), ("", "3")],
    dt.date(2024, 1, 15): [("2023:01", "1.5"), ("2023:02", None), ("2023:03", "0")],
    dt.date(2024, 3, 1): [("2023:01", "9"), ("2023:01 ", "9")],
    dt.date(2024, 4, 1): [],
    dt.date(2024, 6, 1): [("TOTAL", "7")],
    dt.date(2025, 2, 15): [("2023:01", "10e-1"), ("2023:02", "NaN"), ("2023:13", "4")],
}


def _cpi_pulls():
    pull_times = [
        dt.datetime.combine(release_date, dt.time(23, 59))
        for release_date in _CPI_VINTAGES
    ]
    methods = ["append", "trunc", "inc", "INC", None]
    commands = [
        (method, pull_time)
        for method in methods
        for pull_time in [*pull_times[::-1], None, *pull_times[:2]]
    ]
    return [
        (-index, -1, method, pull_time, NOON)
        for index, (method, pull_time) in enumerate(commands, 1)
    ]


def _cpi_files():
    csv_texts = [
        "DATE,CPI\n2023:01,1\n2023:02,5\n2023:05,\n",
        '\ufeff"Cpi",\ufeff date \r\n\r\n"1,000", 2023:01\r\n2,2023:02,surplus\r\n',
        None,
        "\n\r\n",
        "date,cpi",
        "date,cpi,,\n2023:01,1",
        "cpi,date\n3\n",
        "date,cpi\n \n",
        "date,cpi\n2023:01,1\n2023:01\t,1\n",
    ]
    releases = [(-1, dt.date(2025, 11, 15))] * 2 + [
        (-n, dt.date(2025, 8, 1)) for n in range(1, 8)
    ]
    files = [(*release, NOON, text) for release, text in zip(releases, csv_texts)]
    files.append((-9, dt.date(2025, 11, 16), NOON, csv_texts[0]))
    return [(-index, *file) for index, file in enumerate(files, 1)]


def edge_case_rows():
    similar_name_users = [
        ("É", 2**31 - 1, "x"),
        (" é", 2**31 - 1, "x"),
        ("é", None, ""),
    ]
    stored_values = [1.0, None, 1e-300, float("inf"), None, -1.0, 2.0, 3.0]
    vintage_labels = [
        "2023-05-01",
        "2024-01-15",
        "2024-03-01",
        "2024-04-01",
        "2024-06-01",
        "2024-6-1",
        None,
        "2025-02-15",
    ]
    return {
        "complaints": _complaints(),
        "complaint_files": _complaint_files(),
        "mortality_records": _mortality_records(),
        "record_requests": _record_requests(),
        "registered_users": [(None, None, None)] * 100 + similar_name_users,
        "user_requests": _user_requests(),
        "cpi_releases": [
            (-index, -1, release_date)
            for index, release_date in enumerate(_CPI_VINTAGES, 1)
        ],
        "cpi_rows": [
            (-index, line_no, *line)
            for index, lines in enumerate(_CPI_VINTAGES.values(), 1)
            for line_no, line in enumerate(lines, 2)
        ]
        + [(-99, line_no, None, "1") for line_no in range(700)],
        "cpi_files": _cpi_files(),
        "cpi_store": [
            (-1, f"2023:{month:02d}", value, label, None)
            for month, (value, label) in enumerate(
                zip(stored_values, vintage_labels), 1
            )
        ],
        "cpi_pulls": _cpi_pulls(),
    }


def write_with_edge_cases(source_dir, target_dir):
    for name, extra_rows in edge_case_rows().items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in extra_rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([edge_case_table, table]), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_empty_datasets(source_dir, target_dir):
    for name in edge_case_rows():
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
