"""Pure-Python, row-by-row reference implementations for queries that have no SQL equivalent."""

import csv
import datetime as dt
import io
import json
import math
import re
from decimal import Decimal

from tallyhouse.plans.complaints.schema import REQUIRED_HEADERS


def strip(text):
    return None if text is None else text.strip()


def parse_number(text):
    if text is None or not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def whole(text, bits=64):
    if parse_number(text) is None:
        return None
    value = Decimal(text.strip())
    return (
        int(value)
        if value == int(value) and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def timestamp(text):
    text = strip(text) or ""
    try:
        if re.fullmatch(r"\d\d?/\d\d?/\d{4}", text, re.ASCII):
            return dt.datetime.strptime(text, "%m/%d/%Y")
        if re.fullmatch(r"\d{4}-\d\d-\d\d([ T](?!24)\d\d:\d\d:\d\d)?", text, re.ASCII):
            return dt.datetime.fromisoformat(text)
    except ValueError:
        pass
    return None


def infer_column_type(values):
    type_checks = {
        "integer": lambda text: re.fullmatch(r"[+-]?[0-9]+", text.strip())
        and whole(text) is not None,
        "number": lambda text: parse_number(text) is not None,
        "timestamp": timestamp,
    }
    return next(
        (
            type_name
            for type_name, check in type_checks.items()
            if values and all(map(check, values))
        ),
        "text",
    )


def parse_csv(text):
    """Parse CSV text into a header and records. Empty record fields become None."""
    lines = [
        line
        for line in csv.reader(io.StringIO((text or "").lstrip("\ufeff"), newline=""))
        if line
    ]
    return (lines[0] if lines else []), [
        [field or None for field in line] for line in lines[1:]
    ]


def parse_export_records(files):
    """Yield the file ID and 14 fields of each complete record in complaint exports with a valid header."""
    for file in files:
        header, records = parse_csv(file["csv_text"])
        if all(header.count(name) == 1 for name in REQUIRED_HEADERS):
            for record in records:
                if len(record) == len(header):
                    yield (
                        file["file_id"],
                        *(record[header.index(name)] for name in REQUIRED_HEADERS),
                    )


def parse_vintage_header(text):
    """Return a vintage file's normalized column names and the header validation outcome."""
    column_names = [
        name.lstrip("\ufeff").strip().lower() for name in parse_csv(text)[0]
    ]
    error_checks = {
        "missing_file": text is None,
        "no_header": not column_names,
        "name_collision": len(set(column_names)) < len(column_names),
        "missing_column": not {"date", "cpi"} <= set(column_names),
    }
    return column_names, next(
        (error for error, failed in error_checks.items() if failed), "ok"
    )


def parse_vintage_rows(text):
    column_names, outcome = parse_vintage_header(text)
    records = (
        [dict(zip(column_names, record)) for record in parse_csv(text)[1]]
        if outcome == "ok"
        else []
    )
    return [
        (strip(record.get("date")), parse_number(record.get("cpi")))
        for record in records
    ]


def parse_valid_vintage(text):
    """Return a vintage file's CPI values by month, or an empty dict if the file is invalid."""
    rows = parse_vintage_rows(text)
    cpi_by_month = dict(rows)
    return (
        cpi_by_month
        if len(cpi_by_month) == len(rows) and None not in cpi_by_month
        else {}
    )


def get_signup_error(body):
    """Return the rejection reason for a sign-up request, or None if it is valid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        data = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return "not_json"
    if not isinstance(data, dict) or not data:
        return "not_json"
    string_fields = [data.get("username"), data.get("country")]
    if data.get("age") is None or any(text in (None, "") for text in string_fields):
        return "missing_fields"
    if whole(str(data["age"]), bits=32) is None or not all(
        isinstance(text, str) for text in string_fields
    ):
        return "bad_type"
    return None
