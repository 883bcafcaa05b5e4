"""Complaint schema: fields, data types and valid ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tallyhouse.functions.numbers import to_whole_number
from tallyhouse.operators.cleaning import clean_typed_columns, require_columns

# The headers that every export must have, in table order.
REQUIRED_HEADERS = (
    "Full Complaint ID",
    "Complaint Year Number",
    "Month Number",
    "Record Create Date",
    "Complaint Precinct Code",
    "Patrol Borough Name",
    "County",
    "Law Code Category Description",
    "Offense Description",
    "PD Code Description",
    "Bias Motive Description",
    "Offense Category",
    "Arrest Date",
    "Arrest Id",
)
FIELDS = tuple(header.lower().replace(" ", "_") for header in REQUIRED_HEADERS)

POSITION = "row_pos"
ID = "full_complaint_id"
YEAR = "complaint_year_number"
MONTH = "month_number"
RECORD_DATE = "record_create_date"
PRECINCT = "complaint_precinct_code"

STORED_SCHEMA = ", ".join(
    [f"{POSITION} bigint", *(f"{field} string" for field in FIELDS)]
)
INTEGER_FIELDS = (YEAR, MONTH, PRECINCT)

# Inclusive bounds for valid values.
YEAR_RANGE = (2000, 2100)
MONTH_RANGE = (1, 12)


def clean_complaints(complaints: DataFrame) -> DataFrame:
    """Validate required columns, then cast year, month and precinct to integers and the record date to a timestamp."""
    validated = require_columns(complaints, FIELDS)
    return clean_typed_columns(
        validated, whole_numbers=INTEGER_FIELDS, timestamps=[RECORD_DATE]
    )


def complaint_year() -> Column:
    """Return the complaint year as an integer, or null if it cannot be parsed."""
    return to_whole_number(YEAR).alias("complaint_year")


def parse_precinct() -> Column:
    """Return the precinct code as an integer, or null if it cannot be parsed."""
    return to_whole_number(PRECINCT).alias("precinct")
