"""Cleaning the stored complaints, checking them, and setting aside the rows that fail."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from tallyhouse.functions.dates import to_timestamp
from tallyhouse.functions.names import quoted
from tallyhouse.functions.numbers import to_whole_number
from tallyhouse.operators.aggregates import get_latest_per_key
from tallyhouse.operators.checks import (
    check_has_rows,
    check_range,
    check_totals,
    failed_rules,
    is_out_of_range,
    run_checks,
)
from tallyhouse.operators.cleaning import (
    find_coercion_failures,
    missing_columns,
    require_columns,
)
from tallyhouse.operators.tuning import (
    with_columns_evaluated_once,
    repartition_if_small,
)
from tallyhouse.plans.complaints.schema import (
    FIELDS,
    ID,
    MONTH,
    MONTH_RANGE,
    POSITION,
    RECORD_DATE,
    INTEGER_FIELDS,
    YEAR,
    YEAR_RANGE,
    clean_complaints,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import Warehouse

CLEAN_TABLE = "complaints_clean"
CHECKS_TABLE = "complaints_checks"
PASSED_TABLE = "complaints_passed"
QUARANTINE_TABLE = "complaints_quarantine"
KEYED_TABLE = "complaints_by_id"
WITHOUT_ID_TABLE = "complaints_without_id"


@dataclass(frozen=True)
class QualityGateResult:
    """The written result of every check, and whether all of them passed."""

    checks: DataFrame
    passed: bool


def publish_clean(complaints: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the complaints with typed columns and return them as read back."""
    return warehouse.table(CLEAN_TABLE).replace(clean_complaints(complaints))


def build_range_checks() -> dict[str, Column]:
    """The checks that the months and years of cleaned complaints are plausible."""
    return {
        "month_range": check_range(MONTH, *MONTH_RANGE),
        "year_range": check_range(YEAR, *YEAR_RANGE),
    }


def run_quality_gate(complaints: DataFrame, warehouse: Warehouse) -> QualityGateResult:
    """Run all checks in one scan. An absent column fails its own check and is null to the others."""
    absent = missing_columns(complaints, FIELDS)
    cleaned = clean_complaints(
        complaints.withColumns({name: lit(None).cast("string") for name in absent})
    )
    checks = {
        "has_rows": check_has_rows(),
        "required_columns": lit(len(absent)),
        "date_is_timestamp": lit(
            int(dict(cleaned.dtypes)[RECORD_DATE] != "timestamp_ntz")
        ),
        **build_range_checks(),
        "totals_match": check_totals(YEAR, ID),
    }
    results = warehouse.table(CHECKS_TABLE).replace(run_checks(cleaned, checks))
    return QualityGateResult(results, results.filter("NOT passed").isEmpty())


def with_year_and_month(complaints: DataFrame) -> DataFrame:
    """Add the parsed ``_year`` and ``_month`` that :func:`row_rules` look at."""
    return with_columns_evaluated_once(
        complaints, _year=to_whole_number(YEAR), _month=to_whole_number(MONTH)
    )


def build_row_rules() -> dict[str, Column]:
    """The ways in which a row can fail, by name."""
    return {
        "id_missing": isnull(ID),
        "year_missing": isnull("_year"),
        "year_range": is_out_of_range("_year", *YEAR_RANGE),
        "month_range": is_out_of_range("_month", *MONTH_RANGE),
    }


def quarantine_invalid_rows(complaints: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the passing rows cleaned and the failing ones raw with their ``reasons``; return the latter."""
    reasons = failed_rules(build_row_rules())
    columns = [quoted(name) for name in complaints.columns]
    judged = with_year_and_month(require_columns(complaints, FIELDS))
    failing = judged.filter(isnotnull(reasons)).select(
        *columns, reasons.alias("reasons")
    )
    # Year and month were parsed for the rules, and are not parsed again.
    sound = with_year_and_month(repartition_if_small(complaints, POSITION)).filter(
        isnull(reasons)
    )
    passing = (
        clean_complaints(sound)
        .withColumns({YEAR: col("_year"), MONTH: col("_month")})
        .select(*columns)
    )
    passed, failed, expected = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(PASSED_TABLE).replace(passing),
        lambda: warehouse.table(QUARANTINE_TABLE).replace(failing),
        complaints.count,
    )
    written = passed.select().union(failed.select()).count()
    if written != expected:
        raise RuntimeError(
            f"{expected} complaints were read but {written} were passed or quarantined"
        )
    return failed


def keep_latest_per_id(complaints: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the last row to arrive for each id with the id's ``row_count``; rows without an id go aside."""
    keyed = get_latest_per_key(
        complaints.dropna(subset=ID), [ID], [POSITION], count("*").alias("row_count")
    )
    table, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(KEYED_TABLE).replace(keyed),
        lambda: warehouse.table(WITHOUT_ID_TABLE).replace(
            complaints.filter(isnull(ID))
        ),
    )
    return table


def find_coercion_losses(complaints: DataFrame) -> DataFrame:
    """The stored values that cleaning turns into null."""
    parsers = {
        **dict.fromkeys(INTEGER_FIELDS, to_whole_number),
        RECORD_DATE: to_timestamp,
    }
    return find_coercion_failures(complaints, parsers, POSITION)
