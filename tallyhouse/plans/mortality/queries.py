"""Mortality jobs that run on the ``mortality_records`` and ``record_requests`` datasets in a data directory.

Jobs write their output to new scratch directories and never modify their inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import coerce_numeric, normalize_category
from tallyhouse.operators.filtering import lookup_by_id
from tallyhouse.plans.mortality import records, reports, request_log
from tallyhouse.plans.mortality.records import ID, POSITION
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.exports import audit_json_lines, write_json_lines
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import Warehouse


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "mortality_records")


def _read_numbered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.number_records(_raw(spark, data_dir))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "record_requests")


def _move_id_first(df: DataFrame) -> DataFrame:
    return df.select(ID, *df.drop(ID).columns)


def publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the records and assign ids once, so that all downstream queries see the same ids."""
    return _move_id_first(
        records.publish_records(_raw(spark, data_dir), Warehouse.scratch(spark))
    )


def list_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page 3 (page size 5) of the records for women in 2021. ``sort`` is not a column and is ignored."""
    filters = {"sex": "Female", "report_year": "2021", "sort": "newest"}
    output_path = new_scratch_path(spark, "records-page")
    return _move_id_first(
        records.list_records(
            _raw(spark, data_dir), output_path, filters, offset=10, limit=5
        )
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records for women as CSV, skipping the first ten, and read them back."""
    raw = _raw(spark, data_dir)
    output_path = new_scratch_path(spark, "records-csv")
    return _move_id_first(
        records.list_records(
            raw, output_path, {"sex": "Female"}, offset=10, output_format="csv"
        )
    )


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records as JSON Lines and read them back with each object's key count."""
    numbered = _read_numbered_records(spark, data_dir).drop(POSITION)
    output_path = new_scratch_path(spark, "records-json")
    write_json_lines(numbered, output_path)
    return _move_id_first(audit_json_lines(spark, output_path, numbered.schema))


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every single-record lookup in the request log."""
    return request_log.lookup_records(
        _raw(spark, data_dir), _read_requests(spark, data_dir)
    )


def list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the page size and bounds for every page request in the request log."""
    return request_log.resolve_pages(
        _read_numbered_records(spark, data_dir), _read_requests(spark, data_dir)
    )


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filter facets: each column's 15 most frequent values and their record counts."""
    return reports.compute_filter_facets(_raw(spark, data_dir))


def leading_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three causes by death count per year, sex and population group."""
    return reports.rank_leading_causes(_raw(spark, data_dir))


def death_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum deaths by district, by year, by both and overall, deduplicating restated figures."""
    return reports.compute_death_totals(_raw(spark, data_dir))


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find death rates that are outliers for their cause."""
    return reports.find_rate_outliers(_raw(spark, data_dir))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of deaths and rates per year."""
    return reports.compute_yearly_quantiles(_raw(spark, data_dir))


def matching_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records for men in 2020, without pagination."""
    return _move_id_first(
        records.find_records(
            _raw(spark, data_dir), {"sex": "Male", "report_year": "2020"}
        )
    )


def browse(
    spark: SparkSession, data_dir: str, offset: int = 10, limit: int = 25
) -> DataFrame:
    """Return one page of unfiltered records."""
    return _move_id_first(
        records.find_records(_raw(spark, data_dir), offset=offset, limit=limit)
    )


def record_by_id(spark: SparkSession, data_dir: str, record_id: int = 10) -> DataFrame:
    """Return the record with ``record_id``, if any. Ids equal row offsets, so only that offset is checked."""
    candidate = records.find_records(
        _raw(spark, data_dir), offset=max(record_id, 0), limit=1
    )
    return _move_id_first(lookup_by_id(candidate, record_id))


def sex_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw value of the sex column with its normalized label and record count."""
    value_counts = _raw(spark, data_dir).groupBy("sex").count()
    label_counts = value_counts.selectExpr(
        "sex AS spelling", "sex", "count AS record_count"
    )
    return normalize_category(label_counts, "sex", records.SEX_SYNONYMS)


def numeric_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record's deaths and rates to numbers. Suppressed or unparseable values become null."""
    return coerce_numeric(
        _raw(spark, data_dir).select(POSITION, *reports.MEASURES), reports.MEASURES
    )
