"""Complaint jobs that run on the ``complaints`` and ``complaint_files`` datasets in a data directory.

Jobs write their output to a new scratch warehouse and never modify their inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import checks, cleaning, profiling, sketches
from tallyhouse.operators.numbering import assign_row_id
from tallyhouse.operators.tuning import repartition_if_small
from tallyhouse.plans.complaints import (
    cases,
    discovery,
    ingest,
    models,
    profile,
    quality,
    reports,
)
from tallyhouse.plans.complaints.schema import (
    FIELDS,
    ID,
    MONTH,
    POSITION,
    RECORD_DATE,
    YEAR,
    clean_complaints,
)
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.exports import write_result
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import Warehouse

EXPECTED_COLUMNS = (
    "bias_motive_description",
    "arrest_date",
    "arrest_id",
    "County",
    "victim_age",
)


def _read_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "complaints")


def _fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_complaints(spark, data_dir).drop(POSITION)


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "complaint_files")


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's header against the required columns to catch malformed exports before loading."""
    return ingest.check_headers(_read_exports(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate export files before their records are double-counted."""
    return ingest.find_duplicate_files(_read_exports(spark, data_dir))


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into the complaints table, preserving raw field values."""
    return ingest.ingest_exports(
        _read_exports(spark, data_dir), Warehouse.scratch(spark)
    ).select("file_id", *FIELDS)


def append_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append exported records with new ids to a copy of the stored complaints and return the appended rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(ingest.COMPLAINTS_TABLE).replace(_read_complaints(spark, data_dir))
    return ingest.append_new_exports(_read_exports(spark, data_dir), warehouse).select(
        "file_id", *FIELDS
    )


def files_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per known year directly from the export files."""
    return ingest.summarize_exports(
        _read_exports(spark, data_dir), Warehouse.scratch(spark)
    )


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types to identify files where malformed values would change the schema."""
    return discovery.infer_export_types(_read_exports(spark, data_dir))


def guess_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each export's date columns and parse them using formats inferred from the data."""
    return discovery.parse_export_dates(_read_exports(spark, data_dir))


def office_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates in exports from other offices, each of which has its own delimiter and date format."""
    return discovery.parse_export_dates(read_dataset(spark, data_dir, "office_files"))


def ingest_unknown_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed table from the exports, detecting delimiter, quoting, header and types."""
    return discovery.ingest_unknown_layout(
        _read_exports(spark, data_dir), Warehouse.scratch(spark)
    )


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the complaints with year, month and precinct as integers and the date as a timestamp."""
    return quality.publish_clean(
        repartition_if_small(_read_complaints(spark, data_dir), POSITION),
        Warehouse.scratch(spark),
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each data-quality check."""
    return quality.run_quality_gate(
        _read_complaints(spark, data_dir), Warehouse.scratch(spark)
    ).checks


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that would distort yearly counts and return them with the rules they violate."""
    quarantined_df = quality.quarantine_invalid_rows(
        _read_complaints(spark, data_dir), Warehouse.scratch(spark)
    )
    return quarantined_df.select(POSITION, ID, YEAR, MONTH, "reasons")


def latest_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by complaint id, keeping the last-ingested row."""
    return quality.keep_latest_per_id(
        _read_complaints(spark, data_dir), Warehouse.scratch(spark)
    )


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that type coercion would silently convert to null."""
    return quality.find_coercion_losses(_read_complaints(spark, data_dir))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profile report and return the column profiles before and after cleaning."""
    return profile.write_profile_report(
        _read_complaints(spark, data_dir), Warehouse.scratch(spark)
    )["columns"]


def null_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the fields by null rate."""
    return profiling.profile_null_rates(_fields(spark, data_dir))


def probe_columns(
    spark: SparkSession, data_dir: str, names: Sequence[str] = EXPECTED_COLUMNS
) -> DataFrame:
    """Report the presence and null rate of each expected column."""
    return profiling.probe_columns(_read_complaints(spark, data_dir), names)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent raw offense categories."""
    return profiling.profile_value_counts(
        _read_complaints(spark, data_dir), "offense_category"
    )


def key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of distinct complaint ids with the row count."""
    return profiling.profile_key_duplicates(_read_complaints(spark, data_dir), ID)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each duplicate id, report whether its rows are identical or which fields conflict."""
    return profiling.find_key_conflicts(_fields(spark, data_dir), ID)


def missingness_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each field's null rate by year. A spike suggests a malformed export."""
    return profile.compute_null_rate_drift(_read_complaints(spark, data_dir))


def approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's distinct count without shuffling its values."""
    return sketches.approx_distinct(_fields(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the counts of each field's most frequent values, such as placeholders."""
    return sketches.approx_frequent_values(_fields(spark, data_dir))


def approx_ids_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct complaint counts by precinct, by year, by both and overall from stored sketches."""
    id_sketches = profile.store_id_sketches(
        _read_complaints(spark, data_dir), Warehouse.scratch(spark)
    )
    return profile.roll_up_id_sketches(id_sketches)


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample 25 complaints per offense category for manual review."""
    return reports.sample_for_review(_read_complaints(spark, data_dir), seed=seed)


def search(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2021,
    county: str | None = "KELDMARROW",
    limit: int = 100,
) -> DataFrame:
    """Write the first ``limit`` complaints for a year and county as JSON and read them back."""
    matches = reports.search(_read_complaints(spark, data_dir), year, county, limit)
    return write_result(
        matches, new_scratch_path(spark, "complaints-found"), [POSITION]
    )


def by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yearly complaint counts as JSON, null years last, and read them back."""
    return reports.write_yearly_counts(
        _read_complaints(spark, data_dir), new_scratch_path(spark, "complaints-by-year")
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly complaint counts per precinct, with prior-year and trailing 12-month counts."""
    return reports.compute_monthly_trend(_read_complaints(spark, data_dir))


def arrest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of the arrest fields by year and law category."""
    return reports.compute_arrest_coverage(_read_complaints(spark, data_dir))


def category_by_motive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate offense categories and bias motives."""
    return reports.count_by_category_and_motive(_read_complaints(spark, data_dir))


def precinct_top_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three offenses per precinct by complaint count."""
    return reports.rank_offenses_by_precinct(_read_complaints(spark, data_dir))


def linked_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group complaints into cases: connected components linked by shared arrest ids."""
    return cases.link_cases(_read_complaints(spark, data_dir))


def impute_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the offense category for recent complaints and for those missing one."""
    return models.impute_category(
        _read_complaints(spark, data_dir), Warehouse.scratch(spark)
    )


def arrest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent complaint has an arrest id."""
    return models.model_arrests(
        _read_complaints(spark, data_dir), Warehouse.scratch(spark)
    )


def checked_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that all required columns exist and return the raw complaints."""
    return cleaning.require_columns(_read_complaints(spark, data_dir), FIELDS)


def trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from string columns so that equivalent labels compare equal."""
    return cleaning.trim_strings(_read_complaints(spark, data_dir))


def numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a dense surrogate ``id`` in ingestion order, since the complaint id is not a valid primary key."""
    return assign_row_id(_read_complaints(spark, data_dir), [POSITION])


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint's record date and arrest date as timestamps."""
    date_columns = [RECORD_DATE, "arrest_date"]
    return cleaning.coerce_timestamp(
        _read_complaints(spark, data_dir).select(POSITION, *date_columns), date_columns
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the complaints as CSV, preserving whitespace and embedded notes, and read them back."""
    return write_result(
        _read_complaints(spark, data_dir),
        new_scratch_path(spark, "complaints-csv"),
        (),
        "csv",
    )


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 complaints in ingestion order, using an unfiltered search."""
    return reports.search(_read_complaints(spark, data_dir))


def by_known_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint counts by ascending year, excluding rows whose year cannot be parsed."""
    return reports.count_by_year(
        _read_complaints(spark, data_dir), dropna=True
    ).orderBy("complaint_year")


def shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and field counts of the complaints."""
    return profiling.profile_shape(_fields(spark, data_dir))


def cleaned_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field's type and non-null count after cleaning, without shuffling its values."""
    return profiling.profile_columns(clean_complaints(_fields(spark, data_dir))).drop(
        "min_value", "max_value"
    )


def period_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum year, month and record date."""
    return profiling.profile_min_max(
        clean_complaints(_read_complaints(spark, data_dir)), [YEAR, MONTH, RECORD_DATE]
    )


def range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the year and month range checks, without writing the results."""
    return checks.run_checks(
        clean_complaints(_read_complaints(spark, data_dir)),
        quality.build_range_checks(),
    )


def totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check only that the yearly counts reconcile with the row count, without writing the result."""
    cleaned = clean_complaints(_read_complaints(spark, data_dir))
    return checks.run_checks(cleaned, {"totals_match": checks.check_totals(YEAR, ID)})


def id_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate complaint ids that would violate a primary key constraint."""
    return checks.find_key_violations(_read_complaints(spark, data_dir), [ID])
