"""User jobs that run on the ``registered_users`` and ``user_requests`` datasets in a data directory.

Jobs that write output use new scratch directories; the inputs are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.aggregates import average, count_rows
from tallyhouse.operators.checks import validate_required_fields
from tallyhouse.operators.ranking import top_k_groups
from tallyhouse.operators.synonyms import learn_synonyms
from tallyhouse.operators.tuning import repartition_if_small
from tallyhouse.plans.users import reports, signups
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.exports import read_json_lines, write_json_lines
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import Warehouse


def _read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "registered_users", signups.USERS_SCHEMA)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "user_requests", signups.REQUESTS_SCHEMA)


def register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid sign-ups to a copy of the stored users and return the full table."""
    warehouse = Warehouse.scratch(spark)
    signups.get_users_table(warehouse).replace(_read_users(spark, data_dir))
    return signups.register(_read_requests(spark, data_dir), warehouse)


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason for each invalid sign-up request."""
    rejected_df = signups.select_rejected_requests(
        signups.validate_requests(repartition_if_small(_read_requests(spark, data_dir)))
    )
    return rejected_df.select("request_id", "reason", "missing_names").distinct()


def stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user statistics as a single JSON record and return them as one row per top country."""
    stats_df = reports.compute_user_stats(_read_users(spark, data_dir))
    output_path = new_scratch_path(spark, "user-stats")
    write_json_lines(stats_df, output_path)
    exploded_df = read_json_lines(spark, output_path, stats_df.schema).selectExpr(
        "posexplode_outer(top_countries)", "*"
    )
    return exploded_df.selectExpr(
        "pos + 1 AS place", "col.*", "total_users", "average_age"
    )


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-country user statistics, including users from valid sign-up requests."""
    return reports.profile_countries(
        _read_users(spark, data_dir), _read_requests(spark, data_dir)
    )


def repeated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate usernames, which can occur because the table has no uniqueness constraint."""
    return reports.find_duplicate_names(_read_users(spark, data_dir))


def learn_country_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each country spelling among stored and new users to its canonical name."""
    all_users_df = reports.union_stored_and_new_users(
        _read_users(spark, data_dir), _read_requests(spark, data_dir)
    )
    return learn_synonyms(all_users_df, "country").toDF(
        "country", "canonical_country", "user_count", "match_kind"
    )


def by_merged_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored and new users by canonical country name, so that typos do not create separate groups."""
    all_users_df = reports.union_stored_and_new_users(
        _read_users(spark, data_dir), _read_requests(spark, data_dir)
    )
    return reports.count_by_canonical_country(all_users_df)


def total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored users."""
    return count_rows(_read_users(spark, data_dir), "total_users")


def average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age of the stored users, ignoring nulls."""
    return average(_read_users(spark, data_dir), "age", "average_age")


def largest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three countries by number of stored users."""
    return top_k_groups(_read_users(spark, data_dir), "country", 3, "user_count")


def incomplete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored users that fail the current required-field check for sign-ups, with their missing fields."""
    _, incomplete_df = validate_required_fields(
        _read_users(spark, data_dir), signups.USER_FIELDS
    )
    return incomplete_df


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored users as JSON Lines and read the export back."""
    output_path = new_scratch_path(spark, "users-json")
    write_json_lines(_read_users(spark, data_dir), output_path)
    return read_json_lines(spark, output_path, signups.USERS_SCHEMA)
