"""Summary statistics for the users table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lower,
    struct,
)

from tallyhouse.functions.text import strip_to_null
from tallyhouse.operators.aggregates import table_stats
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.quantiles import exact_median
from tallyhouse.operators.synonyms import learn_synonyms
from tallyhouse.plans.users.signups import (
    USER_FIELDS,
    select_valid_requests,
    validate_unique_requests,
)
from tallyhouse.sources.scratch import materialize


def compute_user_stats(users_df: DataFrame, top_k: int = 3) -> DataFrame:
    """Return a single row with ``total_users``, ``average_age`` and the ranked ``top_countries`` array."""
    return table_stats(users_df, "age", "country", top_k, "user_count").toDF(
        "total_users", "average_age", "top_countries"
    )


def union_stored_and_new_users(
    users_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Union the stored users with one user per valid request, flagged by ``is_new``. Requests are parsed only once."""
    new_users_df = materialize(
        select_valid_requests(validate_unique_requests(requests_df)).select(
            *USER_FIELDS
        ),
        "users",
    )
    return users_df.selectExpr(*USER_FIELDS, "false AS is_new").union(
        new_users_df.selectExpr("*", "true AS is_new")
    )


def profile_countries(users_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Compute per-country counts of users, new users and distinct usernames, plus the mean and exact median age."""
    all_users_df = union_stored_and_new_users(users_df, requests_df)
    stats_df = all_users_df.groupBy("country").agg(
        count("*").alias("user_count"),
        count_if("is_new").alias("new_users"),
        count_distinct("username").alias("distinct_names"),
        avg("age").alias("average_age"),
    )
    medians_df = exact_median(all_users_df, ["country"], "age", "median_age")
    return join_lookup(stats_df, medians_df, ["country"], "left")


def count_by_canonical_country(users_df: DataFrame) -> DataFrame:
    """Count total and remapped users per country after merging spelling, case and whitespace variants."""
    synonyms_df = learn_synonyms(users_df, "country")
    return synonyms_df.groupBy(col("canonical").alias("country")).agg(
        F.sum("row_count").alias("user_count"),
        count("*").alias("spelling_count"),
        expr("sum(if(spelling <=> canonical, 0, row_count)) AS moved_users"),
    )


def find_duplicate_names(users_df: DataFrame) -> DataFrame:
    """Find duplicate usernames, ignoring case and surrounding whitespace, and count their distinct spellings and profiles."""
    normalized_df = users_df.withColumn(
        "name_key", lower(strip_to_null("username"))
    ).dropna(subset="name_key")
    counts_df = normalized_df.groupBy("name_key").agg(
        count("*").alias("row_count"),
        count_distinct("username").alias("spelling_count"),
        count_distinct(struct("age", "country")).alias("profile_count"),
    )
    return counts_df.filter("row_count > 1")
