"""Validate JSON sign-up requests and append the valid ones to the users table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull, when

from tallyhouse.functions.json_text import is_string_field, parse_json_fields
from tallyhouse.functions.numbers import to_whole_number
from tallyhouse.operators.checks import missing_fields
from tallyhouse.operators.tuning import with_columns_evaluated_once
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import Table, Warehouse

USERS_TABLE = "users"
REJECTED_TABLE = "users_rejected"

USERS_SCHEMA = "username string, age int, country string"
REQUESTS_SCHEMA = "request_id bigint, received_at timestamp_ntz, body string"
USER_FIELDS = ("username", "age", "country")
_TEXT_FIELDS = ("username", "country")


def get_users_table(warehouse: Warehouse) -> Table:
    return warehouse.table(USERS_TABLE, USERS_SCHEMA)


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Parse each request in a batch or streaming DataFrame and set ``reason`` on the invalid ones.

    The reasons are ``not_json``, ``missing_fields`` (listed in ``missing_names``) and ``bad_type`` (the
    username or country is not a string, or the age is not a 32-bit integer). ``body`` is retained only
    for invalid requests.
    """
    parsed_df = with_columns_evaluated_once(
        requests_df, _members=parse_json_fields("body", USER_FIELDS)
    ).select("*", "_members.*")
    is_object = isnotnull("_members")
    checked_df = with_columns_evaluated_once(
        parsed_df,
        _age=to_whole_number("age").try_cast("int"),
        _strings=is_string_field("body", "username", "username")
        & is_string_field("body", "country", "country"),
        missing_names=when(is_object, missing_fields(USER_FIELDS, _TEXT_FIELDS)),
    )
    reason = (
        when(~is_object, "not_json")
        .when(isnotnull("missing_names"), "missing_fields")
        .when(expr("_age IS NULL OR NOT _strings"), "bad_type")
    )
    return checked_df.withColumn("reason", reason).selectExpr(
        "request_id",
        "received_at",
        "username",
        "_age AS age",
        "country",
        "reason",
        "missing_names",
        "nvl2(reason, body, NULL) AS body",
    )


def validate_unique_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests, then apply :func:`validate_requests`."""
    return validate_requests(requests_df.distinct())


def select_valid_requests(validated_df: DataFrame) -> DataFrame:
    """Return the valid requests with their user fields."""
    return validated_df.filter(isnull("reason")).select(
        "request_id", "received_at", *USER_FIELDS
    )


def select_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the invalid requests with their rejection reason and body."""
    return validated_df.filter(isnotnull("reason")).drop(*USER_FIELDS)


@scratch_scope()
def register(
    requests_df: DataFrame, warehouse: Warehouse, batch_id: str | None = None
) -> DataFrame:
    """Append one user per valid request, log the rejected requests, and return the updated users table.

    The table has no primary key, so identical users from different requests are all kept. Pass a
    ``batch_id`` to make the job idempotent: the batch is then appended to each table at most once.
    """
    users_table = get_users_table(warehouse).create_if_absent()
    validated_df = materialize(validate_unique_requests(requests_df), "requests")

    def append_once(table: Table, df: DataFrame) -> None:
        if batch_id is None or not table.has_write(batch_id):
            table.append(df, tag=batch_id)

    run_concurrently(
        warehouse.spark,
        lambda: append_once(users_table, select_valid_requests(validated_df)),
        lambda: append_once(
            warehouse.table(REJECTED_TABLE), select_rejected_requests(validated_df)
        ),
    )
    return users_table.read()
