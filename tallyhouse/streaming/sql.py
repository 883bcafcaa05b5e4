"""Batch DuckDB SQL equivalents of the streaming jobs' final tables, computed over the full input."""

from tallyhouse.plans.complaints.sql import PARSED_CTE
from tallyhouse.plans.users.sql import VALIDATED_REQUESTS_CTE

YEARLY_SUMMARY = f"""
WITH {PARSED_CTE}
SELECT complaint_year, count(full_complaint_id) AS complaint_count, count(*) AS row_count FROM parsed GROUP BY ALL"""

DAILY_QUALITY = f"""
WITH {PARSED_CTE}
SELECT recorded::DATE AS record_day, count(*) AS row_count, count(*) - count(full_complaint_id) AS null_ids,
       count(*) - count(complaint_year) AS null_years,
       count(*) FILTER (complaint_year NOT BETWEEN 2000 AND 2100) AS bad_years,
       count(*) FILTER (month NOT BETWEEN 1 AND 12) AS bad_months
FROM parsed GROUP BY ALL"""

DISTINCT_COMPLAINTS = "SELECT DISTINCT * EXCLUDE (row_pos) FROM complaints"

VALID_SIGNUPS = f"""
WITH {VALIDATED_REQUESTS_CTE} SELECT request_id, received_at, username, age, country FROM judged WHERE reason IS NULL"""

SIGNUPS_BY_COUNTRY = f"""
SELECT country, count(*) AS user_count, avg(age) AS average_age, max(received_at) AS last_received_at
FROM ({VALID_SIGNUPS}) GROUP BY country"""
