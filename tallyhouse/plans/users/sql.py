"""DuckDB SQL equivalents of the user queries, over ``registered_users`` and ``user_requests``."""

from tallyhouse.plans.sql_terms import strip_sql, whole

VALIDATED_REQUESTS_CTE = f"""requests AS (
    SELECT DISTINCT request_id, received_at,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*\\{{') THEN body END AS object
    FROM user_requests
), members AS (
    SELECT request_id,
           arg_max(value, id) FILTER (key = 'username') AS username_json,
           arg_max(value, id) FILTER (key = 'age') ->> '$' AS age_text,
           arg_max(value, id) FILTER (key = 'country') AS country_json
    FROM requests JOIN LATERAL json_each(object) ON true GROUP BY request_id
), judged AS (
    SELECT request_id, received_at, username_json ->> '$' AS username,
           TRY_CAST({whole("age_text")} AS INT) AS age, country_json ->> '$' AS country,
           concat_ws(',', CASE WHEN coalesce(username, '') = '' THEN 'username' END,
                     CASE WHEN age_text IS NULL THEN 'age' END,
                     CASE WHEN coalesce(country, '') = '' THEN 'country' END) AS missing,
           CASE WHEN members.request_id IS NULL THEN 'not_json'
                WHEN missing <> '' THEN 'missing_fields'
                WHEN age IS NULL OR json_type(username_json) <> 'VARCHAR' OR json_type(country_json) <> 'VARCHAR'
                    THEN 'bad_type' END AS reason
    FROM requests LEFT JOIN members USING (request_id))"""

_ALL_USERS_CTE = f"""{VALIDATED_REQUESTS_CTE}, everyone AS (
    SELECT *, false AS is_new FROM registered_users
    UNION ALL SELECT username, age, country, true FROM judged WHERE reason IS NULL)"""

USERS_AFTER_SIGNUPS = (
    f"WITH {_ALL_USERS_CTE} SELECT username, age, country FROM everyone"
)

REJECTED_REQUESTS = f"""
WITH {VALIDATED_REQUESTS_CTE}
SELECT request_id, reason, if(reason = 'missing_fields', missing, NULL) AS missing_names
FROM judged WHERE reason IS NOT NULL"""

TOP_COUNTRIES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, country NULLS LAST)::INT AS place, country, count(*) AS user_count
FROM registered_users GROUP BY country QUALIFY place <= 3"""

USER_STATS = f"""
SELECT place, country, user_count, total_users, average_age
FROM (SELECT count(*) AS total_users, avg(age) AS average_age FROM registered_users)
LEFT JOIN ({TOP_COUNTRIES}) ON true"""

COUNTRY_PROFILE = f"""
WITH {_ALL_USERS_CTE}
SELECT country, count(*) AS user_count, count(*) FILTER (is_new) AS new_users,
       count(DISTINCT username) AS distinct_names, avg(age) AS average_age, median(age::DOUBLE) AS median_age
FROM everyone GROUP BY country"""

DUPLICATE_NAMES = f"""
SELECT lower({strip_sql("username")}) AS name_key, count(*) AS row_count, count(DISTINCT username) AS spelling_count,
       count(DISTINCT (age, country)) AS profile_count
FROM registered_users WHERE name_key <> '' GROUP BY name_key HAVING count(*) > 1"""

TOTAL_USERS = "SELECT count(*) AS total_users FROM registered_users"

AVERAGE_AGE = "SELECT avg(age) AS average_age FROM registered_users"

INCOMPLETE_USERS = """
SELECT *, concat_ws(',', CASE WHEN coalesce(username, '') = '' THEN 'username' END,
                    CASE WHEN age IS NULL THEN 'age' END,
                    CASE WHEN coalesce(country, '') = '' THEN 'country' END) AS missing_names
FROM registered_users WHERE missing_names <> ''
"""

STORED_USERS = "SELECT * FROM registered_users"
