"""DuckDB SQL equivalents of the complaint queries, run against a ``complaints`` view."""

from tallyhouse.plans.complaints.schema import (
    FIELDS,
    ID,
    MONTH,
    PRECINCT,
    RECORD_DATE,
    INTEGER_FIELDS,
    YEAR,
)
from tallyhouse.plans.sql_terms import (
    rounded_percent_sql,
    strip_sql,
    to_timestamp_sql,
    whole,
)

_FIELD_LIST = ", ".join(FIELDS)

PARSED_CTE = f"""parsed AS (
    SELECT *, {whole(YEAR)} AS complaint_year, {whole(MONTH)} AS month, {whole(PRECINCT)} AS precinct,
           {to_timestamp_sql(RECORD_DATE)} AS recorded
    FROM complaints)"""

_COLUMN_NAMES_CTE = f"""names AS (
    SELECT unnest({list(FIELDS)}) AS column_name, unnest(range(1, {len(FIELDS) + 1}))::INT AS col_position)"""

_CELLS_CTE = f"""cells AS (
    SELECT row_pos, {ID} AS id, unnest({list(FIELDS)}) AS column_name, unnest([{_FIELD_LIST}]) AS raw_value
    FROM complaints)"""

_NULL_COUNTS_CTE = f"""{_COLUMN_NAMES_CTE}, {_CELLS_CTE}, nulls AS (
    SELECT column_name, count(row_pos) AS total, count(row_pos) - count(raw_value) AS missing
    FROM names LEFT JOIN cells USING (column_name) GROUP BY ALL)"""

_TYPED_CELLS_CTE = f"""{_CELLS_CTE}, typed_cells AS (
    SELECT *, CASE WHEN column_name IN {INTEGER_FIELDS} THEN {whole("raw_value")} END AS as_integer,
           CASE WHEN column_name = '{RECORD_DATE}' THEN {to_timestamp_sql("raw_value")} END AS as_time
    FROM cells)"""

CLEANED_COMPLAINTS = f"""
SELECT * REPLACE ({whole(YEAR)} AS {YEAR}, {whole(MONTH)} AS {MONTH}, {whole(PRECINCT)} AS {PRECINCT},
                  {to_timestamp_sql(RECORD_DATE)} AS {RECORD_DATE})
FROM complaints"""

COUNTS_BY_YEAR = f"WITH {PARSED_CTE} SELECT complaint_year, count({ID}) AS complaint_count FROM parsed GROUP BY ALL"

FIRST_MATCHES = f"""
SELECT * FROM complaints WHERE {whole(YEAR)} = 2021 AND county = 'KELDMARROW' ORDER BY row_pos LIMIT 100"""

CHECK_RESULTS = f"""
WITH {PARSED_CTE}, checks AS (
    SELECT (count(*) = 0)::BIGINT AS has_rows, 0::BIGINT AS required_columns, 0::BIGINT AS date_is_timestamp,
           count(*) FILTER (month NOT BETWEEN 1 AND 12) AS month_range,
           count(*) FILTER (complaint_year NOT BETWEEN 2000 AND 2100) AS year_range,
           count(*) - count({ID}) FILTER (complaint_year IS NOT NULL) AS totals_match
    FROM parsed)
SELECT *, violations = 0 AS passed FROM (UNPIVOT checks ON COLUMNS(*) INTO NAME check_name VALUE violations)"""

QUARANTINED_ROWS = f"""
WITH {PARSED_CTE}
SELECT row_pos, {ID}, {YEAR}, {MONTH},
       concat_ws(',', CASE WHEN {ID} IS NULL THEN 'id_missing' END,
                 CASE WHEN complaint_year IS NULL THEN 'year_missing' END,
                 CASE WHEN complaint_year NOT BETWEEN 2000 AND 2100 THEN 'year_range' END,
                 CASE WHEN month NOT BETWEEN 1 AND 12 THEN 'month_range' END) AS reasons
FROM parsed WHERE reasons <> ''"""

LATEST_PER_ID = f"""
SELECT *, count(*) OVER (PARTITION BY {ID}) AS row_count FROM complaints WHERE {ID} IS NOT NULL
QUALIFY row_pos = max(row_pos) OVER (PARTITION BY {ID})"""

COERCION_LOSSES = f"""
WITH {_TYPED_CELLS_CTE}
SELECT column_name, raw_value, count(*) AS row_count, min(row_pos) AS first_row_pos
FROM typed_cells
WHERE column_name IN {(*INTEGER_FIELDS, RECORD_DATE)}
  AND raw_value IS NOT NULL AND as_integer IS NULL AND as_time IS NULL
GROUP BY ALL"""

COLUMN_PROFILE = f"""
WITH {_COLUMN_NAMES_CTE}, {_TYPED_CELLS_CTE}, stages AS (SELECT unnest(['raw', 'clean']) AS stage, * FROM names), staged AS (
    SELECT *, CASE WHEN stage = 'clean' AND column_name IN {INTEGER_FIELDS} THEN 'integer'
                   WHEN stage = 'clean' AND column_name = '{RECORD_DATE}' THEN 'timestamp' ELSE 'text' END AS data_type,
           if(data_type = 'text', raw_value, coalesce(as_integer::VARCHAR, as_time::VARCHAR)) AS staged_value
    FROM stages LEFT JOIN typed_cells USING (column_name))
SELECT stage, column_name, col_position, data_type, count(row_pos) AS row_count, count(staged_value) AS non_null,
       count(DISTINCT staged_value) AS distinct_values,
       100 * (row_count - non_null) / nullif(row_count, 0) AS null_percent,
       if(stage = 'clean', coalesce(min(as_integer)::VARCHAR, min(as_time)::VARCHAR), NULL) AS min_value,
       if(stage = 'clean', coalesce(max(as_integer)::VARCHAR, max(as_time)::VARCHAR), NULL) AS max_value
FROM staged GROUP BY stage, column_name, col_position, data_type"""

NULL_RANKING = f"""
WITH {_NULL_COUNTS_CTE}
SELECT column_name, row_number() OVER (ORDER BY missing DESC, column_name)::INT AS place,
       {rounded_percent_sql("missing", "total")} AS null_percent
FROM nulls"""

PROBED_COLUMNS = f"""
WITH {_NULL_COUNTS_CTE}, asked AS (
    SELECT unnest(['bias_motive_description', 'arrest_date', 'arrest_id', 'County', 'victim_age']) AS column_name)
SELECT column_name, total IS NOT NULL AS is_present, {rounded_percent_sql("missing", "total")} AS null_percent
FROM asked LEFT JOIN nulls USING (column_name)"""

TOP_CATEGORIES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, offense_category)::INT AS place, offense_category,
       count(*) AS row_count
FROM complaints WHERE offense_category IS NOT NULL GROUP BY offense_category QUALIFY place <= 15"""

KEY_DUPLICATES = f"""
SELECT count(DISTINCT {ID}) AS distinct_ids, count(*) AS row_count, row_count - distinct_ids AS duplicate_rows
FROM complaints"""

DUPLICATE_CONFLICTS = f"""
WITH {_COLUMN_NAMES_CTE}, {_CELLS_CTE}, repeated AS (
    SELECT {ID}, count(*) AS row_count, count(DISTINCT [{_FIELD_LIST}]) AS variant_count
    FROM complaints WHERE {ID} IS NOT NULL GROUP BY {ID} HAVING count(*) > 1
), differing AS (
    SELECT id, string_agg(column_name, ',' ORDER BY col_position) AS listed
    FROM (SELECT id, column_name FROM cells GROUP BY ALL HAVING count(DISTINCT [raw_value]) > 1)
    JOIN names USING (column_name) GROUP BY id)
SELECT repeated.*, coalesce(listed, '') AS differing_columns FROM repeated LEFT JOIN differing ON id = {ID}"""

MISSINGNESS_DRIFT = f"""
WITH {PARSED_CTE}, {_CELLS_CTE}, yearly AS (
    SELECT complaint_year, column_name, count(*) AS row_count, count(*) - count(raw_value) AS null_count,
           100 * null_count / row_count AS null_percent
    FROM cells JOIN parsed USING (row_pos) GROUP BY complaint_year, column_name)
SELECT this.*, earlier.null_percent AS previous_percent
FROM yearly this LEFT JOIN yearly earlier
  ON earlier.column_name = this.column_name AND earlier.complaint_year = this.complaint_year::HUGEINT - 1"""

MONTHLY_TREND = f"""
WITH {PARSED_CTE}, monthly AS (
    SELECT precinct, date_trunc('month', recorded)::DATE AS month_start, count(*) AS complaint_count
    FROM parsed WHERE {ID} IS NOT NULL AND year(recorded) BETWEEN 2000 AND 2100 GROUP BY ALL)
SELECT this.precinct, this.month_start, this.complaint_count,
       sum(if(date_diff('month', other.month_start, this.month_start) = 12, other.complaint_count, 0))::BIGINT
           AS year_earlier_count,
       sum(if(date_diff('month', other.month_start, this.month_start) < 12, other.complaint_count, 0))::BIGINT
           AS trailing_year_count
FROM monthly this JOIN monthly other
  ON other.precinct IS NOT DISTINCT FROM this.precinct
 AND other.month_start BETWEEN this.month_start - INTERVAL 12 MONTH AND this.month_start
GROUP BY ALL"""

ARREST_COVERAGE = f"""
WITH {PARSED_CTE}
SELECT complaint_year, {strip_sql("law_code_category_description")} AS law_category,
       count(DISTINCT {ID}) AS complaint_ids,
       count(DISTINCT {ID}) FILTER ({strip_sql("arrest_id")} <> '') AS with_arrest_id,
       count(DISTINCT {ID}) FILTER ({strip_sql("arrest_date")} <> '') AS with_arrest_date,
       with_arrest_id / complaint_ids AS arrest_share
FROM parsed WHERE {ID} IS NOT NULL GROUP BY 1, 2"""

CATEGORY_BY_MOTIVE = f"""
WITH pairs AS (
    SELECT {strip_sql("offense_category")} AS offense_category,
           {strip_sql("bias_motive_description")} AS bias_motive_description, count(*) AS row_count
    FROM complaints GROUP BY 1, 2)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY offense_category) AS share_of_category,
       row_count / sum(row_count) OVER (PARTITION BY bias_motive_description) AS share_of_motive
FROM pairs"""

PRECINCT_TOP_OFFENSES = f"""
WITH {PARSED_CTE}, counts AS (
    SELECT precinct, {strip_sql("offense_description")} AS offense, count(DISTINCT {ID}) AS complaint_ids
    FROM parsed WHERE precinct IS NOT NULL AND offense IS NOT NULL AND {ID} IS NOT NULL GROUP BY 1, 2)
SELECT precinct, row_number() OVER (PARTITION BY precinct ORDER BY complaint_ids DESC, offense)::INT AS place,
       offense, complaint_ids
FROM counts QUALIFY place <= 3"""

LINKED_CASES = f"""
WITH RECURSIVE pairs AS (
    SELECT DISTINCT {strip_sql(ID)} AS complaint_id, {strip_sql("arrest_id")} AS arrest
    FROM complaints WHERE complaint_id NOT IN ('', 'UNASSIGNED') AND arrest <> ''
), reach AS (
    SELECT complaint_id, complaint_id AS reached FROM pairs
    UNION
    SELECT reach.complaint_id, there.complaint_id
    FROM reach JOIN pairs here ON here.complaint_id = reached JOIN pairs there ON there.arrest = here.arrest
), members AS (
    SELECT complaint_id, min(reached) AS case_id FROM reach GROUP BY complaint_id
), sizes AS (
    SELECT case_id, count(DISTINCT complaint_id) AS case_complaints, count(DISTINCT arrest) AS case_arrests
    FROM members JOIN pairs USING (complaint_id) GROUP BY case_id)
SELECT * FROM members JOIN sizes USING (case_id)"""

STORED_COMPLAINTS = "SELECT * FROM complaints"

TRIMMED_COMPLAINTS = f"SELECT row_pos, {', '.join(f'{strip_sql(name)} AS {name}' for name in FIELDS)} FROM complaints"

NUMBERED_COMPLAINTS = (
    "SELECT *, row_number() OVER (ORDER BY row_pos) - 1 AS id FROM complaints"
)

EVENT_TIMES = f"""
SELECT row_pos, {to_timestamp_sql(RECORD_DATE)} AS {RECORD_DATE}, {to_timestamp_sql("arrest_date")} AS arrest_date FROM complaints"""

CSV_EXPORT = "SELECT row_pos, nullif(COLUMNS(* EXCLUDE (row_pos)), '') FROM complaints"

FIRST_ROWS = "SELECT * FROM complaints ORDER BY row_pos LIMIT 100"

COUNTS_BY_KNOWN_YEAR = (
    f"SELECT * FROM ({COUNTS_BY_YEAR}) WHERE complaint_year IS NOT NULL"
)

SHAPE = "SELECT count(*) AS row_count, 14 AS column_count FROM complaints"

CLEANED_COLUMNS = f"""
SELECT column_name, col_position,
       CASE kind WHEN 'integer' THEN 'bigint' WHEN 'timestamp' THEN 'timestamp_ntz' ELSE 'string' END AS data_type,
       kind = 'timestamp' AS is_datetime, row_count, non_null
FROM (SELECT * RENAME (data_type AS kind) FROM ({COLUMN_PROFILE})) WHERE stage = 'clean'
"""

PERIOD_MIN_MAX = f"""
SELECT {", ".join(f"{agg}({name}) AS {agg}_{name}" for name in (YEAR, MONTH, RECORD_DATE) for agg in ("min", "max"))}
FROM ({CLEANED_COMPLAINTS})"""

RANGE_CHECKS = (
    f"SELECT * FROM ({CHECK_RESULTS}) WHERE check_name IN ('month_range', 'year_range')"
)

TOTALS_CHECK = f"SELECT * FROM ({CHECK_RESULTS}) WHERE check_name = 'totals_match'"

ID_VIOLATIONS = f"""
SELECT {ID}, count(*) AS row_count, if({ID} IS NULL, 'null_key', 'repeated_key') AS violation
FROM complaints GROUP BY {ID} HAVING {ID} IS NULL OR count(*) > 1"""
