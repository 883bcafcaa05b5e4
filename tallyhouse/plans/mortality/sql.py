"""DuckDB SQL equivalents of the mortality queries, over ``mortality_records`` and ``record_requests``."""

from tallyhouse.plans.sql_terms import to_number_sql, strip_sql, whole

_TEXT_COLUMNS = (
    "leading_cause",
    "sex",
    "race_ethnicity",
    "deaths",
    "death_rate",
    "age_adjusted_death_rate",
)
_COLUMNS = ["district_id", "report_year", *_TEXT_COLUMNS]
_COLUMN_LIST = ", ".join(_COLUMNS)
_COLUMNS_AS_TEXT = ", ".join(f"{name}::VARCHAR" for name in _COLUMNS)

_RECORDS_CTE = rf"""trimmed AS (
    SELECT * REPLACE ({", ".join(f"{strip_sql(name)} AS {name}" for name in _TEXT_COLUMNS)}) FROM mortality_records
), records AS (
    SELECT row_number() OVER (ORDER BY row_pos) - 1 AS id, * REPLACE (
        CASE lower(sex) WHEN 'm' THEN 'Male' WHEN 'f' THEN 'Female' WHEN '' THEN '' ELSE array_to_string(
            [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(sex, '\pL+|\PL+')], '') END AS sex)
    FROM trimmed)"""

_DEATH_COUNTS_CTE = f"""{_RECORDS_CTE}, figures AS (
    SELECT * REPLACE ({whole("deaths")} AS deaths) FROM records
    QUALIFY id = max(id) OVER (PARTITION BY district_id, report_year, leading_cause, sex, race_ethnicity))"""

NUMBERED_RECORDS = f"WITH {_RECORDS_CTE} SELECT * FROM records"

FILTERED_PAGE = f"""
WITH {_RECORDS_CTE}
SELECT id, {_COLUMN_LIST} FROM records WHERE sex = 'Female' AND report_year = 2021 ORDER BY id LIMIT 5 OFFSET 10"""

CSV_EXPORT = f"""
WITH {_RECORDS_CTE}
SELECT id, district_id, report_year, {", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)}
FROM records WHERE sex = 'Female' ORDER BY id OFFSET 10"""

JSON_EXPORT = (
    f"WITH {_RECORDS_CTE} SELECT id, {_COLUMN_LIST}, 9 AS member_count FROM records"
)

LOOKED_UP_RECORDS = f"""
WITH {_RECORDS_CTE}
SELECT request_id, record_id, id IS NOT NULL AS found, {_COLUMN_LIST}
FROM record_requests LEFT JOIN records ON id = record_id WHERE record_id IS NOT NULL"""

RESOLVED_PAGES = f"""
WITH {_RECORDS_CTE}, pages AS (
    SELECT request_id, filters, page_limit, coalesce(page_offset, 0) AS skipped,
           CASE WHEN page_offset < 0 THEN 'bad_offset' WHEN page_limit < 0 THEN 'bad_limit' ELSE 'ok' END AS outcome
    FROM record_requests WHERE record_id IS NULL
), mentions AS (
    SELECT request_id, unnest(filters) AS term, generate_subscripts(filters, 1) AS turn FROM pages
), terms AS (
    SELECT request_id, term.col_name AS name, first(term.wanted ORDER BY turn) AS text
    FROM mentions WHERE term.col_name IN {("id", *_COLUMNS)} GROUP BY ALL
    UNION ALL SELECT request_id, 'any record', '' FROM pages
), cells AS (
    SELECT id, unnest({["any record", "id", *_COLUMNS]}) AS name, unnest(['', id::VARCHAR, {_COLUMNS_AS_TEXT}]) AS text
    FROM records
), matches AS (
    SELECT request_id, id, row_number() OVER (PARTITION BY request_id ORDER BY id) AS place
    FROM (SELECT *, count(*) OVER (PARTITION BY request_id) AS needed FROM terms) JOIN cells USING (name, text)
    GROUP BY request_id, id, needed HAVING count(*) = needed
), shown AS (
    SELECT request_id, id FROM matches JOIN pages USING (request_id)
    WHERE outcome = 'ok' AND place > skipped AND coalesce(place - skipped <= page_limit, true))
SELECT request_id, outcome, if(outcome = 'ok', count(id), NULL) AS page_rows, min(id) AS first_id, max(id) AS last_id
FROM pages LEFT JOIN shown USING (request_id) GROUP BY request_id, outcome"""

FILTER_FACETS = f"""
WITH {_RECORDS_CTE}, cells AS (SELECT unnest({_COLUMNS}) AS column_name, unnest([{_COLUMNS_AS_TEXT}]) AS filter_value FROM records)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, filter_value)::INT AS place,
       filter_value, count(*) AS record_count
FROM cells WHERE filter_value IS NOT NULL GROUP BY column_name, filter_value QUALIFY place <= 15"""

LEADING_CAUSES = f"""
WITH {_DEATH_COUNTS_CTE}
SELECT report_year, sex, race_ethnicity,
       row_number() OVER (PARTITION BY report_year, sex, race_ethnicity
                          ORDER BY sum(deaths) DESC, leading_cause)::INT AS place,
       leading_cause, sum(deaths)::BIGINT AS total_deaths
FROM figures WHERE deaths IS NOT NULL AND leading_cause IS NOT NULL
GROUP BY report_year, sex, race_ethnicity, leading_cause QUALIFY place <= 3"""

DEATH_TOTALS = f"""
WITH {_DEATH_COUNTS_CTE}
SELECT ['district_year', 'district', 'year', 'total'][grouping(district_id, report_year) + 1] AS grain,
       district_id, report_year, count(*) AS record_count, count(*) - count(deaths) AS unknown_count,
       sum(deaths)::BIGINT AS total_deaths
FROM figures GROUP BY CUBE (district_id, report_year) HAVING count(*) > 0"""

RATE_OUTLIERS = f"""
WITH rates AS (
    SELECT row_pos, {strip_sql("leading_cause")} AS cause, {to_number_sql("death_rate")} AS rate
    FROM mortality_records WHERE cause IS NOT NULL AND rate IS NOT NULL
), quartiles AS (
    SELECT cause, list(rate ORDER BY rate)[(count(*) + 3) // 4] AS lower_quartile,
           list(rate ORDER BY rate)[(3 * count(*) + 3) // 4] AS upper_quartile,
           1.5 * (upper_quartile - lower_quartile) AS margin
    FROM rates GROUP BY cause)
SELECT row_pos, cause AS leading_cause, rate AS death_rate, lower_quartile, upper_quartile,
       if(rate < lower_quartile, 'low', 'high') AS side
FROM rates JOIN quartiles USING (cause)
WHERE rate < lower_quartile - margin - 0.000001 OR rate > upper_quartile + margin + 0.000001"""

MATCHING_RECORDS = f"WITH {_RECORDS_CTE} SELECT id, {_COLUMN_LIST} FROM records WHERE sex = 'Male' AND report_year = 2020"

UNFILTERED_PAGE = f"WITH {_RECORDS_CTE} SELECT id, {_COLUMN_LIST} FROM records ORDER BY id LIMIT 25 OFFSET 10"

RECORD_BY_ID = (
    f"WITH {_RECORDS_CTE} SELECT id, {_COLUMN_LIST} FROM records WHERE id = 10"
)

SEX_LABELS = f"""
WITH {_RECORDS_CTE}
SELECT raw.sex AS spelling, records.sex, count(*) AS record_count
FROM mortality_records raw JOIN records USING (row_pos) GROUP BY ALL"""

NUMERIC_MEASURES = f"""
SELECT row_pos, {to_number_sql("deaths")} AS deaths, {to_number_sql("death_rate")} AS death_rate,
       {to_number_sql("age_adjusted_death_rate")} AS age_adjusted_death_rate
FROM mortality_records"""
