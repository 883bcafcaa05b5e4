"""DuckDB SQL equivalents of the price index queries, written against the ``cpi_*`` views."""

from tallyhouse.plans.sql_terms import to_number_sql, strip_sql

_VINTAGES_CTE = f"""lines AS (
    SELECT release_id, line_no, {strip_sql("date_text")} AS dates, {to_number_sql("cpi_text")} AS cpi FROM cpi_rows
), sound AS (
    SELECT *, release_date::VARCHAR AS source_vintage,
           lag(release_date) OVER series AS previous_date, lead(release_date) OVER series AS next_date
    FROM cpi_releases
    WHERE release_id IN (SELECT release_id FROM lines GROUP BY ALL HAVING count(DISTINCT dates) = count(*))
    WINDOW series AS (PARTITION BY series_id ORDER BY release_date)
), vintages AS (SELECT * FROM sound JOIN lines USING (release_id))"""

_PULLED_CTE = """pulled AS (
    SELECT pull.*, pull_date::DATE AS pull_day, if(pull_date IS NULL, NULL, release_id) AS release_id
    FROM cpi_pulls pull ASOF LEFT JOIN cpi_releases listed
      ON pull.series_id = listed.series_id AND pull_date::DATE >= release_date)"""

_CANDIDATE_ROWS_CTE = f"""{_VINTAGES_CTE}, {_PULLED_CTE}, offers AS (
    SELECT *, row_number() OVER (PARTITION BY load_method, series_id, dates ORDER BY issued_at, pull_id) AS turn,
           count(*) OVER (PARTITION BY load_method, series_id, dates) AS turns,
           rank() OVER (PARTITION BY load_method, series_id ORDER BY issued_at DESC, pull_id DESC) AS recency
    FROM pulled JOIN vintages USING (series_id, release_id) WHERE load_method IN ('append', 'trunc', 'inc'))"""

_IS_VALID_PERIOD = r"regexp_full_match(dates, '\d{4}:(0[1-9]|1[0-2])')"

_MONTHS_CTE = f"""months AS (
    SELECT *, TRY_CAST(dates[:4] AS INT) * 12 + TRY_CAST(dates[6:] AS INT) - 1 AS month FROM cpi_store WHERE {_IS_VALID_PERIOD}
), positive AS (SELECT * FROM months WHERE isfinite(cpi) AND cpi > 0)"""

_CHANGE_TYPE = """CASE WHEN old.dates IS NULL THEN 'added' WHEN new.dates IS NULL THEN 'removed'
    WHEN old.cpi IS DISTINCT FROM new.cpi THEN 'revised' ELSE 'unchanged' END"""


def _snapshot_as_of(pull_date: str) -> str:
    return f"""(
    SELECT series_id, dates, cpi, source_vintage, TIMESTAMP '{pull_date}' AS loaded_at FROM vintages
    SEMI JOIN (SELECT series_id, max(release_date) AS release_date FROM cpi_releases
               WHERE release_date <= DATE '{pull_date}' GROUP BY series_id) USING (series_id, release_date))"""


def _merge_by_key(preferred: str, fallback: str, keys: str = "series_id, dates") -> str:
    return f"SELECT * FROM {preferred} UNION ALL SELECT * FROM {fallback} ANTI JOIN {preferred} USING ({keys})"


def _format_period(month_index: str) -> str:
    return f"printf('%04d:%02d', ({month_index}) // 12, ({month_index}) % 12 + 1)"


_SNAPSHOTS_CTE = f"{_VINTAGES_CTE}, old AS {_snapshot_as_of('2024-01-15')}, new AS {_snapshot_as_of('2025-02-15')}"

INITIAL_TABLES = f"""
WITH {_SNAPSHOTS_CTE}
SELECT unnest(['cpi_append', 'cpi_trunc']) AS table_name, * FROM old
UNION ALL SELECT 'cpi_inc', * FROM ({_merge_by_key("old", "cpi_store", "series_id")})"""

AFTER_APPEND = f"WITH {_SNAPSHOTS_CTE} {_merge_by_key('cpi_store', 'new')}"

AFTER_RELOAD = f"WITH {_SNAPSHOTS_CTE} {_merge_by_key('new', 'cpi_store', 'series_id')}"

AFTER_UPSERT = f"WITH {_SNAPSHOTS_CTE} {_merge_by_key('new', 'cpi_store')}"

AFTER_UPSERT_OF_CHANGES = f"""
WITH {_SNAPSHOTS_CTE}, changes AS (
    SELECT * FROM new ANTI JOIN cpi_store kept
      ON kept.series_id = new.series_id AND kept.dates = new.dates AND kept.cpi IS NOT DISTINCT FROM new.cpi)
{_merge_by_key("changes", "cpi_store")}"""

LOAD_PREVIEW = f"""
WITH {_SNAPSHOTS_CTE}, kinds AS (
    SELECT series_id, new.source_vintage, {_CHANGE_TYPE} AS kind
    FROM cpi_store old FULL JOIN new USING (series_id, dates))
SELECT series_id, max(source_vintage) AS source_vintage, count(*) FILTER (kind = 'added') AS new_keys,
       count(*) FILTER (kind = 'revised') AS revised_keys, count(*) FILTER (kind = 'unchanged') AS unchanged_keys,
       count(*) FILTER (kind = 'removed') AS withdrawn_keys
FROM kinds GROUP BY series_id HAVING withdrawn_keys < count(*)"""

TAILS_BY_METHOD = f"""
WITH {_SNAPSHOTS_CTE}, loaded AS (
    SELECT 'cpi_append' AS table_name, * FROM ({_merge_by_key("old", "new")})
    UNION ALL SELECT 'cpi_trunc', * FROM ({_merge_by_key("new", "old", "series_id")})
    UNION ALL SELECT 'cpi_inc', * FROM ({_merge_by_key("new", "old")}))
SELECT * EXCLUDE (loaded_at), count(*) OVER (PARTITION BY table_name, series_id) AS series_rows FROM loaded
QUALIFY row_number() OVER (PARTITION BY table_name, series_id ORDER BY dates DESC) <= 5"""

TABLES_AFTER_COMMANDS = f"""
WITH {_CANDIDATE_ROWS_CTE}
SELECT 'cpi_' || load_method AS table_name, series_id, dates, cpi, source_vintage, issued_at AS loaded_at
FROM offers WHERE CASE load_method WHEN 'append' THEN turn = 1 WHEN 'inc' THEN turn = turns ELSE recency = 1 END"""

LOAD_JOURNAL = f"""
WITH {_CANDIDATE_ROWS_CTE}, loads AS (
    SELECT pull_id, source_vintage, count(*) FILTER (turn = 1 OR load_method = 'trunc') AS inserted,
           count(*) FILTER (turn > 1 AND load_method = 'inc') AS overwritten,
           lag(count(*) FILTER (load_method = 'trunc'))
               OVER (PARTITION BY load_method, series_id ORDER BY issued_at, pull_id) AS deleted
    FROM offers GROUP BY pull_id, source_vintage, load_method, series_id, issued_at)
SELECT pull_id,
       CASE WHEN coalesce(load_method, '') NOT IN ('append', 'trunc', 'inc') THEN 'unknown_method'
            WHEN release_id IS NULL THEN 'no_release' WHEN inserted IS NULL THEN 'unsound' ELSE 'loaded' END AS outcome,
       source_vintage, coalesce(inserted, 0) AS inserted_rows, coalesce(overwritten, 0) AS overwritten_rows,
       coalesce(deleted, 0) AS deleted_rows
FROM pulled LEFT JOIN loads USING (pull_id)"""

BACKFILLED_VALUES = f"""
WITH {_VINTAGES_CTE}
SELECT series_id, dates, cpi, source_vintage FROM vintages
QUALIFY release_date = max(release_date) OVER (PARTITION BY series_id, dates)"""

ORDERED_LISTING = (
    "SELECT row_number() OVER (ORDER BY series_id, dates) AS line_no, * FROM cpi_store"
)

RELEASE_OF_PULL = f"""
WITH {_PULLED_CTE}
SELECT pull_id, series_id, pull_day, release_id, release_date::VARCHAR AS source_vintage
FROM pulled LEFT JOIN cpi_releases USING (series_id, release_id)"""

ARCHIVED_LINES = f"""
WITH {_VINTAGES_CTE}
SELECT release_id, line_no, series_id, dates, cpi, release_date::VARCHAR AS source_vintage,
       TIMESTAMP '2025-07-01' AS loaded_at
FROM lines JOIN cpi_releases USING (release_id)"""

VINTAGE_DIFFERENCES = f"""
WITH {_SNAPSHOTS_CTE}
SELECT series_id, dates, old.cpi AS old_cpi, new.cpi AS new_cpi, {_CHANGE_TYPE} AS change_kind
FROM old FULL JOIN new USING (series_id, dates)
WHERE series_id IN (SELECT series_id FROM old INTERSECT SELECT series_id FROM new)"""

_PREVIOUS_VINTAGE_JOIN = """vintages new LEFT JOIN vintages old
    ON old.series_id = new.series_id AND old.dates = new.dates AND old.release_date = new.previous_date"""

REVISION_HISTORY = f"""
WITH {_VINTAGES_CTE}, starts AS (
    SELECT new.* FROM {_PREVIOUS_VINTAGE_JOIN} WHERE {_CHANGE_TYPE} <> 'unchanged')
SELECT starts.series_id, starts.dates, starts.release_date AS valid_from,
       last(held.next_date ORDER BY held.release_date) AS valid_to, starts.cpi
FROM vintages held ASOF JOIN starts USING (series_id, dates, release_date) GROUP BY ALL"""

RELEASE_CHANGES = f"""
WITH {_VINTAGES_CTE}, kinds AS (
    SELECT series_id, release_date, {_CHANGE_TYPE} AS kind
    FROM (SELECT series_id, dates, cpi, next_date AS release_date FROM vintages) old
    FULL JOIN vintages new USING (series_id, dates, release_date))
SELECT series_id, release_date, previous_date, count(*) FILTER (kind = 'added') AS added_keys,
       count(*) FILTER (kind = 'removed') AS removed_keys, count(*) FILTER (kind = 'revised') AS revised_keys,
       count(*) FILTER (kind = 'unchanged') AS unchanged_keys
FROM kinds JOIN sound USING (series_id, release_date) GROUP BY ALL"""

FIRST_VERSUS_LATEST = f"""
WITH {_VINTAGES_CTE}, publications AS (
    SELECT *, lag(cpi) OVER (PARTITION BY series_id, dates ORDER BY release_date) AS earlier
    FROM vintages WHERE cpi IS NOT NULL)
SELECT series_id, dates, min(release_date) AS first_release, arg_min(cpi, release_date) AS first_cpi,
       max(release_date) AS latest_release, arg_max(cpi, release_date) AS latest_cpi,
       count(*) FILTER (cpi <> earlier) AS revision_count, latest_cpi - first_cpi AS total_revision
FROM publications GROUP BY series_id, dates"""

METHOD_DRIFT = f"""
WITH {_VINTAGES_CTE}, marked AS (
    SELECT *, next_date IS NULL AS reloaded,
           first(cpi) OVER (PARTITION BY series_id, dates ORDER BY release_date) AS appended
    FROM vintages)
SELECT series_id, count(DISTINCT release_id) AS vintage_count, count(*) FILTER (reloaded) AS reload_rows,
       count(DISTINCT dates) - reload_rows AS leftover_keys,
       count(*) FILTER (reloaded AND cpi IS DISTINCT FROM appended) AS missed_revisions,
       max(abs(cpi - appended)) FILTER (reloaded) AS largest_miss
FROM marked GROUP BY series_id"""

VALUE_KNOWN_AT_PULL = f"""
WITH {_VINTAGES_CTE}, known AS (
    SELECT pull_id, max(source_vintage) AS source_vintage
    FROM cpi_pulls JOIN sound USING (series_id) WHERE release_date <= pull_date GROUP BY pull_id
), newest AS (
    SELECT series_id, source_vintage, max(dates) AS dates, arg_max(cpi, dates) AS cpi_then
    FROM vintages WHERE {_IS_VALID_PERIOD} AND cpi IS NOT NULL GROUP BY ALL
), today AS (SELECT series_id, dates, cpi AS cpi_now FROM vintages WHERE next_date IS NULL)
SELECT pull_id, series_id, source_vintage, dates, cpi_then, cpi_now
FROM cpi_pulls LEFT JOIN known USING (pull_id) LEFT JOIN newest USING (series_id, source_vintage)
LEFT JOIN today USING (series_id, dates)"""

KEY_VIOLATIONS = f"""
WITH {_VINTAGES_CTE}
SELECT release_id, dates, if(dates IS NULL, 'null_key', 'repeated_key') AS violation, count(*) AS line_count,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM lines GROUP BY release_id, dates HAVING dates IS NULL OR count(*) > 1"""

CATALOG_AUDIT = f"""
WITH {_VINTAGES_CTE}
SELECT release_id, series_id, release_date, count(line_no) AS line_count, line_count - count(cpi) AS null_values,
       min(dates) AS first_dates, max(dates) AS last_dates,
       CASE WHEN series_id IS NULL THEN 'not_in_catalog' WHEN line_count = 0 THEN 'no_rows'
            WHEN count(dates) < line_count THEN 'null_key'
            WHEN count(DISTINCT dates) < line_count THEN 'repeated_key' ELSE 'ok' END AS finding
FROM cpi_releases FULL JOIN lines USING (release_id) GROUP BY release_id, series_id, release_date"""

LINEAGE_AUDIT = f"""
WITH {_VINTAGES_CTE}, findings AS (
    SELECT kept.*, lines.cpi AS published,
           CASE WHEN source_vintage IS NULL THEN 'no_lineage'
                WHEN listed.release_id IS NULL THEN 'unknown_release'
                WHEN listed.release_id NOT IN (SELECT release_id FROM sound) THEN 'unsound_release'
                WHEN line_no IS NULL THEN 'key_absent'
                WHEN kept.cpi IS DISTINCT FROM lines.cpi THEN 'value_differs' END AS finding
    FROM cpi_store kept
    LEFT JOIN cpi_releases listed ON listed.series_id = kept.series_id AND release_date::VARCHAR = source_vintage
    LEFT JOIN lines ON lines.release_id = listed.release_id AND lines.dates = kept.dates)
SELECT DISTINCT series_id, dates, source_vintage, cpi AS stored_cpi,
       if(finding = 'value_differs', published, NULL) AS source_cpi, finding
FROM findings WHERE finding IS NOT NULL"""

STALE_SERIES = """
WITH available AS (SELECT * FROM cpi_releases WHERE release_date <= DATE '2025-02-15'), named AS (
    SELECT series_id, max(release_date) AS stored_release
    FROM cpi_releases JOIN cpi_store USING (series_id) WHERE release_date::VARCHAR = source_vintage GROUP BY ALL)
SELECT series_id, max(release_date) AS available_release, stored_release,
       count(release_date) FILTER (stored_release IS NULL OR release_date > stored_release) AS releases_behind,
       CASE WHEN series_id NOT IN (SELECT series_id FROM cpi_releases) THEN 'not_in_catalog'
            WHEN available_release IS NULL THEN 'not_released' WHEN stored_release IS NULL THEN 'never_loaded'
            WHEN stored_release < available_release THEN 'behind'
            WHEN stored_release = available_release THEN 'current' ELSE 'ahead' END AS freshness
FROM (SELECT series_id FROM cpi_store UNION SELECT series_id FROM cpi_releases)
LEFT JOIN available USING (series_id) LEFT JOIN named USING (series_id) GROUP BY series_id, stored_release"""

PERIOD_GAPS = f"""
WITH {_MONTHS_CTE}, calendar AS (
    SELECT series_id, unnest(range(min(month), max(month))) AS month
    FROM months WHERE cpi IS NOT NULL GROUP BY series_id
), uncovered AS (
    SELECT *, month - row_number() OVER (PARTITION BY series_id ORDER BY month) AS run
    FROM calendar LEFT JOIN months USING (series_id, month) WHERE cpi IS NULL)
SELECT series_id, {_format_period("min(month)")} AS gap_start, {_format_period("max(month)")} AS gap_end,
       count(*)::INT AS gap_months, count(dates)::INT AS null_rows
FROM uncovered GROUP BY series_id, run"""

INFLATION_RATES = f"""
WITH {_MONTHS_CTE}
SELECT this.series_id, this.dates, this.cpi, (this.cpi / month_ago.cpi - 1) * 100 AS monthly_percent,
       (this.cpi / year_ago.cpi - 1) * 100 AS yearly_percent
FROM positive this
LEFT JOIN positive month_ago ON month_ago.series_id = this.series_id AND month_ago.month = this.month - 1
LEFT JOIN positive year_ago ON year_ago.series_id = this.series_id AND year_ago.month = this.month - 12"""

TREND_FORECAST = f"""
WITH {_MONTHS_CTE}
SELECT series_id, count(*) AS point_count, exp(regr_slope(ln(cpi), month)) AS monthly_factor,
       {_format_period("max(month) + 1")} AS next_dates,
       exp(regr_intercept(ln(cpi), month) + regr_slope(ln(cpi), month) * (max(month) + 1)) AS forecast_cpi
FROM positive GROUP BY series_id HAVING count(*) >= 3"""

NORMALIZED_LINES = f"WITH {_VINTAGES_CTE} SELECT dates, cpi FROM lines"

CURRENT_VINTAGES = f"WITH {_SNAPSHOTS_CTE} SELECT * FROM new"

UNSEEN_MONTHS = f"{CURRENT_VINTAGES} ANTI JOIN cpi_store USING (series_id, dates)"

CREATED_TABLES = "SELECT 'cpi_inc' AS table_name, * FROM cpi_store"

STORED_IN_ORDER = "SELECT * FROM cpi_store ORDER BY series_id, dates"

STORED_TAILS = """
SELECT *, count(*) OVER (PARTITION BY series_id) AS series_rows FROM cpi_store
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY dates DESC) <= 5"""
