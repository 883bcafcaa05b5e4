"""Compare every query that has a SQL equivalent with DuckDB, on edge-case and empty datasets."""

import pytest

from tallyhouse.plans.complaints import queries as complaints
from tallyhouse.plans.complaints import sql as complaints_sql
from tallyhouse.plans.mortality import queries as mortality
from tallyhouse.plans.mortality import sql as mortality_sql
from tallyhouse.plans.prices import queries as prices
from tallyhouse.plans.prices import sql as prices_sql
from tallyhouse.plans.users import queries as users
from tallyhouse.plans.users import sql as users_sql
from tallyhouse.streaming import queries as streams
from tallyhouse.streaming import sql as streams_sql
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    complaints.arrest_coverage: complaints_sql.ARREST_COVERAGE,
    complaints.by_known_year: complaints_sql.COUNTS_BY_KNOWN_YEAR,
    complaints.by_year: complaints_sql.COUNTS_BY_YEAR,
    complaints.category_by_motive: complaints_sql.CATEGORY_BY_MOTIVE,
    complaints.checked_table: complaints_sql.STORED_COMPLAINTS,
    complaints.clean: complaints_sql.CLEANED_COMPLAINTS,
    complaints.cleaned_columns: complaints_sql.CLEANED_COLUMNS,
    complaints.coercion_losses: complaints_sql.COERCION_LOSSES,
    complaints.duplicate_conflicts: complaints_sql.DUPLICATE_CONFLICTS,
    complaints.event_times: complaints_sql.EVENT_TIMES,
    complaints.export_csv: complaints_sql.CSV_EXPORT,
    complaints.first_rows: complaints_sql.FIRST_ROWS,
    complaints.id_violations: complaints_sql.ID_VIOLATIONS,
    complaints.key_duplicates: complaints_sql.KEY_DUPLICATES,
    complaints.latest_per_id: complaints_sql.LATEST_PER_ID,
    complaints.linked_cases: complaints_sql.LINKED_CASES,
    complaints.missingness_drift: complaints_sql.MISSINGNESS_DRIFT,
    complaints.monthly_trend: complaints_sql.MONTHLY_TREND,
    complaints.null_ranking: complaints_sql.NULL_RANKING,
    complaints.numbered: complaints_sql.NUMBERED_COMPLAINTS,
    complaints.period_extremes: complaints_sql.PERIOD_MIN_MAX,
    complaints.precinct_top_offenses: complaints_sql.PRECINCT_TOP_OFFENSES,
    complaints.probe_columns: complaints_sql.PROBED_COLUMNS,
    complaints.profile_report: complaints_sql.COLUMN_PROFILE,
    complaints.quality_gate: complaints_sql.CHECK_RESULTS,
    complaints.quarantine: complaints_sql.QUARANTINED_ROWS,
    complaints.range_checks: complaints_sql.RANGE_CHECKS,
    complaints.search: complaints_sql.FIRST_MATCHES,
    complaints.shape: complaints_sql.SHAPE,
    complaints.top_values: complaints_sql.TOP_CATEGORIES,
    complaints.totals_check: complaints_sql.TOTALS_CHECK,
    complaints.trimmed: complaints_sql.TRIMMED_COMPLAINTS,
    mortality.browse: mortality_sql.UNFILTERED_PAGE,
    mortality.death_totals: mortality_sql.DEATH_TOTALS,
    mortality.export_csv: mortality_sql.CSV_EXPORT,
    mortality.export_json: mortality_sql.JSON_EXPORT,
    mortality.filter_facets: mortality_sql.FILTER_FACETS,
    mortality.leading_causes: mortality_sql.LEADING_CAUSES,
    mortality.list_page: mortality_sql.FILTERED_PAGE,
    mortality.list_requests: mortality_sql.RESOLVED_PAGES,
    mortality.lookup_requests: mortality_sql.LOOKED_UP_RECORDS,
    mortality.matching_records: mortality_sql.MATCHING_RECORDS,
    mortality.numeric_figures: mortality_sql.NUMERIC_MEASURES,
    mortality.publish: mortality_sql.NUMBERED_RECORDS,
    mortality.rate_outliers: mortality_sql.RATE_OUTLIERS,
    mortality.record_by_id: mortality_sql.RECORD_BY_ID,
    mortality.sex_labels: mortality_sql.SEX_LABELS,
    prices.archive_vintages: prices_sql.ARCHIVED_LINES,
    prices.asof_release: prices_sql.RELEASE_OF_PULL,
    prices.catalog_audit: prices_sql.CATALOG_AUDIT,
    prices.compare_vintages: prices_sql.VINTAGE_DIFFERENCES,
    prices.create_tables: prices_sql.CREATED_TABLES,
    prices.current_vintages: prices_sql.CURRENT_VINTAGES,
    prices.first_versus_latest: prices_sql.FIRST_VERSUS_LATEST,
    prices.inflation_rates: prices_sql.INFLATION_RATES,
    prices.initialize_tables: prices_sql.INITIAL_TABLES,
    prices.key_violations: prices_sql.KEY_VIOLATIONS,
    prices.lineage_audit: prices_sql.LINEAGE_AUDIT,
    prices.load_all_methods_tail: prices_sql.TAILS_BY_METHOD,
    prices.load_append: prices_sql.AFTER_APPEND,
    prices.load_by_method: prices_sql.TABLES_AFTER_COMMANDS,
    prices.load_journal: prices_sql.LOAD_JOURNAL,
    prices.load_preview: prices_sql.LOAD_PREVIEW,
    prices.load_truncate: prices_sql.AFTER_RELOAD,
    prices.load_upsert: prices_sql.AFTER_UPSERT,
    prices.method_drift: prices_sql.METHOD_DRIFT,
    prices.normalized_lines: prices_sql.NORMALIZED_LINES,
    prices.period_gaps: prices_sql.PERIOD_GAPS,
    prices.release_changes: prices_sql.RELEASE_CHANGES,
    prices.replace_whole_table: prices_sql.CURRENT_VINTAGES,
    prices.revision_history: prices_sql.REVISION_HISTORY,
    prices.show_ordered: prices_sql.ORDERED_LISTING,
    prices.stale_series: prices_sql.STALE_SERIES,
    prices.stored_in_order: prices_sql.STORED_IN_ORDER,
    prices.stored_tails: prices_sql.STORED_TAILS,
    prices.trend_forecast: prices_sql.TREND_FORECAST,
    prices.unseen_months: prices_sql.UNSEEN_MONTHS,
    prices.upsert_changed_only: prices_sql.AFTER_UPSERT_OF_CHANGES,
    prices.value_known_at_pull: prices_sql.VALUE_KNOWN_AT_PULL,
    streams.complaints_by_year: streams_sql.YEARLY_SUMMARY,
    streams.complaints_daily_quality: streams_sql.DAILY_QUALITY,
    streams.complaints_drop_repeats: streams_sql.DISTINCT_COMPLAINTS,
    streams.users_country_stats: streams_sql.SIGNUPS_BY_COUNTRY,
    streams.users_register: streams_sql.VALID_SIGNUPS,
    users.average_age: users_sql.AVERAGE_AGE,
    users.country_profile: users_sql.COUNTRY_PROFILE,
    users.export_json: users_sql.STORED_USERS,
    users.incomplete_users: users_sql.INCOMPLETE_USERS,
    users.largest_countries: users_sql.TOP_COUNTRIES,
    users.register: users_sql.USERS_AFTER_SIGNUPS,
    users.rejected_requests: users_sql.REJECTED_REQUESTS,
    users.repeated_names: users_sql.DUPLICATE_NAMES,
    users.stats: users_sql.USER_STATS,
    users.total_users: users_sql.TOTAL_USERS,
}

QUERIES_REQUIRING_RELEASE = (
    prices.initialize_tables,
    prices.load_all_methods_tail,
    prices.load_append,
    prices.load_from_files,
    prices.load_truncate,
    prices.load_upsert,
    prices.upsert_changed_only,
)


def label(query):
    return f"{query.__module__.split('.')[-2]}.{query.__name__}"


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=label)
def test_matches_sql_on_edge_case_data(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)


@pytest.mark.parametrize(
    "query",
    [query for query in SQL_BY_QUERY if query not in QUERIES_REQUIRING_RELEASE],
    ids=label,
)
def test_matches_sql_on_empty_data(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), SQL_BY_QUERY[query], empty_dir)


@pytest.mark.parametrize("query", QUERIES_REQUIRING_RELEASE, ids=label)
def test_loads_fail_without_any_release(spark, empty_dir, query):
    with pytest.raises(ValueError, match="no series has a release"):
        query(spark, empty_dir)


def test_backfill_with_restart(spark, data_dir):
    df = prices.backfill_with_restart(spark, data_dir)
    assert df.filter("loaded_at IS NULL").isEmpty()
    assert_matches_sql(df.drop("loaded_at"), prices_sql.BACKFILLED_VALUES, data_dir)
