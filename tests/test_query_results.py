"""Compare every query with an exact result against its SQL or brute-force reference."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from tests import brute_force
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings, run_duckdb_sql
from trimestra.plans import (
    analytics,
    analytics_sql,
    deliveries,
    exports,
    ingestion,
    ledger,
    ledger_sql,
    registry,
    registry_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)

SQL_REFERENCES = {
    ledger.clean_ledger: ledger_sql.CLEAN_LEDGER,
    ledger.consolidate_ledger: ledger_sql.CONSOLIDATE_LEDGER,
    ledger.name_conflicts: ledger_sql.NAME_CONFLICTS,
    ledger.repair_names_across_files: ledger_sql.REPAIR_NAMES_ACROSS_FILES,
    ledger.check_declared_periods: ledger_sql.CHECK_DECLARED_PERIODS,
    ledger.amount_format_audit: ledger_sql.AMOUNT_FORMAT_AUDIT,
    ledger.ledger_quality_report: ledger_sql.LEDGER_QUALITY_REPORT,
    ledger.balance_continuity: ledger_sql.BALANCE_CONTINUITY,
    ledger.recover_ids_by_tax_id: ledger_sql.RECOVER_IDS_BY_TAX_ID,
    ledger.approx_heavy_filers: ledger_sql.HEAVY_FILERS,
    registry.clean_registry: registry_sql.CLEAN_REGISTRY,
    registry.validate_tax_ids: registry_sql.VALIDATE_TAX_IDS,
    registry.superseded_registrations: registry_sql.SUPERSEDED_REGISTRATIONS,
    registry.entity_lineage_groups: registry_sql.ENTITY_LINEAGE_GROUPS,
    warehouse.primary_key_violations: warehouse_sql.PRIMARY_KEY_VIOLATIONS,
    warehouse.foreign_key_violations: warehouse_sql.FOREIGN_KEY_VIOLATIONS,
    warehouse.load_typed_expenses: warehouse_sql.LOAD_TYPED_EXPENSES,
    warehouse.load_typed_registry: warehouse_sql.LOAD_TYPED_REGISTRY,
    warehouse.add_placeholder_entities: warehouse_sql.ADD_PLACEHOLDER_ENTITIES,
    warehouse.load_warehouse: warehouse_sql.LOAD_WAREHOUSE,
    warehouse.build_mart: warehouse_sql.SELECT_HISTORY_MART,
    warehouse.delivery_round_trip: warehouse_sql.LOAD_WAREHOUSE,
    exports.mart_export_round_trip: warehouse_sql.RELOADED_MART_EXPORT,
    warehouse.expenses_with_registry: warehouse_sql.EXPENSES_WITH_REGISTRY,
    warehouse.stats_with_registry: warehouse_sql.STATS_WITH_REGISTRY,
    warehouse.upsert_quarterly_expenses: warehouse_sql.UPSERT_QUARTERLY_EXPENSES,
    warehouse.upsert_registry: warehouse_sql.UPSERT_REGISTRY,
    warehouse.reload_filed_quarters: warehouse_sql.RELOAD_FILED_QUARTERS,
    analytics.top_growth: analytics_sql.TOP_GROWTH,
    analytics.entity_endpoints: analytics_sql.ENTITY_ENDPOINTS,
    analytics.top_growth_per_state: analytics_sql.TOP_GROWTH_PER_STATE,
    analytics.growth_common_endpoints: analytics_sql.GROWTH_COMMON_ENDPOINTS,
    analytics.quarter_over_quarter_growth: analytics_sql.QUARTER_OVER_QUARTER_GROWTH,
    analytics.expense_trend_fit: analytics_sql.EXPENSE_TREND_FIT,
    analytics.state_totals: analytics_sql.STATE_TOTALS,
    analytics.top_states: analytics_sql.TOP_STATES,
    analytics.state_category_rollup: analytics_sql.STATE_CATEGORY_ROLLUP,
    analytics.flag_above_mean: analytics_sql.FLAG_ABOVE_MEAN,
    analytics.above_mean_ranking: analytics_sql.ABOVE_MEAN_RANKING,
    analytics.above_mean_streaks: analytics_sql.ABOVE_MEAN_STREAKS,
    analytics.clipped_mean_threshold: analytics_sql.CLIPPED_MEAN_THRESHOLD,
    analytics.latest_quarters_side_by_side: analytics_sql.LATEST_QUARTERS_SIDE_BY_SIDE,
    analytics.filing_gaps: analytics_sql.FILING_GAPS,
    analytics.expense_outliers: analytics_sql.EXPENSE_OUTLIERS,
    serving.search_mart: serving_sql.SEARCH_MART,
    serving.list_page: serving_sql.LIST_PAGE,
    serving.list_page_envelope: serving_sql.LIST_PAGE_ENVELOPE,
    serving.saved_search_pages: serving_sql.SAVED_SEARCH_PAGES,
    serving.paginate_mart: serving_sql.PAGINATE_MART,
    serving.page_totals_by_name: serving_sql.PAGE_TOTALS_BY_NAME,
    serving.entity_summary: serving_sql.ENTITY_SUMMARY,
    serving.entity_history: serving_sql.ENTITY_HISTORY,
    serving.top_growth_keep_zero: serving_sql.TOP_GROWTH_KEEP_ZERO,
    serving.top_states_row_weighted: serving_sql.TOP_STATES_ROW_WEIGHTED,
    serving.above_mean_score: serving_sql.ABOVE_MEAN_SCORE,
    serving.dashboard_feed: serving_sql.DASHBOARD_FEED,
    serving.format_report_amounts: serving_sql.FORMAT_REPORT_AMOUNTS,
    streams.stream_consolidate_ledger: streams_sql.STREAM_CONSOLIDATE_LEDGER,
    streams.stream_filing_arrivals: streams_sql.STREAM_FILING_ARRIVALS,
    streams.stream_registry_latest: streams_sql.STREAM_REGISTRY_LATEST,
    streams.stream_state_totals: streams_sql.STREAM_STATE_TOTALS,
    streams.stream_dedup_staged: streams_sql.STREAM_DEDUP_STAGED,
    serving.export_json_records: serving_sql.LISTING_RECORDS,
}

BRUTE_FORCE_QUERIES = [
    ingestion.extract_listing_links,
    ingestion.select_latest_archives,
    ingestion.scan_archive_lines,
    ingestion.archive_scan_errors,
    ingestion.archive_layout_report,
    ingestion.ingest_latest_quarters,
    ingestion.backfill_archives,
    ingestion.scan_registry_csv,
    ingestion.ingest_registry_files,
    ingestion.scan_sniffed_csv,
    ingestion.load_mart_export,
    ingestion.refresh_mart_from_archives,
    deliveries.load_csv_files,
    deliveries.track_restatements,
    deliveries.company_version_history,
    exports.listing_from_exports,
    exports.lookups_from_exports,
    exports.above_mean_from_exports,
    streams.stream_archive_ingest,
]

# Free-text columns are excluded from the comparison; other tests check their content.
FREE_TEXT_COLUMNS = ["detail", "json_record"]

# Starting a stream briefly changes the session config, so streams run one at a time.
STREAM_LOCK = Lock()

parametrize_queries = pytest.mark.parametrize(
    "query", [*SQL_REFERENCES, *BRUTE_FORCE_QUERIES], ids=lambda query: query.__name__
)


def check(spark, query, data_dir):
    if query in SQL_REFERENCES:
        expected = run_duckdb_sql(data_dir, SQL_REFERENCES[query])
    else:
        expected = getattr(brute_force, query.__name__)(data_dir)
    with STREAM_LOCK if query.__module__ == streams.__name__ else nullcontext():
        result_df = query(spark, data_dir)
    assert_same_rows(result_df.drop(*FREE_TEXT_COLUMNS), expected)
    return expected


def run_selected_checks(request, spark, data_dir):
    """Run the checks for the selected tests that use this fixture and return completed futures.

    Checks run concurrently because each spends most of its time waiting.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(check, spark, query, data_dir) for query in queries}


@pytest.fixture(scope="module")
def sample_checks(request, spark, sample_dir):
    return run_selected_checks(request, spark, sample_dir)


@pytest.fixture(scope="module")
def odd_checks(request, spark, odd_dir):
    with settings(spark, LARGE_DATA_CONF):
        return run_selected_checks(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty_checks(request, spark, empty_dir):
    return run_selected_checks(request, spark, empty_dir)


@parametrize_queries
def test_matches_reference_on_sample_tables(sample_checks, query):
    assert sample_checks[
        query
    ].result(), "the tables give this query no rows to compare"


@parametrize_queries
def test_matches_reference_on_edge_cases_with_large_data_conf(odd_checks, query):
    assert odd_checks[query].result(), "the tables give this query no rows to compare"


@parametrize_queries
def test_matches_reference_on_empty_tables(empty_checks, query):
    empty_checks[query].result()
