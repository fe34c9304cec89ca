"""Serving-layer queries: listings, lookups, statistics and the dashboard.

By default, queries read the current expense and company tables. With ``snapshot``, they read the
data mart and its precomputed statistics as written by the last load or rebuild.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trimestra.functions.numbers import zero_if_null
from trimestra.functions.text import (
    format_currency,
    format_period,
    format_plain_amount,
    format_tooltip_amount,
)
from trimestra.jobs.warehouse import read_mart
from trimestra.operators import listing, served
from trimestra.operators.dashboard import DASHBOARD_PAGE_SIZE, build_dashboard_panels
from trimestra.operators.listing import DEFAULT_PAGE_SIZE
from trimestra.operators.saved_searches import run_saved_searches
from trimestra.schemas import EXPENSE_KEY
from trimestra.sinks.text_files import write_json_lines
from trimestra.sources.tables import read_expenses, read_table, read_warehouse
from trimestra.storage import resolve_output_folder

# Default search patterns. Together they exercise matching on names, ids and tax ids.
EXAMPLE_SEARCH = "^(Bor|Vel)|S[./]A|77$"
EXAMPLE_LISTING_SEARCH = "Sa.de|477"


def _load_mart(spark: SparkSession, data_dir: str, snapshot: bool) -> served.ServedMart:
    if snapshot:
        return served.ServedMart.from_mart(read_mart(spark, data_dir))
    return served.ServedMart.from_warehouse(*read_warehouse(spark, data_dir))


def search_mart(
    spark: SparkSession,
    data_dir: str,
    q: str = EXAMPLE_SEARCH,
    literal: bool = False,
    snapshot: bool = False,
) -> DataFrame:
    """Return the served rows whose name, id or tax id matches ``q``, with the matched field.

    ``q`` is a regular expression unless ``literal`` is set. Name matching is case-insensitive.
    """
    mart = _load_mart(spark, data_dir, snapshot)
    return listing.search_rows(mart, re.escape(q) if literal else q)


def list_page(
    spark: SparkSession,
    data_dir: str,
    q: str = EXAMPLE_LISTING_SEARCH,
    page: int = 2,
    page_size: int = DEFAULT_PAGE_SIZE,
    snapshot: bool = False,
) -> DataFrame:
    """Return one page of the served rows that match a regex, with the total match count.

    There is one row per company and quarter, ordered by id, year and quarter. A page number or
    page size below 1 is rejected.
    """
    mart = _load_mart(spark, data_dir, snapshot)
    return listing.get_listing_page(mart, q, page, page_size)


def list_page_envelope(
    spark: SparkSession,
    data_dir: str,
    q: str = "",
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    snapshot: bool = False,
) -> DataFrame:
    """Return a single-row listing response: page, total, page count and an array of records."""
    mart = _load_mart(spark, data_dir, snapshot)
    return listing.build_listing_envelope(mart, q, page, page_size)


def saved_search_pages(
    spark: SparkSession, data_dir: str, snapshot: bool = False
) -> DataFrame:
    """Return the requested page, total match count and page count for each saved search.

    Search terms are matched literally, not as regular expressions. A page number or page size
    below 1 yields a null result.
    """
    mart = _load_mart(spark, data_dir, snapshot)
    return run_saved_searches(read_table(spark, data_dir, "saved_searches"), mart)


def paginate_mart(
    spark: SparkSession,
    data_dir: str,
    page_size: int = DEFAULT_PAGE_SIZE,
    snapshot: bool = False,
) -> DataFrame:
    """Assign a row number and page number to each served row, so all pages are precomputed."""
    mart = _load_mart(spark, data_dir, snapshot)
    return listing.paginate_served_rows(mart, page_size)


def page_totals_by_name(
    spark: SparkSession,
    data_dir: str,
    page_size: int = DASHBOARD_PAGE_SIZE,
    snapshot: bool = False,
) -> DataFrame:
    """Aggregate expenses by page and legal name for the dashboard's pie chart."""
    mart = _load_mart(spark, data_dir, snapshot)
    return listing.aggregate_by_page_and_name(
        listing.paginate_served_rows(mart, page_size)
    )


def entity_summary(
    spark: SparkSession, data_dir: str, snapshot: bool = False
) -> DataFrame:
    """Return the company's name, state and total expenses for each logged summary request.

    Requests are deduplicated, and requests for unknown companies are dropped.
    """
    mart = _load_mart(spark, data_dir, snapshot)
    requests = read_table(spark, data_dir, "lookup_requests")
    summaries = served.get_company_summaries(
        mart.among(served.filter_requests_by_route(requests, "summary"))
    )
    return served.join_request_responses(requests, "summary", summaries)


def entity_history(
    spark: SparkSession, data_dir: str, snapshot: bool = False
) -> DataFrame:
    """Return quarterly expenses, mean and standard deviation for each logged history request.

    Requests are deduplicated, and requests for unknown companies are dropped.
    """
    mart = _load_mart(spark, data_dir, snapshot)
    requests = read_table(spark, data_dir, "lookup_requests")
    histories = served.get_company_histories(
        mart.among(served.filter_requests_by_route(requests, "history"))
    )
    return served.join_request_responses(requests, "history", histories)


def company_summary(
    spark: SparkSession, data_dir: str, company: int, snapshot: bool = False
) -> DataFrame:
    """Return one company's name, state and total expenses, or no rows if it is unknown."""
    mart = _load_mart(spark, data_dir, snapshot)
    return served.get_company_summaries(mart.only(company))


def company_history(
    spark: SparkSession, data_dir: str, company: int, snapshot: bool = False
) -> DataFrame:
    """Return one company's expenses ordered by period, with their mean and standard deviation.

    The result is empty if the company is unknown.
    """
    mart = _load_mart(spark, data_dir, snapshot)
    histories = served.get_company_histories(mart.only(company))
    return histories.orderBy("ano", "trimestre")


def top_growth_keep_zero(
    spark: SparkSession, data_dir: str, k: int = 5, snapshot: bool = False
) -> DataFrame:
    """Return the top ``k`` companies by unrounded growth; a zero baseline counts as 0% growth."""
    mart = _load_mart(spark, data_dir, snapshot)
    return served.get_served_top_growth(mart.profiles(), k)


def top_states_row_weighted(
    spark: SparkSession, data_dir: str, k: int = 5, snapshot: bool = False
) -> DataFrame:
    """Return the top ``k`` states by total expenses, as reported by the serving layer.

    Totals are inflated because each company's total is counted once per quarter.
    """
    mart = _load_mart(spark, data_dir, snapshot)
    return served.get_served_top_states(mart.profiles(), k)


def above_mean_score(
    spark: SparkSession, data_dir: str, min_quarters: int = 2, snapshot: bool = False
) -> DataFrame:
    """Score the companies with above-mean expenses in at least ``min_quarters`` quarters.

    The serving layer reports a score instead of a rank: 1,000 points for each quarter above the
    mean, plus the company's total expenses.
    """
    mart = _load_mart(spark, data_dir, snapshot)
    return served.score_high_spenders(mart, min_quarters)


def dashboard_feed(
    spark: SparkSession,
    data_dir: str,
    q: str = "",
    page: int = 2,
    snapshot: bool = False,
) -> DataFrame:
    """Return the values and captions for the dashboard's pie, state and growth panels.

    The pie chart covers one page of the rows that match ``q``; the other two cover all served rows.
    """
    mart = _load_mart(spark, data_dir, snapshot)
    return build_dashboard_panels(mart, q, page)


def export_json_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot: bool = False,
) -> DataFrame:
    """Export all listing records as JSON Lines and return the written records."""
    output_path = f"{resolve_output_folder(spark, out_dir, 'json')}/listing_records"
    mart = _load_mart(spark, data_dir, snapshot)
    records = listing.listing_records(mart.expenses, mart.profiles())
    return write_json_lines(records, listing.LISTING_FIELD_MAP, output_path)


def format_report_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the amount and period of each stored expense for display in reports."""
    amount = zero_if_null(col("valor_despesas"))
    return read_expenses(spark, data_dir).select(
        *EXPENSE_KEY,
        format_currency(amount).alias("currency_text"),
        format_tooltip_amount(amount).alias("tooltip_text"),
        format_plain_amount(amount).alias("plain_text"),
        format_period(col("ano"), col("trimestre")).alias("period_text"),
    )
