"""Batch execution of listing searches.

Each page is located using cumulative row counts, first per partition, then per company, then per
row, so only the rows of the few companies on that page are sorted. A term that matches everything
costs only one count per partition. For loaded exports, each row is treated as a separate company.
"""

from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    isnotnull,
    lit,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    substring,
)

from trimestra.operators.exported import EXPORT_ORDER, display_state
from trimestra.operators.listing import (
    DEFAULT_PAGE_SIZE,
    LISTING_FIELD_MAP,
    searchable_fields,
)
from trimestra.operators.ordering import sort_into_partitions
from trimestra.operators.served import ServedMart
from trimestra.storage import cache_or_materialize

# Up to this many distinct terms are matched as literals; larger sets use an n-gram join.
MAX_DIRECT_TERMS = 256
_NGRAM_LENGTH = 3
_ROWS_PER_BLOCK = 64
_TERM_PARTITION_KEY = ["term", "slice_no"]
_SEARCH_COLUMNS = ["name", "id", "cnpj"]


def _contains_term(term: Column) -> Column:
    return reduce(or_, (col(col_name).contains(term) for col_name in _SEARCH_COLUMNS))


def _match_search_terms(
    companies: DataFrame, requests: DataFrame, max_direct_terms: int
) -> DataFrame:
    """Return one row per company and requested ``term`` found in any of its search columns."""
    terms = requests.select("term").distinct()
    collected_terms = [term for (term,) in terms.limit(max_direct_terms + 1).collect()]
    if len(collected_terms) <= max_direct_terms:
        matched_terms = F.filter(
            lit(collected_terms).cast("array<string>"), _contains_term
        )
        return companies.withColumn("term", explode(matched_terms))
    # Find candidates by n-gram: a term can only match text that contains its prefix.
    ngrams = (
        regexp_extract_all(
            concat_ws(" ", *_SEARCH_COLUMNS), lit(f"(?s)(?=(.{{{length}}}))"), 1
        )
        for length in range(_NGRAM_LENGTH + 1)
    )
    return (
        companies.withColumn("gram", explode(array_distinct(concat(*ngrams))))
        .join(terms.withColumn("gram", substring("term", 1, _NGRAM_LENGTH)), "gram")
        .filter(_contains_term(col("term")))
    )


def _preceding_row_count(window: WindowSpec) -> Column:
    return F.sum("row_count").over(window) - col("row_count")


def _explode_range_to_blocks(start: str, end: str) -> Column:
    """Generate one row per block overlapping the range of match offsets ``[start, end)``."""
    return expr(
        f"explode(sequence({start} div {_ROWS_PER_BLOCK}, ({end} - 1) div {_ROWS_PER_BLOCK}))"
    )


def _join_requests_to_companies(
    requests: DataFrame, partition_counts: DataFrame, matches: DataFrame
) -> DataFrame:
    """Join each request to the companies on its page, with each company's preceding match count.

    The range join is binned by blocks of match offsets, which avoids pairing every request for a
    popular term with every company that matches it.
    """
    start = "greatest(skipped, rows_before)"
    end = "least(page_end, rows_before + row_count)"
    request_partitions = requests.join(partition_counts, "term").filter(
        f"{start} < {end}"
    )
    partition_window = Window.partitionBy(_TERM_PARTITION_KEY).orderBy("place")
    company_blocks = (
        matches.join(
            request_partitions.select(*_TERM_PARTITION_KEY, "rows_before").distinct(),
            _TERM_PARTITION_KEY,
        )
        .withColumn(
            "rows_before", col("rows_before") + _preceding_row_count(partition_window)
        )
        .withColumn(
            "block", _explode_range_to_blocks("rows_before", "rows_before + row_count")
        )
    )
    page_blocks = request_partitions.select(
        *requests.columns,
        "slice_no",
        _explode_range_to_blocks(start, end).alias("block"),
    )
    is_first_shared_block = f"{start} < {end} AND block = {start} div {_ROWS_PER_BLOCK}"
    return company_blocks.join(page_blocks, [*_TERM_PARTITION_KEY, "block"]).filter(
        is_first_shared_block
    )


def _build_page_rows(companies: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return ``search_id`` and ``page_rows`` for each request with a non-empty page."""
    company_window = Window.partitionBy("registro_ans", "search_id").orderBy(
        *expenses.columns
    )
    return (
        companies.join(expenses, "registro_ans")
        .withColumn("row_no", col("rows_before") + row_number().over(company_window))
        .filter("row_no > skipped AND row_no <= page_end")
        .groupBy("search_id")
        .agg(sort_array(collect_list(struct(*expenses.columns))).alias("page_rows"))
    )


def _execute_searches(
    searches: DataFrame,
    companies: DataFrame,
    build_pages: Callable[[DataFrame], DataFrame],
    max_direct_terms: int,
) -> DataFrame:
    """Run searches against ``companies``, using ``build_pages`` to collect each page's rows.

    ``companies`` must be the output of ``sort_into_partitions``.
    """
    searches = searches.fillna(
        {"q": "", "page": 1, "page_size": DEFAULT_PAGE_SIZE}
    ).withColumn(
        "term", expr("CASE WHEN page >= 1 AND page_size >= 1 THEN lower(q) END")
    )
    requests = searches.filter(isnotnull("term")).selectExpr(
        "search_id",
        "term",
        "(bigint(page) - 1) * page_size AS skipped",
        "bigint(page) * page_size AS page_end",
    )
    matches = _match_search_terms(companies, requests, max_direct_terms)
    partition_counts = cache_or_materialize(
        matches.groupBy(_TERM_PARTITION_KEY)
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn(
            "rows_before",
            _preceding_row_count(Window.partitionBy("term").orderBy("slice_no")),
        )
    )
    totals = partition_counts.groupBy("term").agg(F.sum("row_count").alias("total"))
    pages = build_pages(
        _join_requests_to_companies(requests, partition_counts, matches)
    )
    return (
        searches.join(totals, "term", "left")
        .join(pages, "search_id", "left")
        .withColumn("total", expr("nvl2(term, coalesce(total, 0), NULL)"))
        .selectExpr(
            "search_id",
            "page",
            "page_size",
            "total",
            "(total + page_size - 1) div greatest(page_size, 1) AS total_pages",
            "nvl2(term, coalesce(page_rows, array()), NULL) AS page_rows",
        )
    )


def run_saved_searches(
    searches: DataFrame, mart: ServedMart, max_direct_terms: int = MAX_DIRECT_TERMS
) -> DataFrame:
    """Return the total match count, page count and requested page of rows for each search.

    All three are null if the page or page size is less than 1. Terms are lowercased and matched
    as literal substrings. A null or empty term matches every row.
    """
    searchable_df = mart.profiles().withColumns(searchable_fields())
    companies = sort_into_partitions(
        searchable_df.selectExpr(
            "registro_ans", "amount_count AS row_count", *_SEARCH_COLUMNS
        ),
        ["registro_ans"],
    )
    build_pages = partial(_build_page_rows, expenses=mart.expenses)
    return _execute_searches(searches, companies, build_pages, max_direct_terms)


def run_export_searches(searches: DataFrame, export_df: DataFrame) -> DataFrame:
    """Search loaded exports like ``run_saved_searches``, with full listing records in ``data``."""

    def build_pages(page_matches: DataFrame) -> DataFrame:
        records = sort_array(collect_list(struct("rows_before", "record")))["record"]
        return page_matches.groupBy("search_id").agg(records.alias("page_rows"))

    derived_columns = {
        "record": struct(*LISTING_FIELD_MAP.values()),
        "row_count": lit(1),
    } | searchable_fields()
    searchable_df = export_df.withColumn("uf", display_state()).withColumns(
        derived_columns
    )
    sorted_df = sort_into_partitions(
        searchable_df.select(*EXPORT_ORDER, *derived_columns), EXPORT_ORDER
    )
    results = _execute_searches(searches, sorted_df, build_pages, MAX_DIRECT_TERMS)
    return results.withColumnRenamed("page_rows", "data")
