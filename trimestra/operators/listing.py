"""Search and pagination for the serving layer."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from trimestra.functions.numbers import zero_if_null
from trimestra.operators.companies import placeholder_details
from trimestra.operators.ordering import (
    MAX_SHALLOW_PAGE_ROWS,
    validate_pagination,
    get_page,
    with_pagination,
)
from trimestra.operators.served import SERVED_DETAIL_COLUMNS, ServedMart
from trimestra.schemas import EXPENSE_SORT_COLUMNS
from trimestra.storage import cache_or_materialize, materialize

DEFAULT_PAGE_SIZE = 50

# Maps each JSON key of a listing record to its source column, in output order.
LISTING_FIELD_MAP = {
    "RegistroANS": "registro_ans",
    "RazaoSocial": "razao_social",
    "CNPJ": "cnpj",
    "UF": "uf",
    "Ano": "ano",
    "Trimestre": "trimestre",
    "ValorDespesas": "valor_despesas",
    "TotalDespesas": "total_despesas",
}

_ESCAPE_CLASS_OR_ANCHOR_PATTERN = re.compile(
    r"(\\.|\[\^?\]?(?:\\.|[^\\\]])*\])|\$", re.DOTALL
)


def searchable_fields() -> dict[str, Column]:
    """Return the searchable company fields, in match priority order."""
    return {
        "name": lower("razao_social"),
        "id": col("registro_ans").cast("string"),
        "cnpj": col("cnpj"),
    }


def matched_field(q: str | None) -> Column:
    """Return the name of the first of ``searchable_fields`` that matches the regex ``q``, or null.

    ``q`` is lowercased first. An empty query matches every company.
    """
    if not q:
        return lit("name")
    # In Java, $ also matches before a trailing line break, and . excludes more than just newline.
    pattern = "(?d)" + _ESCAPE_CLASS_OR_ANCHOR_PATTERN.sub(
        lambda match: match[1] or r"\z", q.lower()
    )
    return coalesce(
        *(
            when(field.rlike(pattern), name)
            for name, field in searchable_fields().items()
        )
    )


def _filter_matching_companies(mart: ServedMart, q: str | None) -> DataFrame:
    """Return the visible and placeholder companies matching ``q``, with the field in ``matched_on``.

    Both inputs are filtered before the join, so only matching rows are shuffled.
    """

    def filter_matches(companies: DataFrame) -> DataFrame:
        matched_on = matched_field(q).alias("matched_on")
        candidates = companies.select(
            "registro_ans", *SERVED_DETAIL_COLUMNS, matched_on
        )
        return candidates.dropna(subset=["razao_social", "matched_on"])

    placeholders = (
        mart.expenses.select("registro_ans")
        .distinct()
        .withColumns(placeholder_details())
    )
    unlisted_matches = filter_matches(placeholders).join(
        mart.companies, "registro_ans", "left_anti"
    )
    return filter_matches(mart.companies).union(unlisted_matches)


def search_rows(mart: ServedMart, q: str | None) -> DataFrame:
    """Return all served rows whose company matches ``q``, with the field in ``matched_on``."""
    return mart.expenses.join(
        materialize(_filter_matching_companies(mart, q)), "registro_ans"
    ).select(
        "registro_ans",
        *SERVED_DETAIL_COLUMNS,
        "ano",
        "trimestre",
        "valor_despesas",
        "matched_on"
    )


def listing_records(expenses: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join expenses to company profiles and select the ``LISTING_FIELD_MAP`` columns."""
    return expenses.join(profiles, "registro_ans").select(*LISTING_FIELD_MAP.values())


def get_records_page(
    expenses: DataFrame, profiles: DataFrame, page: int, page_size: int
) -> DataFrame:
    """Return one page of the ``listing_records`` output."""
    if 0 < page * page_size <= MAX_SHALLOW_PAGE_ROWS:
        # Every company has at least one row, so companies past this limit cannot be on the page.
        profiles = profiles.orderBy("registro_ans").limit(page * page_size)
    sort_columns = [*EXPENSE_SORT_COLUMNS, "valor_despesas"]
    return get_page(listing_records(expenses, profiles), sort_columns, page, page_size)


def _search_page(
    mart: ServedMart, q: str | None, page: int, page_size: int
) -> tuple[DataFrame, Column]:
    """Return one page of matching listing records and the total match count."""
    validate_pagination(page, page_size)
    if q:
        mart = mart.among(_filter_matching_companies(mart, q))
    stat_columns = ["total_despesas", "amount_count"]
    matches = cache_or_materialize(
        mart.profiles().select("registro_ans", *SERVED_DETAIL_COLUMNS, *stat_columns)
    )
    total = matches.agg(zero_if_null(F.sum("amount_count"))).scalar()
    return get_records_page(mart.expenses, matches, page, page_size), total


def get_listing_page(
    mart: ServedMart,
    q: str | None = None,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of rows matching ``q``, each with ``page``, ``page_size`` and ``total``."""
    records, total = _search_page(mart, q, page, page_size)
    pagination_columns = {
        "page": lit(page),
        "page_size": lit(page_size),
        "total": total,
    }
    return records.withColumns(pagination_columns).select(
        *pagination_columns, *records.columns
    )


def build_listing_envelope(
    mart: ServedMart,
    q: str | None = None,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the ``get_listing_page`` result as a single row with the records in ``data``.

    An empty page still reports the total.
    """
    records, total = _search_page(mart, q, page, page_size)
    sortable_record = struct(
        *EXPENSE_SORT_COLUMNS, struct(*records.columns).alias("record")
    )
    data = sort_array(collect_list(sortable_record))["record"].alias("data")
    return records.agg(data).select(
        lit(page).alias("page"),
        lit(page_size).alias("page_size"),
        total.alias("total"),
        ceil(total / page_size).alias("total_pages"),
        "data",
    )


def paginate_served_rows(
    mart: ServedMart, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return all served rows with row and page numbers assigned in listing order."""
    return with_pagination(mart.named(mart.expenses), EXPENSE_SORT_COLUMNS, page_size)


def aggregate_by_page_and_name(
    paginated_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Sum expenses and count rows per page and legal name, plus any extra ``aggregates``."""
    total = F.sum("valor_despesas").alias("valor_despesas")
    count = F.count("*").alias("row_count")
    return paginated_df.groupBy("page", "razao_social").agg(total, count, *aggregates)
