"""Build the data and captions for the dashboard's three panels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, format_string, lit, struct

from trimestra.functions.measures import growth_percent
from trimestra.functions.numbers import zero_if_null
from trimestra.functions.text import (
    UNKNOWN_COMPANY,
    fill_blank_name,
    format_plain_amount,
    format_tooltip_amount,
)
from trimestra.operators.columns import union_batches
from trimestra.operators.exported import EXPORT_ORDER, get_export_endpoints
from trimestra.operators.growth import GROWTH_COL
from trimestra.operators.listing import (
    matched_field,
    get_records_page,
    aggregate_by_page_and_name,
)
from trimestra.operators.ordering import top_k_order, add_item_numbers, get_page
from trimestra.operators.served import (
    SERVED_DETAIL_COLUMNS,
    ServedMart,
    growth_sort_order,
    get_served_top_growth,
    get_served_top_states,
)
from trimestra.schemas import EXPENSE_SORT_COLUMNS
from trimestra.storage import materialize

DASHBOARD_PAGE_SIZE = 15


def _build_panel(
    name: str, items: DataFrame, label: Column, value_column: str, caption: Column
) -> DataFrame:
    return items.select(
        lit(name).alias("panel"),
        "item_no",
        label.alias("label"),
        col(value_column).cast("double").alias("figure"),
        caption.cast("string").alias("caption"),
    )


def _build_pie_panel(records: DataFrame, sort_columns: list[str]) -> DataFrame:
    first_row = F.min(struct(*sort_columns)).alias("first_row")
    totals_by_name = aggregate_by_page_and_name(
        records.withColumn("page", lit(1)), first_row
    )
    label = col("razao_social")
    caption = concat(label, lit(": "), format_tooltip_amount(col("valor_despesas")))
    return _build_panel(
        "pie",
        add_item_numbers(totals_by_name, ["first_row"]),
        label,
        "valor_despesas",
        caption,
    )


def _build_states_panel(profiles: DataFrame) -> DataFrame:
    items = add_item_numbers(
        get_served_top_states(profiles), top_k_order("total_despesas_uf", "uf")
    )
    return _build_panel("states", items, col("uf"), "total_despesas_uf", lit(None))


def _build_growth_panel(profiles: DataFrame) -> DataFrame:
    items = add_item_numbers(get_served_top_growth(profiles), growth_sort_order())
    label = fill_blank_name(col("razao_social"), UNKNOWN_COMPANY)
    rounded_growth = growth_percent(
        col("valordespesas_inicial"), col("valordespesas_final")
    )
    caption = format_string(
        "%s. %s - %s",
        "item_no",
        label,
        format_plain_amount(zero_if_null(rounded_growth)),
    )
    return _build_panel("growth", items, label, GROWTH_COL, caption)


def build_dashboard_panels(
    mart: ServedMart, q: str | None = None, page: int = 1
) -> DataFrame:
    """Return the items for one listing page's pie chart, the state bars and the growth list."""
    metric_columns = ["total_despesas", "amount_count", "first_row", "last_row"]
    profiles = materialize(
        mart.profiles().select("registro_ans", *SERVED_DETAIL_COLUMNS, *metric_columns)
    )
    matches = profiles.filter(matched_field(q).isNotNull())
    records = get_records_page(mart.expenses, matches, page, DASHBOARD_PAGE_SIZE)
    pie_panel = _build_pie_panel(records, EXPENSE_SORT_COLUMNS)
    return union_batches(
        [pie_panel, _build_states_panel(profiles), _build_growth_panel(profiles)]
    )


def build_export_panels(
    df: DataFrame, q: str | None = None, page: int = 1
) -> DataFrame:
    """Build the dashboard panels from loaded exports, paginated in file order."""
    df = df.fillna(0, ["valor_despesas", "total_despesas"])
    matches = df.filter(matched_field(q).isNotNull())
    pie_panel = _build_pie_panel(
        get_page(matches, EXPORT_ORDER, page, DASHBOARD_PAGE_SIZE), EXPORT_ORDER
    )
    states_panel = _build_states_panel(df.withColumn("amount_count", lit(1)))
    return union_batches(
        [pie_panel, states_panel, _build_growth_panel(get_export_endpoints(df))]
    )
