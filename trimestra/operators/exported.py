"""Serving queries over loaded exports, whose rows are denormalized and self-contained.

Exports have no primary key: a company and quarter may repeat, and one ID may have several names
and states. Values are therefore not recomputed or taken from other rows unless documented. Rows
are ordered by file path, then line number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, min_by, struct, when

from trimestra.functions.measures import mean_floor, ranking_score
from trimestra.functions.numbers import zero_if_null
from trimestra.functions.periods import period_key
from trimestra.functions.text import NOT_AVAILABLE
from trimestra.operators.above_mean import (
    COMPANY_TOTAL_COL,
    QUARTERS_ABOVE_MEAN_COL,
    find_frequent_high_spenders,
)
from trimestra.operators.ordering import add_row_numbers
from trimestra.operators.skew import salt_by_position, with_group_aggregates
from trimestra.schemas import MONEY_SUM_TYPE

EXPORT_ORDER = ["file_path", "line_no"]
# Unparseable IDs become 0 and missing IDs null, so the name is needed to distinguish companies.
_COMPANY_KEY = ["registro_ans", "razao_social"]


def display_state() -> Column:
    """Return the state to display, or N/A if the source file has no state column."""
    return when(col("has_state_column"), col("uf")).otherwise(NOT_AVAILABLE)


def _fill_nulls_with_zero(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({column: zero_if_null(col(column)) for column in columns})


def build_export_lookups(df: DataFrame) -> DataFrame:
    """Number each ID's rows in export order and add its total and first row's name and state."""
    metric_columns = ["valor_despesas", "media_trimestral", "desvio_padrao"]
    entries = _fill_nulls_with_zero(
        df.dropna(subset="registro_ans"), *metric_columns
    ).select(
        *_COMPANY_KEY,
        display_state().alias("uf"),
        "ano",
        "trimestre",
        *metric_columns,
        *EXPORT_ORDER,
    )
    numbered_df, _ = add_row_numbers(entries, ["registro_ans", *EXPORT_ORDER])
    company_aggs = {
        "first": F.min(struct("row_no", "razao_social", "uf")),
        "total_despesas": F.sum("valor_despesas").cast(MONEY_SUM_TYPE),
    }
    enriched_df = with_group_aggregates(
        numbered_df, ["registro_ans"], salt_by_position("row_no"), company_aggs
    )
    return enriched_df.selectExpr(
        "registro_ans",
        "row_no - first.row_no + 1 AS entry_no",
        *(
            "first.razao_social",
            "first.uf",
            "total_despesas",
            "ano",
            "trimestre",
            *metric_columns,
        ),
    )


def rank_export_high_spenders(df: DataFrame, min_quarters: int = 2) -> DataFrame:
    """Rank and score the companies above the overall mean in at least ``min_quarters`` quarters."""
    df = _fill_nulls_with_zero(df, "valor_despesas")
    mean = df.agg(mean_floor(F.sum("valor_despesas"), count("*"))).scalar()
    high_spenders = find_frequent_high_spenders(
        df, mean, min_quarters, company=_COMPANY_KEY
    )
    quarters_above_mean = col(QUARTERS_ABOVE_MEAN_COL)
    total = col(COMPANY_TOTAL_COL)
    sort_order = [
        quarters_above_mean.desc(),
        total.desc(),
        *map(asc_nulls_last, _COMPANY_KEY),
    ]
    numbered_df, _ = add_row_numbers(high_spenders, sort_order)
    score = ranking_score(quarters_above_mean, total).alias("ranking")
    return numbered_df.select("row_no", *high_spenders.columns, score).orderBy("row_no")


def get_export_endpoints(df: DataFrame) -> DataFrame:
    """Return each company's ``first_row`` and ``last_row`` by period, ignoring null periods.

    Rows are deduplicated by company and period, keeping the first in export order.
    """
    period = period_key(col("ano"), col("trimestre")).alias("period")
    period_amount = struct("period", "valor_despesas")
    return (
        _fill_nulls_with_zero(df.dropna(subset=["ano", "trimestre"]), "valor_despesas")
        .groupBy(*_COMPANY_KEY, period)
        .agg(min_by("valor_despesas", struct(*EXPORT_ORDER)).alias("valor_despesas"))
        .groupBy(_COMPANY_KEY)
        .agg(
            F.min(period_amount).alias("first_row"),
            F.max(period_amount).alias("last_row"),
        )
    )
