"""Rank companies by expense growth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, row_number, struct

from trimestra.functions.measures import growth_percent
from trimestra.functions.periods import period_key
from trimestra.operators.companies import with_company_details, with_company_name
from trimestra.operators.history import filter_calendar_quarters
from trimestra.operators.ordering import top_k_order, rank_rows, top_k

GROWTH_COL = "crescimento_percentual"
_GROWTH_COLUMNS = ["registro_ans", "valor_inicial", "valor_final", GROWTH_COL]


def _with_growth(endpoints: DataFrame) -> DataFrame:
    growth = growth_percent(col("valor_inicial"), col("valor_final"))
    return endpoints.withColumn(GROWTH_COL, growth)


def first_and_last_row_aggs() -> list[Column]:
    """Return ``first_row`` and ``last_row`` aggregates: ``(period, valor_despesas)`` structs."""
    period_amount = struct(
        period_key(col("ano"), col("trimestre")).alias("period"), "valor_despesas"
    )
    return [
        F.min(period_amount).alias("first_row"),
        F.max(period_amount).alias("last_row"),
    ]


def compute_company_endpoints(expenses: DataFrame) -> DataFrame:
    """Return each company's first and last periods, their amounts and the growth between them."""
    by_company = expenses.groupBy("registro_ans")
    return _with_growth(
        by_company.agg(
            count("*").alias("period_count"), *first_and_last_row_aggs()
        ).selectExpr(
            "registro_ans",
            "first_row.period AS first_period",
            "last_row.period AS last_period",
            "period_count",
            "first_row.valor_despesas AS valor_inicial",
            "last_row.valor_despesas AS valor_final",
        )
    )


def get_top_growth_companies(
    expenses: DataFrame, companies: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` companies by first-to-last period growth, excluding zero baselines."""
    eligible_df = (
        compute_company_endpoints(expenses)
        .filter(col("valor_inicial") != 0)
        .select(_GROWTH_COLUMNS)
    )
    top_k_df = top_k(eligible_df, GROWTH_COL, "registro_ans", k)
    # Look up only the top k names, so the company table is scanned but not shuffled.
    matched_companies = companies.join(top_k_df, "registro_ans", "left_semi")
    return top_k(
        with_company_name(top_k_df, matched_companies), GROWTH_COL, "registro_ans", k
    )


def get_top_growth_companies_per_state(
    expenses: DataFrame, companies: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` companies per state by growth between their own first and last periods.

    Spark applies the limit in every task before the shuffle, so a large state is not a hot key.
    """
    state_window = Window.partitionBy("uf").orderBy(
        top_k_order(GROWTH_COL, "registro_ans")
    )
    growth_df = compute_company_endpoints(expenses).filter(isnotnull(GROWTH_COL))
    return (
        with_company_details(growth_df, companies.select("registro_ans", "uf"))
        .select(
            "uf", row_number().over(state_window).alias("state_rank"), *_GROWTH_COLUMNS
        )
        .filter(col("state_rank") <= k)
    )


def rank_by_common_endpoint_growth(
    expenses: DataFrame, companies: DataFrame
) -> DataFrame:
    """Rank companies present in both the table's first and last quarters by growth between them."""
    quarterly_df = filter_calendar_quarters(expenses)
    quarter_range = quarterly_df.selectExpr(
        "struct(min(quarter_no) AS first, max(quarter_no) AS last)"
    ).scalar()
    endpoints = (
        quarterly_df.withColumn("span", quarter_range)
        .filter("quarter_no IN (span.first, span.last)")
        .groupBy("registro_ans")
        .agg(
            expr(
                "max(valor_despesas) FILTER (WHERE quarter_no = span.first) AS valor_inicial"
            ),
            expr(
                "max(valor_despesas) FILTER (WHERE quarter_no = span.last) AS valor_final"
            ),
        )
    )
    ranked_df = rank_rows(
        _with_growth(endpoints).filter(isnotnull(GROWTH_COL)),
        [GROWTH_COL],
        "registro_ans",
    )
    return with_company_name(ranked_df, companies)
