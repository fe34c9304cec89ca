"""Expense aggregations by state and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, grouping_id, lit

from trimestra.functions.measures import unrounded_mean
from trimestra.operators.companies import with_company_details

# Subtotal level names, indexed by the grouping id over state and category.
_ROLLUP_LEVELS = ["state_category", "state", "category", "all"]


def _aggregate_by_company(expenses: DataFrame, companies: DataFrame) -> DataFrame:
    totals = expenses.groupBy("registro_ans").agg(
        F.sum("valor_despesas").alias("total")
    )
    return with_company_details(
        totals, companies.select("registro_ans", "uf", "modalidade")
    )


def aggregate_by_state(expenses: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each state's total and mean total per company, counting each company once."""
    return (
        _aggregate_by_company(expenses, companies)
        .groupBy("uf")
        .agg(
            F.sum("total").alias("total_despesas_uf"),
            unrounded_mean(col("total")).alias("media_despesas_por_operadora"),
        )
    )


def aggregate_by_state_and_category(
    expenses: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute totals and means by state and category, with subtotals for each and a grand total."""
    cube = (
        _aggregate_by_company(expenses, companies)
        .cube("uf", "modalidade")
        .agg(
            grouping_id().cast("int").alias("level"),
            count("*").alias("company_count"),
            F.sum("total").alias("total_despesas"),
            unrounded_mean(col("total")).alias("media_por_operadora"),
        )
    )
    return cube.select(get(lit(_ROLLUP_LEVELS), "level").alias("level_name"), "*").drop(
        "level"
    )
