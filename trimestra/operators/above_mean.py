"""Identify and rank companies with above-average expenses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number, struct

from trimestra.functions.measures import mean_floor, unrounded_mean
from trimestra.functions.periods import period_key_from_quarter_number
from trimestra.operators.columns import deduplicate_by_key
from trimestra.operators.companies import with_company_name
from trimestra.operators.history import filter_calendar_quarters, company_time_window
from trimestra.operators.ordering import rank_rows
from trimestra.storage import cache_or_materialize

QUARTERS_ABOVE_MEAN_COL = "trimestres_acima_media"
COMPANY_TOTAL_COL = "total_despesas_acima_media"


def _mean_floor() -> Column:
    return mean_floor(F.sum("valor_despesas"), count("valor_despesas"))


def with_above_mean_flag(expenses: DataFrame) -> DataFrame:
    """Add the overall mean, ``media_geral``, and flag amounts strictly above it in ``acima_media``."""
    amount = col("valor_despesas")
    mean = struct(
        unrounded_mean(amount).alias("unrounded"), _mean_floor().alias("floor")
    )
    return expenses.withColumn("mean", expenses.agg(mean).scalar()).selectExpr(
        *expenses.columns,
        "mean.unrounded AS media_geral",
        "coalesce(valor_despesas > mean.floor, false) AS acima_media",
    )


def find_frequent_high_spenders(
    expenses: DataFrame,
    threshold: Column,
    min_quarters: int,
    company: Sequence[str] = ("registro_ans",),
) -> DataFrame:
    """Return companies above ``threshold`` in at least ``min_quarters`` quarters.

    Each company's total covers all of its quarters, not only those above the threshold.
    """
    return (
        expenses.withColumn("acima_media", col("valor_despesas") > threshold)
        .groupBy(*company)
        .agg(
            count_if("acima_media").alias(QUARTERS_ABOVE_MEAN_COL),
            F.sum("valor_despesas").alias(COMPANY_TOTAL_COL),
        )
        .filter(col(QUARTERS_ABOVE_MEAN_COL) >= min_quarters)
    )


def rank_high_spenders(
    expenses: DataFrame, companies: DataFrame, min_quarters: int = 2
) -> DataFrame:
    """Rank frequent high spenders by quarters above the overall mean, then by total expenses."""
    high_spenders = find_frequent_high_spenders(
        expenses, expenses.agg(_mean_floor()).scalar(), min_quarters
    )
    ranked = rank_rows(
        high_spenders, [QUARTERS_ABOVE_MEAN_COL, COMPANY_TOTAL_COL], "registro_ans"
    )
    return with_company_name(ranked, companies)


def find_longest_streaks(expenses: DataFrame, min_quarters: int = 2) -> DataFrame:
    """Return each company's longest streak above the quarterly mean, taking the earliest on ties."""
    quarterly_df = filter_calendar_quarters(expenses)
    amount = col("valor_despesas")
    quarter = col("quarter_no")
    quarter_means = cache_or_materialize(
        quarterly_df.groupBy(quarter).agg(_mean_floor().alias("quarter_mean"))
    )
    above_mean_df = quarterly_df.join(quarter_means, "quarter_no").filter(
        amount > col("quarter_mean")
    )
    # Gaps and islands: quarter minus row number is constant within a run of consecutive quarters.
    streaks = (
        above_mean_df.withColumn(
            "streak", quarter - row_number().over(company_time_window())
        )
        .groupBy("registro_ans", "streak")
        .agg(
            count("*").alias("streak_length"),
            F.min(quarter).alias("start"),
            F.sum(amount).alias("streak_total"),
        )
    )
    start = col("start")
    length = col("streak_length")
    longest_streaks = deduplicate_by_key(
        streaks, ["registro_ans"], struct(-length, start), quarters_above=F.sum(length)
    )
    return longest_streaks.filter(length >= min_quarters).select(
        "registro_ans",
        length,
        period_key_from_quarter_number(start).alias("first_period"),
        period_key_from_quarter_number(start + length - 1).alias("last_period"),
        "streak_total",
        "quarters_above",
    )
