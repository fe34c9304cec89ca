"""Quarterly time series analysis of company expenses.

The windows here cannot skew: the expense key allows only one row per company and quarter.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    isnotnull,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    when,
)

from trimestra.functions.measures import growth_percent, unrounded_mean
from trimestra.functions.numbers import zero_if_null
from trimestra.functions.periods import (
    period_key_from_quarter_number,
    quarter_number,
    quarter_from_quarter_number,
    year_from_quarter_number,
)
from trimestra.operators.moments import compute_amount_moments, exceeds_stddev_limit
from trimestra.schemas import EXPENSE_SORT_COLUMNS

# Explode gaps in chunks of this many quarters, since a mistyped year can produce billions.
_GAP_CHUNK_SIZE = 1 << 16


def filter_calendar_quarters(expenses: DataFrame) -> DataFrame:
    """Keep rows with a numeric year and a quarter from 1T to 4T, and add ``quarter_no``."""
    year = col("ano").try_cast("int")
    period_columns = {"ano": year, "quarter_no": quarter_number(year, col("trimestre"))}
    return expenses.withColumns(period_columns).filter(col("quarter_no").isNotNull())


def company_time_window() -> WindowSpec:
    """Return a chronological per-company window over ``filter_calendar_quarters`` output."""
    return Window.partitionBy("registro_ans").orderBy("quarter_no")


def lag_by_quarters(quarters: int, column: str = "valor_despesas") -> Column:
    """Return the company's value exactly ``quarters`` earlier, or null if that row is missing."""
    return first(column).over(company_time_window().rangeBetween(-quarters, -quarters))


def compute_period_over_period_growth(expenses: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year growth for each company and quarter."""
    amount = col("valor_despesas")
    lagged_df = filter_calendar_quarters(expenses).select(
        *EXPENSE_SORT_COLUMNS,
        amount,
        lag_by_quarters(1).alias("previous_amount"),
        lag_by_quarters(4).alias("year_ago_amount"),
    )
    return lagged_df.withColumns(
        {
            "quarter_growth": growth_percent(col("previous_amount"), amount),
            "year_growth": growth_percent(col("year_ago_amount"), amount),
        }
    )


def find_missing_quarters(expenses: DataFrame) -> DataFrame:
    """Return the quarters missing between each company's filings, with the length of each gap."""
    quarter, prev_quarter, missing_quarter = map(
        col, ["quarter_no", "filed_before", "skipped"]
    )
    start = col("start")
    stop = least(col("start") + _GAP_CHUNK_SIZE, quarter)
    num_partitions = expenses.sparkSession.sparkContext.defaultParallelism
    return (
        filter_calendar_quarters(expenses)
        .withColumn("filed_before", lag(quarter).over(company_time_window()))
        .withColumn("gap_length", quarter - prev_quarter - 1)
        .filter(col("gap_length") > 0)
        .withColumn(
            "start",
            explode(sequence(prev_quarter + 1, quarter - 1, lit(_GAP_CHUNK_SIZE))),
        )
        .repartition(num_partitions, "registro_ans", "start")
        .withColumn("skipped", explode(sequence(start, stop - 1)))
        .withColumns(
            {
                "ano": year_from_quarter_number(missing_quarter),
                "trimestre": quarter_from_quarter_number(missing_quarter),
            }
        )
        .select(*EXPENSE_SORT_COLUMNS, "gap_length")
    )


def pivot_latest_three_quarters(expenses: DataFrame) -> DataFrame:
    """Pivot the table's three latest quarters into amount columns per company, with their total."""
    amount_columns = ["amount_latest", "amount_second", "amount_third"]
    quarterly_df = filter_calendar_quarters(expenses)
    quarter = col("quarter_no")
    latest_quarters_df = (
        quarterly_df.select(quarter)
        .distinct()
        .orderBy(quarter.desc())
        .limit(len(amount_columns))
    )
    latest_quarters = latest_quarters_df.agg(
        sort_array(collect_list(quarter), asc=False)
    ).scalar()
    amount_aggs = (
        F.max(when(col("recency") == recency, col("valor_despesas"))).alias(name)
        for recency, name in enumerate(amount_columns, start=1)
    )
    return (
        quarterly_df.withColumn("chosen", latest_quarters)
        .withColumn("recency", array_position("chosen", quarter))
        .filter(col("recency") > 0)
        .groupBy("registro_ans")
        .agg(
            period_key_from_quarter_number(F.max(array_max("chosen"))).alias(
                "latest_period"
            ),
            *amount_aggs,
            count("*").alias("quarters_filed"),
            zero_if_null(F.sum("valor_despesas")).alias("total_despesas"),
        )
    )


def find_expense_outliers(expenses: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Return rows more than ``num_stddevs`` standard deviations from their company's mean."""
    min_max_aggs = F.min("valor_despesas").alias("lowest"), F.max(
        "valor_despesas"
    ).alias("highest")
    companies_with_outliers = compute_amount_moments(
        expenses, ["registro_ans"], *min_max_aggs
    ).filter(
        exceeds_stddev_limit("lowest", num_stddevs)
        | exceeds_stddev_limit("highest", num_stddevs)
    )
    diff_from_mean_sql = (
        "double(valor_despesas * amount_count - amount_sum) / amount_count"
    )
    return (
        expenses.join(companies_with_outliers, "registro_ans")
        .filter(exceeds_stddev_limit("valor_despesas", num_stddevs))
        .selectExpr(
            *EXPENSE_SORT_COLUMNS,
            "valor_despesas",
            "mean AS media_trimestral",
            "deviation AS desvio_padrao",
            f"{diff_from_mean_sql} / nullif(deviation, 0) AS z_score",
        )
    )


def fit_linear_trends(expenses: DataFrame, min_quarters: int = 3) -> DataFrame:
    """Fit a least-squares trend per company and return its slope and next-quarter forecast.

    The sums use exact decimals, so a constant series has a slope of exactly 0.
    """
    points = filter_calendar_quarters(
        expenses.filter(isnotnull("valor_despesas"))
    ).selectExpr(
        "registro_ans", "CAST(quarter_no AS decimal(10,0)) AS t", "valor_despesas AS y"
    )
    slope_sql = """double(count(*) * sum(t * y) - sum(t) * sum(y))
        / nullif(double(count(*) * sum(t * t) - sum(t) * sum(t)), 0)"""
    trends = points.groupBy("registro_ans").agg(
        expr("count(*) AS quarter_count"),
        expr(f"{slope_sql} AS slope"),
        unrounded_mean(col("y")).alias("mean_amount"),
        expr(
            "double((max(t) + 1) * count(*) - sum(t)) / count(*) AS quarters_past_mean"
        ),
    )
    return trends.filter(col("quarter_count") >= min_quarters).selectExpr(
        "registro_ans",
        "quarter_count",
        "slope",
        "mean_amount + slope * quarters_past_mean AS next_amount",
    )
