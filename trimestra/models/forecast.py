"""Quarterly expense forecasting.

A forecast starts from the company's latest amount, applies its category's seasonality, and then
adjusts for mean reversion towards the company's recent levels. The reversion weights are fitted
across all companies by ridge regression, which Spark solves in one pass.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, expr, greatest, lit

from trimestra.functions.numbers import zero_if_null
from trimestra.functions.periods import (
    quarter_from_quarter_number,
    year_from_quarter_number,
)
from trimestra.models.features import (
    MODEL_OUTPUT_DECIMALS,
    MAX_LOG_CHANGE,
    build_log_history,
    seasonal_log_change_columns,
)
from trimestra.operators.history import filter_calendar_quarters, company_time_window
from trimestra.operators.skew import null_safe_lookup_join
from trimestra.storage import cache_or_materialize, materialize

# Each feature is the mean seasonally adjusted level over a window, relative to the latest quarter.
FEATURE_WINDOWS = {
    "last_year": (-3, 0),
    "last_two_years": (-7, 0),
    "same_season": (-3, -3),
}
RIDGE_PENALTY = 1e-3


def _estimate_seasonality(history: DataFrame) -> DataFrame:
    """Estimate each category's detrended log offset for every quarter, relative to 1T."""
    mean_log_changes = array(
        *(zero_if_null(avg(change)) for change in seasonal_log_change_columns())
    )
    offsets_expr = f"""transform(sequence(0, 3), quarter -> round(
        aggregate(slice(steps, 2, quarter), 0D, (sum, step) -> sum + step)
            - quarter * aggregate(steps, 0D, (sum, step) -> sum + step) / 4,
        {MODEL_OUTPUT_DECIMALS})) AS offsets"""
    return (
        history.groupBy("modalidade")
        .agg(mean_log_changes.alias("steps"))
        .selectExpr("modalidade", offsets_expr)
    )


def _build_training_examples(history: DataFrame) -> DataFrame:
    """Build each company-quarter's features, seasonal change to the next quarter, and label."""
    with_offsets = null_safe_lookup_join(
        history,
        cache_or_materialize(_estimate_seasonality(history)),
        ["modalidade"],
        "inner",
    )
    current_offset, next_offset = (
        expr(f"offsets[int(pmod(quarter_no + {n}, 4))]") for n in (0, 1)
    )
    level = col("level")

    def relative_level(start: int, end: int) -> Column:
        return avg(level).over(company_time_window().rangeBetween(start, end)) - level

    return with_offsets.withColumns(
        {"level": level - current_offset, "season_step": next_offset - current_offset}
    ).select(
        "registro_ans",
        "quarter_no",
        "valor_despesas",
        "season_step",
        relative_level(1, 1).alias("label"),
        *(
            zero_if_null(relative_level(*bounds)).alias(name)
            for name, bounds in FEATURE_WINDOWS.items()
        ),
    )


def _fit_log_change_model(examples: DataFrame) -> Column:
    """Fit the seasonally adjusted log change and return the prediction as a column expression.

    The prediction is 0 if there are no usable examples, and a constant if all labels are equal.
    """
    max_abs_value = greatest(*map(F.abs, ["label", *FEATURE_WINDOWS]))
    train_df = examples.filter(
        col("label").isNotNull() & (max_abs_value <= MAX_LOG_CHANGE)
    )
    min_label, max_label = (
        label or 0.0 for label in train_df.agg(F.min("label"), F.max("label")).first()
    )
    if max_label - min_label < 10**-MODEL_OUTPUT_DECIMALS:
        return lit(round(min_label, MODEL_OUTPUT_DECIMALS))
    assembler = VectorAssembler(inputCols=list(FEATURE_WINDOWS), outputCol="features")
    regression = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
    model = regression.fit(assembler.transform(train_df))
    weights = (
        round(float(weight), MODEL_OUTPUT_DECIMALS) for weight in model.coefficients
    )
    terms = (col(name) * weight for name, weight in zip(FEATURE_WINDOWS, weights))
    return sum(terms, lit(round(model.intercept, MODEL_OUTPUT_DECIMALS)))


def backtest_latest_quarter(expenses: DataFrame, companies: DataFrame) -> DataFrame:
    """Forecast the latest quarter from the earlier ones and return predicted and actual amounts.

    Every company with a positive amount in the previous quarter gets a forecast.
    """
    quarterly_df = filter_calendar_quarters(expenses)
    quarter = col("quarter_no")
    target_quarter = lit(quarterly_df.agg(F.max(quarter)).first()[0]).cast("bigint")
    categories = companies.select("registro_ans", "modalidade")
    history = build_log_history(quarterly_df.filter(quarter < target_quarter)).join(
        categories, "registro_ans", "left"
    )
    examples = materialize(_build_training_examples(history))
    growth_factor = exp(col("season_step") + _fit_log_change_model(examples))
    actuals = quarterly_df.filter(quarter == target_quarter).selectExpr(
        "registro_ans", "valor_despesas AS actual_amount"
    )
    return (
        examples.filter(quarter == target_quarter - 1)
        .join(actuals, "registro_ans", "left")
        .select(
            "registro_ans",
            year_from_quarter_number(target_quarter).alias("ano"),
            quarter_from_quarter_number(target_quarter).alias("trimestre"),
            col("valor_despesas").alias("previous_amount"),
            "actual_amount",
            (col("valor_despesas") * growth_factor).alias("predicted_amount"),
        )
    )
