"""Model features derived from a company's history: log amounts and their quarterly changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, when

from trimestra.functions.periods import QUARTERS
from trimestra.operators.history import lag_by_quarters, filter_calendar_quarters

# A larger log change is more likely a misplaced digit than a real change.
MAX_LOG_CHANGE = 1.0
# Round fitted values so that results do not depend on floating-point summation order.
MODEL_OUTPUT_DECIMALS = 6


def build_log_history(expenses: DataFrame) -> DataFrame:
    """Return positive calendar-quarter amounts with their log (``level``) and its change (``step``).

    ``step`` is null if the previous quarter has no positive amount, or if the absolute change
    exceeds ``MAX_LOG_CHANGE``.
    """
    positive_expenses = filter_calendar_quarters(expenses).filter(
        col("valor_despesas") > 0
    )
    log_change = col("step")
    return (
        positive_expenses.withColumn("level", log("valor_despesas"))
        .withColumn("step", col("level") - lag_by_quarters(1, "level"))
        .withColumn("step", when(F.abs(log_change) <= MAX_LOG_CHANGE, log_change))
    )


def seasonal_log_change_columns() -> list[Column]:
    """Split ``build_log_history``'s ``step`` into a column per quarter (1T-4T), null elsewhere."""
    return [expr(f"if(trimestre = '{quarter}', step, NULL)") for quarter in QUARTERS]
