"""Deterministic means and standard deviations of amounts, independent of row order.

Floating-point aggregates vary in their last digits between runs, which is enough to change the
result for a value exactly on a half cent or an outlier threshold. These formulas use exact decimal
sums, and fall back to floating point only when the squares overflow 38 digits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from trimestra.schemas import MONEY_SUM_TYPE


def compute_amount_moments(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute statistics of non-null ``valor_despesas`` per group, plus any extra ``aggregates``.

    Returns ``amount_count``, ``amount_sum``, the unrounded ``mean``, the unrounded sample standard
    deviation as ``deviation`` (0 for a single amount), and ``scatter``: the exact variance times
    n(n - 1), or null on overflow.
    """
    scaled_variance_sql = """try_subtract(
        try_multiply(try_sum(try_multiply(valor_despesas, valor_despesas)), count(valor_despesas)),
        try_multiply(sum(valor_despesas), sum(valor_despesas)))"""
    # Compute in whole cents, so an exact half-cent result maps to the double that prints as such.
    mean_sql = "double(amount_sum * 100) / nullif(amount_count * 100, 0)"
    stddev_sql = """CASE WHEN amount_count < 2 THEN 0 ELSE coalesce(
        sqrt(double(try_multiply(scatter, 10000)) / amount_count / (amount_count - 1)) / 100,
        sqrt(rough_variance)) END"""
    aggregated_df = df.groupBy(*keys).agg(
        expr("count(valor_despesas) AS amount_count"),
        expr(f"CAST(sum(valor_despesas) AS {MONEY_SUM_TYPE}) AS amount_sum"),
        expr(f"{scaled_variance_sql} AS scatter"),
        expr("var_samp(valor_despesas) AS rough_variance"),
        *aggregates,
    )
    stat_columns = {"mean": expr(mean_sql), "deviation": expr(stddev_sql)}
    return aggregated_df.withColumns(stat_columns).drop("rough_variance")


def rounded_sample_mean() -> Column:
    """Return the mean from ``compute_amount_moments``, rounded half away from zero."""
    return expr(f"CAST(amount_sum / amount_count AS {MONEY_SUM_TYPE})")


def rounded_sample_stddev() -> Column:
    """Round the ``compute_amount_moments`` standard deviation half up by comparing exact squares."""
    floor_sql = "floor(CAST(deviation AS decimal(32,4)), 2)"
    midpoint_sql = f"({floor_sql} + 0.005)"
    rounds_up_sql = f"""coalesce(
        try_multiply(
            try_multiply({midpoint_sql}, {midpoint_sql}),
            CAST(amount_count AS decimal(18,0)) * (amount_count - 1)
        ) <= try_cast(scatter AS decimal(38,6)),
        {midpoint_sql} <= deviation)"""
    return expr(
        f"CAST({floor_sql} + if(amount_count > 1 AND {rounds_up_sql}, 0.01, 0) AS {MONEY_SUM_TYPE})"
    )


def exceeds_stddev_limit(amount_sql: str, limit: int) -> Column:
    """Check if an amount is strictly more than ``limit`` standard deviations from its group mean.

    ``amount_sql`` is a SQL expression over rows that have the ``compute_amount_moments`` columns.
    """
    scaled_diff_sql = (
        f"try_subtract(try_multiply({amount_sql}, amount_count), amount_sum)"
    )
    return expr(f"""coalesce(
            try_multiply(try_multiply({scaled_diff_sql}, {scaled_diff_sql}), amount_count - 1)
                > try_multiply(scatter, amount_count * {limit**2}),
            abs({amount_sql} - mean) > {limit} * deviation)""")
