"""Column expressions for metrics derived from monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, pmod, try_divide, when

from trimestra.schemas import MONEY_TYPE, MONEY_GRAND_TOTAL_TYPE, MONEY_SUM_TYPE

# Weight of each above-mean quarter in the ranking score.
POINTS_PER_QUARTER = 1000


def growth_percent(base: Column, amount: Column) -> Column:
    """Return the percentage growth from ``base`` to ``amount``, or null if ``base`` is 0.

    The result is rounded half away from zero to two decimal places.
    """
    return try_divide((amount - base) * 100, base).cast("decimal(24,2)")


def unrounded_growth_percent(base: Column, amount: Column) -> Column:
    """Return the percentage growth from ``base`` to ``amount`` as a double, or 0 if ``base`` is 0.

    Both operands are scaled to integers before dividing, so equal ratios produce identical
    doubles and rank as ties.
    """
    growth_pct = ((amount - base) * 10_000).cast("double") / (base * 100).cast("double")
    return when((base == 0) | (amount == base), 0.0).otherwise(growth_pct)


def ranking_score(quarters_above_mean: Column, total: Column) -> Column:
    """Compute a company's score from its count of above-mean quarters and its total expenses."""
    return (quarters_above_mean * POINTS_PER_QUARTER + total).cast(
        MONEY_GRAND_TOTAL_TYPE
    )


def unrounded_share(total: Column, count: Column) -> Column:
    """Return the monetary ``total`` divided by ``count`` as a double, or null if ``count`` is 0."""
    return try_divide((total * 100).cast("double"), count * 100)


def unrounded_mean(amount: Column) -> Column:
    """Aggregate ``amount`` to its mean as a double. The sum is exact, so row order is irrelevant."""
    return unrounded_share(F.sum(amount), F.count(amount))


def mean_floor(total: Column, count: Column) -> Column:
    """Return the exact mean, ``total / count``, rounded down to whole cents.

    An amount exceeds the mean if and only if it exceeds this value, so comparisons are free of
    rounding error.
    """
    total_cents = total.cast(MONEY_SUM_TYPE) * 100
    count = greatest(count, lit(1))
    return ((total_cents - pmod(total_cents, count)) / (count * 100)).cast(MONEY_TYPE)
