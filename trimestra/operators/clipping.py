"""Per-category means that are robust to very large companies, using iterative sigma clipping.

Rather than scan all amounts on every clipping pass, Spark aggregates them into narrow bins and the
passes run on each category's bins. Any bin that straddles a clipping bound is then split by another
scan, until no bin does and the result is exact. That takes two to four scans in practice.
All amounts are integer cents.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit

from trimestra.operators.companies import with_company_details
from trimestra.operators.skew import null_safe_lookup_join
from trimestra.storage import cache_or_materialize, materialize, drop_scratch_table

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of bins per doubling of the amount, and per bin split. Regardless of row count, a category
# starts with at most 105,000 bins, and a scan splits at most six of them per clipping pass.
BANDS = 1024

_CATEGORY = ["modalidade"]


def _aggregate_into_bins(amounts: DataFrame, start: str, width: str) -> DataFrame:
    """Compute min, max, count and sums per bin aligned to ``start``; sums are relative to ``origin``."""
    offset = expr("CAST(cents - origin AS decimal(18,0))")
    return (
        amounts.withColumn("width", expr(width))
        .withColumn("origin", expr(f"cents - pmod(cents - {start}, width)"))
        .groupBy(*_CATEGORY, "origin", "width")
        .agg(
            F.min("cents").alias("low"),
            F.max("cents").alias("high"),
            F.count("*").alias("amounts"),
            F.sum(offset).alias("offsets"),
            F.sum(offset * offset).alias("squares"),
        )
    )


def _compute_clip_bounds(
    count: int, total: int, sum_squares: int, deviations: int
) -> tuple[int, int]:
    """Return the inclusive bounds within ``deviations`` sample standard deviations of the mean."""
    scaled_variance = count * sum_squares - total**2
    scaled_margin = math.isqrt(
        deviations**2 * count * scaled_variance // max(count - 1, 1)
    )
    return -((scaled_margin - total) // count), (total + scaled_margin) // count


def _sigma_clip_bins(
    bands: pd.DataFrame, deviations: int, max_passes: int
) -> pd.DataFrame:
    """Sigma-clip one category's bins and flag those that must be split for an exact result."""
    bands = bands.sort_values("low")
    low = bands["low"].to_numpy()
    high = bands["high"].to_numpy()
    origin, count, offset_sums, squared_offset_sums = (
        np.array(list(map(int, bands[name])), dtype=object)
        for name in ("origin", "amounts", "offsets", "squares")
    )
    total = origin * count + offset_sums
    moments = np.column_stack(
        [count, total, origin * (total + offset_sums) + squared_offset_sums]
    )
    is_retained = np.full(len(low), True)
    any_straddles_bound = False
    is_near_bound = np.full(len(low), False)
    passes = 0
    while passes < max_passes:
        lower_bound, upper_bound = _compute_clip_bounds(
            *moments[is_retained].sum(axis=0), deviations
        )
        for boundary in (lower_bound, upper_bound + 1):
            boundary_index = np.searchsorted(high, boundary)
            is_near_bound[max(boundary_index - 1, 0) : boundary_index + 2] = True
            any_straddles_bound |= (
                is_retained & (low < boundary) & (boundary <= high)
            ).any()
        is_outlier = is_retained & ((high < lower_bound) | (low > upper_bound))
        if not is_outlier.any():
            break
        is_retained = is_retained & ~is_outlier
        passes = passes + 1
    return bands.assign(
        is_kept=is_retained,
        passes=passes,
        must_split=any_straddles_bound & is_near_bound & (low < high),
    )


def _compute_retained_bins(
    amounts: DataFrame, deviations: int, max_passes: int
) -> DataFrame:
    """Return the bins that remain after clipping, each with its category's number of ``passes``."""

    def clip_category(category_bins: pd.DataFrame) -> pd.DataFrame:
        return _sigma_clip_bins(category_bins, deviations, max_passes)

    status_columns = {"is_kept": lit(True), "passes": lit(0), "must_split": lit(False)}
    bins = _aggregate_into_bins(
        amounts, "0", f"shiftleft(1L, int(log2(abs(cents) div {BANDS} + 1)))"
    )
    schema = bins.withColumns(status_columns).schema
    flagged_bins = materialize(
        bins.groupBy(_CATEGORY).applyInPandas(clip_category, schema)
    )
    while True:
        bins_to_split = cache_or_materialize(
            flagged_bins.where("must_split").select(*_CATEGORY, "low", "high")
        )
        if bins_to_split.isEmpty():
            return flagged_bins.where("is_kept")
        candidates = null_safe_lookup_join(amounts, bins_to_split, _CATEGORY, "inner")
        amounts_to_rebin = candidates.where("cents BETWEEN low AND high")
        refined_bins = _aggregate_into_bins(
            amounts_to_rebin, "low", f"(high - low) div {BANDS} + 1"
        )
        bins = refined_bins.unionByName(
            flagged_bins.where("NOT must_split").drop(*status_columns)
        )
        previous_bins = flagged_bins
        flagged_bins = materialize(
            bins.groupBy(_CATEGORY).applyInPandas(clip_category, schema)
        )
        drop_scratch_table(previous_bins)


def compute_clipped_category_means(
    expenses: DataFrame,
    companies: DataFrame,
    deviations: int = 3,
    max_passes: int = 10,
    min_quarters: int = 2,
) -> DataFrame:
    """Compute each category's sigma-clipped mean and count the companies that exceed it.

    A company counts if it exceeds the mean in at least ``min_quarters`` quarters. Each pass removes
    amounts more than ``deviations`` standard deviations from the mean of the remaining amounts.
    Clipping stops when a pass removes nothing, or after ``max_passes``.
    """
    expense_cents = expenses.where(isnotnull("valor_despesas")).selectExpr(
        "registro_ans", "bigint(valor_despesas * 100) AS cents"
    )
    amounts = materialize(
        with_company_details(
            expense_cents, companies.select("registro_ans", *_CATEGORY)
        )
    )
    clipped_stats = cache_or_materialize(
        _compute_retained_bins(amounts, deviations, max_passes)
        .groupBy(_CATEGORY)
        .agg(
            expr("max(passes) AS round_count"),
            expr("sum(amounts) AS kept_count"),
            expr("sum(CAST(origin AS decimal(19,0)) * amounts + offsets) AS total"),
        )
    )
    thresholds = clipped_stats.selectExpr(
        *_CATEGORY, "(total - pmod(total, kept_count)) div kept_count AS bar"
    )
    counts = (
        null_safe_lookup_join(amounts, thresholds, _CATEGORY, "inner")
        .groupBy("registro_ans", *_CATEGORY)
        .agg(F.count("*").alias("filed"), expr("count_if(cents > bar) AS above"))
        .groupBy(_CATEGORY)
        .agg(
            F.sum("filed").alias("row_count"),
            count_if(col("above") >= min_quarters).alias("companies_above"),
        )
    )
    return null_safe_lookup_join(counts, clipped_stats, _CATEGORY, "inner").selectExpr(
        *_CATEGORY,
        "round_count",
        "row_count",
        "kept_count",
        "double(total * 0.01) / kept_count AS clipped_mean",
        "companies_above",
    )
