"""Analytical queries over stored expenses: growth, state totals, means and quarterly history."""

from pyspark.sql import DataFrame, SparkSession

from trimestra.operators import above_mean, growth, history, states
from trimestra.operators.clipping import compute_clipped_category_means
from trimestra.operators.companies import with_company_name
from trimestra.operators.ordering import top_k
from trimestra.sources.tables import read_expenses, read_warehouse


def top_growth(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` companies by expense growth between their own first and last quarter.

    Growth is a percentage of the first amount, so companies that start at 0 or null are excluded.
    """
    return growth.get_top_growth_companies(*read_warehouse(spark, data_dir), k)


def entity_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's first and last period, their amounts and the growth between them."""
    return growth.compute_company_endpoints(read_expenses(spark, data_dir))


def top_growth_per_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` fastest-growing companies in each state."""
    return growth.get_top_growth_companies_per_state(
        *read_warehouse(spark, data_dir), k
    )


def growth_common_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by growth between the first and last quarter of the whole table.

    Only companies with amounts in both quarters are included, so all are compared over the same
    period.
    """
    return growth.rank_by_common_endpoint_growth(*read_warehouse(spark, data_dir))


def quarter_over_quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year growth for each company and quarter."""
    return history.compute_period_over_period_growth(read_expenses(spark, data_dir))


def expense_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each company's history, a more stable measure than endpoint growth."""
    return history.fit_linear_trends(read_expenses(spark, data_dir))


def state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's total expenses and mean per company."""
    return states.aggregate_by_state(*read_warehouse(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` states by total expenses, with the mean per company in each.

    Each company counts once, regardless of how many quarters it filed. Companies missing from the
    registry are grouped under state XX.
    """
    return top_k(state_totals(spark, data_dir), "total_despesas_uf", "uf", k)


def state_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and per-company means by state and category, with subtotals and a grand total."""
    return states.aggregate_by_state_and_category(*read_warehouse(spark, data_dir))


def flag_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every company-quarter with a flag for whether it exceeds the overall mean."""
    return above_mean.with_above_mean_flag(read_expenses(spark, data_dir))


def above_mean_ranking(
    spark: SparkSession, data_dir: str, min_quarters: int = 2
) -> DataFrame:
    """Rank the companies that exceeded the overall mean in at least ``min_quarters`` quarters.

    Companies are ranked by number of quarters above the mean, then by their total over all
    quarters. Ties share a rank and leave a gap.
    """
    return above_mean.rank_high_spenders(*read_warehouse(spark, data_dir), min_quarters)


def above_mean_streaks(
    spark: SparkSession, data_dir: str, min_quarters: int = 2
) -> DataFrame:
    """Find each company's longest streak of consecutive quarters above the per-quarter mean."""
    return above_mean.find_longest_streaks(read_expenses(spark, data_dir), min_quarters)


def clipped_mean_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's outlier-resistant clipped mean and the companies often above it."""
    return compute_clipped_category_means(*read_warehouse(spark, data_dir))


def latest_quarters_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each company's expenses in the latest three quarters into columns, with their total."""
    expenses, companies = read_warehouse(spark, data_dir)
    return with_company_name(history.pivot_latest_three_quarters(expenses), companies)


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's missing quarters, which the mean and growth metrics silently ignore."""
    return history.find_missing_quarters(read_expenses(spark, data_dir))


def expense_outliers(
    spark: SparkSession, data_dir: str, deviations: int = 3
) -> DataFrame:
    """Find likely errors: filings over ``deviations`` standard deviations from the company mean."""
    return history.find_expense_outliers(read_expenses(spark, data_dir), deviations)
