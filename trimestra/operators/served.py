"""Data model, lookups and statistics for the serving layer.

Served rows differ from stored rows in two ways: companies without a name are hidden, and null
amounts and statistics default to 0. The served statistics can therefore differ from the analytical
ones in ``growth``, ``states`` and ``above_mean``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from trimestra.functions.measures import (
    mean_floor,
    ranking_score,
    unrounded_growth_percent,
    unrounded_share,
)
from trimestra.functions.numbers import zero_if_null
from trimestra.operators.above_mean import (
    COMPANY_TOTAL_COL,
    QUARTERS_ABOVE_MEAN_COL,
    find_frequent_high_spenders,
)
from trimestra.operators.companies import with_company_details, with_company_name
from trimestra.operators.growth import GROWTH_COL, first_and_last_row_aggs
from trimestra.operators.moments import (
    compute_amount_moments,
    rounded_sample_stddev,
    rounded_sample_mean,
)
from trimestra.operators.ordering import top_k_order, top_k
from trimestra.operators.skew import salted_join
from trimestra.schemas import EXPENSE_SORT_COLUMNS, MONEY_TYPE, STATISTIC_COLUMNS
from trimestra.storage import cache_or_materialize

SERVED_DETAIL_COLUMNS = ["razao_social", "cnpj", "uf"]


def _select_served_amounts(df: DataFrame) -> DataFrame:
    amount = zero_if_null(col("valor_despesas"))
    return df.select(*EXPENSE_SORT_COLUMNS, amount.alias("valor_despesas"))


@dataclass(frozen=True)
class ServedMart:
    """The reporting table, split into expenses and companies so that most work is per company.

    ``expenses`` may include rows of hidden companies. If ``companies`` has the statistics columns,
    they are served as is; otherwise they are computed from the expenses.
    """

    expenses: DataFrame
    companies: DataFrame

    @classmethod
    def from_warehouse(cls, expenses: DataFrame, companies: DataFrame) -> "ServedMart":
        """Create an instance from the warehouse expense and company tables."""
        return cls(
            _select_served_amounts(expenses),
            companies.select("registro_ans", *SERVED_DETAIL_COLUMNS),
        )

    @classmethod
    def from_mart(cls, mart_df: DataFrame) -> "ServedMart":
        """Create an instance from a stored reporting table.

        All rows of a company must have the same details and statistics.
        """
        companies = mart_df.select(
            "registro_ans", *SERVED_DETAIL_COLUMNS, *STATISTIC_COLUMNS
        ).distinct()
        return cls(_select_served_amounts(mart_df), companies)

    def only(self, company_id: int) -> "ServedMart":
        """Filter to a single company; the predicate is pushed down to both scans."""
        matches_id = col("registro_ans") == company_id
        return ServedMart(
            self.expenses.filter(matches_id), self.companies.filter(matches_id)
        )

    def among(self, companies: DataFrame) -> "ServedMart":
        """Filter to the given companies with a semi join.

        The ids are computed first, so a small set is broadcast and no other rows are shuffled.
        """
        company_ids = cache_or_materialize(companies.select("registro_ans").distinct())
        tables = self.expenses, self.companies
        return ServedMart(
            *(df.join(company_ids, "registro_ans", "left_semi") for df in tables)
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Add the company name after the id, and drop the rows of hidden companies."""
        return with_company_name(df, self.companies).filter(isnotnull("razao_social"))

    def profiles(self) -> DataFrame:
        """Return one row per visible company, with its details and statistics.

        Also includes the columns from ``compute_amount_moments`` and ``first_and_last_row_aggs``.
        Spark prunes any that the caller does not use.
        """
        if "total_despesas" in self.companies.columns:
            stats = list(map(col, STATISTIC_COLUMNS))
        else:
            rounded_stats = (
                stat.try_cast(MONEY_TYPE)
                for stat in (rounded_sample_mean(), rounded_sample_stddev())
            )
            stats = [
                when(col("has_state"), stat)
                for stat in (col("amount_sum"), *rounded_stats)
            ]
        companies = self.companies.withColumn("has_state", isnotnull("uf"))
        summaries = compute_amount_moments(
            self.expenses, ["registro_ans"], *first_and_last_row_aggs()
        )
        return (
            with_company_details(summaries, companies)
            .filter(isnotnull("razao_social"))
            .withColumns(dict(zip(STATISTIC_COLUMNS, map(zero_if_null, stats))))
        )


def get_company_summaries(mart: ServedMart) -> DataFrame:
    """Return each company's name, state and total, recomputing the total from its expense rows."""
    return mart.profiles().selectExpr(
        "registro_ans", "razao_social", "uf", "amount_sum AS total_despesas"
    )


def get_company_histories(mart: ServedMart) -> DataFrame:
    """Return each served row with its company's quarterly mean and standard deviation."""
    company_stats = mart.profiles().select(
        "registro_ans", "media_trimestral", "desvio_padrao"
    )
    return mart.expenses.join(company_stats, "registro_ans")


def filter_requests_by_route(requests: DataFrame, route: str) -> DataFrame:
    """Return the ``request_id`` and company id of logged requests to ``route``, keeping duplicates."""
    return (
        requests.filter(col("route") == route)
        .select("request_id", "registro_ans")
        .dropna()
    )


def join_request_responses(
    requests: DataFrame, route: str, responses: DataFrame
) -> DataFrame:
    """Join each distinct request to ``route`` with the ``responses`` for its company."""
    distinct_requests = filter_requests_by_route(requests, route).distinct()
    joined_df = salted_join(
        distinct_requests, responses, "registro_ans", scatter_by="request_id"
    )
    return joined_df.select("request_id", *responses.columns)


def growth_sort_order() -> list[Column]:
    """Return the sort order of the served growth list.

    The name tie-breaker only matters for exports, where one id can have several names.
    """
    return [*top_k_order(GROWTH_COL, "registro_ans"), col("razao_social")]


def get_served_top_growth(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` companies by unrounded growth; a zero baseline counts as 0% growth."""
    first_amount = col("first_row.valor_despesas")
    last_amount = col("last_row.valor_despesas")
    endpoints = profiles.select(
        "registro_ans",
        "razao_social",
        col("first_row.period").alias("primeiro_periodo"),
        col("last_row.period").alias("ultimo_periodo"),
        first_amount.alias("valordespesas_inicial"),
        last_amount.alias("valordespesas_final"),
        unrounded_growth_percent(first_amount, last_amount).alias(GROWTH_COL),
    )
    return endpoints.orderBy(growth_sort_order()).limit(k)


def get_served_top_states(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` states by expenses, weighting each company's total by its row count.

    This weighting inflates the totals. It is kept for backward compatibility with the dashboard;
    use ``states.aggregate_by_state`` for the true totals.
    """
    weighted_total = F.sum(col("total_despesas") * col("amount_count"))
    row_count = F.sum("amount_count")
    state_totals = (
        profiles.filter(isnotnull("uf"))
        .groupBy("uf")
        .agg(
            weighted_total.alias("total_despesas_uf"),
            unrounded_share(weighted_total, row_count).alias(
                "media_despesas_por_operadora"
            ),
        )
    )
    return top_k(state_totals, "total_despesas_uf", "uf", k)


def score_high_spenders(mart: ServedMart, min_quarters: int = 2) -> DataFrame:
    """Score companies that exceed the mean of the served rows in at least ``min_quarters`` quarters.

    The score is returned as ``ranking``. Rows are sorted by quarters above the mean and then by
    total, which differs from sorting by score.
    """
    mean = (
        mart.profiles()
        .agg(mean_floor(F.sum("amount_sum"), F.sum("amount_count")))
        .scalar()
    )
    high_spenders = mart.named(
        find_frequent_high_spenders(mart.expenses, mean, min_quarters)
    )
    quarters = col(QUARTERS_ABOVE_MEAN_COL)
    total = col(COMPANY_TOTAL_COL)
    scored_df = high_spenders.withColumn("ranking", ranking_score(quarters, total))
    return scored_df.orderBy(quarters.desc(), total.desc(), "registro_ans")
