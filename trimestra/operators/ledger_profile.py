"""Lightweight ledger profiling to estimate size and detect skew before running expensive jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_sketch_agg_bigint,
    lit,
    when,
    xxhash64,
)

from trimestra.functions.numbers import zero_if_null
from trimestra.operators.columns import with_columns_no_pushdown
from trimestra.operators.ledger import (
    clean_balances,
    parse_company_id,
    with_filed_period,
)
from trimestra.schemas import MONEY_TYPE

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15
# This KLL sketch size keeps the quantile rank error within about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_filers(lines: DataFrame) -> DataFrame:
    """Estimate distinct companies and company accounts per filed quarter and overall (``ALL``).

    The overall row merges the quarterly sketches, so each line is read and hashed only once.
    """
    account_code = col("cd_conta_contabil")
    sketch_inputs = {
        "approx_companies": col("registro_ans"),
        "approx_accounts": when(
            account_code != "", xxhash64("registro_ans", account_code)
        ),
    }
    parsed_df = with_columns_no_pushdown(lines, {"registro_ans": parse_company_id()})
    quarterly_sketches = (
        with_filed_period(parsed_df.filter(col("registro_ans") != 0))
        .groupBy("trimestre", "ano")
        .agg(
            count("*").alias("line_count"),
            *(
                hll_sketch_agg(value, DISTINCT_SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    overall_sketches = quarterly_sketches.agg(
        *(lit("ALL").alias(name) for name in ("trimestre", "ano")),
        zero_if_null(F.sum("line_count")).alias("line_count"),
        *(hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    # Union each sketch with itself so the estimate does not depend on insertion order.
    estimates = {
        name: hll_sketch_estimate(hll_union(name, name)) for name in sketch_inputs
    }
    return quarterly_sketches.unionByName(overall_sketches).withColumns(estimates)


def estimate_expense_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate quantiles of the cleaned closing balances per filed quarter.

    The sketch stores integer cents, so each quantile is an amount that occurs in the data.
    """
    cents = (col("valor_despesas") * 100).cast("bigint")
    quarterly_sketches = (
        with_filed_period(clean_balances(lines))
        .groupBy("trimestre", "ano")
        .agg(
            count("*").alias("line_count"),
            kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: expr(
            f"kll_sketch_get_quantile_bigint(sketch, {probability}D) * 0.01"
        ).cast(MONEY_TYPE)
        for name, probability in QUANTILES.items()
    }
    return quarterly_sketches.withColumns(quantiles).drop("sketch")


def find_heavy_hitters(lines: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return the company IDs that account for at least ``1 / share_denominator`` of all lines.

    The counts are exact: map-side partial aggregation takes a single pass before the shuffle,
    just as a sketch would.
    """
    return (
        lines.groupBy(parse_company_id().alias("registro_ans"))
        .agg(count("*").alias("approx_lines"))
        .withColumn("total_lines", lines.agg(count("*")).scalar())
        .filter(col("approx_lines") * share_denominator >= col("total_lines"))
    )
