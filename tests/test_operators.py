"""Operator tests for precision and distributed-execution edge cases not covered by the sample tables."""

import random
import statistics
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    to_decimal,
    settings,
    run_duckdb_sql,
    values,
)
from trimestra import storage
from trimestra.operators import clipping, ordering
from trimestra.operators.components import find_connected_components
from trimestra.operators.names import repair_names
from trimestra.plans import analytics, analytics_sql, warehouse
from trimestra.sources.tables import read_table

ZERO, CENT = Decimal("0.00"), Decimal("0.01")


def deviation(amounts):
    return statistics.stdev(amounts) if len(amounts) > 1 else ZERO


def test_statistics_round_half_cents_away_from_zero(spark, data):
    rng = random.Random(0)
    # Three equal amounts plus one an odd number of cents away give a sample stddev of exactly x.xx5.
    histories = {
        company: [base] * 3 + [base + CENT * (2 * rng.randrange(10**digits) + 1)]
        for company, digits in enumerate(list(range(13)) * 20)
        for base in [CENT * rng.randrange(-(10**digits), 10**digits)]
    }
    histories |= {
        -1: [CENT] * 5 + [ZERO] * 9,
        -2: [-CENT, ZERO],
        -3: [CENT, -CENT],
        -4: [CENT],
    }
    data.add("entities", [(company, None, "A", None, "SP") for company in histories])
    stats_df = warehouse.stats_with_registry(spark, data.add_history(histories).path)
    stat_funcs = statistics.mean, deviation
    assert set(
        values(stats_df, "registro_ans", "media_trimestral", "desvio_padrao")
    ) == {
        (company, *(func(amounts).quantize(CENT, ROUND_HALF_UP) for func in stat_funcs))
        for company, amounts in histories.items()
    }


def test_statistics_handle_sum_of_squares_overflow(spark, data):
    amounts = [to_decimal("9999999999999999.99")] * 19 + [to_decimal(0)]
    data.add("entities", [(1, None, "A", None, "SP")]).add_history({1: amounts})
    row = warehouse.stats_with_registry(spark, data.path).first()
    assert row.total_despesas == sum(amounts)
    assert row.desvio_padrao == pytest.approx(statistics.stdev(amounts))
    assert values(analytics.expense_outliers(spark, data.path), "valor_despesas") == [
        (0,)
    ]
    assert values(analytics.clipped_mean_threshold(spark, data.path), "kept_count") == [
        (19,)
    ]


def test_amount_at_exactly_three_sigma_is_not_an_outlier(spark, data):
    mean = to_decimal("1234567.89")
    three_sigma = to_decimal("0.30")
    data.add("entities", [])
    data.add_history({1: [mean] * 17 + [mean - three_sigma, mean + three_sigma]})
    assert analytics.expense_outliers(spark, data.path).isEmpty()
    assert values(
        analytics.clipped_mean_threshold(spark, data.path), "round_count"
    ) == [(0,)]


def test_clipping_stops_after_ten_iterations(spark, data):
    data.add("entities", []).add_history(
        {1: [1] * 20 + [10**power for power in range(1, 14)]}
    )
    clipped_df = analytics.clipped_mean_threshold(spark, data.path)
    assert values(clipped_df, "round_count", "row_count", "kept_count") == [
        (10, 33, 23)
    ]


def test_clipping_is_exact_when_bounds_fall_inside_dense_buckets(
    spark, data, monkeypatch
):
    rng = random.Random(0)

    def random_amount():
        return rng.choice([1, 1, -1]) * CENT * round(rng.lognormvariate(12, 1))

    data.add(
        "entities", [(company, None, None, "AB"[company % 2]) for company in range(500)]
    )
    data.add_history(
        {company: [random_amount() for _ in range(20)] for company in range(600)}
    )
    monkeypatch.setattr(clipping, "BANDS", 4)
    expected = run_duckdb_sql(data.path, analytics_sql.CLIPPED_MEAN_THRESHOLD)
    assert_same_rows(analytics.clipped_mean_threshold(spark, data.path), expected)


def test_constant_amounts_have_zero_slope_and_are_not_above_mean(spark, data):
    for year in range(2020, 2023):
        data.add_history({1: ["0.10", "0.10", ..., "0.10"]}, year)
    assert values(analytics.expense_trend_fit(spark, data.path), "slope") == [(0.0,)]
    assert analytics.flag_above_mean(spark, data.path).filter("acima_media").isEmpty()


def test_repair_names_is_idempotent(spark, odd_dir):
    repaired_df = repair_names(read_table(spark, odd_dir, "ledger_lines"))
    assert not repaired_df.filter("was_changed").isEmpty()
    assert repair_names(repaired_df).filter("was_changed").isEmpty()


def test_ties_across_partitions_get_the_same_rank(spark):
    df = spark.range(30_000).selectExpr("id", "if(id < 20000, 5000, id - 20000) AS n")
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "16"}):
        ranks = set(values(ordering.rank_rows(df, ["n"], "id"), "n", "ranking"))
    assert ranks == {(n, 10_000 - n + 20_000 * (n < 5000)) for n in range(10_000)}


@pytest.mark.parametrize("page", [1, 10, 11, 13, 14])
def test_pagination_is_consistent_for_small_and_large_offsets(spark, page):
    df = spark.range(12_500).repartition(7)
    with settings(spark, LARGE_DATA_CONF):
        actual = [
            row_id for (row_id,) in values(ordering.get_page(df, ["id"], page, 1000))
        ]
    assert actual == list(range(12_500)[(page - 1) * 1000 : page * 1000])


def test_connected_components_handles_chains_and_stars_with_small_batches(spark):
    ids = random.Random(0).sample(range(-(10**12), 10**12), 4000)
    chain = ids[:2500]
    star = ids[2500:-2]
    pair = ids[-2:]
    edges = [*zip(chain, chain[1:]), *((max(star), leaf) for leaf in star), pair, pair]
    edges_df = spark.createDataFrame(
        list(map(sorted, edges)), "parent bigint, node bigint"
    )
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        parents = values(find_connected_components(edges_df))
    components = map(sorted, [chain, star, pair])
    assert sorted(parents) == sorted(
        (node, root) for root, *members in components for node in members
    )


def test_dataframe_above_max_rows_is_fully_materialized_to_shared_storage(spark):
    assert not storage.cache_or_materialize(spark.range(10), max_rows=10).inputFiles()
    materialized_df = storage.cache_or_materialize(spark.range(11), max_rows=10)
    assert materialized_df.agg(F.sum("id")).first()[0] == 55
    shared_dir = storage.qualify_path(spark, storage.shared_folder(spark)).removeprefix(
        "file:"
    )
    assert materialized_df.inputFiles() and all(
        shared_dir in file for file in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    mock_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(mock_spark)


def test_filing_gaps_handles_arbitrarily_long_gaps(spark, data):
    data.add("quarterly_expenses", [(1, "4T", 2020), (1, "1T", 102_021)])
    gaps_df = analytics.filing_gaps(spark, data.path)
    assert (
        gaps_df.count()
        == gaps_df.distinct().filter("gap_length = 400000").count()
        == 400_000
    )
    data.add("quarterly_expenses", [(2, "1T", 2020), (2, "1T", 999_999_999)])
    assert (
        len(analytics.filing_gaps(spark, data.path).filter("registro_ans = 2").take(3))
        == 3
    )


def test_connected_components_keeps_only_final_iteration_on_disk(spark):
    scratch_root = Path(
        storage.create_scratch_folder(spark).removeprefix("file:")
    ).parent
    existing_paths = set(scratch_root.iterdir())
    with settings(spark, LARGE_DATA_CONF):
        chain_df = (
            spark.range(500).repartition(9).selectExpr("id + 1 AS node", "id AS parent")
        )
        assert set(values(find_connected_components(chain_df), "parent")) == {(0,)}
    assert len(set(scratch_root.iterdir()) - existing_paths) == 1
    with pytest.raises(KeyError):
        storage.drop_scratch_table(chain_df)
