"""Tests that compare approximate aggregates with exact results and evaluate models on held-out data."""

import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    LARGE_DATA_CONF,
    to_decimal,
    collect_rows,
    settings,
    run_duckdb_sql,
    values,
)
from trimestra.models.categories import predict_categories
from trimestra.models.forecast import backtest_latest_quarter
from trimestra.models.peer_groups import _run_kmeans, cluster_peer_groups
from trimestra.operators import ledger_profile
from trimestra.plans import learning, ledger, ledger_sql
from trimestra.sources.tables import read_expenses, read_warehouse


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_period(rows):
    return {(row["trimestre"], row["ano"]): row for row in rows}


def test_approx_distinct_filers_are_within_five_percent(spark, data_dir):
    exact = index_by_period(run_duckdb_sql(data_dir, ledger_sql.EXACT_DISTINCT_FILERS))
    estimated = index_by_period(
        collect_rows(ledger.approx_distinct_filers(spark, data_dir))
    )
    assert estimated.keys() == exact.keys()
    for period, row in estimated.items():
        assert row["line_count"] == exact[period]["line_count"]
        assert row["approx_companies"] == pytest.approx(
            exact[period]["companies"], rel=0.05
        )
        assert row["approx_accounts"] == pytest.approx(
            exact[period]["accounts"], rel=0.05
        )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    exact = index_by_period(
        run_duckdb_sql(data_dir, ledger_sql.SORTED_CLOSING_BALANCES)
    )
    estimated = index_by_period(
        collect_rows(ledger.approx_expense_quantiles(spark, data_dir))
    )
    assert estimated.keys() == exact.keys()
    for period, row in estimated.items():
        balances = exact[period]["balances"]
        count = row["line_count"]
        assert count == len(balances)
        for name, probability in ledger_profile.QUANTILES.items():
            min_rank = bisect_left(balances, row[name]) + 1
            max_rank = bisect_right(balances, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - 1 - count / 1000
                <= probability * count
                <= max_rank + 1 + count / 1000
            )


def test_sketches_stay_accurate_after_compression(spark):
    count = 600_000
    lines_df = spark.range(1, count + 1).selectExpr(
        "'1T2025.zip' AS archive_url",
        "string(NULL) AS cd_conta_contabil",
        *(
            f"string(id) AS {name}"
            for name in ("reg_ans", "vl_saldo_inicial", "vl_saldo_final")
        ),
    )
    quantiles = ledger_profile.estimate_expense_quantiles(lines_df).first()
    for name, probability in ledger_profile.QUANTILES.items():
        assert float(quantiles[name]) == pytest.approx(
            probability * count, abs=count / 1000
        )
    estimates = values(
        ledger_profile.estimate_distinct_filers(lines_df),
        "approx_companies",
        "approx_accounts",
    )
    assert estimates == [(pytest.approx(count, rel=0.05), 0)] * 2


@pytest.mark.parametrize("count", [0, 2000, 50_000])
def test_distinct_counts_ignore_duplicates_and_row_order(spark, count):
    lines_df = spark.range(1, count + 1, numPartitions=1).selectExpr(
        "'1T2025.zip' AS archive_url",
        "'1' AS cd_conta_contabil",
        "string(id) AS reg_ans",
    )
    baseline, with_duplicates = (
        sorted(values(ledger_profile.estimate_distinct_filers(df).drop("line_count")))
        for df in (lines_df, lines_df.union(lines_df).repartition(7))
    )
    assert baseline == with_duplicates
    assert baseline[-1][:3] == ("ALL", "ALL", pytest.approx(count, rel=0.05))


@pytest.mark.parametrize(
    "query",
    [
        ledger.approx_expense_quantiles,
        learning.forecast_quarter_expenses,
        learning.predict_missing_category,
        learning.cluster_spending_profiles,
    ],
)
def test_empty_tables_return_no_estimates(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_forecast_halves_naive_baseline_error(spark, sample_dir):
    rows = collect_rows(
        learning.forecast_quarter_expenses(spark, sample_dir).filter(
            "actual_amount > 0"
        )
    )

    def median_relative_error(column):
        ratios = (float(row[column]) / float(row["actual_amount"]) for row in rows)
        return statistics.median(abs(ratio - 1) for ratio in ratios)

    assert len(rows) > 200
    assert (
        median_relative_error("predicted_amount")
        < median_relative_error("previous_amount") / 2
    )


def test_forecast_is_independent_of_target_amounts_and_partitioning(spark, data_dir):
    expenses_df, companies_df = read_warehouse(spark, data_dir)
    doubled_target = expr("valor_despesas * if(ano = 2024 AND trimestre = '4T', 2, 1)")
    altered_df = expenses_df.withColumn("valor_despesas", doubled_target).repartition(5)
    columns = "registro_ans", "predicted_amount"
    forecasts = dict(
        values(backtest_latest_quarter(expenses_df, companies_df), *columns)
    )
    with settings(spark, LARGE_DATA_CONF):
        assert (
            dict(values(backtest_latest_quarter(altered_df, companies_df), *columns))
            == forecasts
        )
    eligible_df = expenses_df.filter(
        "ano = 2024 AND trimestre = '3T' AND valor_despesas > 0"
    )
    assert {(company,) for company in forecasts} == set(
        values(eligible_df, "registro_ans")
    )
    assert all(0 <= amount < float("inf") for amount in forecasts.values())


@pytest.mark.parametrize("history", [[50, None], [50] * 60], ids=["short", "constant"])
def test_forecast_returns_last_amount_for_short_or_constant_history(
    spark, data, history
):
    data.add("entities", []).add_history({1: history})
    forecast_df = learning.forecast_quarter_expenses(spark, data.path)
    assert values(forecast_df, "predicted_amount") == [(pytest.approx(50),)]


def test_forecast_learns_trend_from_twenty_training_examples(spark, data):
    growing_histories = {n: [100, 120 + n, (120 + n) * 6 // 5, 1] for n in range(10)}
    data.add("entities", []).add_history(growing_histories)
    forecast_df = learning.forecast_quarter_expenses(spark, data.path)
    for previous, predicted in values(
        forecast_df, "previous_amount", "predicted_amount"
    ):
        assert predicted > 0.95 * float(previous)


def test_classifier_supports_high_cardinality_labels(spark, data):
    category_by_company = {5 * n + offset: n for n in range(1100) for offset in (1, 2)}
    data.add(
        "entities",
        [(company, None, None, f"c{n}") for company, n in category_by_company.items()],
    )
    data.add_history(
        {company: [round(1000 * 1.02**n)] for company, n in category_by_company.items()}
    )
    predictions_df = learning.predict_missing_category(spark, data.path)
    assert predictions_df.filter("predicted_modalidade = modalidade").count() == len(
        category_by_company
    )


def test_classifier_beats_majority_class_baseline_on_test_split(spark, sample_dir):
    rows = learning.predict_missing_category(spark, sample_dir).collect()
    train_label_counts = Counter(
        row.modalidade for row in rows if row.split_name == "train"
    )
    test_rows = [row for row in rows if row.split_name == "test"]
    [(majority_label, _)] = train_label_counts.most_common(1)
    correct_count = sum(row.predicted_modalidade == row.modalidade for row in test_rows)
    assert correct_count > 2 * sum(
        row.modalidade == majority_label for row in test_rows
    )
    assert {row.predicted_modalidade for row in rows} <= train_label_counts.keys()


def test_classifier_is_independent_of_test_labels_and_partitioning(spark, data_dir):
    expenses_df, companies_df = read_warehouse(spark, data_dir)
    masked_df = companies_df.withColumn(
        "modalidade", expr("if(registro_ans % 5 = 0, 'x', modalidade)")
    )
    columns = "registro_ans", "predicted_modalidade"
    predictions = dict(values(predict_categories(expenses_df, companies_df), *columns))
    with settings(spark, LARGE_DATA_CONF):
        rerun_df = predict_categories(expenses_df.repartition(5), masked_df)
        assert dict(values(rerun_df, *columns)) == predictions
    assert {(company,) for company in predictions} == set(
        values(expenses_df, "registro_ans")
    )
    assert None not in predictions.values()


@pytest.mark.parametrize("labels", [[], ["A"], ["A", "B"]], ids=["none", "one", "two"])
def test_classifier_handles_only_null_or_zero_amounts(spark, data, labels):
    data.add(
        "entities", [(n, None, None, label, None) for n, label in enumerate(labels, 1)]
    )
    data.add_history({1: [None], 2: [0], 3: [None]})
    predictions = values(
        learning.predict_missing_category(spark, data.path), "predicted_modalidade"
    )
    assert len(predictions) == 3
    assert {label for (label,) in predictions} <= set(labels or [None])


def assert_valid_clusters(rows, count):
    points = np.array([(row.log_size, row.log_spread) for row in rows])
    points /= np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), 1)
    assignments = np.array([row.cluster_no - 1 for row in rows])
    assert set(assignments) == set(range(count))
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(count)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), assignments]
    assert (np.diff(centroids[:, 0]) >= 0).all()
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


def test_peer_groups_are_compact_and_deterministic(spark, data_dir):
    rows = learning.cluster_spending_profiles(spark, data_dir).collect()
    assert_valid_clusters(rows, 5)
    with settings(spark, LARGE_DATA_CONF):
        rerun_df = cluster_peer_groups(read_expenses(spark, data_dir).repartition(5))
        assert set(rerun_df.collect()) == set(rows)


def test_cluster_count_drops_only_with_too_few_distinct_points(spark, data):
    data.add_history({1: [5, 5], 2: [5, 5, 5], 3: [8, 8], 4: [9, 0]})
    assert_valid_clusters(
        learning.cluster_spending_profiles(spark, data.path).collect(), 2
    )
    data.add_history({n: [10**9 + to_decimal(n) / 100] * 2 for n in range(10, 16)})
    assert_valid_clusters(
        learning.cluster_spending_profiles(spark, data.path).collect(), 5
    )


def test_kmeans_reinitializes_empty_cluster(spark):
    points_df = spark.range(30).selectExpr("double(id div 10) AS x", "0D AS y")
    _, centroids = _run_kmeans(points_df, np.array([[0.4, 0], [2, 0], [99, 0]]))
    assert sorted(centroids[:, 0]) == [0, 1, 2]
