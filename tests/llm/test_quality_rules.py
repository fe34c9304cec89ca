import re
from unittest import mock

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents_df,
    get_executed_plan,
    prose,
    write_documents,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_rows,
    settings,
    values,
)
from trimestra.llm import queries, tables
from trimestra.llm.quality_rules import apply_quality_rules, compute_text_counts
from trimestra.llm.queries_sql import QUALITY_COUNTS
from trimestra.llm.robust_distance import (
    consistency_factor,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)


def reference_distances(points, support_fraction, ridge):
    """Return robust Mahalanobis distances using exact-sort concentration steps initialised at the median."""
    centre = np.median(points, axis=0)
    scatter = np.eye(points.shape[1])
    for _ in range(30):
        squared_distances = (
            (points - centre) @ np.linalg.inv(scatter) * (points - centre)
        ).sum(axis=1)
        inliers = points[
            np.argsort(squared_distances)[
                : int(np.ceil(support_fraction * len(points)))
            ]
        ]
        covariance = consistency_factor(support_fraction, len(centre)) * np.cov(
            inliers.T, bias=True
        )
        centre, scatter = inliers.mean(axis=0), covariance + ridge * np.eye(len(centre))
    return np.sqrt(squared_distances)


def test_covariance_estimate_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 3)) @ [[1, 0.9, 0], [0, 0.4, 0.5], [0, 0, 1]]
    points[1000:] = [6, -6, 0]
    points_df = spark.createDataFrame(
        [(7, point) for point in points.tolist()], ["group", "vector"]
    )
    estimates_df = fit_robust_covariance(points_df.coalesce(2), 3, 0.6, 0.25, 10)
    distances_df = points_df.join(estimates_df, "group").select(
        "vector", squared_mahalanobis_distance(3)
    )
    distance_by_point = {
        tuple(vector): squared_distance**0.5
        for vector, squared_distance in distances_df.collect()
    }
    distances = np.array([distance_by_point[tuple(point)] for point in points.tolist()])
    assert distances == pytest.approx(
        reference_distances(points, 0.6, 0.25), rel=0.1, abs=0.15
    )
    assert distances[:1000].max() < 5 < distances[1000:].min()


def test_outliers_are_detected_per_peer_group(spark):
    # Synthetic tabular texts, which are typical in one source and outliers in another.
    tabular_texts = [prose(n).replace(" ", " | ") for n in range(100, 143)]
    rows = [(n, prose(n, 60 + 5 * n), None, "news") for n in range(90)]
    rows += [(n, tabular_texts[n - 100], None, None) for n in range(100, 140)]
    rows += [(201, tabular_texts[40], None, "news")] * 2 + [
        (202, tabular_texts[41], None, "tiny")
    ]
    rows += [(203, tabular_texts[42], "rare", None), (None, prose(204), "rare", None)]
    docs_df = make_documents_df(
        spark, rows, words=1, vector=2, group=3, kept=4, distance=5
    )
    with mock.patch.object(tables, "BROADCAST_BYTES", -1), settings(
        spark, LARGE_DATA_CONF
    ):
        results = values(apply_quality_rules(docs_df), "doc_id", "kept")
    assert len(results) == len(rows)
    assert sorted(doc_id for doc_id, is_kept in results if not is_kept) == [
        201,
        201,
        202,
        203,
    ]


def test_edge_case_texts_in_small_groups_use_base_rules_only(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a b c",
        "a b c a b c",
        "a b c d a b c d e\n #|\n #|\n",
        prose(1),
    ]
    data_dir = write_documents(tmp_path, texts)
    result_df = queries.quality_rules(spark, data_dir)
    expected = run_corpus_sql(data_dir, "documents", QUALITY_COUNTS)
    expected = [
        row | {"kept": not row["base_failed"], "distance": None} for row in expected
    ]
    assert_same_rows(result_df, expected)


def test_empty_input_and_text_counts_plan_has_no_udf_or_shuffle(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []
    plan = get_executed_plan(compute_text_counts(make_documents_df(spark, ["text"])))
    assert not re.search("Python|Arrow|Exchange", plan)


def test_sample_matches_reference_sql_and_quality_labels(
    spark, sample_dir, sample_quality
):
    result_df = queries.quality_rules(spark, sample_dir)
    expected = run_corpus_sql(sample_dir, "documents", QUALITY_COUNTS)
    assert_same_rows(result_df.drop("kept", "distance"), expected)
    labelled_rows = [
        r
        for r in collect_rows(result_df)
        if not r["base_failed"] and r["doc_id"] in sample_quality
    ]
    assert [
        row for row in labelled_rows if row["kept"] != sample_quality[row["doc_id"]]
    ] == []
