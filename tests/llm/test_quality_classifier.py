import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    prose,
    tokenize_words,
)
from tests.support import collect_rows, values
from trimestra.llm import queries
from trimestra.llm.quality_classifier import (
    fit_knn_model,
    score_quality,
    compute_term_weights,
)

# Synthetic test data: prose, and spam derived from the same kind of prose.
GOOD_TEXTS = list(map(prose, range(30)))
SPAM_TEXTS = [prose(n).upper().replace(" ", "!!! ") for n in range(30, 45)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int").coalesce(1)


@pytest.fixture(scope="module")
def examples(spark):
    label_rows = [
        (n, int(text in GOOD_TEXTS)) for n, text in enumerate(GOOD_TEXTS + SPAM_TEXTS)
    ]
    label_rows += [(0, 1), (1, None), (2, 7), (None, 0), (45, 0), (999, 0)]
    docs_df = make_documents_df(
        spark,
        [*enumerate(GOOD_TEXTS + SPAM_TEXTS), (0, GOOD_TEXTS[0]), (45, None)],
        label="x",
    )
    return fit_knn_model(docs_df, labels(spark, label_rows))


def test_only_valid_labels_become_training_examples(examples):
    assert examples.labels.tolist() == [1] * len(GOOD_TEXTS) + [0] * len(SPAM_TEXTS)


def test_scores_match_exact_knn_weighted_vote(spark, examples):
    mixed_texts = [
        f"{GOOD_TEXTS[n % 30][: 3 * n]} {SPAM_TEXTS[n % 15][:400]}" for n in range(300)
    ]
    texts = [*mixed_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    result_df = score_quality(
        make_documents_df(spark, texts, quality_score="x").coalesce(1), examples, 5, 0.5
    )
    rows = values(result_df, "text", "quality_score")
    assert len(rows) == len(texts) and "Exchange" not in get_executed_plan(result_df)
    assert any(0.1 < score < 0.9 for _, score in rows)
    for text, score in rows:
        expected = 0
        if tokenize_words(text):
            vector = compute_term_weights(pa.array([text]))[0] @ examples.projection
            similarities = examples.vectors @ vector / np.linalg.norm(vector)
            nearest = np.argsort(-similarities)[:5]
            expected = np.average(
                examples.labels[nearest], weights=np.exp(similarities[nearest] / 0.5)
            )
        assert score == pytest.approx(expected, abs=1e-4)


def test_tied_neighbours_all_vote_and_max_examples_is_enforced(spark):
    docs_df = make_documents_df(spark, ["the same"] * 9)
    model = fit_knn_model(
        docs_df, labels(spark, [(n, n % 2) for n in range(9)]), max_examples=6
    )
    assert len(model.labels) == 6
    scores = values(score_quality(docs_df, model, neighbours=1), "quality_score")
    assert set(scores) == {(model.labels.mean(),)}


def test_empty_training_and_scoring_input(spark):
    empty_model = fit_knn_model(make_documents_df(spark, []), labels(spark, []))
    assert score_quality(make_documents_df(spark, []), empty_model).collect() == []
    scores = values(
        score_quality(make_documents_df(spark, ["text", None]), empty_model),
        "quality_score",
    )
    assert scores == [(0.5,), (0.0,)]


@pytest.mark.parametrize("label, least", [(1, 0.99), (0, 0.9)])
def test_held_out_recall(spark, sample_dir, sample_quality, label, least):
    rows = collect_rows(
        queries.quality_predictions(spark, sample_dir).filter("held_out")
    )
    class_rows = [row for row in rows if sample_quality.get(row["doc_id"]) == label]
    assert np.mean([row["predicted"] == label for row in class_rows]) >= least
