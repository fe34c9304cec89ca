"""Test that operators clean up the shared folder, keeping only the tables their results read."""

import pytest

from tests.llm.support import make_documents_df, prose
from tests.support import values
from trimestra import storage
from trimestra.llm.bloom_cascade import build_cascade
from trimestra.llm.jaccard_join import find_similar_groups
from trimestra.llm.robust_distance import fit_robust_covariance
from trimestra.llm.word_ids import fit_vocabulary


@pytest.fixture
def stored_tables(tmp_path, monkeypatch):
    """Redirect the shared folder to ``tmp_path`` and return a function that lists its tables."""
    monkeypatch.setattr(storage, "shared_folder", lambda spark: str(tmp_path))
    return lambda: {marker.parent.name for marker in tmp_path.rglob("_SUCCESS")}


def get_input_tables(df):
    return {file.split("/")[-2] for file in df.inputFiles()}


def test_find_similar_groups_keeps_only_result_tables(spark, stored_tables):
    docs_df = make_documents_df(
        spark, [prose(0), prose(0), f"{prose(0)} end", prose(1)]
    )
    groups_df = find_similar_groups(docs_df, cell_bits=10)
    assert sorted(values(groups_df, "doc_id", "component_id")) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 3),
    ]
    assert stored_tables() == get_input_tables(groups_df)


def test_fit_robust_covariance_keeps_only_result_tables(spark, stored_tables):
    points_df = spark.range(40).selectExpr(
        "0L AS group", "array(double(id % 5)) AS vector"
    )
    estimates_df = fit_robust_covariance(
        points_df, size=1, support=0.6, ridge=0.01, min_members=10
    )
    assert estimates_df.count() == 1 and stored_tables() == get_input_tables(
        estimates_df
    )


def test_build_cascade_leaves_no_scratch_tables(spark, stored_tables):
    keys_df = spark.range(100).selectExpr("string(id) AS key")
    assert (
        build_cascade(keys_df.filter("length(key) = 1"), keys_df).levels
        and not stored_tables()
    )


def test_fit_vocabulary_leaves_no_scratch_tables(spark, stored_tables):
    vocabulary = fit_vocabulary(
        make_documents_df(spark, ["a b a", "c"]), broadcast_words=1
    )
    assert vocabulary.unigrams.tokens == 6 and not stored_tables()
