import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    brute_force_similar_groups,
    write_documents,
)
from tests.support import values
from trimestra import storage
from trimestra.llm.corpus import read_corpus
from trimestra.storage import materialize


def stage_results(spark, docs_df, data_dir):
    results = []
    for _name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, data_dir))
        )
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    return results


def test_stages_filter_deduplicate_and_pack_sample(spark, sample_dir, sample_quality):
    *filtered_dfs, packed_df = stage_results(
        spark, read_corpus(spark, sample_dir), sample_dir
    )
    quality_docs, known_lang_docs, exact_deduped, near_deduped = (
        dict(values(df, "doc_id", "text")) for df in filtered_dfs
    )
    misclassified_ids = [
        doc_id
        for doc_id, label in sample_quality.items()
        if (doc_id in quality_docs) != label
    ]
    assert len(misclassified_ids) <= 0.01 * len(sample_quality)
    assert known_lang_docs.items() <= quality_docs.items() and len(
        known_lang_docs
    ) > 0.99 * len(quality_docs)
    assert exact_deduped == {
        doc_id: text
        for text, doc_id in {
            known_lang_docs[k]: k for k in sorted(known_lang_docs)
        }.items()
    }
    assert set(near_deduped) == {
        component_id
        for _, component_id in brute_force_similar_groups(exact_deduped, 5, 80).values()
    }
    assert len(near_deduped) < len(exact_deduped) < len(known_lang_docs)
    assert {doc_id for (doc_id,) in values(packed_df, "doc_id")} == set(near_deduped)


def test_edge_case_rows_and_column_name_collisions(
    spark, sample_dir, sample_docs, sample_quality
):
    quality_docs = [
        d
        for d in sample_docs
        if sample_quality.get(d["doc_id"]) and len(d["text"]) > 1000
    ]
    en_text, fr_text = (
        next(d["text"] for d in quality_docs if d["lang"] == lang)
        for lang in ("en", "fr")
    )
    rows = [
        (1, en_text, "en"),
        (1, en_text, "en"),
        (2, f"{en_text} end", None),
        (None, fr_text, "fr"),
        (None, fr_text, "fr"),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 10)
    colliding_columns = dict.fromkeys(
        "row quality_score lang_score kept component_id n_tokens".split(), "x"
    )
    # One text is deliberately corrupted with an invalid UTF-8 byte.
    corrupted_text = expr("if(doc_id = 2, concat(text, string(X'FF')), text)")
    docs_df = make_documents_df(spark, rows, **colliding_columns).withColumn(
        "text", corrupted_text
    )
    *_, deduped_df, packed_df = stage_results(spark, docs_df, sample_dir)
    retained_ids = [doc_id for (doc_id,) in values(deduped_df, "doc_id")]
    assert [retained_ids.count(doc_id) for doc_id in (1, None, 2, 10, 11, 12, 17)] == [
        1,
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    assert {doc_id for (doc_id,) in values(packed_df, "doc_id")} == set(retained_ids)


def test_empty_corpus_yields_no_batches_and_cleans_up_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        storage, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    empty_labels = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32()}
    ).empty_table()
    pq.write_table(empty_labels, tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1
    assert (tmp_path / "documents.parquet").exists()
