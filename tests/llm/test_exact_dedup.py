import re
from unittest import mock

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents_df,
    get_executed_plan,
    prose,
    write_documents,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, settings, values
from trimestra.llm import queries, tables
from trimestra.llm.corpus import read_corpus
from trimestra.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    with_chunks,
)
from trimestra.llm.queries_sql import EXACT_DEDUP


def test_chunks_reconstruct_text_and_are_stable_under_insertion(spark):
    text = prose(0, 3000)
    chunked_df = with_chunks(
        make_documents_df(spark, [text, f"New. {text}", *EDGE_CASE_TEXTS]), 256
    )
    rows = values(chunked_df, "text", "chunks")
    assert all("".join(chunks) == (text or "") for text, chunks in rows)
    assert len(rows[0][1]) > 30 and len(set(rows[0][1]) - set(rows[1][1])) <= 1
    assert not re.search("Python|Arrow", get_executed_plan(chunked_df))


def test_hash_collisions_and_reordered_chunks_cause_no_false_duplicates(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A.B.",
        "B.A.",
        "A.A.B.",
        "a.b.",
        *map(str, range(600)),
    ]
    data_dir = write_documents(tmp_path, texts)
    result = find_exact_duplicates(
        read_corpus(spark, data_dir), chunk_bytes=1, id_bytes=1
    )
    assert_same_rows(
        result.drop("text_hash"), run_corpus_sql(data_dir, "documents", EXACT_DEDUP)
    )


def test_texts_differing_in_invalid_bytes_are_not_duplicates(spark):
    # Synthetic text that is deliberately invalid UTF-8.
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "string(unhex(hex(254 + id))) AS text"
    )
    assert values(find_exact_duplicates(docs), "kept") == [(True,), (True,)]


def test_keeps_one_row_per_text_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (1, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
    ]
    docs = make_documents_df(spark, rows, chunks=1, kept="x", row=2, text_hash=3, id=4)
    with mock.patch.object(tables, "BROADCAST_BYTES", -1), settings(
        spark, LARGE_DATA_CONF
    ):
        deduplicated_df = drop_exact_duplicates(docs)
        assert sorted(values(deduplicated_df, "text", "doc_id")) == [
            ("a", 2),
            ("b", 1),
            ("c", None),
        ]
    assert deduplicated_df.columns == docs.columns
    flagged_rows = values(find_exact_duplicates(docs), "group_size", "kept")
    assert sorted(size for size, is_kept in flagged_rows if is_kept) == [2, 2, 3]


def test_skewed_text_is_spread_across_partitions(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "'same' AS text")
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "16"}):
        result = find_exact_duplicates(docs).selectExpr(
            "spark_partition_id() AS task", "keep_id"
        )
        partition_counts = values(
            result.groupBy("task", "keep_id").count(), "keep_id", "count"
        )
    assert {key for key, _ in partition_counts} == {59_999} and max(
        count for _, count in partition_counts
    ) < 12_000


def test_empty_input(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, "documents", EXACT_DEDUP)
    assert_same_rows(queries.exact_dedup(spark, sample_dir), expected)
