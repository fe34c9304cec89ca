from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import size
from tokenizers import Tokenizer

from tests.support import LARGE_DATA_CONF, collect_rows, settings, values
from trimestra.llm import queries
from trimestra.llm.length_buckets import (
    find_optimal_boundaries,
    pack_into_batches,
    build_padded_batches,
)
from trimestra.llm.vocabularies import resolve_tokenizer_path

histogram_strategy = st.dictionaries(
    st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=8
)


def assert_valid_packing(rows, doc_lengths, max_length, token_budget):
    expected = Counter(
        (doc_id, start, min((length or 0) - start, max_length))
        for doc_id, length in doc_lengths
        for start in range(0, length or 1, max_length)
    )
    assert (
        Counter((r["doc_id"], r["token_start"], r["n_tokens"]) for r in rows)
        == expected
    )
    boundaries = sorted({row["padded_length"] for row in rows})
    batches = defaultdict(list)
    for row in rows:
        assert row["bucket"] == sum(
            boundary < row["n_tokens"] for boundary in boundaries
        )
        assert row["padded_length"] == boundaries[row["bucket"]]
        batches[row["batch_id"], row["padded_length"]].append(row["slot"])
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, padded_length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * padded_length <= token_budget
        )
        assert (
            len(slots) == token_budget // padded_length
            or (batch_id + 1, padded_length) not in batches
        )


@examples(deadline=None)
@given(histogram_strategy, st.integers(1, 5))
def test_optimal_boundaries_minimise_padding(histogram, num_buckets):
    def padded_size(boundaries):
        return sum(
            n * min(b for b in boundaries if b >= length)
            for length, n in histogram.items()
        )

    *shorter_lengths, max_length = lengths = sorted(histogram)
    actual = find_optimal_boundaries(
        lengths, list(map(histogram.get, lengths)), num_buckets
    )
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    assert len(actual) <= num_buckets and padded_size(actual) == min(
        padded_size([*c, max_length]) for c in candidates
    )


def test_packing_handles_edge_cases_and_skewed_lengths(spark):
    doc_lengths = [(n, n * n % 130) for n in range(300)] + [
        (n, 20) for n in range(300, 900)
    ]
    doc_lengths += [
        (None, 5),
        (None, 5),
        (1, 1),
        (1, 70),
        (900, None),
        (901, 5000),
        (902, 100),
    ]
    schema = "doc_id long, n_tokens int, bucket string"
    docs_df = spark.createDataFrame([(*row, "x") for row in doc_lengths], schema)
    with settings(spark, LARGE_DATA_CONF):
        rows = collect_rows(pack_into_batches(docs_df, 50, 128, 4))
    assert_valid_packing(rows, doc_lengths, 50, 128)
    repartitioned_rows = collect_rows(
        pack_into_batches(docs_df.repartition(5), 50, 128, 4)
    )
    assert sorted(rows, key=str) == sorted(repartitioned_rows, key=str)


def test_padded_batches_preserve_tokens_and_match_packing_plan(spark):
    doc_tokens = [(n, list(range(n, n + n * n % 130))) for n in range(60)]
    doc_tokens += [
        (None, [1, 2]),
        (None, [1, 2]),
        (7, [5, 6]),
        (7, [8, 9]),
        (70, None),
        (71, [3] * 999),
    ]
    schema = "doc_id long, token_ids array<int>, n_tokens string, slots string"
    docs_df = spark.createDataFrame([(*row, "x", "y") for row in doc_tokens], schema)
    chunks, slot_assignments = Counter(), Counter()
    for batch in collect_rows(build_padded_batches(docs_df, -1, 50, 128, 4)):
        columns = (
            batch[name] for name in ("doc_ids", "token_starts", "lengths", "token_ids")
        )
        for slot, (doc_id, start, length, token_ids) in enumerate(zip(*columns)):
            assert token_ids[length:] == [-1] * (batch["padded_length"] - length)
            chunks[doc_id, start, tuple(token_ids[:length])] += 1
            slot_assignments[doc_id, start, length, batch["batch_id"], slot] += 1
    assert chunks == Counter(
        (doc_id, start, tuple((token_ids or [])[start : start + 50]))
        for doc_id, token_ids in doc_tokens
        for start in range(0, len(token_ids or [0]), 50)
    )
    packed_df = pack_into_batches(
        docs_df.withColumn("n_tokens", size("token_ids")), 50, 128, 4
    )
    column_names = ["doc_id", "token_start", "n_tokens", "batch_id", "slot"]
    assert slot_assignments == Counter(values(packed_df, *column_names))
    assert build_padded_batches(docs_df.limit(0), -1).collect() == []


def test_empty_input_and_invalid_token_budget(spark):
    docs_df = spark.range(0).selectExpr("id AS doc_id", "id AS n_tokens")
    assert pack_into_batches(docs_df).collect() == []
    with pytest.raises(ValueError):
        pack_into_batches(docs_df, max_length=10, token_budget=9)


def test_sample_packing_covers_every_token(spark, sample_dir, sample_docs):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.BPE_TOKENIZER)))
    doc_lengths = [
        (doc["doc_id"], len(tokenizer.encode(doc["text"]))) for doc in sample_docs
    ]
    rows = collect_rows(queries.length_bucket_packing(spark, sample_dir))
    assert_valid_packing(rows, doc_lengths, 4096, 65_536)
    assert sum(row["padded_length"] for row in rows) < 1.15 * sum(
        n for _, n in doc_lengths
    )
