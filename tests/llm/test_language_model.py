import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, prose, tokenize_words
from tests.support import collect_rows, values
from trimestra.llm import elias_fano, language_model, queries, varints
from trimestra.llm.language_model import fit_language_model
from trimestra.llm.lm_scoring import score_texts
from trimestra.llm.ngram_trie import NgramTrie, NgramTrieBuilder
from trimestra.llm.word_ids import encode_words, fit_vocabulary

END, PRIOR = "", 50.0
# Maximum quantisation error in a token's log10 probability for a test-sized corpus.
TOLERANCE_PER_TOKEN = 1 / 32
integer_strategy = st.integers(0, 40) | st.integers(0, 2**20) | st.integers(0, 2**62)
trie_paths_strategy = st.lists(
    st.tuples(*[st.integers(0, 4) | st.integers(0, 2**31)] * 3), max_size=60
)


def columns(rows):
    return np.array(rows, np.int64).reshape(-1, 3).T


class ReferenceTrigramModel:
    """Reference implementation of the interpolated trigram model, without quantisation."""

    def __init__(self, texts):
        self.grams, self.contexts = Counter(), Counter()
        for trigram in (trigram for text in texts for trigram in self.trigrams(text)):
            self.grams.update([trigram, trigram[1:], trigram[2]])
            self.contexts.update([trigram[:2], trigram[1]])
        self.words = [key for key in self.grams if isinstance(key, str)]
        self.tokens = sum(map(self.grams.get, self.words))

    @staticmethod
    def trigrams(text):
        tokens = [END, END, *tokenize_words(text), END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def unigram(self, word):
        return (self.grams[word] + 1) / (self.tokens + len(self.words) + 1)

    def probability(self, w1, w2, word):
        prior_weight = PRIOR + self.grams[w2]
        bigram_prob = (self.grams[w2, word] + prior_weight * self.unigram(word)) / (
            self.contexts[w2] + prior_weight
        )
        prior_weight = PRIOR + self.grams[w1] * self.grams[w2] / max(self.tokens, 1)
        return (self.grams[w1, w2, word] + prior_weight * bigram_prob) / (
            self.contexts[w1, w2] + prior_weight
        )

    def assert_scores(self, text, row):
        trigrams = self.trigrams(text)
        assert row["n_tokens"] == len(trigrams)
        assert row["n_known"] == sum(self.grams[trigram[2]] > 0 for trigram in trigrams)
        expected_base_score = sum(
            math.log10(self.unigram(trigram[2])) for trigram in trigrams
        )
        assert row["base_score"] == pytest.approx(expected_base_score, rel=1e-9)
        expected_score = sum(
            math.log10(self.probability(*trigram)) for trigram in trigrams
        )
        assert abs(row["score"] - expected_score) <= len(trigrams) * TOLERANCE_PER_TOKEN


@settings(deadline=None)
@given(st.lists(st.lists(integer_strategy)))
def test_varints_round_trip(sequences):
    flat_values = np.array(sum(sequences, []), np.int64)
    offsets = np.cumsum([0, *map(len, sequences)])
    unpacked = varints.unpack(varints.pack(flat_values, offsets))
    assert [array.tolist() for array in unpacked] == [
        flat_values.tolist(),
        offsets.tolist(),
    ]


@settings(deadline=None)
@given(st.lists(integer_strategy).map(sorted), st.lists(integer_strategy))
def test_elias_fano_matches_uncompressed_array(sorted_values, targets):
    sorted_values, targets = np.array(sorted_values, np.int64), np.array(
        targets + sorted_values, np.int64
    )
    encoded = elias_fano.EliasFano(
        np.frombuffer(elias_fano.encode(sorted_values), np.uint8)
    )
    assert encoded[np.arange(len(sorted_values))].tolist() == sorted_values.tolist()
    assert (
        encoded.successors(targets).tolist()
        == sorted_values.searchsorted(targets).tolist()
    )


def test_elias_fano_stays_within_size_bound():
    sorted_values = np.sort(np.random.default_rng(0).integers(0, 2**30, 2**16))
    assert 8 * len(elias_fano.encode(sorted_values)) < len(sorted_values) * (
        30 - 16 + 3
    )


@settings(deadline=None)
@given(trie_paths_strategy, trie_paths_strategy)
def test_trie_finds_longest_stored_prefix(stored_paths, query_paths):
    payloads = [columns(stored_paths)[:depth].sum(axis=0) % 251 for depth in (1, 2, 3)]
    trie = NgramTrie(NgramTrieBuilder(columns(stored_paths)).to_bytes(payloads))
    prefixes = {path[:depth] for path in stored_paths for depth in (1, 2, 3)}
    for path, depth, payload in zip(
        stored_paths + query_paths,
        *trie.longest_matches(columns(stored_paths + query_paths)),
    ):
        assert depth == sum(path[:n] in prefixes for n in (1, 2, 3))
        assert payload == sum(path[:depth]) % 251


def test_conditional_probabilities_sum_to_one():
    reference = ReferenceTrigramModel(["a b a b c", "b a", ""])
    for context in [(END, END), (END, "b"), ("a", "b"), ("c", "a"), ("new", "new")]:
        total = sum(
            reference.probability(*context, word) for word in [*reference.words, "new"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("broadcast_words", [0, 20])
def test_non_broadcast_words_get_unique_ids_and_correct_counts(spark, broadcast_words):
    train_texts = [*EDGE_CASE_TEXTS, *map(prose, range(5))]
    texts = [*train_texts, "never seen w1 never"]
    counts = Counter(
        word for text in train_texts for word in [*tokenize_words(text), END]
    )
    vocabulary = fit_vocabulary(make_documents_df(spark, train_texts), broadcast_words)
    rows, word_id_pairs = (
        collect_rows(encode_words(make_documents_df(spark, texts), vocabulary)),
        set(),
    )
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    for row in rows:
        words = [*tokenize_words(texts[row["doc_id"]]), END]
        ids, _ = varints.unpack(pa.array([bytes(row["ids"])]))
        assert vocabulary.unigrams.of(ids).tolist() == [counts[word] for word in words]
        word_id_pairs |= {
            (word, word_id) for word, word_id in zip(words, ids) if word in counts
        }
    assert sorted(word_id for _, word_id in word_id_pairs) == list(range(len(counts)))


def test_scores_match_reference_model_regardless_of_sharding(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(20)),
        *(f"w{n} of the w{n % 7}" for n in range(3000)),
    ]
    short_texts = [
        "w5 of the w5",
        "new of the w1",
        "of the",
        "the of",
        "w5 w6",
        "w9000 w9001",
        "new",
    ]
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(15, 25)), *short_texts]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[-1])]
    train_df = make_documents_df(spark, train_texts, word=1)
    results = []
    reference = ReferenceTrigramModel(train_texts)
    for shard_options in ({}, {"shard_tokens": 4000, "broadcast_words": 50}):
        model = fit_language_model(train_df, PRIOR, **shard_options)
        scores_df = score_texts(
            make_documents_df(spark, rows, score="x", rare=1, block=2), model
        )
        results.append(collect_rows(scores_df.orderBy("doc_id")))
    assert (
        len(model.shards.hot.table.value[0])
        and len(model.vocabulary.head.value[0]) == 50
    )
    assert results[0] == results[1] and len(results[0]) == len(rows)
    for row in results[0]:
        reference.assert_scores(dict(rows)[row["doc_id"]], row)


def test_hot_bigram_does_not_skew_shard_sizes(spark):
    texts = [" ".join(f"w{n}x{k} of the" for k in range(100)) for n in range(100)]
    model = fit_language_model(make_documents_df(spark, texts), shard_tokens=2000)
    shard_dir = Path(model.shards.files.folder.split(":")[1])
    sizes = [shard_file.stat().st_size for shard_file in shard_dir.iterdir()]
    assert (
        len(sizes) > 10
        and sum(sizes) == model.stored_bytes
        and max(sizes) < 1.5 * min(sizes)
    )


def test_trigram_repeated_across_batches_is_merged_incrementally():
    batch = pa.record_batch({"records": varints.pack(np.array([1, 2, 3, 5]), [0, 4])})
    records = language_model._merge_shard_batches([batch] * 1000, room=10)
    assert records.shape[1] <= 11 and records[3].sum() == 5000


def test_empty_training_and_scoring_input(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert values(score_texts(make_documents_df(spark, ["a b"]), model)) == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(make_documents_df(spark, []), model).collect() == []


def test_sample_scores_match_reference_and_beat_unigram_baseline(
    spark, sample_dir, sample_docs
):
    texts = {doc["doc_id"]: doc["text"] for doc in sample_docs}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceTrigramModel(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = collect_rows(queries.lm_scores(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out_ids,
            reference.tokens,
        )
        reference.assert_scores(texts[row["doc_id"]], row)
    gains = [row["score"] - row["base_score"] for row in rows if row["held_out"]]
    assert sum(gains) > 0
