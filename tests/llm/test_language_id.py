import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    prose,
)
from tests.support import collect_rows, values
from trimestra.llm import queries
from trimestra.llm.language_id import fit_profiles, identify_languages
from trimestra.llm.piece_lattice import MAX_WORD_BYTES, Lattice, build_piece_trie

VOCABULARY = [b"ab", b"abab", b"bba", b"aa", b"ka", b"lo", b" ka"]
PIECES = sorted({*VOCABULARY, *(bytes([byte]) for byte in range(256))})
SYLLABLES = {"xx": "ka lo mi ne su", "yy": "brz tsch ów grü ß", "zz": "東 京 の 天 気"}


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefix_ids = (n for n, piece in enumerate(PIECES) if word.startswith(piece))
    return [
        [n, *rest]
        for n in prefix_ids
        for rest in enumerate_segmentations(word[len(PIECES[n]) :])
    ]


def test_lattice_sums_over_all_segmentations():
    trie, vocab_size = build_piece_trie(VOCABULARY)
    probabilities = np.random.default_rng(0).dirichlet(np.ones(vocab_size))
    words = [b"ababbaab", b"", b"a", b"aaaaa", "é".encode(), b"abb"]
    counts = np.arange(1, 7)
    likelihoods, expected = [], np.zeros(vocab_size)
    for word, count in zip(words, counts):
        segmentations = [
            (pieces, probabilities[pieces].prod())
            for pieces in enumerate_segmentations(word)
        ]
        likelihoods.append(sum(weight for _, weight in segmentations))
        for pieces, weight in segmentations:
            for piece in pieces:
                expected[piece] += count * weight / likelihoods[-1]
    lattice = Lattice(pa.array(words), trie)
    log_probs = np.log(probabilities)
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(log_probs, counts) == pytest.approx(expected)


def test_long_words_are_not_truncated():
    trie, vocab_size = build_piece_trie([])
    length = 3 * MAX_WORD_BYTES + 5
    actual = Lattice(pa.array([b"z" * length]), trie).log_likelihoods(
        np.full(vocab_size, -math.log(vocab_size))
    )
    assert actual == pytest.approx([-length * math.log(vocab_size)])


def test_handles_edge_case_rows(spark):
    training_rows = [
        (0, prose(n, 40, SYLLABLES[lang]), lang) for lang in SYLLABLES for n in range(5)
    ]
    training_rows += [(None, None, "xx"), (1, prose(0), None), (2, "12 !", "empty")]
    profiles = fit_profiles(
        make_documents_df(spark, training_rows, word=1, count="x"), VOCABULARY
    )
    expected = {
        prose(9, 6, syllables).upper(): lang for lang, syllables in SYLLABLES.items()
    }
    expected[f"{prose(1, 2000)} {prose(2, 9000, SYLLABLES['yy'])}"] = "yy"
    texts = [*expected, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "́"]
    result = identify_languages(
        make_documents_df(spark, texts, lang_pred=1, lang_score="x"), profiles
    )
    rows = values(result, "text", "lang_pred", "lang_score")
    assert Counter(row[0] for row in rows) == Counter(
        texts
    ) and "Exchange" not in get_executed_plan(result)
    for text, lang, score in rows:
        if any(map(str.isalpha, text or "")):
            assert (
                lang == expected.get(text, lang)
                and lang in profiles.names
                and 0 <= score <= 1
            )
            assert score > 0.99 or text not in expected
        else:
            assert (lang, score) == ("und", 0)


def test_tie_resolves_to_first_language_and_unknown_language_scores_zero(spark):
    docs = make_documents_df(
        spark, [(1, "same " * 9, "b"), (2, "same " * 9, "a"), (3, "Другой язык")]
    )
    result = identify_languages(docs, fit_profiles(docs, VOCABULARY, steps=1))
    assert values(result, "lang_pred", "lang_score") == [("a", 0.5)] * 2 + [
        ("a", pytest.approx(0))
    ]


def test_empty_input(spark):
    profiles = fit_profiles(make_documents_df(spark, []), VOCABULARY, steps=1)
    assert identify_languages(make_documents_df(spark, []), profiles).collect() == []
    predictions_df = identify_languages(make_documents_df(spark, ["text"]), profiles)
    assert values(predictions_df, "lang_pred") == [("und",)]


def test_held_out_accuracy(spark, sample_dir, sample_docs):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_docs}
    rows = collect_rows(queries.language_predictions(spark, sample_dir))
    assert len(rows) == len(labels)
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        > 0.98
    )
