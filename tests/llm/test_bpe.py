import hashlib
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, get_executed_plan
from tests.support import values
from trimestra.llm import queries
from trimestra.llm.bpe import decode_tokens, encode_texts, merge_symbols
from trimestra.llm.pretokenizer import character_kinds, pretokenize
from trimestra.llm.vocabularies import resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *"'strevmld aA1.!\n\t \x1c\x85é日́՘\0",
    "  ",
    "'ll",
    "<|endoftext|>",
    "😀",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BPE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=4,
    )
)
def test_pretokenize_matches_reference_tokenizer(library, texts):
    words, offsets = pretokenize(texts, character_kinds(), [])
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        expected = [
            text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert [word.decode() for word in words[start:stop].to_pylist()] == expected


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_pairs():
    a, b, c, aa, bc, ab = range(6)
    merges = np.array([(a, a, aa), (b, c, bc), (a, b, ab)])
    symbols = np.array([a, a, a, b, -1, a, b, c, -1, a, -1, a, -1])
    merge_symbols(symbols, merges)
    assert symbols[symbols >= 0].tolist() == [aa, ab, a, bc, a, a]


def test_edge_case_texts_match_reference_ids_and_round_trip(spark, path, library):
    rng = np.random.default_rng(1)
    texts = [
        "".join(
            EDGE_CASE_FRAGMENTS[n] for n in rng.choice(len(EDGE_CASE_FRAGMENTS), 30)
        )
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " " * 5000,
        "<|endoftext|>",
        "<|endoftext|",
    ]
    docs = make_documents_df(spark, texts, token_ids="x", n_tokens="y", decoded=1)
    result = decode_tokens(encode_texts(docs, path), path)
    rows = values(result, "text", "token_ids", "n_tokens", "decoded")
    assert len(rows) == len(texts) and "Exchange" not in get_executed_plan(result)
    for text, ids, count, decoded in rows:
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert (ids, count, decoded) == (expected, len(expected), text or "")


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, path, library):
    id_lists = [None, [], [15496, None, -1, 99_999, 995], [8582], [50256, 127]]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    filtered_id_lists = (
        [i for i in ids or [] if i is not None and i >= 0] for ids in id_lists
    )
    expected = [
        (library.decode(ids, skip_special_tokens=False),) for ids in filtered_id_lists
    ]
    assert values(decode_tokens(tokens_df, path), "decoded") == expected


def test_empty_input(spark, path):
    assert (
        decode_tokens(encode_texts(make_documents_df(spark, []), path), path).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(
            make_documents_df(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_sample_digests_match_reference_tokenizer(
    spark, sample_dir, sample_docs, library
):
    def compute_digests(doc):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        text = library.decode(ids, False).encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(b).hexdigest() for b in (packed, text)),
        )

    actual = values(queries.bpe_round_trip(spark, sample_dir))
    assert sorted(actual) == sorted(map(compute_digests, sample_docs))
