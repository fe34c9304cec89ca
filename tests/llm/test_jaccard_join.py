import random
from itertools import combinations
from unittest import mock

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    shingle_set,
    brute_force_similar_groups,
)
from tests.support import LARGE_DATA_CONF, settings, values
from trimestra.llm import candidates, jaccard_join, queries, tables
from trimestra.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    similarity_join,
)


def collect_groups(result):
    return {key: tuple(rest) for key, *rest in values(result, *result.columns[:3])}


def patch_with_row_counter(name, counts):
    """Patch a join step to record the row count of its first argument while it is materialized."""
    step = getattr(jaccard_join, name)

    def counting_wrapper(df, *args):
        counts.append(df.count())
        return step(df, *args)

    return mock.patch.object(jaccard_join, name, counting_wrapper)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], [f"e{rng.randrange(4)}"], [words[i], "and"]])
    return " ".join(words)


def make_near_duplicate_texts(rng):
    """Generate near duplicates around the threshold, edit chains, and texts sharing only a passage."""
    texts = []
    for seed in range(6):
        original = prose(seed, rng.choice([12, 60, 150, 400]))
        texts += [
            apply_random_edits(original, rng.randrange(6), rng) for _ in range(40)
        ]
        for _ in range(8):
            texts.append(apply_random_edits(texts[-1], 1, rng))
    return texts + [
        f"{prose(9, 80)} {prose(n, rng.randrange(1, 14))}" for n in range(10, 50)
    ]


@pytest.mark.parametrize(
    "width, percent, piece_sets", [(3, 90, 256), (5, 80, 3), (1, 60, 8)]
)
def test_groups_match_brute_force(spark, width, percent, piece_sets):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        *make_near_duplicate_texts(random.Random(width)),
    ]
    docs = make_documents_df(
        spark, texts, size="x", set_id=1, text_hash=2, component_id=3
    )
    with (
        mock.patch.object(candidates, "PIECE_SETS", piece_sets),
        mock.patch.object(tables, "BROADCAST_BYTES", -1),
        settings(spark, LARGE_DATA_CONF),
    ):
        actual = collect_groups(
            find_similar_groups(docs, width, percent, width + 1, cell_bits=10)
        )
    assert actual == brute_force_similar_groups(dict(enumerate(texts)), width, percent)


def test_similarity_join_returns_all_similar_pairs_of_distinct_sets(spark):
    texts = [None, None, *make_near_duplicate_texts(random.Random(7))]
    sets = [frozenset(shingle_set(text, 5)) for text in texts]
    set_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    with mock.patch.object(candidates, "PIECE_SETS", 9):
        pairs_df, members_df = similarity_join(
            make_documents_df(spark, texts), cell_bits=10
        )
    assert sorted(values(members_df)) == list(enumerate(set_ids))
    assert sorted(values(pairs_df)) == [
        (a, b, overlap, overlap / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(set(set_ids)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 5 * overlap >= 4 * len(sets[a] | sets[b])
    ]


def test_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    actual = collect_groups(
        find_similar_groups(make_documents_df(spark, texts), 1, 90, cell_bits=6)
    )
    assert [actual[doc_id][1] for doc_id in range(4)] == [0, 0, 2, 3]


def test_large_group_avoids_all_pairs_comparison(spark):
    rng, original = random.Random(0), prose(0, 300)
    docs = make_documents_df(
        spark, [apply_random_edits(original, 2, rng) for _ in range(1500)]
    )
    with patch_with_row_counter("_links", pair_counts := []):
        result = find_similar_groups(docs, 3, 90, cell_bits=16)
    assert set(values(result, "component_id", "component_size")) == {(0, 1500)}
    assert 0 < sum(pair_counts) < 20 * 1500


def test_templated_texts_below_threshold_are_not_compared(spark):
    template = " ".join(f"t{n}" for n in range(100))
    texts = [
        f"{template} {' '.join(f'f{n}x{k}' for k in range(10))}" for n in range(600)
    ]
    with patch_with_row_counter("likeliest_pairs", member_counts := []):
        result = find_similar_groups(
            make_documents_df(spark, texts), 3, 90, cell_bits=20
        )
    assert set(values(result, "component_size")) == {(1,)} and member_counts == [0]


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c = map(prose, range(3))
    rows = [
        (1, a),
        (1, a),
        (2, a + " end"),
        (2, b),
        (None, b),
        (None, c),
        (None, c),
        (7, None),
    ]
    rows += [(8, "Same words"), (8, "same words")]
    docs = make_documents_df(spark, rows, row=1, stays="x", text_hash=2)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    *rows_with_id, tied_row, null_id_row = sorted(
        values(deduplicated_df, "doc_id", "text"), key=str
    )
    assert [*rows_with_id, null_id_row] == [
        (1, a),
        (2, b),
        (7, None),
        (None, c),
    ] and tied_row in rows[-2:]


def test_empty_input(spark):
    assert (
        find_similar_groups(make_documents_df(spark, []), cell_bits=6).collect() == []
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    expected = brute_force_similar_groups(
        {doc["doc_id"]: doc["text"] for doc in sample_docs}, 3, 90
    )
    assert collect_groups(queries.jaccard_groups(spark, sample_dir)) == expected
