"""Score texts with a sharded language model.

Each block of texts sends one request row per shard, containing the trigrams to look up there. The
responses (one byte per token) are grouped by block and summed per text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from trimestra.llm import blocks, varints
from trimestra.llm.language_model import HotPairs, LanguageModel, iter_trigram_blocks
from trimestra.llm.ngram_trie import NgramTrie
from trimestra.llm.smoothing import NgramSmoother
from trimestra.llm.word_ids import UnigramCounts, encode_words

_TEXT_STATS_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double"
# ``owners`` maps each token to its text index. Only one row per block has ``texts`` populated.
_BLOCK_METADATA_SCHEMA = (
    f"block bigint, owners binary, texts array<struct<{_TEXT_STATS_SCHEMA}>>"
)


def _unigram_scores(
    doc_ids: pa.Array, offsets: np.ndarray, tokens: np.ndarray, unigrams: UnigramCounts
) -> pa.Array:
    dict_encoded = pa.array(tokens).dictionary_encode()
    counts = unigrams.of(dict_encoded.dictionary.to_numpy())
    codes = dict_encoded.indices.to_numpy()

    def sum_per_text(values_by_code: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values_by_code[codes], offsets[:-1])

    text_stats = {
        "doc_id": doc_ids,
        "n_tokens": np.diff(offsets),
        "n_known": sum_per_text(np.sign(counts)),
        "base_score": sum_per_text(np.log10(unigrams.probabilities(counts))),
    }
    return pa.record_batch(text_stats).to_struct_array()


def _build_block_requests(
    block_id: int, text_stats: pa.Array, trigrams: np.ndarray, shard_ids: np.ndarray
) -> pa.RecordBatch:
    """Build one request row per shard that the block needs, with trigrams in document order."""
    sorted_keys = np.sort(shard_ids << 32 | np.arange(len(shard_ids)))
    shard_ids = sorted_keys >> 32
    order = sorted_keys & 0xFFFFFFFF
    starts = blocks.find_run_starts(shard_ids)
    offsets = np.append(starts, len(order))

    # Delta-encode the text indices within each row; most deltas are 0.
    text_indices = np.repeat(np.arange(len(text_stats)), text_stats.field("n_tokens"))[
        order
    ]
    deltas = np.diff(text_indices, prepend=0)
    deltas[starts] = text_indices[starts]

    stats_row = int(blocks.mix64(np.array([block_id]))[0]) % len(starts)
    text_offsets = len(text_stats) * (np.arange(len(offsets)) > stats_row)
    return pa.record_batch(
        {
            "block": np.full(len(starts), block_id),
            "owners": varints.pack(deltas, offsets),
            "texts": pa.ListArray.from_arrays(text_offsets, text_stats),
            "shard": shard_ids[starts],
            "message": varints.pack(trigrams.T[order].ravel(), 3 * offsets),
        }
    )


def _build_shard_requests(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    unigrams = model.vocabulary.unigrams
    shards = model.shards

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, (doc_ids, offsets, trigrams) in enumerate(
            iter_trigram_blocks(batches), first_block_id
        ):
            text_stats = _unigram_scores(doc_ids, offsets, trigrams[0], unigrams)
            yield _build_block_requests(
                block_id, text_stats, trigrams, shards.of(trigrams)
            )

    return blocks.map_batches(
        encoded,
        build_requests,
        f"{_BLOCK_METADATA_SCHEMA}, shard bigint, message binary",
    )


def _lookup_costs(
    trigrams: np.ndarray, trie: NgramTrie, hot_pairs: HotPairs, smoother: NgramSmoother
) -> np.ndarray:
    """Return the cost of each longest match. A pair not in the trie is unseen, unless it is hot."""
    depths, costs = trie.longest_matches(trigrams)
    unmatched = trigrams[:, depths < 2]
    _, costs[depths < 2], _ = smoother.costs(unmatched, hot_pairs.counts(unmatched), 0)
    return costs


def score_encoded(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Score like ``score_texts``, on a table written by ``encode_words`` with the model vocabulary.

    Rows are read in stored order, so a retried task produces the same blocks.
    """
    hot_pairs = model.shards.hot
    smoother = model.smoothing

    def handle_requests(requests: pa.Array, trie: NgramTrie) -> pa.Array:
        ids, offsets = varints.unpack(requests)
        return blocks.to_binary_array(
            _lookup_costs(ids.reshape(-1, 3).T, trie, hot_pairs, smoother), offsets // 3
        )

    def aggregate_scores(responses: pa.Table) -> pa.Table:
        text_stats = pa.Table.from_struct_array(
            responses["texts"].combine_chunks().flatten()
        )
        deltas, offsets = varints.unpack(responses["owners"].combine_chunks())
        prefix_sums = blocks.sizes_to_offsets(deltas)
        text_indices = prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        )
        costs = np.bincount(
            text_indices, blocks.concat_bytes(responses["message"].combine_chunks())
        )
        scores = smoother.scores(costs, text_stats["n_tokens"].to_numpy())
        return text_stats.append_column("score", pa.array(scores))

    responses = model.shards.files.answer(
        _build_shard_requests(encoded, model), NgramTrie, handle_requests
    )
    return responses.groupBy("block").applyInArrow(
        aggregate_scores, f"{_TEXT_STATS_SCHEMA}, score double"
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for every input row.

    ``score`` is the log10 probability of the full ``text`` under the model, and ``base_score`` is
    the same under an add-one unigram model. ``n_known`` counts the in-vocabulary tokens. A null or
    empty text consists of just the EOS token. Null ids and duplicate rows each get their own output
    row, other columns are ignored, and empty input gives empty output.
    """
    return score_encoded(encode_words(docs, model.vocabulary), model)
