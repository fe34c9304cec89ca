"""Build a trigram language model over a full corpus, stored as one Elias-Fano trie per shard.

The model is not pruned, so it grows with the corpus and is never broadcast or collected. Trigrams
are sharded by their last two words, which keeps each back-off path within one trie. To handle skew,
pairs too frequent for one shard are counted up front and their trigrams are salted across shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trimestra.llm import blocks, varints
from trimestra.llm.ngram_trie import NgramTrieBuilder
from trimestra.llm.shard_files import ShardFiles
from trimestra.llm.smoothing import NgramSmoother
from trimestra.llm.tables import releasing_shuffles
from trimestra.llm.word_ids import (
    MAX_BROADCAST_WORDS,
    EOS_ID,
    UnigramCounts,
    Vocabulary,
    broadcast_sorted_lookup,
    encode_words,
    fit_vocabulary,
    look_up,
)
from trimestra.storage import drop_scratch_table

PRIOR = 50.0
SHARD_TOKENS = 1 << 19

# Packed ids are about a third of the size of the source text.
_ID_BYTES_PER_BLOCK = blocks.BLOCK_BYTES // 3


def iter_trigram_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the ``doc_id`` values, token offsets and trigrams of each block of encoded texts.

    The trigram array has three rows: the tokens (including EOS), and the tokens at lags 1 and 2.
    """
    for block in blocks.iter_row_blocks(batches, "ids", _ID_BYTES_PER_BLOCK):
        tokens, offsets = varints.unpack(block["ids"])
        trigrams = np.full((3, len(tokens)), EOS_ID, np.int64)
        trigrams[0], trigrams[1, 1:], trigrams[2, 2:] = tokens, tokens[:-1], tokens[:-2]
        trigrams[2, offsets[:-1]] = EOS_ID
        yield block["doc_id"], offsets, trigrams


def _find_frequent_pairs(
    trigrams: np.ndarray, id_limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and pair keys of trigrams whose last two ids are below ``id_limit``."""
    indices = np.flatnonzero(np.maximum(trigrams[0], trigrams[1]) < id_limit)
    return indices, trigrams[0, indices] * id_limit + trigrams[1, indices]


@dataclass(frozen=True)
class HotPairs:
    """Sorted lookup of the word pairs too frequent for one shard, with their counts."""

    frequent: int
    table: Broadcast

    def counts(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the count of each trigram's last two words, or 0 if they are not a hot pair."""
        counts = np.zeros(trigrams.shape[1], np.int64)
        indices, pair_keys = _find_frequent_pairs(trigrams, self.frequent)
        counts[indices] = look_up(pair_keys, *self.table.value, 0)
        return counts


@dataclass(frozen=True)
class ShardLayout:
    """The mapping from trigrams to shards, and the storage location of the shard tries."""

    hot: HotPairs
    files: ShardFiles

    def of(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the shard id of each trigram."""
        keys = trigrams[0] << 32 ^ trigrams[1]
        hot_indices = np.flatnonzero(self.hot.counts(trigrams))
        keys[hot_indices] += blocks.mix64(trigrams[2, hot_indices]).view(np.int64)
        return (blocks.mix64(keys) >> 33).view(np.int64) * self.files.count >> 31


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Its tables and tries remain in shared storage until the application ends."""

    vocabulary: Vocabulary
    smoothing: NgramSmoother
    shards: ShardLayout
    stored_bytes: int


def _find_hot_pairs(
    encoded: DataFrame, unigrams: UnigramCounts, threshold: int
) -> HotPairs:
    """Find pairs occurring more than ``threshold`` times, counting only words that also do."""
    id_limit = int(unigrams.first_ids[1:][unigrams.counts[1:] <= threshold][0])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, trigrams in iter_trigram_blocks(batches):
            pair_keys, counts = np.unique(
                _find_frequent_pairs(trigrams, id_limit)[1], return_counts=True
            )
            yield pa.record_batch({"pair": pair_keys, "count": counts})

    partial_counts = blocks.map_batches(
        encoded, count_pairs, "pair bigint, count bigint"
    )
    hot_pairs = (
        partial_counts.groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > threshold)
    )
    has_hot_words = unigrams.counts.max() > threshold
    return HotPairs(
        id_limit,
        broadcast_sorted_lookup(hot_pairs if has_hot_words else hot_pairs.limit(0)),
    )


def _merge_trigram_counts(
    records: np.ndarray, shard_ids: np.ndarray | int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts (fourth row) of equal trigrams; return records and shard ids, by shard."""
    hashes = blocks.mix64(records[0] << 42 ^ records[1] << 21 ^ records[2])
    sort_keys = shard_ids << 32 | (hashes >> 32).view(np.int64)
    order = np.argsort(sort_keys)
    records = records.take(order, axis=1)
    run_starts = blocks.find_run_starts(*records[:3])
    merged = records.take(run_starts, axis=1)
    merged[3] = np.add.reduceat(records[3], run_starts)
    return merged, sort_keys[order[run_starts]] >> 32


def _count_trigrams(encoded: DataFrame, shards: ShardLayout) -> DataFrame:
    """Return one row per (text block, shard), holding its distinct trigrams and their counts."""

    def count_per_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, trigrams in iter_trigram_blocks(batches):
            occurrences = np.vstack([trigrams, np.ones_like(trigrams[0])])
            records, shard_ids = _merge_trigram_counts(occurrences, shards.of(trigrams))
            starts = blocks.find_run_starts(shard_ids)
            packed = varints.pack(
                records.T.ravel(), 4 * np.append(starts, len(shard_ids))
            )
            yield pa.record_batch({"shard": shard_ids[starts], "records": packed})

    return blocks.map_batches(encoded, count_per_shard, "shard bigint, records binary")


def _merge_shard_batches(batches: Iterator[pa.RecordBatch], room: int) -> np.ndarray:
    """Read a shard's records, merging every ``room`` records since blocks may send duplicates."""
    buffered, num_pending = [], 0
    for block in blocks.iter_row_blocks(batches, "records", blocks.BLOCK_BYTES // 16):
        buffered.append(varints.unpack(block["records"])[0].reshape(-1, 4).T)
        num_pending += buffered[-1].shape[1]
        if num_pending > room:
            buffered = [_merge_trigram_counts(np.hstack(buffered))[0]]
            num_pending = 0
    return np.hstack(buffered)


def _build_trie(
    records: np.ndarray, hot_pairs: HotPairs, smoother: NgramSmoother
) -> bytes:
    trigrams, counts = records[:3], records[3]
    builder = NgramTrieBuilder(trigrams)
    pair_counts, trigram_counts = (
        np.bincount(nodes, counts)[nodes] for nodes in builder.nodes[1:]
    )
    pair_counts = np.maximum(pair_counts, hot_pairs.counts(trigrams))
    return builder.to_bytes(smoother.costs(trigrams, pair_counts, trigram_counts))


def fit_on_encoded(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    prior: float = PRIOR,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Fit like ``fit_language_model``, on exactly the (encoded) texts ``vocabulary`` was fit on."""
    spark = encoded.sparkSession
    num_tokens = vocabulary.unigrams.tokens
    shard_tokens = max(shard_tokens, math.isqrt(num_tokens))
    smoother = NgramSmoother(vocabulary.unigrams, prior)
    with releasing_shuffles(spark):
        hot_pairs = _find_hot_pairs(encoded, vocabulary.unigrams, shard_tokens // 4)
        shards = ShardLayout(
            hot_pairs,
            ShardFiles.in_scratch(spark, math.ceil(num_tokens / shard_tokens)),
        )
        stored_bytes = shards.files.build(
            _count_trigrams(encoded, shards),
            lambda batches: _build_trie(
                _merge_shard_batches(batches, 2 * shard_tokens), hot_pairs, smoother
            ),
        )
    return LanguageModel(vocabulary, smoother, shards, stored_bytes)


def fit_language_model(
    docs: DataFrame,
    prior: float = PRIOR,
    shard_tokens: int = SHARD_TOKENS,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Fit a model on every trigram in the ``text`` column, including duplicate rows.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an EOS token is appended to every
    text, even a null or empty one. A model fit on empty input gives every text probability 1.
    See ``smoothing`` for ``prior``. The other two settings only affect performance: they limit how
    much a task builds at once, and how many word ids come from a broadcast rather than a shard.
    For N tokens, the shard size is at least sqrt(N), so there are at most 4 sqrt(N) hot pairs.
    """
    vocabulary = fit_vocabulary(docs, broadcast_words)
    encoded = encode_words(docs, vocabulary)
    model = fit_on_encoded(encoded, vocabulary, prior, shard_tokens)
    drop_scratch_table(encoded)
    return model
