"""Assign word ids by descending corpus frequency and encode texts as sequences of those ids.

Frequent words get small ids, which take less space in shuffles and tries. This also makes a word's
count a step function of its id, with at most sqrt(2 N) steps for N tokens, so the counts are small
enough to send to every task. Words are identified by a 64-bit hash.

Only the most frequent words (the head) are broadcast. The long tail is a sharded dictionary: each
block of texts is encoded with placeholder ids for its rare words, sends one lookup request row per
shard, and replaces the placeholders with the ids in the responses.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod

from trimestra.llm import blocks, varints
from trimestra.llm.shard_files import ShardFiles
from trimestra.llm.tables import releasing_shuffles
from trimestra.operators.ordering import add_row_numbers
from trimestra.storage import materialize, materialized, scratch_scope

# End-of-sequence token id, also used as the context before the first word of a text.
EOS_ID = 0
MAX_BROADCAST_WORDS = 1 << 18

_WORDS_PER_SHARD = 1 << 20
# Rows with a null shard are partially encoded texts; the rest are id lookup requests to a shard.
_PARTIAL_ENCODING_SCHEMA = "block bigint, shard bigint, doc_id bigint, message binary"


@dataclass(frozen=True)
class UnigramCounts:
    """Run-length encoded counts by id: ``counts[k]`` applies from ``first_ids[k]`` onwards."""

    first_ids: np.ndarray
    counts: np.ndarray

    @property
    def unknown(self) -> int:
        """The id shared by all out-of-vocabulary words."""
        return int(self.first_ids[-1])

    @property
    def tokens(self) -> int:
        """The total token count, including EOS tokens."""
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the count for each id."""
        return self.counts[self.first_ids.searchsorted(ids, side="right") - 1]

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities for ``counts``; unknown words share one type."""
        vocab_size = self.unknown if self.tokens else 0
        return (counts + 1) / (self.tokens + vocab_size + 1)


def _tokenize_and_hash(texts: pa.Array) -> tuple[blocks.TokenizedBlock, np.ndarray]:
    words = blocks.split_words(pc.ascii_lower(texts))
    return words, blocks.hash_strings(words.distinct).view(np.int64)


def broadcast_sorted_lookup(lookup_df: DataFrame) -> Broadcast:
    """Broadcast integer key-value pairs as arrays for ``look_up``. The caller bounds the size."""
    keys, values = (column.to_numpy() for column in lookup_df.toArrow().columns)
    order = np.argsort(keys)
    return lookup_df.sparkSession.sparkContext.broadcast((keys[order], values[order]))


def look_up(
    wanted: np.ndarray, keys: np.ndarray, values: np.ndarray, default: int
) -> np.ndarray:
    """Return the value for each key in ``wanted``, or ``default``. ``keys`` must be ascending."""
    if not len(keys):
        return np.full(len(wanted), default)
    order = np.argsort(wanted)
    positions = np.empty_like(order)
    positions[order] = np.minimum(keys.searchsorted(wanted[order]), len(keys) - 1)
    return np.where(
        keys[positions] == wanted, values[positions].astype(np.int64), default
    )


@dataclass(frozen=True)
class Vocabulary:
    """Word-to-id mapping with a broadcast ``head`` of frequent words and a sharded ``tail``."""

    unigrams: UnigramCounts
    head: Broadcast
    tail: ShardFiles


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks.iter_row_blocks(batches):
        words, hashes = _tokenize_and_hash(block["text"])
        yield pa.record_batch({"word": hashes, "count": np.bincount(words.codes)})


def _serialize_vocab_shard(batches: Iterator[pa.RecordBatch]) -> bytes:
    """Serialize a tail shard as its word hashes in ascending order, followed by their ids."""
    entries = pa.Table.from_batches(batches).drop_null().sort_by("word")
    return np.concatenate(
        [entries["word"].to_numpy(), entries["id"].to_numpy()]
    ).tobytes()


def _deserialize_vocab_shard(stored: pa.Buffer) -> np.ndarray:
    return np.frombuffer(stored, np.int64).reshape(2, -1)


def fit_vocabulary(
    docs: DataFrame, broadcast_words: int = MAX_BROADCAST_WORDS
) -> Vocabulary:
    """Count words and assign ids, collecting at most ``broadcast_words`` words to the driver."""
    spark = docs.sparkSession
    partial_counts = blocks.map_batches(
        docs.select("text"), _count_words, "word bigint, count bigint"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    with releasing_shuffles(spark), scratch_scope(spark):
        ranked, vocab_size = add_row_numbers(word_counts, [desc("count"), "word"])
        count_runs = sorted(
            row[::-1] for row in ranked.groupBy("count").agg(F.min("row_no")).collect()
        )
        unigrams = UnigramCounts(
            *map(
                np.array, zip((EOS_ID, docs.count()), *count_runs, (vocab_size + 1, 0))
            )
        )

        ids = ranked.selectExpr("word", "row_no AS id")
        in_head = col("id") <= broadcast_words
        tail = ShardFiles.in_scratch(
            spark, math.ceil((vocab_size - broadcast_words) / _WORDS_PER_SHARD)
        )
        tail_words = ids.filter(~in_head).withColumn("shard", pmod("word", tail.count))
        tail.build(tail_words, _serialize_vocab_shard)
        return Vocabulary(unigrams, broadcast_sorted_lookup(ids.filter(in_head)), tail)


def _first_placeholder_id(vocabulary: Vocabulary) -> int:
    """Return a block's first placeholder id, which follows the last id in the head."""
    return len(vocabulary.head.value[0]) + 1


def _partially_encode_block(
    block_id: int, block: pa.RecordBatch, vocabulary: Vocabulary
) -> pa.RecordBatch:
    """Return a block's texts, with placeholder ids in shard order, and its lookup requests."""
    words, hashes = _tokenize_and_hash(block["text"])
    ids = look_up(hashes, *vocabulary.head.value, EOS_ID)
    shards = hashes % vocabulary.tail.count
    tail_indices = np.flatnonzero(ids == EOS_ID)
    tail_indices = tail_indices[np.argsort(shards[tail_indices])]
    ids[tail_indices] = _first_placeholder_id(vocabulary) + np.arange(len(tail_indices))

    tokens = np.full(len(words.codes) + len(block), EOS_ID)
    tokens[np.arange(len(words.codes)) + words.owners] = ids[words.codes]
    texts = varints.pack(tokens, blocks.sizes_to_offsets(words.counts + 1))
    shard_starts = blocks.find_run_starts(shards[tail_indices])
    requests = blocks.to_binary_array(
        hashes[tail_indices],
        hashes.itemsize * np.append(shard_starts, len(tail_indices)),
    )
    columns = {
        "block": [pa.repeat(block_id, len(texts) + len(requests))],
        "shard": [
            pa.nulls(len(texts), pa.int64()),
            pa.array(shards[tail_indices[shard_starts]]),
        ],
        "doc_id": [block["doc_id"], pa.nulls(len(requests), pa.int64())],
        "message": [texts, requests],
    }
    return pa.record_batch(
        {name: pa.concat_arrays(parts) for name, parts in columns.items()}
    )


def encode_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``ids``, its varint-packed word ids followed by EOS.

    A null text is encoded as EOS alone. Only ids and hashes are shuffled, never the raw text.
    """

    def partially_encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            blocks.iter_row_blocks(batches), first_block_id
        ):
            yield _partially_encode_block(block_id, block, vocabulary)

    def look_up_tail_ids(requests: pa.Array, vocab_shard: np.ndarray) -> pa.Array:
        hashes = blocks.concat_bytes(requests).view(np.int64)
        ids = look_up(hashes, *vocab_shard, vocabulary.unigrams.unknown)
        return varints.pack(
            ids,
            blocks.sizes_to_offsets(blocks.value_lengths(requests)) // hashes.itemsize,
        )

    def resolve_placeholders(block: pa.Table) -> pa.Table:
        rows = block.sort_by("shard")
        num_responses = len(rows) - rows["shard"].null_count
        values, offsets = varints.unpack(rows["message"].combine_chunks())
        tail_ids, tokens = np.split(values, [offsets[num_responses]])
        placeholders = np.flatnonzero(tokens >= _first_placeholder_id(vocabulary))
        tokens[placeholders] = tail_ids[
            tokens[placeholders] - _first_placeholder_id(vocabulary)
        ]
        ids = varints.pack(tokens, offsets[num_responses:] - offsets[num_responses])
        return pa.table({"doc_id": rows["doc_id"][num_responses:], "ids": ids})

    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    # Materialize the partial encoding so texts and requests stay consistent if a task is rerun.
    partially_encoded = blocks.map_batches(
        texts, partially_encode, _PARTIAL_ENCODING_SCHEMA
    )
    with releasing_shuffles(spark), materialized(
        spark, partially_encoded
    ) as partial_df:
        responses = vocabulary.tail.answer(
            partial_df.filter("shard IS NOT NULL"),
            _deserialize_vocab_shard,
            look_up_tail_ids,
        )
        by_block = partial_df.filter("shard IS NULL").union(responses).groupBy("block")
        return materialize(
            by_block.applyInArrow(resolve_placeholders, "doc_id bigint, ids binary")
        )
