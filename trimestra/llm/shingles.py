"""Word shingle sets, sorted in a global order that puts rare shingles first.

Each shingle is a 64-bit hash whose top bits select one of a fixed number of buckets. Buckets are
ranked by document frequency across the corpus. Replacing the top bits with that rank gives a value
that sorts in the global order without adding hash collisions. Similarities do not depend on the
order; this one keeps common phrases out of the set prefixes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from trimestra.llm import blocks, varints

# Per-task bucket counts are split into this many slices, which are summed in parallel.
_NUM_SLICES = 64


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and the number of shingles per text."""
    words = blocks.split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than ``width`` words still yields a shingle.
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    positions = np.arange(len(words.codes)) + width * words.owners
    padded[positions] = blocks.hash_strings(words.distinct)[words.codes]
    multipliers = blocks.mix64(np.arange(1, width + 1)) | 1
    window_hashes = sum(
        padded[k : k - width] * multiplier for k, multiplier in enumerate(multipliers)
    )
    counts = np.minimum(words.counts, np.maximum(words.counts - width + 1, 1))
    text_offsets = blocks.sizes_to_offsets(words.counts + width)[:-1]
    starts = np.repeat(text_offsets, counts) + blocks.positions_within_runs(counts)
    return blocks.mix64(window_hashes[starts]).view(np.int64), counts


def _sort_and_deduplicate(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct values in ascending order, and the text index of each value."""
    for start, stop in pairwise(blocks.sizes_to_offsets(counts).tolist()):
        values[start:stop].sort()
    text_indices = np.repeat(np.arange(len(counts)), counts)
    distinct_indices = blocks.find_run_starts(values, text_indices)
    return values[distinct_indices], text_indices[distinct_indices]


@dataclass(frozen=True)
class ShingleOrder:
    """A global order of ``width``-word shingles, range-partitioned into fragments at ``pivots``."""

    width: int
    cell_bits: int
    cell_ranks: Broadcast
    pivots: np.ndarray

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles in this order, and each shingle's text index."""
        hashes, counts = _hash_shingles(texts, self.width)
        low_bits = 64 - self.cell_bits
        ranks = self.cell_ranks.value[hashes >> low_bits].astype(np.int64)
        return _sort_and_deduplicate(
            ranks << low_bits | hashes & (1 << low_bits) - 1, counts
        )


def _count_shingles_per_bucket(
    docs: DataFrame, width: int, bucket_bits: int
) -> np.ndarray:
    num_buckets = 1 << bucket_bits

    def pack_slice(slice_id: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"slice": [slice_id], "counts": varints.pack(counts, [0, -1])}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.uint32)
        for block in blocks.iter_row_blocks(batches):
            hashes, _ = _sort_and_deduplicate(*_hash_shingles(block["text"], width))
            np.add.at(counts, hashes >> 64 - bucket_bits, np.uint32(1))
        slices = enumerate(counts.reshape(_NUM_SLICES, -1))
        yield from (
            pack_slice(slice_id, part) for slice_id, part in slices if part.any()
        )

    def merge_counts(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            varints.unpack(b["counts"])[0]
            for b in blocks.iter_row_blocks(batches, "counts")
        )
        total = sum(
            part.reshape(-1, num_buckets // _NUM_SLICES).sum(axis=0) for part in parts
        )
        yield pack_slice(key[0].as_py(), total)

    schema = "slice bigint, counts binary"
    partial_counts = blocks.map_batches(docs.select("text"), count_partition, schema)
    totals = np.zeros((_NUM_SLICES, num_buckets // _NUM_SLICES), np.int64)
    for slice_id, counts in (
        partial_counts.groupBy("slice").applyInArrow(merge_counts, schema).collect()
    ):
        totals[slice_id] = varints.unpack(pa.array([bytes(counts)]))[0]
    return totals.ravel()


def fit_shingle_order(
    docs: DataFrame, width: int, num_fragments: int, bucket_bits: int
) -> ShingleOrder:
    """Order shingles by bucket frequency, and split the order into balanced fragments.

    Only one number for each of the ``2 ** bucket_bits`` buckets is collected and broadcast.
    """
    counts = _count_shingles_per_bucket(docs, width, bucket_bits)
    buckets_by_rank = np.argsort(
        counts.astype(np.min_scalar_type(counts.max())), kind="stable"
    )
    # Ranks are signed because they become the top bits of signed 64-bit integers.
    signed_ranks = np.arange(len(counts), dtype=np.int32) - len(counts) // 2
    ranks = np.empty_like(signed_ranks)
    ranks[buckets_by_rank] = signed_ranks
    cumulative_counts = np.cumsum(counts[buckets_by_rank])
    boundaries = cumulative_counts.searchsorted(
        cumulative_counts[-1] * np.arange(1, num_fragments) // num_fragments
    )
    pivots = signed_ranks[boundaries].astype(np.int64) << 64 - bucket_bits
    return ShingleOrder(
        width, bucket_bits, docs.sparkSession.sparkContext.broadcast(ranks), pivots
    )
