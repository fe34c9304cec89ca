"""Pack documents into token-budget batches using optimal length buckets."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from trimestra.llm.blocks import sizes_to_offsets
from trimestra.operators.ordering import add_row_numbers
from trimestra.storage import materialize, drop_scratch_table


def find_optimal_boundaries(
    lengths: Sequence[int], counts: Sequence[int], num_buckets: int
) -> list[int]:
    """Return up to ``num_buckets`` padded lengths that minimize total padding.

    ``lengths`` must be ascending, with frequencies in ``counts``. ``cost[k, j]`` is the minimum
    padded token count for the first ``j`` lengths in ``k`` buckets. Ties favor smaller boundaries.
    """
    num_buckets = min(num_buckets, len(lengths))
    prefix_sums = sizes_to_offsets(np.asarray(counts, np.int64))
    cost = np.full((num_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    backpointers = np.zeros_like(cost)
    for j, length in enumerate(lengths, 1):
        candidates = cost[:-1, :j] + length * (prefix_sums[j] - prefix_sums[:j])
        cost[1:, j], backpointers[1:, j] = candidates.min(axis=1), candidates.argmin(
            axis=1
        )
    boundaries, j = [], len(lengths)
    for k in range(num_buckets, 0, -1):
        boundaries.append(int(lengths[j - 1]))
        j = backpointers[k, j]
    return boundaries[::-1]


def _split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    """Split each document into consecutive sequences of at most ``max_length`` tokens."""
    last_piece_expr = f"greatest(total - 1, 0) div {max_length}"
    other_columns = docs.drop("doc_id", "n_tokens").columns
    return (
        docs.selectExpr(
            "doc_id", "greatest(bigint(n_tokens), 0) AS total", *other_columns
        )
        .selectExpr("*", f"explode(sequence(0L, {last_piece_expr})) AS piece")
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {max_length} AS token_start",
            f"least(total - piece * {max_length}, {max_length}) AS n_tokens",
            *other_columns,
        )
    )


def _assign_batch_slots(
    sequences: DataFrame, max_length: int, token_budget: int, num_buckets: int
) -> DataFrame:
    """Add the ``bucket, padded_length, batch_id, slot`` columns to each sequence."""
    if not 1 <= max_length <= token_budget or num_buckets < 1:
        raise ValueError(
            "a batch must hold the longest sequence, and there must be a bucket"
        )
    sequences = materialize(sequences)
    length = greatest("n_tokens", lit(1))
    histogram = sorted(sequences.groupBy(length).count().collect()) or [(1, 0)]
    lengths, counts = np.array(histogram, np.int64).T
    boundaries = np.array(find_optimal_boundaries(lengths, counts, num_buckets))
    bucket_sizes = np.diff(
        np.cumsum(counts)[np.searchsorted(lengths, boundaries)], prepend=0
    )
    batch_sizes = token_budget // boundaries

    bucket = size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    sort_keys = ["bucket", xxhash64("doc_id", "piece"), *sequences.columns]
    numbered, _ = add_row_numbers(sequences.withColumn("bucket", bucket), sort_keys)
    drop_scratch_table(sequences)
    per_bucket = (
        boundaries,
        batch_sizes,
        sizes_to_offsets(bucket_sizes),
        sizes_to_offsets(-(-bucket_sizes // batch_sizes)),
    )
    padded_length, batch_size, row_offset, batch_offset = (
        lit(v)[col("bucket")] for v in per_bucket
    )
    index_in_bucket = col("row_no") - 1 - row_offset
    return numbered.select(
        *sequences.columns,
        "bucket",
        padded_length.alias("padded_length"),
        (batch_offset + call_function("div", index_in_bucket, batch_size)).alias(
            "batch_id"
        ),
        (index_in_bucket % batch_size).alias("slot"),
    )


def pack_into_batches(
    docs: DataFrame,
    max_length: int = 4096,
    token_budget: int = 65_536,
    num_buckets: int = 16,
) -> DataFrame:
    """Assign all ``n_tokens`` of every document to batches, minimizing padding.

    Returns one row per sequence: ``doc_id, piece, token_start, n_tokens, bucket, padded_length,
    batch_id, slot``. Documents longer than ``max_length`` are split into several sequences rather
    than truncated. Each sequence is padded to its bucket's length, and a batch holds as many as fit
    in ``token_budget``; only the last batch of a bucket may be partial. Within a bucket, sequences
    are ordered by a hash of their ids, which gives a deterministic pseudorandom order.

    A document with a null or zero length becomes one empty sequence in the first bucket. Duplicate
    rows and null ids each get their own slots, other columns are ignored, and empty input gives
    empty output.

    Only the length histogram (at most ``max_length`` rows) is collected. Slots are assigned with a
    range-partitioned sort, so a skewed bucket or length is still distributed across all tasks.
    """
    sequences = _split_into_sequences(docs.select("doc_id", "n_tokens"), max_length)
    return _assign_batch_slots(sequences, max_length, token_budget, num_buckets)


def build_padded_batches(
    docs: DataFrame,
    pad_id: int,
    max_length: int = 4096,
    token_budget: int = 65_536,
    num_buckets: int = 16,
) -> DataFrame:
    """Build the batches of ``pack_into_batches`` from the documents' ``token_ids`` arrays.

    Returns one row per batch: ``batch_id, bucket, padded_length`` and the arrays ``doc_ids,
    token_starts, lengths, token_ids`` in slot order. ``token_ids`` is a matrix of at most
    ``token_budget`` ids, with each row right-padded with ``pad_id``. A null array is treated as
    empty; other edge cases are handled as in ``pack_into_batches``. Prefer that function when only
    the slot assignments are needed: it shuffles no tokens, so it is much cheaper.
    """
    token_ids = coalesce("token_ids", array())
    tokenized_docs = docs.select(
        "doc_id", size(token_ids).alias("n_tokens"), token_ids.alias("token_ids")
    )
    sequence_tokens = expr("slice(token_ids, int(token_start) + 1, int(n_tokens))")
    sequences = _split_into_sequences(tokenized_docs, max_length).withColumn(
        "token_ids", sequence_tokens
    )
    padding = array_repeat(lit(pad_id), expr("int(padded_length - n_tokens)"))
    slot_struct = struct("slot", "doc_id", "token_start", "n_tokens", "token_ids")
    return (
        _assign_batch_slots(sequences, max_length, token_budget, num_buckets)
        .withColumn("token_ids", concat("token_ids", padding))
        .groupBy("batch_id", "bucket", "padded_length")
        .agg(sort_array(collect_list(slot_struct)).alias("slots"))
        .selectExpr(
            "* EXCEPT (slots)",
            "slots.doc_id AS doc_ids",
            "slots.token_start AS token_starts",
            "slots.n_tokens AS lengths",
            "slots.token_ids AS token_ids",
        )
    )
