"""Lossless candidate pair generation for shingle sets, without expanding groups into all pairs.

Prefix filtering relies on similar sets sharing one of their rarest shingles (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). Sets that share a prefix shingle
form a bucket. Buckets are split into tiles of bounded size, within which a task prunes pairs using
size, positional and parity bitmap filters. None of these filters produces false negatives.

The ``sets`` DataFrame has the columns ``set_id``, ``size``, ``prefix`` and ``bitmap``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trimestra.llm import blocks
from trimestra.llm.tables import broadcast_if_small
from trimestra.storage import materialize, drop_scratch_table

BITMAP_BITS = 2048
# Target number of sets per salted sub-bucket (``piece``). A tile holds one or two sub-buckets.
PIECE_SETS = 256

_PAIRS_AT_ONCE = 1 << 14
_MEMBERS_AT_ONCE = 1 << 15


def prefix_lengths(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the prefix length each set needs to find all matches at ``percent`` similarity."""
    return np.minimum(sizes, (100 - percent) * sizes // 100 + 1)


def parity_bitmaps(shingles: np.ndarray, owners: np.ndarray, count: int) -> pa.Array:
    """Build a bitmap per set. Hamming distance is a lower bound on the symmetric difference size."""
    bit_indices = owners * BITMAP_BITS + (shingles & BITMAP_BITS - 1)
    parities = (
        np.bincount(bit_indices, minlength=count * BITMAP_BITS).astype(np.uint8) & 1
    )
    return blocks.to_binary_array(
        np.packbits(parities), np.arange(count + 1) * (BITMAP_BITS // 8)
    )


def build_bucket_members(sets: DataFrame, percent: int) -> DataFrame:
    """Materialize ``shingle, members, set_id, position`` for every bucket that may contain a pair.

    A set's overlap is bounded by its number of shingles from ``position`` onward. It stays in a
    bucket only if that bound is enough to match the smallest member that could be the smaller set
    of a pair. Buckets with identical membership are deduplicated, keeping the lowest shingle. Both
    that membership and the ``members`` count are computed before the positional filter.
    """

    def passes_position_filter(other_size: str) -> Column:
        return expr(
            f"(size - position) * {100 + percent} >= (size + {other_size}) * {percent}"
        )

    postings = sets.selectExpr(
        "set_id", "size", "posexplode(prefix) AS (position, shingle)"
    )
    min_size = F.min(when(passes_position_filter("size"), col("size"))).alias(
        "smallest"
    )
    membership_hashes = [
        bit_xor(xxhash64(lit(n), "set_id")).alias(f"hash{n}") for n in (1, 2)
    ]
    buckets = materialize(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("members"), min_size, *membership_hashes)
        .filter("members > 1 AND smallest IS NOT NULL")
        .groupBy("members", "hash1", "hash2")
        .agg(F.min("shingle").alias("shingle"), F.min("smallest").alias("smallest"))
        .drop("hash1", "hash2")
    )
    members = postings.join(broadcast_if_small(buckets), "shingle").filter(
        passes_position_filter("smallest")
    )
    members = materialize(members.drop("size", "smallest"))
    drop_scratch_table(buckets)
    return members


def _compare_tiles(
    tiles: pa.Array, percent: int, nearest_only: bool
) -> Iterator[pa.RecordBatch]:
    """Compare each set with earlier sets in its tile, or with the other sub-bucket if it has two."""
    members = tiles.flatten()
    tile_sizes = blocks.value_lengths(tiles)
    salt, position, set_id, size, component = (
        members.field(name).to_numpy()
        for name in "piece position set_id size component".split()
    )
    bitmaps = (
        blocks.concat_bytes(members.field("bitmap"))
        .view(np.uint64)
        .reshape(len(size), -1)
    )
    tile_start = np.repeat(blocks.sizes_to_offsets(tile_sizes)[:-1], tile_sizes)
    in_first_sub_bucket = salt == salt[tile_start]
    running_count = np.cumsum(in_first_sub_bucket) - in_first_sub_bucket
    is_paired = members.field("is_paired").to_numpy(zero_copy_only=False)
    pair_counts = (running_count - running_count[tile_start]) * ~(
        is_paired & in_first_sub_bucket
    )
    for span in blocks.slice_by_size(pair_counts, _PAIRS_AT_ONCE):
        a = np.repeat(np.arange(span.start, span.stop), pair_counts[span])
        b = tile_start[a] + blocks.positions_within_runs(pair_counts[span])
        max_overlap = np.minimum(size[a] - position[a], size[b] - position[b])
        is_candidate = (100 + percent) * max_overlap >= percent * (size[a] + size[b])
        is_candidate &= component[a] != component[b]
        a, b = a[is_candidate], b[is_candidate]
        distance = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(axis=1, dtype=np.int64)
        selected = np.flatnonzero(
            (100 + percent) * distance <= (100 - percent) * (size[a] + size[b])
        )
        if nearest_only:
            selected = selected[np.lexsort((distance[selected], a[selected]))]
            selected = selected[blocks.find_run_starts(a[selected])]
        if len(selected):
            pair_ids = set_id[a[selected]], set_id[b[selected]]
            yield pa.record_batch(
                {"node": np.maximum(*pair_ids), "parent": np.minimum(*pair_ids)}
            )


def _pairs(
    tiled_members: DataFrame, sets: DataFrame, percent: int, nearest_only: bool
) -> DataFrame:
    """Generate candidate pairs from members with ``component``, ``piece`` and ``partners`` columns."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.iter_row_blocks(batches, "tile", _MEMBERS_AT_ONCE):
            yield from _compare_tiles(block["tile"], percent, nearest_only)

    is_paired = (col("piece") != col("partner")).alias("is_paired")
    member = struct(
        "piece", "position", "set_id", "size", "component", is_paired, "bitmap"
    )
    return (
        tiled_members.join(sets.select("set_id", "size", "bitmap"), "set_id")
        .withColumn("partner", explode("partners"))
        .groupBy("shingle", least("piece", "partner"), greatest("piece", "partner"))
        .agg(sort_array(collect_list(member)).alias("tile"))
        .select("tile")
        .transform(blocks.map_batches, compare_batches, "node bigint, parent bigint")
        .distinct()
    )


def _pieces(member_count: Column) -> Column:
    return ceil(member_count / PIECE_SETS)


def _assign_salt(num_salts: Column) -> Column:
    return pmod(xxhash64("shingle", "set_id"), num_salts)


def likeliest_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pair each member with at most one set: the nearest preceding set in its sub-bucket.

    Each bucket is salted differently, so these few pairs already connect most of a large group.
    """
    salt = _assign_salt(_pieces(col("members")))
    tile_columns = {"component": col("set_id"), "piece": salt, "partners": array(salt)}
    return _pairs(members.withColumns(tile_columns), sets, percent, nearest_only=True)


def generate_candidate_pairs(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return all pairs that pass the filters, comparing all sub-buckets of a bucket pairwise."""
    num_salts = _pieces(col("members"))
    all_salts = sequence(lit(0), num_salts - 1)
    tile_columns = {
        "component": col("set_id"),
        "piece": _assign_salt(num_salts),
        "partners": all_salts,
    }
    return _pairs(members.withColumns(tile_columns), sets, percent, nearest_only=False)


def generate_remaining_pairs(
    members: DataFrame, sets: DataFrame, percent: int, roots: DataFrame
) -> DataFrame:
    """Return the pairs ``likeliest_pairs`` may have missed that ``roots`` does not yet connect.

    Sets in a bucket's largest component need not be compared with each other. Their sub-buckets
    are numbered last and are only compared with the sub-buckets that hold the remaining sets.
    """
    roots = broadcast_if_small(roots.toDF("set_id", "root"))
    members = members.filter("members > 2").join(roots, "set_id", "left")
    members = members.withColumn("component", coalesce("root", "set_id"))
    largest_components = materialize(
        members.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "component")).alias("top"),
            F.sum("count").alias("total"),
        )
        .filter("top.count < total")
        .selectExpr(
            "shingle", "total", "top.component AS largest", "top.count AS insiders"
        )
    )
    other_salts = _pieces(col("total") - col("insiders"))
    largest_salts = _pieces(col("insiders"))
    in_largest = col("component") == col("largest")
    tile_columns = {
        "piece": when(in_largest, other_salts + _assign_salt(largest_salts)).otherwise(
            _assign_salt(other_salts)
        ),
        "partners": sequence(
            lit(0), other_salts + when(in_largest, 0).otherwise(largest_salts) - 1
        ),
    }
    tiled_members = members.join(
        broadcast_if_small(largest_components), "shingle"
    ).withColumns(tile_columns)
    return _pairs(tiled_members, sets, percent, nearest_only=False)
