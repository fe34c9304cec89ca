"""Exact Jaccard self-join on word shingles using vertical partitioning, with duplicate clustering.

Following Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics"
(2017), the global shingle order is partitioned into fragments, and each set is split accordingly.
Overlaps are counted per fragment and then summed per pair.

Overlaps are only computed for candidate pairs that pass lossless filters. Identical sets are
deduplicated first. Clustering also skips pairs that are already in the same connected component,
so a large group is never expanded into all of its pairs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from trimestra.llm import blocks
from trimestra.llm.candidates import (
    build_bucket_members,
    likeliest_pairs,
    parity_bitmaps,
    generate_candidate_pairs,
    prefix_lengths,
    generate_remaining_pairs,
)
from trimestra.llm.shingles import ShingleOrder, fit_shingle_order
from trimestra.llm.tables import (
    broadcast_if_small,
    filter_docs_by_verdict,
    releasing_shuffles,
    text_hash,
)
from trimestra.operators.columns import empty_table
from trimestra.operators.components import find_connected_components
from trimestra.operators.skew import salt_by_value, with_group_aggregates
from trimestra.storage import (
    materialize,
    materialized,
    drop_scratch_table,
    scratch_scope,
)

_PAIR = ["node", "parent"]


def _summarize_sets(texts: DataFrame, order: ShingleOrder, percent: int) -> DataFrame:
    """Materialize each row's ``set_id``, ``size``, ``fingerprint``, ``prefix`` and ``bitmap``."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks.iter_row_blocks(batches):
            shingles, row_indices = order.sets(block["text"])
            sizes = np.bincount(row_indices, minlength=len(block))
            lengths = prefix_lengths(sizes, percent)
            offsets = blocks.sizes_to_offsets(sizes)
            prefix_idx = np.repeat(
                offsets[:-1], lengths
            ) + blocks.positions_within_runs(lengths)
            summary = {
                "doc_id": block["doc_id"],
                "text_hash": block["text_hash"],
                "size": sizes,
                "fingerprint": list(
                    map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
                ),
                "prefix": pa.ListArray.from_arrays(
                    blocks.sizes_to_offsets(lengths), shingles[prefix_idx]
                ),
                "bitmap": parity_bitmaps(shingles, row_indices, len(block)),
            }
            yield pa.record_batch(summary)

    schema = (
        "doc_id bigint, text_hash bigint, size bigint, fingerprint binary, prefix array<bigint>,"
        " bitmap binary"
    )
    summaries = blocks.map_batches(texts, summarize_batches, schema)
    return materialize(summaries.withColumn("set_id", monotonically_increasing_id()))


def _link_identical_sets(sets: DataFrame) -> DataFrame:
    """Materialize an edge from each non-empty duplicate set to the copy with the lowest ``doc_id``."""
    nodes = sets.filter("size > 0").selectExpr(
        "set_id AS node", "doc_id", "fingerprint"
    )
    representative = min_by("node", struct(isnull("doc_id"), "doc_id", "node"))
    group_aggs = {"parent": when(count("*") > 1, representative)}
    edges = with_group_aggregates(
        nodes, ["fingerprint"], salt_by_value("node"), group_aggs
    )
    return materialize(edges.filter("node != parent").select("node", "parent"))


def _split_into_segments(
    texts: DataFrame, wanted: DataFrame, order: ShingleOrder
) -> DataFrame:
    """Split the ``wanted`` sets at the pivots, returning one row per set and non-empty fragment."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.iter_row_blocks(batches):
            shingles, row_indices = order.sets(block["text"])
            fragment_ids = order.pivots.searchsorted(shingles)
            starts = blocks.find_run_starts(row_indices, fragment_ids)
            segments = {
                "set_id": block["set_id"].take(row_indices[starts]),
                "fragment": fragment_ids[starts],
                "size": np.bincount(row_indices)[row_indices[starts]],
                "shingles": pa.ListArray.from_arrays(
                    np.append(starts, len(shingles)), shingles
                ),
            }
            yield pa.record_batch(segments)

    join_keys = broadcast_if_small(
        wanted.selectExpr("set_id", "doc_id AS id", "text_hash AS hash")
    )
    matched_texts = texts.join(
        join_keys, expr("doc_id <=> id AND text_hash = hash")
    ).select("set_id", "text")
    schema = "set_id bigint, fragment bigint, size bigint, shingles array<bigint>"
    return blocks.map_batches(
        matched_texts.dropDuplicates(["set_id"]), split_batches, schema
    )


def sum_partial_overlaps(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the overlap (``shared``) and summed set ``sizes`` of each ``node, parent`` pair.

    Partial overlaps are keyed by set and fragment, which spreads the work for a long or heavily
    matched document across tasks. Adaptive query execution splits any remaining skewed partitions.
    """
    left = segments.toDF("node", "fragment", "node_size", "of_node")
    right = segments.toDF("parent", "fragment", "parent_size", "of_parent")
    return (
        pairs.join(left, "node")
        .join(right, ["parent", "fragment"])
        .groupBy(
            "node", "parent", (col("node_size") + col("parent_size")).alias("sizes")
        )
        .agg(F.sum(size(array_intersect("of_node", "of_parent"))).alias("shared"))
    )


def _links(
    pairs: DataFrame,
    texts: DataFrame,
    sets: DataFrame,
    order: ShingleOrder,
    percent: int,
) -> DataFrame:
    """Materialize the overlaps of similar ``pairs``. Only the candidates' texts are re-shingled."""
    if pairs.isEmpty():
        return empty_table(
            pairs.sparkSession, "node long, parent long, sizes long, shared long"
        )
    set_ids = pairs.select(explode(array("node", "parent")).alias("set_id")).distinct()
    is_similar = expr(f"100 * shared >= {percent} * (sizes - shared)")
    with scratch_scope(pairs.sparkSession) as keep:
        candidate_sets = materialize(
            sets.select("set_id", "doc_id", "text_hash").join(set_ids, "set_id")
        )
        segments = materialize(_split_into_segments(texts, candidate_sets, order))
        return keep(sum_partial_overlaps(pairs, segments).filter(is_similar))


def _build_index(
    docs: DataFrame, width: int, percent: int, num_fragments: int, cell_bits: int
) -> tuple[DataFrame, DataFrame, DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the sets, duplicate edges, deduplicated sets' bucket members, and a pair verifier."""
    if (
        width < 1
        or num_fragments < 1
        or not 0 < percent <= 100
        or not 6 <= cell_bits <= 28
    ):
        raise ValueError(
            "width and fragments start at 1, percent is 1 to 100, cell_bits 6 to 28"
        )
    texts = docs.select(
        col("doc_id").cast("bigint"), text_hash().alias("text_hash"), "text"
    )
    order = fit_shingle_order(texts, width, num_fragments, cell_bits)
    sets = _summarize_sets(texts, order, percent)
    duplicate_edges = _link_identical_sets(sets)
    duplicate_ids = broadcast_if_small(duplicate_edges.selectExpr("node AS set_id"))
    members = build_bucket_members(
        sets.join(duplicate_ids, "set_id", "left_anti"), percent
    )
    return (
        sets,
        duplicate_edges,
        members,
        lambda pairs: _links(pairs, texts, sets, order, percent),
    )


def similarity_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    fragments: int = 8,
    cell_bits: int = 22,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and each document's representative.

    The first DataFrame has ``left_id, right_id, shared, jaccard``, where the ids are those of
    representatives. The second maps each row's ``doc_id`` to its ``representative_id``, the
    smallest id with an identical, non-empty set. See ``find_similar_groups`` for the similarity
    criterion, edge cases and parameters, and use it instead when a group of near duplicates has
    too many pairs to list.
    """
    with releasing_shuffles(docs.sparkSession):
        sets, duplicate_edges, members, verify_pairs = _build_index(
            docs, width, percent, fragments, cell_bits
        )
        with materialized(
            docs.sparkSession, generate_candidate_pairs(members, sets, percent)
        ) as candidates:
            edges = verify_pairs(candidates)
    drop_scratch_table(members)
    ids = sets.select("set_id", "doc_id")
    nodes = ids.toDF("node", "doc_id")
    parents = ids.toDF("parent", "other_id")
    sorted_ids = sort_array(array("doc_id", "other_id"))
    pairs = edges.join(nodes, "node").join(parents, "parent")
    representatives = nodes.join(
        duplicate_edges.join(parents, "parent"), "node", "left"
    )
    jaccard = expr("shared / (sizes - shared) AS jaccard")
    return (
        pairs.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "shared",
            jaccard,
        ),
        representatives.selectExpr(
            "doc_id", "coalesce(other_id, doc_id) AS representative_id"
        ),
    )


def find_similar_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    fragments: int = 8,
    cell_bits: int = 22,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, component_size, is_first, text_hash`` per row.

    A text's shingle set holds its distinct ``width``-word n-grams, with A-Z lowercased; a shorter
    text forms a single shingle. Two rows match if their Jaccard similarity is at least ``percent``
    percent, and ``component_id`` is the smallest ``doc_id`` in the connected component.
    ``is_first`` marks the row with that id, with ties broken by the smallest text hash.

    A text that is null or has no words matches nothing. Duplicate rows and rows that share an id
    are treated as separate documents. Rows with a null id match normally, but ``component_id`` is
    null only if every id in the component is. Other columns are ignored, and empty input gives
    empty output. ``fragments`` and ``cell_bits`` only affect performance; in a larger corpus, more
    cells distinguish rare shingles from common ones more accurately.
    """
    with releasing_shuffles(docs.sparkSession):
        sets, duplicate_edges, members, verify_pairs = _build_index(
            docs, width, percent, fragments, cell_bits
        )
        with scratch_scope(docs.sparkSession) as keep:
            seed_pairs = materialize(likeliest_pairs(members, sets, percent))
            roots = find_connected_components(
                duplicate_edges.union(verify_pairs(seed_pairs).select(_PAIR))
            )
            remaining_pairs = generate_remaining_pairs(
                members, sets, percent, roots
            ).join(seed_pairs, _PAIR, "left_anti")
            new_edges = verify_pairs(materialize(remaining_pairs)).select(_PAIR)
            roots = keep(
                roots
                if new_edges.isEmpty()
                else find_connected_components(roots.union(new_edges))
            )
    drop_scratch_table(members)
    drop_scratch_table(duplicate_edges)
    sets_with_root = sets.join(
        broadcast_if_small(roots.toDF("set_id", "root")), "set_id", "left"
    ).select(
        "doc_id",
        "text_hash",
        "size",
        "set_id",
        coalesce("root", "set_id").alias("root"),
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "text_hash")
    has_duplicates = count("*") > 1
    group_aggs = {
        "first": when(has_duplicates, F.min(sort_key)),
        "rows": when(has_duplicates, count("*")),
    }
    canonical_key = coalesce("first", sort_key)
    return with_group_aggregates(
        sets_with_root, ["root"], salt_by_value("set_id"), group_aggs
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        coalesce("rows", lit(1)).alias("component_size"),
        (canonical_key == sort_key).alias("is_first"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row with the smallest id per ``find_similar_groups`` group, with all its columns."""
    return filter_docs_by_verdict(
        docs, find_similar_groups(docs, width, percent), col("is_first")
    )
