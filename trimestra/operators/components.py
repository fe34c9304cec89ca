"""Connected components of a graph of IDs.

Implements the alternating star algorithm from Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The small-star step contracts all edges within each partition, which also
reduces the number of iterations. An edge always points from a ``node`` to a smaller ``parent``.
"""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from trimestra.operators.skew import null_safe_lookup_join
from trimestra.storage import materialize, drop_scratch_table

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum Arrow batches a task contracts at once: two million edges at the default batch size.
MAX_BUFFERED_BATCHES = 200

_EDGE_COLUMNS = ("node", "parent")


def _build_star_edges(nodes: np.ndarray, parents: np.ndarray) -> pa.RecordBatch:
    """Return edges that link each non-root ID directly to the smallest ID in its component."""
    ids, endpoint_indices = np.unique(
        np.concatenate([nodes, parents]), return_inverse=True
    )
    left, right = np.split(endpoint_indices, 2)
    root = np.arange(len(ids))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    has_parent = ids != ids[root]
    return pa.record_batch({"node": ids[has_parent], "parent": ids[root][has_parent]})


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract edges in chunks. If the input is sorted by node, each node keeps a single edge."""
    last_edge = []
    while chunk := list(islice(batches, MAX_BUFFERED_BATCHES)):
        endpoints = (
            np.concatenate([batch[column] for batch in last_edge + chunk])
            for column in _EDGE_COLUMNS
        )
        star_edges = _build_star_edges(*endpoints)
        yield star_edges[:-1]
        last_edge = [star_edges[-1:]]
    yield from last_edge


def _contract_edges(edges: DataFrame) -> DataFrame:
    return edges.select(*_EDGE_COLUMNS).mapInArrow(
        _contract_edge_batches, "node bigint, parent bigint"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return null_safe_lookup_join(edges, grandparents, ["parent"], "left").selectExpr(
        "node", "coalesce(grandparent, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's parents. Also contracts before the shuffle to limit hot-node skew."""
    return _contract_edges(
        _contract_edges(edges).repartition("node").sortWithinPartitions("node")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ID that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    node_flags = endpoints.groupBy("id").agg(
        expr("bool_or(has_parent) AND count(*) > 1 AS is_tangled")
    )
    return node_flags.filter("is_tangled").isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest ID in its component as ``parent``. Roots have no row."""
    edges = materialize(_small_star(edges))
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        drop_scratch_table(previous_edges)
    return edges
