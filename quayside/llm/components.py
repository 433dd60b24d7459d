"""Connected components using partition-local union-find and recursive graph contraction."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.llm.words import mix64, derive_salt
from quayside.shipping import ship_library

_STAR_EDGE_SCHEMA = "node long, root long, priority long"


def union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node ID in each node's component, for nodes 0 to ``num_nodes - 1``."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum node ID in its ``component``.

    Each task runs union-find on a bounded partition of the edges. When partitions assign different
    roots to a node, those roots are connected in a contracted graph, which is solved recursively.
    Roots are chosen at random, so even a long chain needs only a logarithmic number of passes. The
    edges of a high-degree node are distributed across all tasks, and every pass is materialized to
    shared storage.
    """
    ship_library(edges.sparkSession)
    return _components(edges, links_per_task, 0)


def _components(edges: DataFrame, links_per_task: int, depth: int) -> DataFrame:
    edges = storage.materialize(edges.toDF("left", "right"))
    num_partitions = math.ceil(edges.count() / links_per_task)
    if num_partitions <= 1:
        star_edges = edges.coalesce(1).mapInArrow(
            partial(_find_partition_roots, None), _STAR_EDGE_SCHEMA
        )
        return storage.materialize(
            star_edges.select("node", F.col("root").alias("component"))
        )

    partitioned_edges = edges.repartition(num_partitions, "left", "right")
    star_edges = storage.materialize(
        partitioned_edges.mapInArrow(
            partial(_find_partition_roots, derive_salt(depth)), _STAR_EDGE_SCHEMA
        )
    )
    min_priority_root = F.min_by("root", "priority").alias("via")
    node_roots = storage.materialize(star_edges.groupBy("node").agg(min_priority_root))
    contracted_edges = (
        star_edges.join(node_roots, "node")
        .filter("root != via")
        .select("root", "via")
        .distinct()
    )
    root_components = _components(contracted_edges, links_per_task, depth + 1).toDF(
        "via", "top"
    )
    labelled_nodes = storage.materialize(
        node_roots.join(root_components, "via", "left").select(
            "node", F.coalesce("top", "via").alias("top")
        )
    )
    component_ids = storage.materialize(
        labelled_nodes.groupBy("top").agg(F.min("node").alias("component"))
    )
    return storage.materialize(
        labelled_nodes.join(component_ids, "top").select("node", "component")
    )


def _find_partition_roots(
    key: np.uint64 | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node with the root of its component within the partition.

    The root is the node with the minimum hash salted by ``key``, or minimum ID if ``key`` is None.
    """
    if edge_arrays := [np.column_stack(batch.columns) for batch in batches]:
        nodes, node_indices = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        priorities = (
            nodes if key is None else mix64(nodes.view(np.uint64) + key).view(np.int64)
        )
        order = np.argsort(priorities)
        roots = order[
            union_find(len(nodes), *np.argsort(order)[node_indices.reshape(-1, 2).T])
        ]
        yield pa.record_batch(
            {"node": nodes[order], "root": nodes[roots], "priority": priorities[roots]}
        )
