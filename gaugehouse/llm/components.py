"""Distributed connected components for graphs too large for a single machine.

In each iteration, every task finds the local components of a bounded chunk of edges. A node that
appears in several chunks connects their roots, and these root-to-root edges form the next
iteration's graph. Nodes are re-ranked pseudorandomly each iteration to choose the roots, so the
graph is expected to shrink by a constant factor.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.joins import lookup_join
from gaugehouse.sources.scratch import Scratch

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, scratch: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the component ``label`` of each ``node`` in the (``a``, ``b``) edge list.

    Self-loops are ignored. The label is one of the component's nodes. Every step is materialized in
    ``scratch``, and joins on the label are salted to handle skew from very large components.
    """

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, 2 * edges_per_task):
            a, b, rank_a, rank_b = (column.to_numpy() for column in chunk.columns)
            nodes = np.concatenate([a, b])
            node_indices, root_indices = find_local_roots(rank_a, rank_b)
            yield pa.record_batch(
                {"node": nodes[node_indices], "root": nodes[root_indices]}
            )

    labels_by_iteration = []
    for iteration in count():
        ranked_edges = scratch.store(_rank_edges(edges, iteration))
        n_tasks = math.ceil(ranked_edges.count() / edges_per_task)
        if not n_tasks:
            break
        local_roots = ranked_edges.coalesce(n_tasks).mapInArrow(
            find_local_components, "node long, root long"
        )
        # Each node has at most one root per chunk of edges.
        node_labels = local_roots.groupBy("node").agg(
            F.min("root").alias("label"), F.collect_set("root").alias("roots")
        )
        labels_by_iteration.append(scratch.store(node_labels))
        edges = labels_by_iteration[-1].select(
            F.col("label").alias("a"), F.explode("roots").alias("b")
        )

    if not labels_by_iteration:
        return ranked_edges.selectExpr("a AS node", "b AS label")
    labels = labels_by_iteration.pop().select("node", "label")
    for earlier_labels in reversed(labels_by_iteration):
        joined = lookup_join(
            earlier_labels,
            labels.toDF("label", "later_label"),
            ["label"],
            ["node"],
            "left",
        )
        labels = scratch.store(
            joined.selectExpr("node", "coalesce(later_label, label) AS label")
        )
    return labels


def find_local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct node and its component's smallest node, as indices into ``[*a, *b]``."""
    _, first_indices, dense_ids = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    endpoints = dense_ids.reshape(2, -1)
    parents = np.arange(len(first_indices))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return first_indices, first_indices[parents]


def _rank_edges(edges: DataFrame, iteration: int) -> DataFrame:
    """Deduplicate edges, add this iteration's node ranks and partition by the higher-ranked node."""
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(iteration), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    high = F.greatest(*endpoints)
    low = F.least(*endpoints)
    return (
        edges.filter("a != b")
        .select(high["node"], low["node"], high["rank"], low["rank"])
        .toDF("a", "b", "rank_a", "rank_b")
        .distinct()
        .hint("rebalance", "a")
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
