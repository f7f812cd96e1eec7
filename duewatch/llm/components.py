"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from duewatch.llm.arrays import Batches
from duewatch.operators.joins import salted_join
from duewatch.workspace import write_scratch_table

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_PASS = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node id in its connected component.

    ``edges`` has the same two columns, non-null and in either order. Roots are omitted from the
    ``node`` column of the output. Each iteration contracts the edges within each partition into
    stars, then repoints every edge to its root's root (the small-star and large-star operations of
    Kiveris et al., 2014). The iteration count is logarithmic in component size. Edges are
    partitioned by their larger endpoint, so even very large stars do not cause skew.
    """
    stats = None
    while True:
        stars = (
            edges.mapInArrow(_contract_edges, EDGE_SCHEMA)
            .repartition("node")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        stars = write_scratch_table(stars, "stars")
        # Convergence check: any change reduces the edge count or the sum of the endpoint ids.
        endpoint_sum = col("node").cast("decimal(38)") + col("root")
        previous_stats = stats
        stats = stars.agg(count("*"), F.sum(endpoint_sum)).first()
        if stats == previous_stats or not stats[0]:
            return stars
        parents = (
            stars.groupBy("node").agg(F.min("root").alias("next")).toDF("root", "next")
        )
        joined = salted_join(stars, parents, "root", "left")
        edges = joined.select("node", coalesce("next", "root").alias("root"))


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the ``src``-``dst`` edges with one from each non-root node to its component root.

    The root is the minimum node id in the component.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    is_leaf = nodes[parent] != nodes
    return nodes[is_leaf], nodes[parent[is_leaf]]


def _contract_edges(batches: Batches) -> Batches:
    """Incrementally contract a partition's edges into stars, buffering about one edge per node."""
    buffer = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        n_pending += len(batch)
        if n_pending > EDGES_PER_PASS + buffer[0].shape[1]:
            buffer = [np.stack(to_star_edges(*np.hstack(buffer)))]
            n_pending = 0
    yield pa.record_batch(
        list(to_star_edges(*np.hstack(buffer))), names=["node", "root"]
    )
