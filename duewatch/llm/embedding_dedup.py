"""Exact near-duplicate detection for embeddings, accelerated by int8 quantisation.

The distinct vectors of each label are hash-partitioned into blocks, and each pair of blocks forms a
*tile* that is compared by one task. The task quantises the unit vectors to int8 and multiplies the
codes. Each vector's quantisation error is known, which bounds the error of every dot product. Only
pairs whose bounds straddle the threshold are recomputed in double precision. There are no false
negatives, but the cost is quadratic in the number of vectors per label, so labels should be
clusters of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    xxhash64,
)

from duewatch.llm.components import to_star_edges, connected_components
from duewatch.operators.joins import prepare_lookup_join, salted_join
from duewatch.workspace import write_scratch_table

# Approximate maximum vectors per block. BLOCK_VALUES lowers the limit above 256 dimensions.
BLOCK_ROWS = 4096
BLOCK_VALUES = 1 << 20
ROWS_PER_STRIP = 128
MAX_INT8_CODE = 127
# Safety margin, well above the double-precision rounding error in the bounds themselves.
BOUND_EPSILON = 1e-9


class QuantisedVectors(NamedTuple):
    """Unit vectors with int8 ``codes``, each within L2 distance ``error`` of ``codes * scale``."""

    units: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Normalise and quantise a matrix of finite, non-zero row vectors."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        norms = np.linalg.norm(scaled, axis=1)
        units = scaled / norms[:, None]
        scale = 1 / (MAX_INT8_CODE * norms)
        codes = np.rint(scaled * MAX_INT8_CODE).astype(np.int8)
        error = np.linalg.norm(units - codes * scale[:, None], axis=1) + BOUND_EPSILON
        return cls(units, codes, scale, error)


def cluster_embeddings(
    vectors: DataFrame, threshold: float = 0.98, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster vectors with the same ``label`` whose cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other vectors it matches
    directly), ``component_id`` (the minimum id in its connected component) and ``kept`` (whether
    ``vec_id`` equals ``component_id``).

    A row is invalid and matches nothing if its id, label or ``embedding`` is null, or if the
    embedding is empty, all zeros, or contains a null or non-finite value. Vectors of different
    dimensions never match. For duplicate ids, the greatest valid row by label and embedding is
    used, and all rows with that id get the same result. Other columns are ignored. ``block_rows``
    does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine")
    vec_id = col("vec_id").cast("bigint").alias("vec_id")
    embedding = col("embedding")
    valid_df = vectors.filter(
        isnotnull("vec_id")
        & isnotnull("label")
        & forall(embedding, lambda value: F.abs(value) < float("inf"))
        & exists(embedding, lambda value: value != 0)
    )
    # Deduplicate identical vectors so that each is compared once, under its minimum id.
    members_df = valid_df.groupBy(vec_id).agg(
        F.max(struct("label", "embedding")).alias("vector")
    )
    content_hash = sha2(to_json("vector"), 256)
    members_df = write_scratch_table(
        members_df.withColumn("class", content_hash), "vectors"
    )
    distinct_df = members_df.groupBy("class").agg(
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    distinct_df = write_scratch_table(distinct_df, "distinct-vectors")

    edges_df = write_scratch_table(
        _compare_in_tiles(distinct_df, threshold, block_rows), "tile-links"
    )
    roots_df = connected_components(
        edges_df.filter("node != root").select("node", "root")
    )
    class_results_df = (
        distinct_df.join(
            edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(roots_df, "node", "left")
        .select(
            "class",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
    )
    clustered_df = salted_join(
        members_df.drop("vector"), class_results_df, "class", "inner"
    )
    component_id = coalesce("root", "vec_id")
    return salted_join(vectors.select(vec_id), clustered_df, "vec_id", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def find_similar_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs at or above the threshold, one strip of rows at a time.

    Comparing a block with itself yields each pair of distinct rows once.
    """
    # NumPy has no fast integer matrix multiplication, but floats represent these integers exactly.
    dtype = (
        np.float32 if left.codes.shape[1] * MAX_INT8_CODE**2 < 1 << 24 else np.float64
    )
    right_codes = right.codes.astype(dtype)
    for row_start in range(0, len(left.codes), ROWS_PER_STRIP):
        rows = slice(row_start, row_start + ROWS_PER_STRIP)
        col_start = row_start if left is right else 0
        products = left.codes[rows].astype(dtype) @ right_codes[col_start:].T

        # Quantisation changes the dot product of two unit vectors by at most e1 + e2 + e1 * e2.
        max_error = (1 + left.error[rows]) * (1 + right.error.max()) - 1
        cutoff = (threshold - max_error) / left.scale[rows]
        i, j = np.nonzero(products * right.scale[col_start:] >= cutoff[:, None])
        products = products[i, j]
        i = i + row_start
        j = j + col_start
        excess = products * left.scale[i] * right.scale[j] - threshold
        error_bound = (1 + left.error[i]) * (1 + right.error[j]) - 1

        is_candidate = i < j if left is right else np.ones(len(i), bool)
        is_match = is_candidate & (excess > error_bound)
        borderline = np.flatnonzero(is_candidate & (np.abs(excess) <= error_bound))
        for chunk in np.array_split(
            borderline, borderline.size * left.codes.shape[1] // BLOCK_VALUES + 1
        ):
            cosines = np.einsum("ij,ij->i", left.units[i[chunk]], right.units[j[chunk]])
            is_match[chunk] = cosines >= threshold
        yield i[is_match], j[is_match]


def _compare_in_tiles(
    distinct_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return the tile-local ``n_links`` and ``root`` of each matched ``node`` in each tile."""
    group = struct("vector.label", size("vector.embedding").alias("size")).alias(
        "group"
    )
    nodes_df = distinct_df.select(group, "node", "copies", "vector.embedding")
    block_size = least(lit(block_rows), ceil(BLOCK_VALUES / col("group.size")))
    block_counts_df = (
        nodes_df.groupBy("group")
        .count()
        .select("group", ceil(col("count") / block_size))
    )
    block = col("block")
    other_block = col("other")
    return (
        prepare_lookup_join(block_counts_df.toDF("group", "n_blocks"), "group")(
            nodes_df, "inner"
        )
        .withColumn("block", pmod(xxhash64("node"), "n_blocks"))
        .withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .withColumns(
            {"low": least(block, other_block), "high": greatest(block, other_block)}
        )
        .groupBy("group", "low", "high")
        .applyInArrow(
            lambda tile: _compare_tile(tile, threshold),
            "node bigint, root bigint, n_links bigint",
        )
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compute one tile's match counts and components without materialising all of its edges."""
    tile = tile.sort_by("block")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    values = tile["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    vectors = values.reshape(len(nodes), -1)
    if tile["low"][0] == tile["high"][0]:
        split = 0
        left = right = QuantisedVectors.of(vectors)
    else:
        split = np.searchsorted(tile["block"].to_numpy(), tile["high"][0].as_py())
        left = QuantisedVectors.of(vectors[:split])
        right = QuantisedVectors.of(vectors[split:])

    n_links = np.zeros(len(nodes), np.int64)
    leaves = centres = np.empty(0, np.int64)
    for i, j in (
        find_similar_pairs(left, right, threshold) if split < len(nodes) else ()
    ):
        np.add.at(n_links, i, copies[j + split])
        np.add.at(n_links, j + split, copies[i])
        leaves, centres = to_star_edges(
            np.append(leaves, i), np.append(centres, j + split)
        )
    roots = nodes.copy()
    roots[leaves] = nodes[centres]
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )
