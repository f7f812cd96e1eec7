"""Test embedding deduplication against brute-force, double-precision cosine similarity."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from duewatch.llm import queries
from duewatch.llm.documents import read_corpus_table
from duewatch.llm.embedding_dedup import (
    QuantisedVectors,
    cluster_embeddings,
    find_similar_pairs,
)
from duewatch.session import override_settings
from tests.llm.corpora import reference_connected_components, add_conflicting_columns
from tests.support import (
    NO_COALESCE_SETTINGS,
    make_df,
    collect_sorted_rows,
    get_sample_data_dir,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_near_threshold_vectors(n_vectors: int, dimensions: int) -> np.ndarray:
    """Generate clusters of vectors with varied norms and within-cluster similarity near 0.98."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(6, dimensions))[rng.integers(6, size=n_vectors)]
    return (centroids + 0.143 * rng.normal(size=centroids.shape)) * rng.lognormal(
        0, 3, (n_vectors, 1)
    )


def pairwise_cosine_similarity(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (pairwise_cosine_similarity(vectors) >= 0.98) & (
        labels[:, None] == labels
    )
    roots = reference_connected_components(ids[np.argwhere(adjacency)].tolist())
    return sorted(
        (n, degree - 1, roots[n], roots[n] == n)
        for n, degree in zip(ids, adjacency.sum(0))
    )


@pytest.mark.parametrize("dimensions", [2, 64, 1100])
def test_quantisation_error_is_bounded_and_similar_pairs_are_exact(dimensions):
    vectors = make_near_threshold_vectors(300, dimensions)
    block = QuantisedVectors.of(vectors)
    exact_similarity = pairwise_cosine_similarity(vectors)
    dequantised = block.codes * block.scale[:, None]
    error_bounds = np.outer(1 + block.error, 1 + block.error) - 1
    assert (abs(dequantised @ dequantised.T - exact_similarity) <= error_bounds).all()
    actual = np.vstack(
        [np.column_stack(batch) for batch in find_similar_pairs(block, block, 0.98)]
    )
    assert (
        actual.tolist()
        == np.argwhere(np.triu(exact_similarity >= 0.98, 1)).tolist()
        != []
    )


def test_matches_brute_force_with_many_tiles_and_duplicates(spark):
    vectors = make_near_threshold_vectors(450, 32).tolist()
    rows = [(900 - n, vectors[n if n % 3 else 0], int(n % 7 == 1)) for n in range(450)]
    with override_settings(spark, NO_COALESCE_SETTINGS):
        actual = collect_sorted_rows(
            cluster_embeddings(make_df(spark, VECTOR_SCHEMA, rows), block_rows=40)
        )
    assert sorted(actual) == brute_force_dedup(rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [(n, invalid_vectors[n // 2], 0) for n in range(12)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (None, [1.0, 1.0], 0)]
    rows += [
        (30, [1.0, 1.0], 0),
        (30, [1.0, 1.0], 0),
        (31, [1e200, 1e200], 0),
        (31, None, 0),
    ]
    rows += [(32, [1e-200, 1.1e-200], 0), (40, [1.0, 1.0, 0.0], 0), (41, [1.0, 1.0], 1)]
    df = add_conflicting_columns(make_df(spark, VECTOR_SCHEMA, rows))
    clustered = [(n, 2, 30, n == 30) for n in (30, 30, 31, 31, 32)]
    singletons = [(n, 0, n, True) for n in (*range(12), 20, 21, 40, 41, None)]
    actual = collect_sorted_rows(cluster_embeddings(df, block_rows=1))
    assert sorted(actual, key=repr) == sorted(clustered + singletons, key=repr)


def test_handles_empty_input(spark):
    assert cluster_embeddings(make_df(spark, VECTOR_SCHEMA, [])).count() == 0


def test_matches_brute_force_on_sample_embeddings(spark):
    data_dir = get_sample_data_dir("sf0.1")
    embeddings = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    actual = collect_sorted_rows(queries.embedding_duplicates(spark, data_dir))
    assert sorted(actual) == brute_force_dedup(embeddings.collect())
