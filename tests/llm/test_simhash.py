"""Tests for SimHash fingerprints, Hamming search and connected components against brute force."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from duewatch.llm import hamming_search, queries
from duewatch.llm.components import EDGE_SCHEMA, connected_components
from duewatch.llm.documents import WORD_PATTERN, read_corpus_table
from duewatch.llm.simhash import drop_near_duplicates, simhash, cluster_by_simhash
from duewatch.session import override_settings
from tests.llm.corpora import (
    documents,
    reference_connected_components,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import (
    NO_COALESCE_SETTINGS,
    make_df,
    collect_dicts,
    get_sample_data_dir,
)


def reference_simhash(text: str) -> int:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_near_pairs(
    fingerprints: list[int], distance: int
) -> list[tuple[int, int]]:
    unsigned = np.array([value % (1 << 64) for value in fingerprints], np.uint64)
    return np.argwhere(
        np.bitwise_count(unsigned[:, None] ^ unsigned) <= distance
    ).tolist()


def make_clustered_fingerprints() -> list[int]:
    """Generate one dense cluster of fingerprints, in which few bits vary, and many sparse ones."""
    rng = random.Random(1)
    fingerprints = set()
    for size, bits in [(500, rng.sample(range(64), 24)), *[(6, range(64))] * 80]:
        center = rng.getrandbits(64)
        for _ in range(size):
            fingerprints.add(
                center ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            )
    return [value - (1 << 63) for value in fingerprints]


@given(st.text("aAbÉé \t\n\x0b\x0c\r\x1c\xa0", max_size=40))
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode()) % (1 << 64) == reference_simhash(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert simhash(b"same " * 70_000) == simhash(b"same same same")


@pytest.mark.parametrize("n_partitions, distance", [(3, 2), (2, 3), (1, 0)])
def test_thresholds_minimize_cost_under_pigeonhole_constraint(n_partitions, distance):
    costs = (
        np.random.default_rng(0).random((n_partitions, distance + 2, 50)).cumsum(axis=1)
    )
    allocations = hamming_search.allocate_thresholds(list(costs)) + 1
    feasible = [
        u
        for u in product(range(distance + 2), repeat=n_partitions)
        if sum(u) == distance + 1
    ]
    for column, allocation in enumerate(map(tuple, allocations.T)):
        assert allocation == min(
            feasible, key=lambda u: costs[range(n_partitions), u, column].sum()
        )


def test_correlated_bits_share_a_partition_that_is_skipped_for_skewed_fingerprints(
    spark,
):
    rng = random.Random(2)
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    fingerprints = {
        rng.getrandbits(63) & ~correlated_mask | correlated_mask * rng.getrandbits(1)
        for _ in range(3000)
    }
    df = make_df(spark, "fingerprint bigint", [(value,) for value in fingerprints])
    plan = hamming_search.plan_search(df, 2, hamming_search.MAX_BUCKET_SIZE)
    assert sorted(plan.partitions[0]) == list(range(0, 63, 3))
    fingerprint_array = np.array(list(fingerprints))
    thresholds = hamming_search.allocate_thresholds(
        [plan.costs(fingerprint_array, bits) for bits in plan.partitions]
    )
    assert (thresholds[0] == -1).all() and (thresholds.max(axis=0) == 1).all()


@pytest.mark.parametrize(
    "distance, max_bucket, probe_cost", [(2, 1024, 0), (2, 30, 16), (3, 99, 1)]
)
def test_search_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, max_bucket, probe_cost
):
    monkeypatch.setattr(hamming_search, "PROBE_COST", probe_cost)
    fingerprints = make_clustered_fingerprints()
    df = make_df(spark, "fingerprint bigint", [(value,) for value in fingerprints])
    edges = hamming_search.find_near_duplicate_edges(df, distance, max_bucket).collect()
    expected = reference_connected_components(
        (fingerprints[a], fingerprints[b])
        for a, b in brute_force_near_pairs(fingerprints, distance)
    )
    assert (
        reference_connected_components([*edges, *zip(fingerprints, fingerprints)])
        == expected
    )


def test_connected_components_of_long_chain_and_star_across_partitions(spark):
    chain = random.Random(3).sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1400)),
        (777, 777),
    ]
    with override_settings(spark, NO_COALESCE_SETTINGS):
        actual = dict(
            connected_components(
                make_df(spark, EDGE_SCHEMA, edges).repartition(5)
            ).collect()
        )
    assert actual == {
        node: root
        for node, root in reference_connected_components(edges).items()
        if node != root
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (8, generate_text(6, 30_000) + " more"),
        (None, generate_text(1).upper()),
    ]
    df = add_conflicting_columns(documents(spark, rows))
    assignments = [
        (row["doc_id"], row["component_id"])
        for row in collect_dicts(cluster_by_simhash(df))
    ]
    expected_non_null = [
        (-7, -7),
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 3),
        (6, 6),
        (8, 6),
    ]
    assert sorted(assignments, key=repr) == [
        *expected_non_null,
        (None, 1),
        (None, 3),
        (None, None),
    ]

    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(
        (row["doc_id"] for row in collect_dicts(deduplicated_df)), key=repr
    ) == [-7, 1, 2, 2, 3, 6, None]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark):
    data_dir = get_sample_data_dir("sf0.001")
    rows = collect_dicts(read_corpus_table(spark, data_dir, "documents"))
    ids = [row["doc_id"] for row in rows]
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    roots = reference_connected_components(
        (ids[a], ids[b]) for a, b in brute_force_near_pairs(fingerprints, 2)
    )
    expected = {
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in zip(ids, fingerprints)
    }
    assert {
        row[:3] for row in queries.simhash_duplicates(spark, data_dir).collect()
    } == expected
    assert len(set(roots.values())) < len(ids)
