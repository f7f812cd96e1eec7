"""Hamming distance similarity search over 64-bit fingerprints.

Uses the generalised pigeonhole principle (Qin et al., 2018). The bits are split into ``m``
partitions, each with a threshold of at least -1, such that the thresholds sum to
``distance - m + 1``. Any two fingerprints within ``distance`` are then within the threshold in at
least one partition. Thresholds are allocated per fingerprint to minimise estimated cost, skipping
partitions where its bit pattern is frequent and increasing the search radius in others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    lit,
    map_from_arrays,
    xxhash64,
)

from duewatch.llm.arrays import Batches, expand_counts, align_batches_to_groups
from duewatch.llm.components import EDGE_SCHEMA, to_star_edges
from duewatch.operators.joins import prepare_key_filter
from duewatch.workspace import write_scratch_table

FINGERPRINT_BITS = 64
# Candidate counts are estimated from histograms over groups of at most this many bits.
GROUP_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 16
MAX_BUCKET_SIZE = 1024
PROBES_PER_PASS = 512

BitPositions = tuple[int, ...]


def find_near_duplicate_edges(
    fingerprints: DataFrame, distance: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return (``node``, ``root``) edges whose connected components are the near-duplicate clusters.

    ``fingerprints`` must have distinct values in ``fingerprint`` and is scanned several times. Tasks
    emit star edges rather than all pairs. ``max_bucket`` bounds their work without affecting the
    resulting clusters.
    """
    if not 0 <= distance <= 8:
        raise ValueError("the distance must be between 0 and 8 bits")
    plan = plan_search(fingerprints, distance, max_bucket)
    entries = fingerprints.mapInArrow(
        plan.entries,
        "free bigint, signature bigint, fingerprint bigint, indexed boolean, probing boolean",
    )
    entries = entries.withColumn("bucket", xxhash64("free", "signature")).drop(
        "signature"
    )
    return (
        _split_oversized_buckets(entries, plan, max_bucket)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_verify_candidates, distance=distance), EDGE_SCHEMA)
    )


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and the fixed-size statistics used to estimate candidate counts.

    Attributes:
        distance: Maximum Hamming distance between matching fingerprints.
        size: Total number of fingerprints.
        partitions: Bit positions in each partition.
        rings: Distance histograms per bit group: the fraction of fingerprints at each Hamming
            distance (rows) from each possible value of the group (columns).
    """

    distance: int
    size: int
    partitions: Sequence[BitPositions]
    rings: dict[BitPositions, np.ndarray]

    def costs(self, values: np.ndarray, partition: BitPositions) -> np.ndarray:
        """Estimate the search cost per threshold (rows, starting at -1) and fingerprint (columns)."""
        radii = range(self.distance + 1)

        def convolve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return np.stack([sum(a[k] * b[r - k] for k in range(r + 1)) for r in radii])

        histograms = (
            self.rings[group][:, _extract_bits(values, group)]
            for group in _split_into_bit_groups(partition)
        )
        probe_counts = np.array([[comb(len(partition), radius)] for radius in radii])
        cumulative_costs = np.cumsum(
            self.size * reduce(convolve, histograms) + PROBE_COST * probe_counts, axis=0
        )
        return np.vstack([np.zeros(len(values)), cumulative_costs])

    def entries(self, batches: Batches) -> Batches:
        """Yield each fingerprint's index entry for every partition, plus probes up to its thresholds."""
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            thresholds = allocate_thresholds(
                [self.costs(values, bits) for bits in self.partitions]
            )
            for bits, threshold in zip(self.partitions, thresholds):
                mask = _build_bitmask(bits)
                yield _build_entry_batch(mask, values, values, True, threshold >= 0)
                for radius in range(1, threshold.max(initial=0) + 1):
                    queries = values[threshold >= radius]
                    for flipped_bits in combinations(bits, radius):
                        yield _build_entry_batch(
                            mask,
                            queries ^ _build_bitmask(flipped_bits),
                            queries,
                            False,
                            True,
                        )


def plan_search(fingerprints: DataFrame, distance: int, max_bucket: int) -> SearchPlan:
    """Choose bit partitions and compute their histograms over all fingerprints."""
    moments = _aggregate_counters(fingerprints, _count_bit_cooccurrences).reshape(
        FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1
    )
    size = int(moments[FINGERPRINT_BITS, FINGERPRINT_BITS])
    # Fewer, wider partitions need more probes, but keep buckets small as the corpus grows.
    n_partitions = distance + 1
    while (
        n_partitions > 2
        and size >> (FINGERPRINT_BITS // n_partitions) > max_bucket // 4
    ):
        n_partitions -= 1
    partitions = group_correlated_bits(moments, n_partitions)
    groups = [group for bits in partitions for group in _split_into_bit_groups(bits)]

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        n_bins = 1 << GROUP_BITS
        return np.hstack(
            [
                np.bincount(_extract_bits(values, bits), minlength=n_bins)
                for bits in groups
            ]
        )

    shares = _aggregate_counters(fingerprints, compute_histograms).reshape(
        len(groups), -1
    ) / max(size, 1)
    histograms = {
        bits: _compute_distance_histograms(share, len(bits), distance)
        for bits, share in zip(groups, shares)
    }
    return SearchPlan(distance, size, partitions, histograms)


def group_correlated_bits(moments: np.ndarray, n_partitions: int) -> list[BitPositions]:
    """Build evenly sized partitions by greedily adding the bit most correlated with those selected.

    This confines skew to a few partitions, which the affected fingerprints can then skip.
    """
    joint_probs = moments[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / max(
        moments[FINGERPRINT_BITS, FINGERPRINT_BITS], 1
    )
    mean = joint_probs.diagonal()
    std = np.sqrt(mean * (1 - mean)) + 1e-12
    abs_correlation = np.abs(joint_probs - np.outer(mean, mean)) / np.outer(std, std)
    np.fill_diagonal(abs_correlation, 0)

    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for n_remaining in range(n_partitions, 0, -1):
        selected: list[int] = []
        for _ in range(len(unassigned) // n_remaining):
            scores = abs_correlation[np.ix_(unassigned, selected or unassigned)].sum(
                axis=1
            )
            selected.append(unassigned.pop(scores.argmax()))
        partitions.append(tuple(selected))
    return partitions


def allocate_thresholds(costs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost valid thresholds per partition (rows) and fingerprint (columns).

    Row ``u`` of a partition's cost matrix corresponds to threshold ``u - 1``. Dynamic programming
    distributes a budget of ``distance + 1`` such units across the partitions.
    """
    budget = len(costs[0]) - 1
    columns = np.arange(costs[0].shape[1])
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: total + 1] + min_costs[total::-1] for total in range(budget + 1)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])

    remaining = np.full(len(columns), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, columns])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


def _split_oversized_buckets(
    entries: DataFrame, plan: SearchPlan, max_bucket: int
) -> DataFrame:
    """Reapply the pigeonhole principle to oversized buckets until none can be split further.

    When a bucket's ``free`` bits are split into ``distance + 1`` parts, near duplicates match exactly
    on at least one part, so they still share a sub-bucket. No entries are dropped.
    """
    n_splits = plan.distance + 1
    free_masks = {~_build_bitmask(bits) for bits in plan.partitions}
    finalized_dfs = []
    while True:
        entries = write_scratch_table(entries, "search-entries")
        bucket_sizes = (
            entries.filter(bit_count("free") > n_splits).groupBy("bucket").count()
        )
        oversized_buckets = prepare_key_filter(
            bucket_sizes.filter(col("count") > max_bucket).select("bucket")
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, finalized_dfs, entries).drop("free")
        finalized_dfs.append(entries.join(oversized_buckets, "bucket", "left_anti"))

        submasks_by_mask = {
            mask: _split_mask_round_robin(mask, n_splits) for mask in free_masks
        }
        submask_lookup = map_from_arrays(
            lit(np.array(list(submasks_by_mask), np.int64)),
            array(
                *(
                    lit(np.array(submasks, np.int64))
                    for submasks in submasks_by_mask.values()
                )
            ),
        )
        submask_col = col("part")
        sub_bucket_columns = {
            "bucket": xxhash64(
                "bucket", submask_col, submask_col.bitwiseAND(col("fingerprint"))
            ),
            "free": submask_col.bitwiseXOR(col("free")),
        }
        entries = entries.join(oversized_buckets, "bucket", "left_semi")
        entries = entries.withColumn("part", explode(submask_lookup[col("free")]))
        entries = entries.withColumns(sub_bucket_columns).drop("part")
        free_masks = {
            mask ^ submask
            for mask, submasks in submasks_by_mask.items()
            for submask in submasks
        }


def _verify_candidates(batches: Batches, distance: int) -> Batches:
    """Compare each probe with the fingerprints indexed in its bucket and yield edges for matches."""
    for batch in align_batches_to_groups(batches, "bucket"):
        probes = batch.filter(batch["probing"])
        indexed = batch.filter(batch["indexed"])
        buckets = indexed["bucket"].to_numpy()
        indexed_values = indexed["fingerprint"].to_numpy()
        for start in range(0, len(probes), PROBES_PER_PASS):
            chunk = probes.slice(start, PROBES_PER_PASS)
            probe_buckets = chunk["bucket"].to_numpy()
            bucket_starts = np.searchsorted(buckets, probe_buckets)
            probe_idx, offsets = expand_counts(
                np.searchsorted(buckets, probe_buckets, "right") - bucket_starts
            )
            queries = chunk["fingerprint"].to_numpy()[probe_idx]
            candidates = indexed_values[bucket_starts[probe_idx] + offsets]
            hamming_distances = np.bitwise_count((queries ^ candidates).view(np.uint64))
            is_match = (hamming_distances > 0) & (hamming_distances <= distance)
            yield pa.record_batch(
                list(to_star_edges(queries[is_match], candidates[is_match])),
                ["node", "root"],
            )


def _aggregate_counters(
    fingerprints: DataFrame, count: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-length counter arrays returned by ``count`` over all fingerprints."""
    totals = count(np.empty(0, np.int64))

    def aggregate_partition(batches: Batches) -> Batches:
        counts = sum(
            (count(batch["fingerprint"].to_numpy()) for batch in batches), totals
        )
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": indices, "n": counts[indices]})

    sums = (
        fingerprints.mapInArrow(aggregate_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
    )
    indices, counts = (column.to_numpy() for column in sums.toArrow().columns)
    totals[indices] = counts
    return totals


def _count_bit_cooccurrences(values: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set together, including a 65th bit that is always set."""
    bits = np.ones((len(values), FINGERPRINT_BITS + 1))
    bits[:, :FINGERPRINT_BITS] = values[:, None] >> np.arange(FINGERPRINT_BITS) & 1
    return (bits.T @ bits).astype(np.int64).ravel()


def _compute_distance_histograms(
    shares: np.ndarray, width: int, distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    histograms = np.zeros((distance + 1, 1 << width))
    for flip_mask in np.flatnonzero(np.bitwise_count(values) <= distance):
        histograms[flip_mask.bit_count()] += shares[values ^ flip_mask]
    return histograms


def _build_entry_batch(
    mask: int,
    lookup_values: np.ndarray,
    values: np.ndarray,
    indexed: bool,
    probing: np.ndarray | bool,
) -> pa.RecordBatch:
    columns = np.broadcast_arrays(
        np.int64(~mask), lookup_values & mask, values, indexed, probing
    )
    names = ["free", "signature", "fingerprint", "indexed", "probing"]
    return pa.record_batch([np.array(column) for column in columns], names)


def _split_into_bit_groups(partition: BitPositions) -> list[BitPositions]:
    return [
        partition[start : start + GROUP_BITS]
        for start in range(0, len(partition), GROUP_BITS)
    ]


def _extract_bits(values: np.ndarray, bits: BitPositions) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _build_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _split_mask_round_robin(mask: int, n_splits: int) -> list[int]:
    bits = [bit for bit in range(FINGERPRINT_BITS) if mask >> bit & 1]
    return [_build_bitmask(bits[offset::n_splits]) for offset in range(n_splits)]
