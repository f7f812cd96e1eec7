"""Exact Shapley (SHAP) contributions of each feature to each row's score.

A model's output is a sum over leaves, and each leaf depends only on which of the few feature
constraints on its path a row satisfies. This bitmask is the row's *pattern* at that leaf. A
feature's contribution through the leaf depends only on the pattern and on the frequency of each
pattern in the background data, so it can be precomputed in a lookup table. Using a background
table therefore takes one pass to count patterns and one to look up values, with no cross join.

The values are those defined by Lundberg, Erion and Lee, "Consistent Individualized Feature
Attribution for Tree Ensembles" (2018).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, arrow_udf, inline, lit

from duewatch.model.ensemble import ModelError, TreeEnsemble
from duewatch.model.scoring import get_feature_columns
from duewatch.model.trees import SplitCondition, FeatureBatch, Leaf, Tree

# Size limits for the lookup tables, which are sent to every executor.
MAX_PATH_FEATURES = 10
MAX_PATTERNS = 2_000_000


class PathConstraint(NamedTuple):
    """A path's conditions on one feature, and the fraction of training weight that satisfied them."""

    turns: tuple[tuple[SplitCondition, bool], ...] = ()
    share: float = 1.0


class Path(NamedTuple):
    """A root-to-leaf path. Bit ``i`` of a pattern is set if the ``i``-th constraint is satisfied."""

    value: float
    gates: dict[int, PathConstraint]

    @property
    def pattern_count(self) -> int:
        return 1 << len(self.gates)

    def patterns(self, batch: FeatureBatch) -> np.ndarray:
        """Return each row's bitmask of satisfied constraints."""
        patterns = np.zeros(batch.size, np.uint16)
        for bit, constraint in enumerate(self.gates.values()):
            satisfied = np.uint16(1 << bit)
            for condition, is_right_branch in constraint.turns:
                right_mask = batch.goes_right(condition)
                satisfied = satisfied * (right_mask if is_right_branch else ~right_mask)
            patterns |= satisfied
        return patterns.astype(np.intp)


def compute_contributions(
    df: DataFrame,
    model: TreeEnsemble,
    keys: Sequence[str],
    background: DataFrame | None = None,
) -> DataFrame:
    """Return one row per input row and ``feature``, with its ``feature_value`` and ``contribution``.

    A row's contributions plus the shared ``base_value`` sum to its log-odds. Features outside a
    coalition take their values from ``background``. If no background is given, both branches of
    their splits are averaged, weighted by cover (training weight).
    """
    return explode_contributions(with_contributions(df, model, background), model, keys)


def with_contributions(
    df: DataFrame, model: TreeEnsemble, background: DataFrame | None = None
) -> DataFrame:
    """Add ``base_value`` and a ``contribution`` array column. See :func:`compute_contributions`."""
    paths = [path for tree in model.trees for path in _iter_leaf_paths(tree, {})]
    too_deep = any(len(path.gates) > MAX_PATH_FEATURES for path in paths)
    if too_deep or sum(path.pattern_count for path in paths) > MAX_PATTERNS:
        raise ModelError("the model's trees are too deep to explain exactly")
    if background is None:
        pass_rates = [_pass_rates_by_cover(path) for path in paths]
    else:
        pass_rates = _pass_rates_from_background(background, model, paths)
    lookup_tables = [
        _build_contribution_table(path, rates) for path, rates in zip(paths, pass_rates)
    ]
    base_value = float(
        sum(path.value * rates[-1] for path, rates in zip(paths, pass_rates))
    )
    num_features = len(model.features)

    @arrow_udf("array<double>")
    def compute_shap_values(*columns: pa.Array) -> pa.Array:
        batch = FeatureBatch(columns)
        shap_values = np.zeros((num_features, batch.size))
        for path, table in zip(paths, lookup_tables):
            patterns = path.patterns(batch)
            for feature, values_by_pattern in zip(path.gates, table):
                shap_values[feature] += values_by_pattern.take(patterns)
        offsets = np.arange(batch.size + 1, dtype=np.int32) * num_features
        return pa.ListArray.from_arrays(offsets, shap_values.T.ravel())

    contribution_col = compute_shap_values(*get_feature_columns(df, model))
    return df.withColumns(
        {"contribution": contribution_col, "base_value": lit(base_value)}
    )


def explode_contributions(
    contributions_df: DataFrame, model: TreeEnsemble, keys: Sequence[str]
) -> DataFrame:
    """Explode the output of :func:`with_contributions` into one row per input row and feature."""
    array_cols = {
        "feature": lit(list(model.features)),
        "feature_value": array(*get_feature_columns(contributions_df, model)),
    }
    exploded_cols = inline(arrays_zip(*array_cols, "contribution"))
    return contributions_df.withColumns(array_cols).select(
        *keys, exploded_cols, "base_value"
    )


def _iter_leaf_paths(
    node: Tree, constraints: dict[int, PathConstraint]
) -> Iterator[Path]:
    if isinstance(node, Leaf):
        yield Path(node.value, constraints)
        return
    feature = node.condition.feature
    previous = constraints.get(feature, PathConstraint())
    for child, is_right_branch in ((node.left, False), (node.right, True)):
        cover_fraction = child.cover / (node.left.cover + node.right.cover)
        constraint = PathConstraint(
            (*previous.turns, (node.condition, is_right_branch)),
            previous.share * cover_fraction,
        )
        yield from _iter_leaf_paths(child, {**constraints, feature: constraint})


def _pass_rates_by_cover(path: Path) -> np.ndarray:
    """Return the probability of satisfying each constraint subset, as a product of cover fractions."""
    rates = np.ones(1)
    for constraint in path.gates.values():
        rates = np.concatenate([rates, rates * constraint.share])
    return rates


def _pass_rates_from_background(
    background_df: DataFrame, model: TreeEnsemble, paths: list[Path]
) -> list[np.ndarray]:
    """Return, for each path, the fraction of background rows satisfying each constraint subset.

    Only one count per pattern is collected, so the result scales with the model, not the table.
    """
    end_offsets = np.cumsum([path.pattern_count for path in paths])

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(end_offsets[-1], np.int64)
        for record_batch in batches:
            batch = FeatureBatch(record_batch.columns)
            partition_counts += np.concatenate(
                [
                    np.bincount(path.patterns(batch), minlength=path.pattern_count)
                    for path in paths
                ]
            )
        nonzero_indices = np.flatnonzero(partition_counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "seen": partition_counts[nonzero_indices]}
        )

    counts_table = (
        background_df.select(*get_feature_columns(background_df, model))
        .mapInArrow(count_patterns, "cell bigint, seen bigint")
        .groupBy("cell")
        .agg(F.sum("seen").alias("seen"))
        .toArrow()
    )
    counts = np.zeros(end_offsets[-1])
    counts[counts_table["cell"].to_numpy()] = counts_table["seen"].to_numpy()
    counts_by_path = np.split(counts, end_offsets[:-1])
    return [
        _build_subset_matrix(len(path_counts)) @ path_counts / max(path_counts.sum(), 1)
        for path_counts in counts_by_path
    ]


def _build_contribution_table(path: Path, pass_rates: np.ndarray) -> list[np.ndarray]:
    """Return each path feature's contribution through the leaf, indexed by pattern.

    If the row satisfies a coalition's constraints, the coalition's value is the leaf value times
    the probability that a background row satisfies all remaining constraints. Otherwise it is zero.
    """
    coalition_values = (
        path.value * pass_rates[::-1, None] * _build_subset_matrix(path.pattern_count)
    )
    return [
        weights @ (coalition_values[with_feature] - coalition_values[without_feature])
        for without_feature, with_feature, weights in _enumerate_coalitions(
            len(path.gates)
        )
    ]


@cache
def _build_subset_matrix(sets: int) -> np.ndarray:
    """Return a boolean matrix where ``[i, j]`` is true if bitmask ``i`` is a subset of bitmask ``j``."""
    masks = np.arange(sets)
    return (masks[:, None] & masks) == masks[:, None]


@cache
def _enumerate_coalitions(
    players: int,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return, for each player, the coalitions without and with that player, and their Shapley weights."""
    coalitions = []
    for player in range(players):
        without_player = [
            mask for mask in range(1 << players) if not mask >> player & 1
        ]
        weights = [
            1 / (players * comb(players - 1, mask.bit_count()))
            for mask in without_player
        ]
        coalitions.append(
            (
                np.array(without_player),
                np.array(without_player) | 1 << player,
                np.array(weights),
            )
        )
    return coalitions
