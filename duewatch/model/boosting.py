"""Histogram-based gradient boosting: Spark aggregates each tree level and the driver picks splits.

As in Friedman, "Stochastic Gradient Boosting" (2002), each tree is a least-squares fit to the
residuals of a row sample. Only the lower-weight child of a split is aggregated; its sibling is
derived by histogram subtraction from the parent. Node ``n`` has children ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from duewatch.model.blocks import TrainingDataset
from duewatch.model.sampling import sample_columns_per_split, is_sampled
from duewatch.model.trees import SplitCondition, Leaf, Split, Tree

# Upper bound on the logistic loss Hessian per unit of weight. Used to convert thresholds on
# Hessian-weighted leaves and gains into plain weights and variances.
MAX_HESSIAN = 0.25

ROOT_NODE_ID = 1


class SplitCandidate(NamedTuple):
    """A split with its squared error reduction and each child's weight and weighted residual."""

    condition: SplitCondition
    saved: float
    left: np.ndarray
    right: np.ndarray


@dataclass(frozen=True)
class Booster:
    """Fits gradient-boosted trees with the given hyperparameters.

    Attributes:
        thresholds: Candidate thresholds per column. Each feature has two columns: the first sends
            missing values left and the second sends them right.
        rates: Per-tree factor that scales a leaf's mean residual to log-odds.
        min_weight: Minimum weight required in each child of a split.
        min_gain: Minimum variance reduction required to split a node.
    """

    thresholds: Sequence[np.ndarray]
    positive_weight: float
    rates: Sequence[float]
    depth: int
    row_sampling: float
    columns_per_split: int
    min_weight: float
    min_gain: float
    seed: int

    def fit(self, train_df: DataFrame, num_rows: int) -> tuple[Tree, ...]:
        """Fit all trees on a materialized DataFrame of feature columns followed by the label."""
        trees: tuple[Tree, ...] = ()
        spark = train_df.sparkSession
        num_columns = len(self.thresholds)
        seeds = range(self.seed, self.seed + len(self.rates))
        sample_masks = [is_sampled(seed, self.row_sampling) for seed in seeds]
        sample_columns = partial(
            sample_columns_per_split,
            spark,
            2**self.depth - 1,
            num_columns,
            self.columns_per_split,
        )
        # Sample columns in a background thread while the executors compute histograms.
        with (
            closing(
                TrainingDataset(train_df, num_rows, self._cuts, sample_masks)
            ) as dataset,
            ThreadPoolExecutor(1) as pool,
            closing(pool.map(sample_columns, seeds)) as column_samples_by_tree,
        ):
            for column_samples, rate in zip(column_samples_by_tree, self.rates):
                dataset.follow(trees)
                trees += (self._grow(dataset, iter(column_samples), rate),)
        return tuple(map(self._unbinned, trees))

    @cached_property
    def _cuts(self) -> list[np.ndarray]:
        """Upper bin edges for each feature, starting at bin 1 and shared by both of its columns."""
        return list(map(np.union1d, self.thresholds[::2], self.thresholds[1::2]))

    @cached_property
    def _last_left_bins(self) -> list[np.ndarray]:
        return [
            self._cuts[i // 2].searchsorted(candidates) + 1
            for i, candidates in enumerate(self.thresholds)
        ]

    def _grow(
        self, dataset: TrainingDataset, column_samples: Iterator[list[int]], rate: float
    ) -> Tree:
        def apply_class_weights(hist: np.ndarray) -> np.ndarray:
            counts, residuals = hist
            weight = counts[0] + self.positive_weight * counts[1]
            residual = (
                self.positive_weight * residuals[1] - residuals[0]
            ) * dataset.unit
            return np.array([weight, residual])

        def make_leaf(node_id: int) -> Leaf:
            weight, residual = totals[node_id].tolist()
            return Leaf(rate * residual / weight if weight else 0.0, weight)

        splits: dict[int, SplitCandidate] = {}
        hists = {ROOT_NODE_ID: dataset.histograms(Leaf(0, 0), 1)[0]}
        totals = {
            ROOT_NODE_ID: apply_class_weights(hists[ROOT_NODE_ID][:, :, 0].sum(axis=-1))
        }
        frontier = [ROOT_NODE_ID]
        for depth in range(1, self.depth + 1):
            child_pairs = []
            for node_id in frontier:
                split = not _is_pure_node(hists[node_id]) and self._best(
                    hists[node_id], next(column_samples), apply_class_weights
                )
                if split:
                    splits[node_id] = split
                    totals[2 * node_id], totals[2 * node_id + 1] = (
                        split.left,
                        split.right,
                    )
                    child_pairs.append((2 * node_id, 2 * node_id + 1))
            if not child_pairs or depth == self.depth:
                break
            smaller_children = [
                min(pair, key=lambda child: totals[child][0]) for pair in child_pairs
            ]
            router = _build_tree(
                splits,
                lambda n: Leaf(
                    smaller_children.index(n) if n in smaller_children else -1, 0
                ),
            )
            for node_id, child_hist in zip(
                smaller_children, dataset.histograms(router, len(smaller_children))
            ):
                hists[node_id], hists[node_id ^ 1] = (
                    child_hist,
                    hists.pop(node_id // 2) - child_hist,
                )
            frontier = [child for pair in child_pairs for child in pair][::-1]
        return _build_tree(splits, make_leaf)

    def _best(
        self,
        hist: np.ndarray,
        columns: Sequence[int],
        weight_fn: Callable[[np.ndarray], np.ndarray],
    ) -> SplitCandidate | None:
        """Return the valid split on ``columns`` with the highest gain, if any. Ties go to the first."""
        bins_by_column = [self._last_left_bins[column] for column in columns]
        split_bins = np.concatenate(bins_by_column)
        features, missing_right = np.divmod(
            np.repeat(columns, list(map(len, bins_by_column))), 2
        )
        cumulative = hist.cumsum(axis=-1)
        left_sums = (
            cumulative[..., features, split_bins]
            - missing_right * hist[..., features, 0]
        )
        left = weight_fn(left_sums)
        right = weight_fn(cumulative[..., :1, -1] - left_sums)
        weight = left[0] + right[0]
        smaller_weight = np.minimum(left[0], right[0])
        with np.errstate(invalid="ignore"):
            gains = (
                left[0]
                * right[0]
                / weight
                * (left[1] / left[0] - right[1] / right[0]) ** 2
            )
        gains = np.where(
            (smaller_weight >= self.min_weight) & (gains >= self.min_gain * weight),
            gains,
            0,
        )
        if not gains.any():
            return None
        best_idx = gains.argmax()
        condition = SplitCondition(
            int(features[best_idx]),
            int(split_bins[best_idx]) + 1,
            not missing_right[best_idx],
        )
        return SplitCandidate(
            condition,
            float(gains[best_idx]),
            left[:, best_idx].copy(),
            right[:, best_idx].copy(),
        )

    def _unbinned(self, tree: Tree) -> Tree:
        if isinstance(tree, Leaf):
            return tree
        feature, first_right_bin, missing_left = tree.condition
        threshold = math.nextafter(self._cuts[feature][first_right_bin - 2], math.inf)
        children = map(self._unbinned, (tree.left, tree.right))
        return Split(
            SplitCondition(feature, threshold, missing_left),
            tree.gain,
            tree.cover,
            *children,
        )


def _is_pure_node(hist: np.ndarray) -> bool:
    """Return whether a node has one label and the same mean residual in every bin, so no split helps."""
    counts, residuals = hist
    if counts[0].any() and counts[1].any():
        return False
    return len(np.unique(residuals[counts > 0] // counts[counts > 0])) <= 1


def _build_tree(
    splits: Mapping[int, SplitCandidate],
    make_leaf: Callable[[int], Leaf],
    node_id: int = ROOT_NODE_ID,
) -> Tree:
    if node_id not in splits:
        return make_leaf(node_id)
    condition, error_reduction, left, right = splits[node_id]
    children = (
        _build_tree(splits, make_leaf, child)
        for child in (2 * node_id, 2 * node_id + 1)
    )
    return Split(
        condition, error_reduction * MAX_HESSIAN, float(left[0] + right[0]), *children
    )
