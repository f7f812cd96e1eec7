"""Decision tree structures and vectorised inference over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class SplitCondition(NamedTuple):
    """A split rule: a row goes left when its value at index ``feature`` is below the threshold."""

    feature: int
    threshold: float
    missing_left: bool


class Leaf(NamedTuple):
    """A leaf node with its log-odds contribution and the training weight that reached it."""

    value: float
    cover: float


class Split(NamedTuple):
    """An internal node with its loss reduction and the training weight that reached it."""

    condition: SplitCondition
    gain: float
    cover: float
    left: Leaf | Split
    right: Leaf | Split


Tree = Leaf | Split


class FeatureBatch:
    """A batch of feature columns that caches the result of each split condition across trees."""

    def __init__(self, columns: Sequence[pa.Array]) -> None:
        self.size = len(columns[0])
        self._values = [column.to_numpy(zero_copy_only=False) for column in columns]
        self._answers: dict[SplitCondition, np.ndarray] = {}

    def goes_right(self, condition: SplitCondition) -> np.ndarray:
        """Return a mask of the rows that go right. Nulls arrive as NaN, so they compare false."""
        if condition not in self._answers:
            values = self._values[condition.feature]
            threshold = condition.threshold
            right_mask = (
                values >= threshold if condition.missing_left else ~(values < threshold)
            )
            self._answers[condition] = right_mask
        return self._answers[condition]


def predict_leaf_values(tree: Tree, batch: FeatureBatch) -> np.ndarray:
    """Return the value of the leaf that each row reaches.

    Leaves are indexed from left to right, so going right adds the difference of two indices. This
    keeps the traversal vectorised over small integers. When the batch returns a scalar result for
    a condition, the unused branch is skipped.
    """
    leaf_values: list[float] = []

    def get_leaf_indices(node: Tree) -> np.ndarray:
        if isinstance(node, Leaf):
            leaf_values.append(node.value)
            return np.min_scalar_type(len(leaf_values)).type(len(leaf_values) - 1)
        goes_right = batch.goes_right(node.condition)
        if not goes_right.ndim:
            return get_leaf_indices(node.right if goes_right else node.left)
        left = get_leaf_indices(node.left)
        right = get_leaf_indices(node.right)
        return left + (right - left) * goes_right.view(np.uint8)

    leaf_indices = get_leaf_indices(tree)
    return np.array(leaf_values).take(leaf_indices, mode="wrap")


def iter_cumulative_margins(
    trees: Sequence[Tree], batch: FeatureBatch
) -> Iterator[np.ndarray]:
    """Yield the cumulative log-odds after each tree. The same array is updated in place."""
    margins = np.zeros(batch.size)
    for tree in trees:
        margins += predict_leaf_values(tree, batch)
        yield margins
