"""Model persistence: a model is stored as a Parquet table with one row per tree.

Models trained here and externally trained models share this format, so every job accepts both.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duewatch.model.trees import SplitCondition, Leaf, Split, Tree
from duewatch.operators.features import FEATURES
from duewatch.sources.files import has_data_files, write_parquet
from duewatch.sources.schemas import MODEL_TREES, to_ddl

# Model size is capped because it is sent to every executor. 500 trees of depth 5 have 31,500 nodes.
MAX_NODES = 500_000


class ModelError(ValueError):
    """Raised when a model cannot be fitted, loaded or applied as requested."""


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees whose leaf values sum to log-odds, and the ordered feature names they index into."""

    features: tuple[str, ...]
    trees: tuple[Tree, ...]


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model as a DataFrame with one row per node."""
    return _explode_nodes(MODEL_TREES.conform(spark.read.parquet(path)))


def load_model(spark: SparkSession, path: str) -> TreeEnsemble:
    """Load a model, defaulting to the repayment features if it was saved without a feature list."""
    trees_df = MODEL_TREES.conform(spark.read.parquet(path))
    nodes = _explode_nodes(trees_df).take(MAX_NODES + 1)
    if not 0 < len(nodes) <= MAX_NODES:
        raise ModelError(
            f"the model at {path} must have between 1 and {MAX_NODES} nodes"
        )
    features = (
        trees_df.select("features").first()[0]
        if "features" in trees_df.columns
        else FEATURES
    )
    unknown_features = {node.feature for node in nodes} - {None, *features}
    if unknown_features:
        raise ModelError(
            f"the model at {path} splits on unknown features {sorted(unknown_features)}"
        )

    nodes_by_tree: dict[int, dict[int, Row]] = defaultdict(dict)
    for node in nodes:
        nodes_by_tree[node.tree_id][node.node_id] = node
    trees = (
        _deserialize_tree(nodes_by_tree[tree_id], 0, features)
        for tree_id in sorted(nodes_by_tree)
    )
    return TreeEnsemble(tuple(features), tuple(trees))


def validate_overwrite_path(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds data other than a model, so a mistyped path cannot overwrite it."""
    if has_data_files(spark, path):
        try:
            read_nodes(spark, path)
        except Exception as error:
            raise ModelError(f"{path} exists and is not a model") from error


def save_model(spark: SparkSession, model: TreeEnsemble, path: str) -> None:
    """Write the trees and feature list to a single file, overwriting any model at ``path``."""
    validate_overwrite_path(spark, path)
    rows = [
        {
            "tree_id": tree_id,
            "nodes": _serialize_tree(tree, model.features),
            "features": model.features,
        }
        for tree_id, tree in enumerate(model.trees, start=1)
    ]
    schema = StructType.fromDDL(to_ddl(MODEL_TREES.columns))
    trees_df = spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
    write_parquet(trees_df.coalesce(1), path)


def _explode_nodes(trees_df: DataFrame) -> DataFrame:
    return trees_df.select("tree_id", inline("nodes"))


def _deserialize_tree(
    nodes: Mapping[int, Row], node_id: int, features: Sequence[str]
) -> Tree:
    node = nodes[node_id]
    if node.feature is None:
        return Leaf(node.leaf_value, node.cover)
    condition = SplitCondition(
        features.index(node.feature), node.threshold, node.missing_left
    )
    children = (
        _deserialize_tree(nodes, child_id, features)
        for child_id in (node.left_id, node.right_id)
    )
    return Split(condition, node.gain, node.cover, *children)


def _serialize_tree(
    tree: Tree, features: Sequence[str], node_id: int = 0
) -> list[dict]:
    if isinstance(tree, Leaf):
        return [{"node_id": node_id, "cover": tree.cover, "leaf_value": tree.value}]
    left_nodes = _serialize_tree(tree.left, features, node_id + 1)
    right_nodes = _serialize_tree(tree.right, features, node_id + 1 + len(left_nodes))
    split_node = {
        "node_id": node_id,
        "feature": features[tree.condition.feature],
        "threshold": tree.condition.threshold,
        "left_id": left_nodes[0]["node_id"],
        "right_id": right_nodes[0]["node_id"],
        "missing_left": tree.condition.missing_left,
        "gain": tree.gain,
        "cover": tree.cover,
    }
    return [split_node, *left_nodes, *right_nodes]
