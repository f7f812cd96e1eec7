"""Train class-weighted gradient-boosted trees with MLlib, or from histograms for large datasets.

MLlib does not support missing values, but every customer's first rows contain some, and they are
informative. Each feature is therefore encoded twice, with missing values imputed by a low sentinel
in one column and a high sentinel in the other. The column a split selects sets the direction for
missing values, so it is learned per split and the trees convert exactly to a ``TreeEnsemble``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, lit, rint, when

from duewatch.config import LABEL_COLUMN, POSITIVE_WEIGHT_FACTOR
from duewatch.functions.values import nan_to_null
from duewatch.model.boosting import MAX_HESSIAN, Booster
from duewatch.model.ensemble import MAX_NODES, ModelError, TreeEnsemble
from duewatch.model.sampling import MISSING_VALUE_SENTINEL, compute_candidate_thresholds
from duewatch.model.trees import SplitCondition, Leaf, Split, Tree
from duewatch.operators.features import ROW_KEY
from duewatch.operators.splits import ClassCounts, count_classes
from duewatch.workspace import join_path, materialize, create_scratch_dir

# Features are rounded to this resolution so that trees do not split on floating-point error.
FEATURE_RESOLUTION = 2.0**-26

# MLlib tasks start faster than Python tasks, but MLlib caches new objects for every row and tree.
MAX_MLLIB_ROWS = 500_000

# Every tree level is a Spark job, so partitions should be neither tiny nor too large to cache.
# Their count and size both grow with the square root of the row count, up to the maximum size.
SINGLE_TASK_ROWS = 2_000
MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters. All trees are always trained; there is no early stopping.

    Attributes:
        row_sampling: Fraction of rows sampled for each tree.
        feature_sampling: Fraction of splits at which a given feature is a candidate.
        min_leaf_weight: Minimum sum of Hessians required in a leaf.
        min_split_gain: Minimum loss reduction required to split, measured at the root of a tree.
        bins: Number of candidate thresholds per feature.
    """

    trees: int = 250
    depth: int = 3
    learning_rate: float = 0.05
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    min_leaf_weight: float = 10.0
    min_split_gain: float = 1.0
    positive_weight_factor: float = POSITIVE_WEIGHT_FACTOR
    bins: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if self.trees * (2 ** (self.depth + 1) - 1) > MAX_NODES:
            raise ModelError(f"these settings could grow more than {MAX_NODES} nodes")


STANDARD_BOOSTING = Boosting()
DEEP_BOOSTING = Boosting(trees=500, depth=5, min_leaf_weight=1.0, min_split_gain=0.0)


def fit_model(
    train: DataFrame, features: Sequence[str], boosting: Boosting = STANDARD_BOOSTING
) -> TreeEnsemble:
    """Train a tree ensemble. ``train`` is scanned once for its labels and once in full."""
    class_counts = _require_both_classes(train)
    if sum(class_counts) > MAX_MLLIB_ROWS:
        return _fit_from_histograms(train, features, boosting, class_counts)
    fitted = fit_classifier(train, features, boosting, class_counts)
    return to_ensemble(train.sparkSession, fitted, features)


def fit_classifier(
    train: DataFrame,
    features: Sequence[str],
    boosting: Boosting,
    class_counts: ClassCounts | None = None,
) -> GBTClassificationModel:
    """Fit an MLlib GBT classifier on labelled history rows.

    Row sampling depends on physical order, so the data is first repartitioned and sorted by row
    key, with a partition count derived from the row count. This makes training deterministic
    regardless of cluster, input order or task retries.
    """
    class_counts = class_counts or _require_both_classes(train)
    positive_weight, total_weight = _compute_class_weights(class_counts, boosting)
    min_weight_fraction, min_gain = _compute_split_limits(total_weight, boosting)
    examples = with_feature_vector(
        _repartition_and_sort(train, sum(class_counts)), features
    ).select(
        "features",
        col(LABEL_COLUMN).cast("double").alias("label"),
        when(col(LABEL_COLUMN) == 1, positive_weight).otherwise(1.0).alias("weight"),
    )
    classifier = GBTClassifier(
        weightCol="weight",
        lossType="logistic",
        maxIter=boosting.trees,
        maxDepth=boosting.depth,
        maxBins=boosting.bins,
        stepSize=boosting.learning_rate,
        subsamplingRate=boosting.row_sampling,
        featureSubsetStrategy=str(
            columns_per_split(len(features), boosting.feature_sampling)
        ),
        minWeightFractionPerNode=min_weight_fraction,
        minInfoGain=min_gain,
        seed=boosting.seed,
    )
    return classifier.fit(materialize(examples))


def columns_per_split(n_features: int, share: float) -> int:
    """Return how many columns to sample so that a feature is a candidate at ``share`` of splits.

    Each feature has two columns and is excluded only if neither is sampled.
    """
    n_columns = 2 * n_features

    def sampling_rate_error(n_sampled: int) -> float:
        return abs(
            1
            - math.comb(n_columns - 2, n_sampled) / math.comb(n_columns, n_sampled)
            - share
        )

    return min(range(n_columns, 0, -1), key=sampling_rate_error)


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the MLlib ``features`` vector: each feature with missing values imputed low, then high."""
    imputed_cols = {}
    for name in features:
        value = _round_feature(name)
        imputed_cols[f"_{name}_low"] = coalesce(value, lit(-MISSING_VALUE_SENTINEL))
        imputed_cols[f"_{name}_high"] = coalesce(value, lit(MISSING_VALUE_SENTINEL))
    assembler = VectorAssembler(inputCols=list(imputed_cols), outputCol="features")
    return assembler.transform(df.withColumns(imputed_cols)).drop(*imputed_cols)


def to_ensemble(
    spark: SparkSession, fitted: GBTClassificationModel, features: Sequence[str]
) -> TreeEnsemble:
    """Convert an MLlib model to a ``TreeEnsemble`` with the same scores, via its saved node table."""
    model_path = join_path(create_scratch_dir(spark, "fitted-trees"), "model")
    fitted.write().save(model_path)
    nodes_by_tree: dict[int, dict[int, Row]] = defaultdict(dict)
    nodes_df = spark.read.parquet(join_path(model_path, "data")).select(
        "treeID", "nodeData"
    )
    for tree_id, node in nodes_df.collect():
        nodes_by_tree[tree_id][node.id] = node
    # MLlib's tree outputs sum to half the log-odds.
    scales = [2 * weight for weight in fitted.treeWeights]
    trees = (
        _convert_mllib_tree(nodes_by_tree[tree_id], 0, scale)
        for tree_id, scale in enumerate(scales)
    )
    return TreeEnsemble(tuple(features), tuple(trees))


def _convert_mllib_tree(nodes: Mapping[int, Row], node_id: int, scale: float) -> Tree:
    node = nodes[node_id]
    weight = node.impurityStats[0]
    if node.leftChild < 0:
        return Leaf(node.prediction * scale, weight)
    feature, is_imputed_high = divmod(node.split.featureIndex, 2)
    # MLlib goes left on value <= threshold, whereas SplitCondition uses a strict comparison.
    threshold = math.nextafter(node.split.leftCategoriesOrThreshold[0], math.inf)
    children = (
        _convert_mllib_tree(nodes, child, scale)
        for child in (node.leftChild, node.rightChild)
    )
    gain = node.gain * weight * MAX_HESSIAN
    return Split(
        SplitCondition(feature, threshold, not is_imputed_high), gain, weight, *children
    )


def _fit_from_histograms(
    train: DataFrame,
    features: Sequence[str],
    boosting: Boosting,
    class_counts: ClassCounts,
) -> TreeEnsemble:
    """Train the same trees as ``fit_classifier`` at a much lower cost per row.

    Results can differ only where rounding determines MLlib's choice, such as between tied splits.
    """
    row_count, seed = sum(class_counts), boosting.seed
    positive_weight, total_weight = _compute_class_weights(class_counts, boosting)
    min_weight_fraction, min_gain = _compute_split_limits(total_weight, boosting)
    feature_cols = (_round_feature(name).alias(name) for name in features)
    examples = materialize(
        _repartition_and_sort(train, row_count).select(
            *feature_cols, col(LABEL_COLUMN).cast("int")
        )
    )
    thresholds = compute_candidate_thresholds(
        examples, row_count, total_weight, positive_weight, boosting.bins, seed
    )
    booster = Booster(
        thresholds,
        positive_weight,
        rates=[
            2 * (boosting.learning_rate if tree_index else 1)
            for tree_index in range(boosting.trees)
        ],
        depth=boosting.depth,
        row_sampling=boosting.row_sampling,
        columns_per_split=columns_per_split(len(features), boosting.feature_sampling),
        min_weight=min_weight_fraction * total_weight,
        min_gain=min_gain,
        seed=seed,
    )
    return TreeEnsemble(tuple(features), booster.fit(examples, row_count))


def _require_both_classes(train: DataFrame) -> ClassCounts:
    class_counts = count_classes(train)
    if not all(class_counts):
        raise ModelError(f"training needs rows of both classes, but got {class_counts}")
    return class_counts


def _compute_class_weights(
    class_counts: ClassCounts, boosting: Boosting
) -> tuple[float, float]:
    """Return the weight of a positive example and the total weight of all rows."""
    positive_weight = class_counts.positive_weight(boosting.positive_weight_factor)
    return (
        positive_weight,
        class_counts.negatives + class_counts.positives * positive_weight,
    )


def _compute_split_limits(
    total_weight: float, boosting: Boosting
) -> tuple[float, float]:
    """Return the minimum weight fraction per leaf and the minimum variance reduction per split."""
    total_hessian = MAX_HESSIAN * total_weight
    min_weight_fraction = min(
        boosting.min_leaf_weight / total_hessian, math.nextafter(0.5, 0)
    )
    return min_weight_fraction, boosting.min_split_gain / (
        total_hessian * boosting.row_sampling
    )


def _round_feature(feature: str) -> Column:
    return (
        rint(nan_to_null(col(feature).cast("double")) / FEATURE_RESOLUTION)
        * FEATURE_RESOLUTION
    )


def _repartition_and_sort(train: DataFrame, row_count: int) -> DataFrame:
    return train.repartition(
        _compute_num_partitions(row_count), *ROW_KEY
    ).sortWithinPartitions(*ROW_KEY)


def _compute_num_partitions(row_count: int) -> int:
    return math.ceil(
        max(math.sqrt(row_count / SINGLE_TASK_ROWS), row_count / MAX_ROWS_PER_TASK)
    )
