"""Random sampling for training: candidate thresholds, rows per tree and columns per split.

Sampling uses Spark's own random number generators, seeded as in MLlib, so that a given seed
produces the same model with either implementation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import rand

MISSING_VALUE_SENTINEL = 1e30
MIN_THRESHOLD_SAMPLE_SIZE = 10_000


def compute_candidate_thresholds(
    train_df: DataFrame,
    num_rows: int,
    total_weight: float,
    positive_weight: float,
    num_bins: int,
    seed: int,
) -> list[np.ndarray]:
    """Return two sets of weighted quantiles per feature, with missing values sorted first, then last.

    ``train_df`` holds the feature columns followed by the label, in ``num_rows`` rows whose weights
    sum to ``total_weight``. Only a sample of about ``num_bins ** 2`` rows (or
    ``MIN_THRESHOLD_SAMPLE_SIZE``, if larger) is collected, however large the table is.
    """
    spark, num_bins = train_df.sparkSession, min(num_bins, num_rows)
    fraction = min(max(num_bins**2, MIN_THRESHOLD_SAMPLE_SIZE) / num_rows, 1.0)
    if fraction < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_jrdd = train_df._jdf.javaRDD().sample(False, fraction, sample_seed)
        sampled_jdf = spark._jsparkSession.createDataFrame(
            sampled_jrdd, train_df._jdf.schema()
        )
        train_df = DataFrame(sampled_jdf, spark)
    *features, labels = (column.to_numpy() for column in train_df.toArrow().columns)
    weights = np.where(labels == 1, positive_weight, 1.0)
    return [
        _compute_weighted_quantiles(
            np.where(np.isnan(values), sentinel, values),
            weights,
            fraction * total_weight,
            num_bins,
        )
        for values in features
        for sentinel in (-MISSING_VALUE_SENTINEL, MISSING_VALUE_SENTINEL)
    ]


def is_sampled(tree_seed: int, fraction: float) -> Column:
    """Return whether each row is in a tree's sample. The result depends on physical row order."""
    return rand(tree_seed + 1) < fraction


def sample_columns_per_split(
    spark: SparkSession, splits: int, total: int, size: int, tree_seed: int
) -> list[list[int]]:
    """Reservoir-sample ``size`` of ``total`` columns for each of a tree's ``splits``, in order."""
    seed_rng = spark._jvm.java.util.Random(tree_seed)
    uniform_rng = spark._jvm.org.apache.spark.mllib.random.UniformGenerator()
    reservoirs = [list(range(size)) for _ in range(splits)]
    for reservoir in reservoirs:
        uniform_rng.setSeed(seed_rng.nextLong())
        for column in range(size, total):
            replace_idx = int(uniform_rng.nextValue() * (column + 1))
            if replace_idx < size:
                reservoir[replace_idx] = column
    return reservoirs


def _compute_weighted_quantiles(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, num_bins: int
) -> np.ndarray:
    """Return midpoints between adjacent values that split ``expected_weight`` into even bins."""
    nonzero = values != 0
    distinct, inverse_indices = np.unique(values[nonzero], return_inverse=True)
    value_weights = np.bincount(inverse_indices, weights[nonzero]).astype(float)
    # Assign the remaining weight to zero, unless it is only floating-point error.
    zero_weight = expected_weight - value_weights.sum()
    if zero_weight > 100 * np.finfo(float).eps * len(inverse_indices):
        zero_idx = distinct.searchsorted(0)
        distinct = np.insert(distinct, zero_idx, 0)
        value_weights = np.insert(value_weights, zero_idx, zero_weight)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints

    thresholds = []
    target = expected_weight / num_bins
    cum_weights = value_weights.cumsum().tolist()
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            thresholds.append(midpoint)
            target += expected_weight / num_bins
    return np.array(thresholds)
