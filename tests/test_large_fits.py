"""Tests for histogram-based training, the code path for large datasets, using synthetic data."""

from __future__ import annotations

import gc
import pickle
import random
from contextlib import closing
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from duewatch.config import LABEL_COLUMN, SCORE_COLUMN
from duewatch.model import blocks, training
from duewatch.model.ensemble import load_model, save_model
from duewatch.model.scoring import with_scores
from duewatch.model.trees import SplitCondition, Leaf, Split, Tree
from tests.support import make_df, collect_dicts
from tests.test_lost_executors import simulate_executor_loss

FEATURE_NAMES = ["a", "b", "c"]
SCHEMA = f"customer_id bigint, row_no bigint, a double, b double, c double, {LABEL_COLUMN} int"
FAST_BOOSTING = replace(training.STANDARD_BOOSTING, trees=5, bins=32)


def make_noisy_rows(num_rows: int) -> list[tuple]:
    """Generate rows in which every feature affects the label and is often null or zero."""
    rng, rows = random.Random(num_rows), []
    for customer_id in range(num_rows):
        a, b, c = (
            rng.choice([None, 0.0, rng.uniform(-1, 1), rng.random()])
            for _ in FEATURE_NAMES
        )
        risk = (
            0.3 + 0.2 * (0.5 if a is None else a) - 0.15 * (b or 0) + 0.1 * abs(c or 0)
        )
        rows.append((customer_id, 1, a, b, c, int(rng.random() < risk)))
    return rows


def flatten_tree_values(tree: Tree) -> list[float]:
    if isinstance(tree, Leaf):
        return list(tree)
    node_values = [tree.condition.feature, tree.gain, tree.cover]
    return (
        node_values + flatten_tree_values(tree.left) + flatten_tree_values(tree.right)
    )


@pytest.fixture
def as_if_many(monkeypatch):
    monkeypatch.setattr(training, "MAX_MLLIB_ROWS", 0)


def test_large_dataset_is_fitted_without_mllib(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        training.GBTClassifier, "fit", lambda *_: pytest.fail("fitted by MLlib")
    )
    columns = (
        "id AS customer_id",
        "1 AS row_no",
        "id % 10 AS a",
        f"int(id % 10 > 7) AS {LABEL_COLUMN}",
    )
    cached_before = set(spark._jsc.getPersistentRDDs())
    boosting = replace(training.DEEP_BOOSTING, trees=2, row_sampling=1.0)
    model = training.fit_model(
        spark.range(600_000).selectExpr(*columns), ["a"], boosting
    )

    assert flatten_tree_values(model.trees[0])[2:] == pytest.approx(
        [840_000, -2, 480_000, 2, 360_000]
    )
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before
    save_model(spark, model, str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")) == model


@pytest.mark.parametrize("bins", [32, 256])
def test_histogram_training_matches_mllib(spark, as_if_many, bins):
    df = make_df(spark, SCHEMA, make_noisy_rows(15_000))
    boosting = replace(FAST_BOOSTING, bins=bins)
    expected = training.to_ensemble(
        spark, training.fit_classifier(df, FEATURE_NAMES, boosting), FEATURE_NAMES
    )
    model = training.fit_model(df, FEATURE_NAMES, boosting)
    for tree, expected_tree in zip(model.trees, expected.trees, strict=True):
        assert flatten_tree_values(tree) == pytest.approx(
            flatten_tree_values(expected_tree), abs=1e-6
        )
    scores, expected_scores = (
        [r[SCORE_COLUMN] for r in collect_dicts(with_scores(df, m))]
        for m in (model, expected)
    )
    assert scores == pytest.approx(expected_scores, abs=1e-9)


def test_model_is_unaffected_by_partitioning_or_executor_loss(
    spark, as_if_many, monkeypatch
):
    df = make_df(spark, SCHEMA, make_noisy_rows(6000))
    boosting = replace(FAST_BOOSTING, trees=10, depth=2)
    expected = training.fit_model(df, FEATURE_NAMES, boosting)

    original_follow = blocks.TrainingDataset.follow

    def follow_with_executor_loss(self, trees):
        original_follow(self, trees)
        if len(trees) == 7:
            simulate_executor_loss(spark)

    monkeypatch.setattr(blocks.TrainingDataset, "follow", follow_with_executor_loss)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    overrides = {
        "ROWS_PER_BLOCK": 700,
        "TREES_PER_UPDATE": 2,
        "TREES_PER_LOAD": 4,
        "TREES_PER_DRAW": 8,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(blocks, name, value)
    assert training.fit_model(df.repartition(5), FEATURE_NAMES, boosting) == expected


def test_each_tree_in_large_ensemble_uses_its_own_row_sample(spark):
    training_df = spark.range(0, 200, 1, 2).selectExpr(
        "double(id) AS a", f"0 AS {LABEL_COLUMN}"
    )
    sample_masks = [col("a") < tree_index for tree_index in range(70)]
    with closing(
        blocks.TrainingDataset(training_df, 200, [np.array([50.0])], sample_masks)
    ) as dataset:
        for tree_index in range(len(sample_masks)):
            dataset.follow([Leaf(0.0, 1.0)] * tree_index)
            if tree_index in (9, 63, 64, 69):
                counts, _ = dataset.histograms(Leaf(0, 0), 1)[0]
                assert counts.sum() == tree_index


def test_null_features_and_empty_samples_produce_valid_probabilities(spark, as_if_many):
    df = make_df(spark, SCHEMA, [(1, 1, None, None, 0.0, 0), (1, 2, None, 1.0, 0.0, 1)])
    model = training.fit_model(
        df, FEATURE_NAMES, replace(FAST_BOOSTING, trees=8, row_sampling=0.3)
    )
    assert all(
        0 < row[SCORE_COLUMN] < 1 for row in collect_dicts(with_scores(df, model))
    )


def test_sparse_storage_omits_most_frequent_feature_value(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    columns = [
        f"double(if(id % 10 = 0, id % 7 + 1, 0)) AS f{index}" for index in range(20)
    ]
    training_df = spark.range(0, 50_000, 1, 1).selectExpr(
        *columns, f"int(id % 3 = 0) AS {LABEL_COLUMN}"
    )
    bin_edges = [np.arange(8) + 0.5] * len(columns)
    with closing(
        blocks.TrainingDataset(training_df, 50_000, bin_edges, [lit(True)])
    ) as dataset:
        dataset.follow([])
        counts, _ = dataset.histograms(Leaf(0, 0), 1)[0]
        assert counts[:, :, 1].tolist() == [[30_000] * 20, [15_000] * 20]
        routing_tree = Split(SplitCondition(0, 2, True), 0, 0, Leaf(1, 0), Leaf(0, 0))
        assert dataset.histograms(routing_tree, 2)[:, 0, :, 0].sum(
            axis=(1, 2)
        ).tolist() == [5_000, 45_000]
        assert len(pickle.dumps(dataset._cached.collect())) < 12 * 50_000


def test_grouping_similar_rows_into_blocks_does_not_change_model(
    spark, as_if_many, monkeypatch
):
    df = make_df(spark, SCHEMA, make_noisy_rows(6000))
    boosting = replace(FAST_BOOSTING, depth=4)
    expected = training.fit_model(df, FEATURE_NAMES, boosting)
    monkeypatch.setattr(blocks, "MIN_ROWS_OF_A_KIND", 10)
    monkeypatch.setattr(blocks, "BLOCKS_PER_SORT", 2)
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 500)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    assert training.fit_model(df, FEATURE_NAMES, boosting) == expected


def test_histogram_pass_leaves_few_gc_tracked_objects_on_worker(spark):
    compute_histograms = blocks._compute_partition_histograms

    def count_gc_tracked_objects(_):
        list(compute_histograms(None, Leaf(0, 0), (1, 1, 2), 1.0, iter(())))
        return len(gc.get_objects())

    assert (
        spark.sparkContext.parallelize([0], 1).map(count_gc_tracked_objects).sum()
        < 21_000
    )
