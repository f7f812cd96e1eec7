"""Performance evaluation and feature importance for a saved model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col

from duewatch.config import (
    AS_OF,
    BATCH_POLICY,
    LABEL_COLUMN,
    RESEARCH_POLICY,
    SCORE_COLUMN,
    DEFAULT_SPLITS,
    Policy,
    Splits,
)
from duewatch.functions.dates import is_in_or_before_month
from duewatch.model.ensemble import TreeEnsemble, read_nodes
from duewatch.model.rankings import (
    rank_by_contribution,
    aggregate_split_gains,
    top_features_by_gain,
)
from duewatch.model.scoring import error_history, with_scores
from duewatch.model.shapley import compute_contributions
from duewatch.months import MonthLike
from duewatch.operators.features import ROW_KEY, build_monthly_feature_snapshots
from duewatch.operators.metrics import build_scorecard
from duewatch.operators.outcomes import PREDICTION_KEY
from duewatch.operators.research import TREND_FEATURE
from duewatch.operators.splits import filter_labelled, filter_by_split, split_by_time
from duewatch.plans.evaluation.outcomes import read_cases
from duewatch.plans.locations import saved_model
from duewatch.plans.research.inputs import research_features
from duewatch.plans.training.datasets import load_labelled_features
from duewatch.sources.schemas import MODEL_TREES
from duewatch.sources.tables import read_sources, table_path
from duewatch.workspace import materialize


def saved_model_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    model_path: str | None = None,
    policy: Policy = BATCH_POLICY,
) -> DataFrame:
    """Backtest the saved model, returning AUC, mean score and capture rate for each past month."""
    model = saved_model(spark, data_dir, model_path)
    scored = with_scores(
        _load_labelled_history(spark, data_dir, model, as_of, policy), model
    )
    return build_scorecard(scored, "month", policy.bands)


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    policy: Policy = BATCH_POLICY,
    splits: Splits = DEFAULT_SPLITS,
) -> DataFrame:
    """Compare a saved model with the stored predictions on the test split.

    Only customer-months that have both scores and an observed outcome are evaluated.
    """
    snapshots = build_monthly_feature_snapshots(
        read_sources(spark, data_dir), policy, splits.test
    )
    test_features = snapshots.withColumn("prediction_month", add_months("as_of", 1))
    issued_scores = read_cases(spark, data_dir, splits, "test").withColumnRenamed(
        SCORE_COLUMN, "issued"
    )
    model = saved_model(spark, data_dir, model_path)
    scored = with_scores(test_features.join(issued_scores, PREDICTION_KEY), model)
    unpivoted = scored.unpivot(
        LABEL_COLUMN,
        ["issued", col(SCORE_COLUMN).alias("saved_model")],
        "scores",
        SCORE_COLUMN,
    )
    return build_scorecard(unpivoted, "scores", policy.bands)


def evaluation_history(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    model_path: str | None = None,
    policy: Policy = BATCH_POLICY,
    splits: Splits = DEFAULT_SPLITS,
) -> DataFrame:
    """Compute train and validation error after each tree, to show where the error plateaus."""
    model = saved_model(spark, data_dir, model_path)
    split_rows = split_by_time(
        _load_labelled_history(spark, data_dir, model, as_of, policy), splits
    )
    return error_history(filter_by_split(split_rows, "train", "validation"), model)


def gain_importance(
    spark: SparkSession, data_dir: str, *, top: int = 20, model_path: str | None = None
) -> DataFrame:
    """Return the ``top`` features by average split gain (training loss reduction)."""
    return top_features_by_gain(_load_split_gains(spark, data_dir, model_path), top)


def shap_values(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    model_path: str | None = None,
    policy: Policy = BATCH_POLICY,
    splits: Splits = DEFAULT_SPLITS,
) -> DataFrame:
    """Compute SHAP values for each test row, in log-odds relative to the training average."""
    model = saved_model(spark, data_dir, model_path)
    history = _load_labelled_history(spark, data_dir, model, as_of, policy)
    return compute_contributions(
        filter_by_split(split_by_time(history, splits), "test"), model, ROW_KEY
    )


def shap_values_background(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    model_path: str | None = None,
    policy: Policy = BATCH_POLICY,
    splits: Splits = DEFAULT_SPLITS,
) -> DataFrame:
    """Compute SHAP values for each test row, using the test split as the background dataset."""
    model = saved_model(spark, data_dir, model_path)
    split_rows = split_by_time(
        _load_labelled_history(spark, data_dir, model, as_of, policy), splits
    )
    test_rows = materialize(filter_by_split(split_rows, "test"))
    return compute_contributions(test_rows, model, ROW_KEY, background=test_rows).drop(
        "feature_value"
    )


def compare_importances(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    model_path: str | None = None,
    policy: Policy = BATCH_POLICY,
    splits: Splits = DEFAULT_SPLITS,
) -> DataFrame:
    """Compare each feature's SHAP importance on the test split with its training gain."""
    contributions = shap_values_background(
        spark,
        data_dir,
        as_of=as_of,
        model_path=model_path,
        policy=policy,
        splits=splits,
    )
    return rank_by_contribution(
        contributions, _load_split_gains(spark, data_dir, model_path)
    )


def _load_labelled_history(
    spark: SparkSession,
    data_dir: str,
    model: TreeEnsemble,
    as_of: MonthLike,
    policy: Policy,
) -> DataFrame:
    """Load the labelled features the model expects.

    Only the research feature set includes the trend feature, and it also rescales the others.
    """
    if TREND_FEATURE not in model.features:
        return load_labelled_features(spark, data_dir, as_of, policy)
    history = research_features(
        spark, data_dir, policy=replace(RESEARCH_POLICY, region=policy.region)
    )
    return filter_labelled(history).filter(is_in_or_before_month("month", as_of))


def _load_split_gains(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> DataFrame:
    return aggregate_split_gains(
        read_nodes(spark, model_path or table_path(data_dir, MODEL_TREES))
    )
