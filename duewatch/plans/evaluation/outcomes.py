"""Evaluate stored predictions against observed outcomes.

A *case* is a customer's final score for a month in which they had an instalment due, labelled by
whether any of those instalments reached PAR30. As in training, ``splits`` refers to feature months,
so each split's prediction months are one month later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, bool_or, col, count, lit

from duewatch.config import (
    DEFAULT_RISK_BANDS,
    CLASS_THRESHOLD,
    LABEL_COLUMN,
    SCORE_COLUMN,
    DEFAULT_SPLITS,
    RiskBands,
    Splits,
)
from duewatch.functions.dates import is_in_months
from duewatch.functions.risk import is_contacted, predicted_class, risk_segment
from duewatch.months import MonthLike, MonthRange
from duewatch.operators import calibration, metrics
from duewatch.operators.cleaning import drop_null_rows
from duewatch.operators.outcomes import PREDICTION_KEY, join_outcomes
from duewatch.operators.quantiles import add_risk_deciles
from duewatch.operators.splits import assign_split, filter_by_split
from duewatch.plans.locations import read_stored_predictions
from duewatch.sources.schemas import CREDIT_HISTORY
from duewatch.sources.tables import read_table
from duewatch.workspace import materialize


def read_cases(
    spark: SparkSession,
    data_dir: str,
    splits: Splits,
    first_split: str = "train",
    last_split: str = "test",
) -> DataFrame:
    """Read the cases from ``first_split`` through ``last_split`` without scanning other months."""
    prediction_splits = splits.shifted(1)
    months = MonthRange(
        prediction_splits.by_name[first_split].first,
        prediction_splits.by_name[last_split].last,
    )
    credit = read_table(spark, data_dir, CREDIT_HISTORY)
    cases = join_outcomes(read_stored_predictions(spark, data_dir), credit, months)
    dataset = assign_split("prediction_month", prediction_splits).alias("dataset")
    return drop_null_rows(
        cases.select(*PREDICTION_KEY, dataset, SCORE_COLUMN, LABEL_COLUMN), "dataset"
    )


def scored_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    splits: Splits = DEFAULT_SPLITS,
    bands: RiskBands = DEFAULT_RISK_BANDS,
) -> DataFrame:
    """Return the base table for the reports: each case's segment, predicted class and label."""
    return read_cases(spark, data_dir, splits).select(
        *PREDICTION_KEY,
        "dataset",
        SCORE_COLUMN,
        risk_segment(col(SCORE_COLUMN), bands).alias("risk_segment"),
        predicted_class(col(SCORE_COLUMN)).alias("predicted_class"),
        LABEL_COLUMN,
    )


def roc_auc(
    spark: SparkSession, data_dir: str, *, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Compute the exact ROC AUC per split, a threshold-independent measure of ranking quality."""
    return metrics.compute_exact_auc(read_cases(spark, data_dir, splits), ["dataset"])


def classification_report(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = CLASS_THRESHOLD,
    splits: Splits = DEFAULT_SPLITS,
) -> DataFrame:
    """Compute precision, recall and F1 at ``threshold`` for the validation and test splits."""
    holdout_cases = read_cases(spark, data_dir, splits, "validation", "test")
    return metrics.build_classification_report(holdout_cases, ["dataset"], threshold)


def segment_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    splits: Splits = DEFAULT_SPLITS,
    bands: RiskBands = DEFAULT_RISK_BANDS,
) -> DataFrame:
    """Compute each segment's size and default rate per split, to validate the band thresholds."""
    cases = scored_outcomes(spark, data_dir, splits=splits, bands=bands)
    return metrics.compute_default_rates(cases, "dataset", "risk_segment")


def risk_deciles(
    spark: SparkSession, data_dir: str, *, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Assign each case its exact risk decile across all splits. Tied scores share a decile."""
    return _read_cases_with_deciles(spark, data_dir, splits).drop(LABEL_COLUMN)


def decile_summary(
    spark: SparkSession, data_dir: str, *, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Compare the mean score with the actual default rate per decile to show overprediction."""
    return metrics.build_decile_table(_read_cases_with_deciles(spark, data_dir, splits))


def risk_ranking_curve(
    spark: SparkSession, data_dir: str, *, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Compute default rates by split and decile. Diverging curves suggest overfitting or drift."""
    cases = _read_cases_with_deciles(spark, data_dir, splits)
    return metrics.compute_default_rates(cases, "dataset", "risk_decile")


def cumulative_gains(
    spark: SparkSession, data_dir: str, *, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Compute the cumulative share of test split defaults captured, in descending score order."""
    return metrics.compute_gains_curve(
        read_cases(spark, data_dir, splits, "test"), PREDICTION_KEY
    )


def outreach_quadrants(
    spark: SparkSession,
    data_dir: str,
    *,
    splits: Splits = DEFAULT_SPLITS,
    bands: RiskBands = DEFAULT_RISK_BANDS,
) -> DataFrame:
    """Summarise test split outreach as a confusion matrix of contacted versus defaulted."""
    cases = read_cases(spark, data_dir, splits, "test")
    return metrics.summarise_outreach_groups(cases, "prediction_month", bands)


def capture_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    splits: Splits = DEFAULT_SPLITS,
    bands: RiskBands = DEFAULT_RISK_BANDS,
) -> DataFrame:
    """Compute the primary metric: the share of test split defaults that outreach would reach."""
    return metrics.summarise_default_capture(
        read_cases(spark, data_dir, splits, "test"), bands
    )


def missed_defaults(
    spark: SparkSession,
    data_dir: str,
    *,
    month: MonthLike | None = None,
    splits: Splits = DEFAULT_SPLITS,
    bands: RiskBands = DEFAULT_RISK_BANDS,
) -> DataFrame:
    """Return all cases of customers who defaulted while rated Low, for false negative analysis.

    ``month`` is the prediction month to analyse and defaults to the first of the test split.
    """
    target_month = MonthRange.of(month or splits.shifted(1).test.first)
    is_false_negative = (
        is_in_months("prediction_month", target_month)
        & ~is_contacted(col(SCORE_COLUMN), bands)
        & (col(LABEL_COLUMN) == 1)
    )
    # A customer has at most one case per month, so the window partitions are small.
    was_missed = bool_or(is_false_negative).over(Window.partitionBy("customer_id"))
    return (
        scored_outcomes(spark, data_dir, splits=splits, bands=bands)
        .withColumn("was_missed", was_missed)
        .filter("was_missed")
        .select(*PREDICTION_KEY, SCORE_COLUMN, "risk_segment", LABEL_COLUMN)
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, *, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Compute outreach volume and defaults captured at thresholds 1% apart, to tune the bands."""
    cases = read_cases(spark, data_dir, splits, "validation", "validation")
    return metrics.compute_reach_by_threshold(cases)


def score_calibration(
    spark: SparkSession, data_dir: str, *, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Fit Platt scaling on the validation split to map scores to default probabilities."""
    cases = read_cases(spark, data_dir, splits, "validation", "validation")
    counts = calibration.count_outcomes_by_score(cases)
    return calibration.summarise_calibration(
        counts, calibration.fit_platt_scaler(counts)
    )


def calibration_check(
    spark: SparkSession,
    data_dir: str,
    *,
    splits: Splits = DEFAULT_SPLITS,
    bands: RiskBands = DEFAULT_RISK_BANDS,
) -> DataFrame:
    """Fit Platt scaling on the validation split and evaluate it per segment on the test split.

    ``avg_calibrated`` should be close to the actual rate. It is null if no scaler can be fitted.
    """
    holdout_cases = materialize(
        read_cases(spark, data_dir, splits, "validation", "test")
    )
    counts = calibration.count_outcomes_by_score(
        filter_by_split(holdout_cases, "validation")
    )
    scaler = calibration.fit_platt_scaler(counts)
    score = col(SCORE_COLUMN)
    calibrated_score = scaler.apply(score) if scaler else lit(None).cast("double")
    by_segment = filter_by_split(holdout_cases, "test").groupBy(
        risk_segment(score, bands).alias("risk_segment")
    )
    return by_segment.agg(
        count("*").alias("row_count"),
        avg(score).alias("avg_probability"),
        avg(calibrated_score).alias("avg_calibrated"),
        avg(LABEL_COLUMN).alias("actual_default_rate"),
    )


def _read_cases_with_deciles(
    spark: SparkSession, data_dir: str, splits: Splits
) -> DataFrame:
    return add_risk_deciles(materialize(read_cases(spark, data_dir, splits)))
