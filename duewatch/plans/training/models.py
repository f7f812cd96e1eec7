"""PAR30 model training. Reports are written to ``<output_dir>/reports`` and each AUC is logged."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from duewatch.config import (
    AS_OF,
    BATCH_POLICY,
    EXPORT_POLICY,
    LABEL_COLUMN,
    SCORE_COLUMN,
    DEFAULT_SPLITS,
    Policy,
    Splits,
)
from duewatch.functions.dates import is_in_or_before_month, is_in_months
from duewatch.model.ensemble import (
    ModelError,
    TreeEnsemble,
    load_model,
    validate_overwrite_path,
    save_model,
)
from duewatch.model.scoring import error_history, with_scores
from duewatch.model.training import STANDARD_BOOSTING, Boosting, fit_model
from duewatch.months import MonthLike, MonthRange, get_previous_month, shift_month
from duewatch.operators.accounts import ACCOUNT_KEY, get_eligible_accounts
from duewatch.operators.features import FEATURES, ROW_KEY, build_feature_history
from duewatch.operators.metrics import compute_exact_auc
from duewatch.operators.ordering import ROW_NO, first_row_per_key
from duewatch.operators.predictions import with_account_details, with_due_dates
from duewatch.operators.splits import filter_by_split, split_by_time
from duewatch.plans.scoring.exports import ACCOUNT_DETAIL_COLUMNS
from duewatch.plans.training.datasets import load_labelled_features
from duewatch.session import map_concurrently
from duewatch.sources.files import export_csv, export_reports
from duewatch.sources.tables import read_sources
from duewatch.workspace import join_path, materialize, new_output_dir

log = logging.getLogger(__name__)

FOLD_MONTHS = 3


def fit_and_save(
    split_df: DataFrame, features: Sequence[str], boosting: Boosting, model_path: str
) -> TreeEnsemble:
    """Fit on the train split, save, and return the reloaded model so evaluation uses the saved copy."""
    spark = split_df.sparkSession
    validate_overwrite_path(spark, model_path)
    fitted_model = fit_model(filter_by_split(split_df, "train"), features, boosting)
    save_model(spark, fitted_model, model_path)
    reloaded_model = load_model(spark, model_path)
    if reloaded_model != fitted_model:
        raise ModelError(
            f"the model read back from {model_path} is not the one that was saved"
        )
    log.info("saved the model to %s", model_path)
    return reloaded_model


def report_quality(
    scored_df: DataFrame,
    group_column: str,
    output_dir: str,
    extra_reports: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write and log the ROC AUC per value of ``group_column``, and write any extra reports."""
    reports = {
        "roc_auc": compute_exact_auc(scored_df, [group_column]),
        **(extra_reports or {}),
    }
    exported_reports = export_reports(scored_df.sparkSession, reports, output_dir)
    for row in exported_reports["roc_auc"].collect():
        log.info("ROC AUC for %s: %s", row[group_column], row.auc)


def train_par30_model(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    model_path: str | None = None,
    output_dir: str | None = None,
    policy: Policy = BATCH_POLICY,
    splits: Splits = DEFAULT_SPLITS,
    boosting: Boosting = STANDARD_BOOSTING,
) -> DataFrame:
    """Train and save the monthly batch model, and evaluate it on the out-of-time validation split.

    The model is saved to ``model_path``, by default ``<output_dir>/model``. Reports the validation
    AUC and the error after each boosting iteration. Returns the scored validation rows.
    """
    output_dir = output_dir or new_output_dir(spark, "training")
    split_df = split_by_time(
        load_labelled_features(spark, data_dir, as_of, policy), splits
    )
    model = fit_and_save(
        split_df, FEATURES, boosting, model_path or join_path(output_dir, "model")
    )

    validation_df = materialize(filter_by_split(split_df, "validation"))
    scored_df = with_scores(validation_df, model)
    extra_reports = {"error_history": error_history(validation_df, model)}
    report_quality(scored_df, "dataset", output_dir, extra_reports)
    return scored_df.select(*ROW_KEY, "month", LABEL_COLUMN, SCORE_COLUMN)


def train_and_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    predict: bool = True,
    model_path: str | None = None,
    output_dir: str | None = None,
    policy: Policy = EXPORT_POLICY,
    splits: Splits = DEFAULT_SPLITS,
    boosting: Boosting = STANDARD_BOOSTING,
) -> DataFrame:
    """Train and save a model and export its predictions as CSV, building the features only once.

    The feature history is not truncated; ``as_of`` only selects the row to score. The due date
    comes from the scored account. Returns the exported rows, or the scored validation rows if
    ``predict`` is false.
    """
    output_dir = output_dir or new_output_dir(spark, "training")
    sources = read_sources(spark, data_dir)
    history_df = build_feature_history(sources, policy, as_of=None)
    history_df = materialize(
        history_df.select(*ROW_KEY, "month", *FEATURES, LABEL_COLUMN)
    )
    split_df = split_by_time(history_df, splits)
    model = fit_and_save(
        split_df, FEATURES, boosting, model_path or join_path(output_dir, "model")
    )
    validation_df = with_scores(filter_by_split(split_df, "validation"), model)
    report_quality(validation_df, "dataset", output_dir)
    if not predict:
        return validation_df.select(*ROW_KEY, "month", LABEL_COLUMN, SCORE_COLUMN)

    accounts_df = get_eligible_accounts(sources.accounts, policy)
    latest_df = first_row_per_key(
        history_df.filter(is_in_or_before_month("month", as_of)),
        ["customer_id"],
        [desc(ROW_NO)],
    )
    schedule_df = sources.credit.join(accounts_df, ACCOUNT_KEY, "left_semi")
    with_due_dates_df = with_due_dates(
        latest_df.join(accounts_df, "customer_id", "left_semi"), schedule_df, as_of
    )
    enriched_df = with_account_details(
        with_due_dates_df, accounts_df, *ACCOUNT_DETAIL_COLUMNS
    )
    predictions_df = with_scores(enriched_df, model, policy.bands).select(
        "customer_id",
        *ACCOUNT_DETAIL_COLUMNS,
        "prediction_month",
        "expected_date",
        SCORE_COLUMN,
        "risk_segment",
    )
    return export_csv(predictions_df, join_path(output_dir, "predictions.csv"))


def walk_forward_retraining(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    folds: int = 2,
    output_dir: str | None = None,
    policy: Policy = BATCH_POLICY,
    splits: Splits = DEFAULT_SPLITS,
    boosting: Boosting = STANDARD_BOOSTING,
) -> DataFrame:
    """Backtest quarterly retraining, to check whether it would outperform a static model.

    The first fold starts with the validation period and each subsequent fold a quarter later. Each
    fold trains on an expanding window that ends the month before its start, then scores its own
    three months. Folds are trained concurrently.
    """
    labelled_df = materialize(load_labelled_features(spark, data_dir, as_of, policy))

    def score_fold(fold_start: date) -> DataFrame:
        train_months = MonthRange(splits.train.first, get_previous_month(fold_start))
        test_months = MonthRange(fold_start, shift_month(fold_start, FOLD_MONTHS - 1))
        model = fit_model(
            labelled_df.filter(is_in_months("month", train_months)), FEATURES, boosting
        )
        scored_df = with_scores(
            labelled_df.filter(is_in_months("month", test_months)), model
        )
        return scored_df.select(
            *ROW_KEY,
            lit(fold_start).alias("fold_start"),
            "month",
            LABEL_COLUMN,
            SCORE_COLUMN,
        )

    fold_starts = [
        shift_month(splits.validation.first, FOLD_MONTHS * fold)
        for fold in range(folds)
    ]
    scored_df = reduce(
        DataFrame.unionByName, map_concurrently(spark, score_fold, fold_starts)
    )
    report_quality(
        scored_df, "fold_start", output_dir or new_output_dir(spark, "walk-forward")
    )
    return scored_df
