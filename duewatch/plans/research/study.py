"""Research study modelling jobs. Each model is saved to ``<output_dir>/model`` beside its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from duewatch.config import (
    AS_OF,
    LABEL_COLUMN,
    RESEARCH_POLICY,
    SCORE_COLUMN,
    DEFAULT_SPLITS,
    Policy,
    Splits,
)
from duewatch.functions.risk import is_contacted
from duewatch.functions.values import recode
from duewatch.model.ensemble import load_model, read_nodes
from duewatch.model.rankings import (
    rank_by_contribution,
    aggregate_split_gains,
    top_features_by_gain,
)
from duewatch.model.scoring import error_history, with_scores
from duewatch.model.shapley import (
    compute_contributions,
    explode_contributions,
    with_contributions,
)
from duewatch.model.training import DEEP_BOOSTING, STANDARD_BOOSTING, Boosting
from duewatch.months import MonthLike
from duewatch.operators import metrics
from duewatch.operators.features import ROW_KEY
from duewatch.operators.ordering import ROW_NO, first_row_per_key
from duewatch.operators.panel import MONTH_KEY
from duewatch.operators.quantiles import add_risk_deciles
from duewatch.operators.research import MODEL_FEATURES
from duewatch.operators.splits import filter_by_split, split_by_time
from duewatch.plans.research.inputs import forecast_population, research_features
from duewatch.plans.training.models import fit_and_save, report_quality
from duewatch.sources.files import export_reports
from duewatch.workspace import join_path, materialize, new_output_dir


def research_model_study(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = RESEARCH_POLICY,
    splits: Splits = DEFAULT_SPLITS,
    boosting: Boosting = STANDARD_BOOSTING,
) -> DataFrame:
    """Train and evaluate a model on the tenure-normalised features.

    Reports error per boosting round, AUC, precision and recall, default rates by segment and decile
    and, for the test split, gains, outreach groups and capture rate. Returns all scored rows.
    """
    output_dir = output_dir or new_output_dir(spark, "study")
    dataset = split_by_time(_load_research_rows(spark, data_dir, policy), splits)
    model = fit_and_save(
        dataset, MODEL_FEATURES, boosting, join_path(output_dir, "model")
    )
    columns = [*ROW_KEY, "month", "dataset", LABEL_COLUMN, SCORE_COLUMN, "risk_segment"]
    scored = add_risk_deciles(
        materialize(with_scores(dataset, model, policy.bands).select(*columns))
    )

    # Most reports use only the holdout months, so materialize them to avoid rescanning training rows.
    holdout = materialize(filter_by_split(scored, "validation", "test"))
    test = filter_by_split(holdout, "test")
    reports = {
        "error_history": error_history(
            filter_by_split(dataset, "train", "validation"), model
        ),
        "classification": metrics.build_classification_report(holdout, ["dataset"]),
        "segments": metrics.compute_default_rates(scored, "dataset", "risk_segment"),
        "deciles": metrics.build_decile_table(scored),
        "ranking_curve": metrics.compute_default_rates(
            scored, "dataset", "risk_decile"
        ),
        "gains": metrics.compute_gains_curve(test, ROW_KEY),
        "outreach": metrics.summarise_outreach_groups(test, "month", policy.bands),
        "capture_rate": metrics.summarise_default_capture(test, policy.bands),
    }
    report_quality(holdout, "dataset", output_dir, reports)
    return scored


def research_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    model_path: str | None = None,
    output_dir: str | None = None,
    policy: Policy = RESEARCH_POLICY,
    splits: Splits = DEFAULT_SPLITS,
    boosting: Boosting = STANDARD_BOOSTING,
) -> DataFrame:
    """Forecast next month's risk with the research model, training it unless ``model_path`` is set.

    Each customer is scored on the first row of their latest month. Reports customer counts per
    segment and the contact list.
    """
    output_dir = output_dir or new_output_dir(spark, "forecast")
    history = _load_research_rows(spark, data_dir, policy)
    if model_path:
        model = load_model(spark, model_path)
    else:
        dataset = split_by_time(history, splits)
        model = fit_and_save(
            dataset, MODEL_FEATURES, boosting, join_path(output_dir, "model")
        )

    population = forecast_population(spark, data_dir, as_of=as_of, policy=policy)
    latest = first_row_per_key(
        history.join(population, MONTH_KEY, "left_semi"), ["customer_id"], [ROW_NO]
    )
    forecast = materialize(
        with_scores(latest, model, policy.bands).select(
            *MONTH_KEY,
            ROW_NO,
            col(SCORE_COLUMN).alias("risk_score"),
            "risk_segment",
            is_contacted(col(SCORE_COLUMN), policy.bands).alias("reach_out"),
        )
    )
    reports = {
        "segments": forecast.groupBy("risk_segment").agg(count("*").alias("customers")),
        "contact_list": forecast.filter("reach_out"),
    }
    export_reports(spark, reports, output_dir)
    return forecast


def train_deep_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: Policy = RESEARCH_POLICY,
    splits: Splits = DEFAULT_SPLITS,
    boosting: Boosting = DEEP_BOOSTING,
) -> DataFrame:
    """Train with twice as many trees and greater depth to check if the standard model underfits.

    Reports the validation and test AUC and returns the scored rows of both splits.
    """
    output_dir = output_dir or new_output_dir(spark, "deep-model")
    dataset = split_by_time(_load_research_rows(spark, data_dir, policy), splits)
    model = fit_and_save(
        dataset, MODEL_FEATURES, boosting, join_path(output_dir, "model")
    )
    holdout = with_scores(filter_by_split(dataset, "validation", "test"), model)
    scored = materialize(
        holdout.select(*ROW_KEY, "dataset", LABEL_COLUMN, SCORE_COLUMN)
    )
    report_quality(scored, "dataset", output_dir)
    return scored


def explain_research_model(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 20,
    model_path: str | None = None,
    output_dir: str | None = None,
    policy: Policy = RESEARCH_POLICY,
    splits: Splits = DEFAULT_SPLITS,
    boosting: Boosting = STANDARD_BOOSTING,
) -> DataFrame:
    """Explain the research model on the test split, training it unless ``model_path`` is set.

    Each row and feature gets two signed SHAP contributions to the row's ``margin``: one relative to
    the training average and one using the test rows as the background dataset. Reports the ``top``
    features by split gain, and all features by their mean background contribution.
    """
    output_dir = output_dir or new_output_dir(spark, "explanation")
    dataset = split_by_time(_load_research_rows(spark, data_dir, policy), splits)
    if model_path:
        model = load_model(spark, model_path)
    else:
        model_path = join_path(output_dir, "model")
        model = fit_and_save(dataset, MODEL_FEATURES, boosting, model_path)

    test = filter_by_split(dataset, "test")
    background_shap = materialize(with_contributions(test, model, background=test))
    gains = materialize(aggregate_split_gains(read_nodes(spark, model_path)))
    reports = {
        "gain_importance": top_features_by_gain(gains, top),
        "importances": rank_by_contribution(
            explode_contributions(background_shap, model, ROW_KEY), gains
        ),
    }
    export_reports(spark, reports, output_dir)

    gain_by_feature = dict.fromkeys(model.features, 0.0) | dict(
        gains.select("feature", "gain").collect()
    )
    column_renames = {
        name: f"background_{name}" for name in ("contribution", "base_value")
    }
    scored = with_scores(background_shap.withColumnsRenamed(column_renames), model)
    feature_index = recode(
        col("feature"), {name: i for i, name in enumerate(model.features)}
    )
    return (
        compute_contributions(
            scored, model, [*ROW_KEY, "margin", *column_renames.values()]
        )
        .select(
            *ROW_KEY,
            "feature",
            "feature_value",
            "margin",
            *column_renames,
            *column_renames.values(),
        )
        .withColumn(
            "background_contribution", col("background_contribution")[feature_index]
        )
        .withColumn("gain", recode(col("feature"), gain_by_feature))
    )


def _load_research_rows(
    spark: SparkSession, data_dir: str, policy: Policy
) -> DataFrame:
    history = research_features(spark, data_dir, policy=policy)
    return materialize(history.select(*ROW_KEY, "month", *MODEL_FEATURES, LABEL_COLUMN))
