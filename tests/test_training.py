"""Tests for model training and the jobs that use it. A few trees are enough to exercise every step."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date
from math import exp
from statistics import fmean

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import vector_to_array

from duewatch import plans
from duewatch.config import LABEL_COLUMN, SCORE_COLUMN
from duewatch.model import training
from duewatch.model.ensemble import ModelError, load_model
from duewatch.model.scoring import with_scores
from duewatch.operators.features import FEATURES
from duewatch.operators.research import MODEL_FEATURES
from duewatch.plans.definitions import render_sql_definition
from duewatch.session import SHUFFLE_PARTITIONS, override_settings, map_concurrently
from tests.support import (
    assert_same_rows,
    make_df,
    pairwise_auc,
    collect_dicts,
    run_sql,
    get_sample_data_dir,
)

FAST_BOOSTING = replace(training.STANDARD_BOOSTING, trees=6)
SCHEMA = f"customer_id bigint, row_no bigint, a double, b double, {LABEL_COLUMN} int"
JOBS = {
    "train_par30_model": FAST_BOOSTING,
    "train_and_predict": FAST_BOOSTING,
    "walk_forward_retraining": FAST_BOOSTING,
    "research_model_study": FAST_BOOSTING,
    "research_forecast": FAST_BOOSTING,
    "explain_research_model": FAST_BOOSTING,
    "train_deep_model": replace(training.DEEP_BOOSTING, trees=6),
}


def make_rows_with_signal(num_rows: int, seed: int) -> list[tuple]:
    """Generate rows where default risk rises with a high or null ``a`` and, more weakly, a high non-null ``b``."""
    rng = random.Random(seed)
    rows = []
    for customer_id in range(num_rows):
        a, b = (rng.choice([None, *map(float, range(6))]) for _ in range(2))
        risk = 0.02 + 0.7 * (a is None or a >= 4) + 0.25 * (b is not None and b >= 3)
        rows.append((customer_id, 1, a, b, int(rng.random() < risk)))
    return rows


@pytest.fixture(scope="module")
def fitted(spark):
    classifier = training.fit_classifier(
        make_df(spark, SCHEMA, make_rows_with_signal(2000, 1)),
        ["a", "b"],
        FAST_BOOSTING,
    )
    return classifier, training.to_ensemble(spark, classifier, ["a", "b"])


def test_converted_model_scores_match_mllib(spark, fitted):
    classifier, model = fitted
    threshold_rows = [
        (0, 0, a / 2, b / 2, 0) for a in range(-1, 12) for b in range(-1, 12)
    ]
    scored_df = with_scores(
        make_df(spark, SCHEMA, make_rows_with_signal(200, 2) + threshold_rows), model
    )
    comparison_df = classifier.transform(
        training.with_feature_vector(scored_df, ["a", "b"])
    )
    for ensemble_score, mllib_score in comparison_df.select(
        SCORE_COLUMN, vector_to_array("probability")[1]
    ).collect():
        assert ensemble_score == pytest.approx(mllib_score, abs=1e-12)


def test_model_learns_split_direction_for_missing_values(spark, fitted):
    holdout_rows = collect_dicts(
        with_scores(make_df(spark, SCHEMA, make_rows_with_signal(1000, 3)), fitted[1])
    )
    scores = {(row["a"], row["b"]): row[SCORE_COLUMN] for row in holdout_rows}
    assert (
        pairwise_auc((row[SCORE_COLUMN], row[LABEL_COLUMN]) for row in holdout_rows)
        > 0.87
    )
    assert scores[None, 0] > 0.6 > scores[1, 0]
    assert scores[1, None] < scores[1, 5]


def test_training_is_independent_of_row_order_and_partitioning(spark, fitted):
    reordered_df = make_df(
        spark, SCHEMA, make_rows_with_signal(2000, 1)[::-1]
    ).repartition(5)
    assert training.fit_model(reordered_df, ["a", "b"], FAST_BOOSTING) == fitted[1]


def test_training_is_independent_of_core_count(spark, monkeypatch):
    df = make_df(spark, SCHEMA, make_rows_with_signal(30_000, 4))
    models = []
    for cores in (2, 7):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with override_settings(spark, {SHUFFLE_PARTITIONS: str(cores)}):
            models.append(
                training.fit_model(df.repartition(cores), ["a", "b"], FAST_BOOSTING)
            )
    assert models[0] == models[1]


@pytest.mark.parametrize("features", [FEATURES, MODEL_FEATURES])
def test_feature_is_sampled_at_80_percent_of_splits(features):
    rng = random.Random(0)
    columns = [*features, *features]
    subset_size = training.columns_per_split(len(features), 0.8)
    inclusion_rate = fmean(
        features[0] in rng.sample(columns, subset_size) for _ in range(20_000)
    )
    assert inclusion_rate == pytest.approx(0.8, abs=0.015)


def test_classifier_receives_standard_hyperparameters_and_class_weight(
    spark, monkeypatch
):
    monkeypatch.setattr(
        training.GBTClassifier, "fit", lambda self, train_df: (self, train_df)
    )
    df = make_df(spark, SCHEMA, [(n, 1, 1.0, 1.0, int(n < 200)) for n in range(1000)])
    df = df.withColumns(dict.fromkeys(FEATURES, df.a))
    classifier, train_df = training.fit_classifier(
        df, FEATURES, training.STANDARD_BOOSTING
    )

    assert dict(train_df.select("label", "weight").distinct().collect()) == {
        0: 1,
        1: 0.75 * 4,
    }
    expected = {
        "lossType": "logistic",
        "maxIter": 250,
        "maxDepth": 3,
        "maxBins": 256,
        "stepSize": 0.05,
        "subsamplingRate": 0.8,
        "featureSubsetStrategy": "14",
        "weightCol": "weight",
        "seed": 42,
    }
    assert {name: classifier.getOrDefault(name) for name in expected} == expected


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_training_requires_both_classes(spark, labels):
    df = make_df(
        spark, SCHEMA, [(1, n, 1.0, 1.0, label) for n, label in enumerate(labels)]
    )
    with pytest.raises(ModelError, match="both classes"):
        training.fit_model(df, ["a", "b"], FAST_BOOSTING)


def test_model_does_not_split_on_floating_point_error(spark):
    almost_equal_rows = [
        (n, 1, 0.1 + 0.2 if n % 2 else 0.3, 0.0, n % 2) for n in range(400)
    ]
    df = make_df(spark, SCHEMA, almost_equal_rows)
    model = training.fit_model(df, ["a", "b"], FAST_BOOSTING)
    assert (
        len({row[SCORE_COLUMN] for row in collect_dicts(with_scores(df, model))}) == 1
    )


def test_tiny_dataset_with_null_features_yields_valid_probabilities(spark):
    df = make_df(spark, SCHEMA, [(1, 1, None, None, 0), (1, 2, None, 1.0, 1)])
    model = training.fit_model(
        df, ["a", "b"], replace(FAST_BOOSTING, trees=12, row_sampling=0.3)
    )
    assert all(
        0 < row[SCORE_COLUMN] < 1 for row in collect_dicts(with_scores(df, model))
    )


class JobResult:
    """A job's returned rows and output directory."""

    def __init__(self, rows: list[dict], output_dir) -> None:
        self.rows, self.folder = rows, output_dir

    def report(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / "reports" / name).to_pylist()


@pytest.fixture(scope="module")
def data() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def runs(spark, data, tmp_path_factory) -> dict[str, JobResult]:
    output_dirs = {job: tmp_path_factory.mktemp(job) for job in JOBS}

    def run_job(job: str) -> JobResult:
        result_df = getattr(plans, job)(
            spark, data, output_dir=str(output_dirs[job]), boosting=JOBS[job]
        )
        return JobResult(collect_dicts(result_df), output_dirs[job])

    return dict(zip(JOBS, map_concurrently(spark, run_job, JOBS)))


def index_by_row_key(rows: list[dict]) -> dict[tuple[int, int], dict]:
    by_key = {(row["customer_id"], row["row_no"]): row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def compute_auc(rows: list[dict]) -> float:
    return pairwise_auc((row[SCORE_COLUMN], row[LABEL_COLUMN]) for row in rows)


@pytest.mark.parametrize(
    ("job", "source", "first", "last"),
    [
        (
            "train_par30_model",
            "repayment_features",
            date(2025, 9, 1),
            date(2025, 11, 1),
        ),
        (
            "walk_forward_retraining",
            "repayment_features",
            date(2025, 9, 1),
            date(2026, 2, 1),
        ),
        (
            "research_model_study",
            "research_features",
            date(2023, 1, 1),
            date(2026, 2, 1),
        ),
        ("train_deep_model", "research_features", date(2025, 9, 1), date(2026, 2, 1)),
    ],
)
def test_holdout_auc_beats_days_late_baseline(runs, data, job, source, first, last):
    history = collect_dicts(run_sql(data, render_sql_definition(source)))
    labeled_rows = [
        row for row in history if row["month"] and row[LABEL_COLUMN] is not None
    ]
    expected = index_by_row_key(
        [row for row in labeled_rows if first <= row["month"] <= last]
    )
    actual = index_by_row_key(runs[job].rows)
    assert {k: row[LABEL_COLUMN] for k, row in actual.items()} == {
        k: r[LABEL_COLUMN] for k, r in expected.items()
    }

    holdout = {
        key: row for key, row in expected.items() if row["month"] >= date(2025, 9, 1)
    }
    baseline_auc = pairwise_auc(
        (r["days_late_last_month"] or 0, r[LABEL_COLUMN]) for r in holdout.values()
    )
    assert compute_auc([actual[key] for key in holdout]) > baseline_auc


@pytest.mark.parametrize(
    ("job", "by", "groups"),
    [
        ("train_par30_model", "dataset", 1),
        ("walk_forward_retraining", "fold_start", 2),
        ("research_model_study", "dataset", 2),
        ("train_deep_model", "dataset", 2),
    ],
)
def test_reported_auc_matches_returned_rows(runs, job, by, groups):
    report = runs[job].report("roc_auc")
    assert len(report) == groups
    for report_row in report:
        group_rows = [
            row for row in runs[job].rows if groups == 1 or row[by] == report_row[by]
        ]
        assert report_row["auc"] == pytest.approx(compute_auc(group_rows))


def test_error_history_ends_at_final_model_error(runs):
    run = runs["train_par30_model"]
    errors = {row["boost_round"]: row["errors"] for row in run.report("error_history")}
    assert sorted(errors) == list(range(1, FAST_BOOSTING.trees + 1))
    assert errors[FAST_BOOSTING.trees] == sum(
        (row[SCORE_COLUMN] > 0.5) != row[LABEL_COLUMN] for row in run.rows
    )


def test_future_months_do_not_leak_into_training(spark, runs, data, tmp_path):
    full_run = runs["train_par30_model"]
    model = load_model(spark, str(full_run.folder / "model"))
    exported_df = plans.training_set_export(spark, data, output_dir=str(tmp_path))
    assert (
        training.fit_model(
            exported_df.where("dataset = 'train'"), FEATURES, FAST_BOOSTING
        )
        == model
    )

    walk_forward = index_by_row_key(runs["walk_forward_retraining"].rows)
    assert all(
        walk_forward[key][SCORE_COLUMN] == row[SCORE_COLUMN]
        for key, row in index_by_row_key(full_run.rows).items()
    )


def test_train_and_predict_matches_saved_model_predictions(spark, runs, data):
    run = runs["train_and_predict"]
    saved_model_rows = collect_dicts(
        plans.predict_to_csv(spark, data, model_path=str(run.folder / "model"))
    )
    latest_account_sql = (
        "(FROM credit_history JOIN $latest_account USING (customer_id, account_id))"
    )
    due_date_rows = collect_dicts(
        run_sql(
            data, render_sql_definition("next_due_date", instalments=latest_account_sql)
        )
    )
    due_dates = {row["customer_id"]: row["expected_date"] for row in due_date_rows}
    assert {row["customer_id"]: row for row in run.rows} == {
        row["customer_id"]: row | {"expected_date": due_dates.get(row["customer_id"])}
        for row in saved_model_rows
    }


def test_research_study_writes_consistent_reports(spark, runs):
    run = runs["research_model_study"]
    sorted_scores = sorted(row[SCORE_COLUMN] for row in run.rows)
    decile_edges = [
        sorted_scores[(len(sorted_scores) - 1) * k // 10] for k in range(1, 10)
    ]
    assert all(
        r["risk_decile"] == 1 + sum(e < r[SCORE_COLUMN] for e in decile_edges)
        for r in run.rows
    )
    assert load_model(spark, str(run.folder / "model")).features == MODEL_FEATURES

    test_rows = [row for row in run.rows if row["dataset"] == "test"]
    captured_defaults = sum(
        row[LABEL_COLUMN] for row in test_rows if row["risk_segment"] != "Low"
    )
    assert sum(row["row_count"] for row in run.report("segments")) == len(run.rows)
    assert sum(row["customers"] for row in run.report("deciles")) == len(run.rows)
    assert sum(row["row_count"] for row in run.report("outreach")) == 2 * len(test_rows)
    assert sorted(row["risk_rank"] for row in run.report("gains")) == [
        *range(1, len(test_rows) + 1)
    ]
    assert run.report("capture_rate")[0]["defaults_reached"] == captured_defaults
    assert len(run.report("classification")) == 10
    assert len(run.report("error_history")) == 2 * FAST_BOOSTING.trees


def test_forecast_scores_first_row_of_latest_month_per_customer(runs, data):
    run = runs["research_forecast"]
    history = index_by_row_key(
        collect_dicts(run_sql(data, render_sql_definition("research_features")))
    )
    population = collect_dicts(
        run_sql(data, render_sql_definition("forecast_population"))
    )
    first_row_keys = {
        (key[0], history[key]["month"]): key for key in sorted(history, reverse=True)
    }
    forecast = index_by_row_key(run.rows)
    assert set(forecast) == {
        first_row_keys[row["customer_id"], row["month"]] for row in population
    }

    late_keys = {
        key for key in forecast if (history[key]["days_late_last_month"] or 0) >= 30
    }
    late_scores = [forecast[key]["risk_score"] for key in late_keys]
    other_scores = [forecast[key]["risk_score"] for key in forecast.keys() - late_keys]
    assert fmean(late_scores) > fmean(other_scores)
    assert all(row["reach_out"] == (row["risk_segment"] != "Low") for row in run.rows)
    assert index_by_row_key(run.report("contact_list")) == index_by_row_key(
        [r for r in run.rows if r["reach_out"]]
    )
    assert sum(row["customers"] for row in run.report("segments")) == len(run.rows)


def test_both_shap_variants_sum_to_research_model_margin(runs):
    run = runs["explain_research_model"]
    shap_pdf = pd.DataFrame(run.rows)
    study_rows = index_by_row_key(
        [row for row in runs["research_model_study"].rows if row["dataset"] == "test"]
    )
    assert len(shap_pdf) == len(MODEL_FEATURES) * len(study_rows)
    for key, group_pdf in shap_pdf.groupby(["customer_id", "row_no"]):
        (margin,) = set(group_pdf.margin)
        assert sorted(group_pdf.feature) == sorted(MODEL_FEATURES)
        assert 1 / (1 + exp(-margin)) == pytest.approx(study_rows[key][SCORE_COLUMN])
        for prefix in ("", "background_"):
            total = (
                group_pdf[f"{prefix}contribution"].sum()
                + shap_pdf[f"{prefix}base_value"][0]
            )
            assert total == pytest.approx(margin, abs=1e-9)

    feature_means = (
        shap_pdf.assign(size=shap_pdf.background_contribution.abs())
        .groupby("feature")
        .mean()
    )
    assert feature_means.background_contribution.abs().max() < 1e-9
    for report_row in run.report("importances"):
        expected = feature_means.loc[report_row["feature"], ["size", "gain"]].tolist()
        assert [report_row["mean_abs_shap"], report_row["gain"]] == pytest.approx(
            expected
        )
    assert len(run.report("gain_importance")) == (feature_means.gain > 0).sum() > 0


def test_compare_importances_accepts_research_model(spark, data, runs):
    run = runs["explain_research_model"]
    importances_df = plans.compare_importances(
        spark, data, model_path=str(run.folder / "model")
    )
    assert_same_rows(
        importances_df, pq.read_table(run.folder / "reports" / "importances")
    )
