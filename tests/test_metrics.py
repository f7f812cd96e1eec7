"""Tests for exact and approximate score metrics against their reference definitions."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from duewatch import plans
from duewatch.config import LABEL_COLUMN, SCORE_COLUMN
from duewatch.operators import calibration, metrics, quantiles
from duewatch.plans.definitions import render_sql_definition
from duewatch.session import override_settings
from tests.support import (
    NO_COALESCE_SETTINGS,
    make_df,
    pairwise_auc,
    collect_dicts,
    collect_sorted_rows,
    run_sql,
)


def generate_scored_sample(score_fn, size: int = 1500) -> list[tuple[float, int]]:
    """Generate (score, label) pairs from random latent risks.

    Each score is ``score_fn(risk)``, and each label is 1 with probability ``risk``.
    """
    rng = random.Random(size)
    risks = [rng.random() for _ in range(size)]
    return [(score_fn(risk), int(rng.random() < risk)) for risk in risks]


SAMPLES = {
    "spread": generate_scored_sample(lambda risk: risk),
    "crowded": generate_scored_sample(lambda risk: 0.5 + risk * 1e-12),
    "tiny": generate_scored_sample(lambda risk: risk**40),
    "few_values": generate_scored_sample(lambda risk: round(risk * 3) / 3),
    "mostly_tied": generate_scored_sample(
        lambda risk: 0.25 if 0.2 < risk < 0.9 else risk
    ),
    "all_tied": generate_scored_sample(lambda risk: 0.4, 50),
    "three_rows": [(0.1, 0), (0.2, 1), (0.3, 0)],
    "one_class": [(0.1, 1), (0.9, 1)],
}


def make_scored_df(spark, samples):
    rows = [(name, *case) for name, cases in samples.items() for case in cases]
    return make_df(
        spark, f"sample string, {SCORE_COLUMN} double, {LABEL_COLUMN} int", rows
    )


@pytest.mark.parametrize(
    ("measure", "error"),
    [(metrics.compute_exact_auc, 1e-12), (metrics.compute_approx_auc, 0.003)],
)
def test_auc_matches_pairwise_reference(spark, measure, error):
    with override_settings(spark, NO_COALESCE_SETTINGS):
        results = {
            row["sample"]: row
            for row in collect_dicts(
                measure(make_scored_df(spark, SAMPLES), ["sample"])
            )
        }
    for name, cases in SAMPLES.items():
        assert results[name]["positives"] == sum(label for _, label in cases)
        assert results[name]["positives"] + results[name]["negatives"] == len(cases)
        assert results[name]["auc"] == pytest.approx(pairwise_auc(cases), abs=error)


def test_auc_without_grouping_columns_covers_all_rows(spark):
    with override_settings(spark, NO_COALESCE_SETTINGS):
        pooled = metrics.compute_exact_auc(make_scored_df(spark, SAMPLES)).first()
    assert pooled.auc == pytest.approx(
        pairwise_auc(sum(SAMPLES.values(), [])), abs=1e-12
    )


@pytest.mark.parametrize(
    "sample", ["spread", "crowded", "tiny", "mostly_tied", "three_rows"]
)
def test_decile_edges_match_exact_quantiles(spark, monkeypatch, sample):
    monkeypatch.setattr(quantiles, "SET_ASIDE_ABOVE", 1000)
    sorted_scores = sorted(score for score, _ in SAMPLES[sample])
    edges = quantiles.compute_quantile_edges(
        make_scored_df(spark, {sample: SAMPLES[sample]})
    )
    assert edges == [
        sorted_scores[(len(sorted_scores) - 1) * k // 10] for k in range(1, 10)
    ]


def test_all_tied_scores_are_assigned_to_first_decile(spark):
    deciles_df = quantiles.add_risk_deciles(
        make_scored_df(spark, {"tied": SAMPLES["all_tied"]})
    )
    assert collect_sorted_rows(deciles_df.select("risk_decile").distinct()) == [(1,)]


def test_reach_threshold_is_inclusive(spark):
    thresholds = [percent / 100 for percent in range(101)]
    cases = [(s, 1) for s in thresholds] + [
        (math.nextafter(s, 0), 0) for s in thresholds[1:]
    ]
    for row in collect_dicts(
        metrics.compute_reach_by_threshold(make_scored_df(spark, {"edges": cases}))
    ):
        reached_labels = [
            label for score, label in cases if score >= row["threshold_pct"] / 100
        ]
        assert (row["reached"], row["defaults_reached"]) == (
            len(reached_labels),
            sum(reached_labels),
        )


def test_undefined_precision_and_recall_default_to_zero(spark):
    report_df = metrics.build_classification_report(
        make_scored_df(spark, {"calm": [(0.1, 0), (0.2, 0)]}), []
    )
    report_rows = {
        name: tuple(values) for name, *values in collect_sorted_rows(report_df)
    }
    assert report_rows["1"] == (0, 0, 0, 0)
    assert report_rows["macro avg"] == (0.5, 0.5, 0.5, 2)
    assert (
        report_rows["0"]
        == report_rows["accuracy"]
        == report_rows["weighted avg"]
        == (1, 1, 1, 2)
    )


def assert_maximum_likelihood(summary, cases) -> None:
    """Assert that the summary describes the maximum likelihood fit and its log losses.

    Log loss is convex, so a zero gradient for both intercept and slope identifies the optimum.
    """
    scores, labels = map(np.array, zip(*cases))
    clipped = np.clip(scores, 0.000001, 0.999999)
    log_odds = np.log(clipped / (1 - clipped))
    fitted = 1 / (1 + np.exp(-summary.intercept - summary.slope * log_odds))

    def log_loss(probabilities) -> float:
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    assert summary.row_count == len(cases)
    assert np.mean(fitted - labels) == pytest.approx(0, abs=1e-9)
    assert np.mean((fitted - labels) * log_odds) == pytest.approx(0, abs=1e-9)
    assert summary.log_loss_before == pytest.approx(log_loss(clipped))
    assert summary.log_loss_after == pytest.approx(log_loss(fitted))


def calibrate(spark, cases):
    counts = calibration.count_outcomes_by_score(
        make_scored_df(spark, {"cases": cases})
    )
    return calibration.summarise_calibration(
        counts, calibration.fit_platt_scaler(counts)
    ).first()


def test_calibration_converges_on_confidently_wrong_scores(spark):
    cases = generate_scored_sample(lambda risk: 1 - risk**0.3, 300) + [
        (0.0, 1),
        (1.0, 0),
        (1.0, 1),
    ]
    assert_maximum_likelihood(calibrate(spark, cases), cases)


@pytest.mark.parametrize(
    "cases",
    [
        [],
        SAMPLES["one_class"],
        SAMPLES["all_tied"],
        [(0.2, 0), (0.8, 1)],
        [(0.2, 1), (0.5, 1), (0.5, 0), (0.8, 0)],
        [(0.0, 0), (1e-8, 1), (1e-7, 0), (0.5, 1)],
    ],
    ids=[
        "empty",
        "one_class",
        "one_score",
        "separated",
        "touching",
        "touching_once_clipped",
    ],
)
def test_calibration_returns_null_coefficients_without_unique_optimum(spark, cases):
    summary = calibrate(spark, cases)
    assert (summary.intercept, summary.slope, summary.log_loss_after) == (
        None,
        None,
        None,
    )
    assert summary.row_count == len(cases)
    assert (summary.log_loss_before is None) == (not cases)


def test_calibration_is_fitted_on_validation_set_and_evaluated_on_test_set(spark, book):
    cases = collect_dicts(run_sql(book, render_sql_definition("scored_outcomes")))
    fit = plans.score_calibration(spark, book).first()
    assert_maximum_likelihood(
        fit,
        [
            (c[SCORE_COLUMN], c[LABEL_COLUMN])
            for c in cases
            if c["dataset"] == "validation"
        ],
    )

    segment_summaries = collect_dicts(plans.calibration_check(spark, book))
    assert len(segment_summaries) == 3
    test_cases = [case for case in cases if case["dataset"] == "test"]
    for row in segment_summaries:
        segment_cases = [
            case for case in test_cases if case["risk_segment"] == row["risk_segment"]
        ]
        scores = np.clip(
            [case[SCORE_COLUMN] for case in segment_cases], 0.000001, 0.999999
        )
        calibrated_scores = 1 / (
            1 + math.exp(-fit.intercept) * (1 / scores - 1) ** fit.slope
        )
        assert row["avg_calibrated"] == pytest.approx(calibrated_scores.mean())
        assert row["actual_default_rate"] == pytest.approx(
            np.mean([case[LABEL_COLUMN] for case in segment_cases])
        )


def by_month(book: str, definition_name: str) -> dict:
    rows_by_month = defaultdict(list)
    for row in collect_dicts(run_sql(book, render_sql_definition(definition_name))):
        if row["risk_segment"]:
            rows_by_month[row["prediction_month"]].append(row)
    return rows_by_month


def test_approx_monthly_auc_is_within_error_bound(spark, book):
    rows_by_month = by_month(book, "labelled_predictions")
    exact_auc = {
        m: pairwise_auc((c[SCORE_COLUMN], c[LABEL_COLUMN]) for c in cases)
        for m, cases in rows_by_month.items()
    }
    approx_auc = dict(
        collect_sorted_rows(
            plans.approx_roc_auc(spark, book).select("prediction_month", "auc")
        )
    )
    assert approx_auc == pytest.approx(exact_auc, abs=0.003)


def test_approx_decile_edges_are_observed_scores_within_rank_tolerance(spark, book):
    rows_by_month = by_month(book, "final_predictions")
    edges = collect_sorted_rows(plans.approx_decile_edges(spark, book))
    assert len(edges) == 9 * len(rows_by_month)
    for month, decile, row_count, edge in edges:
        scores = np.array([row[SCORE_COLUMN] for row in rows_by_month[month]])
        rank = row_count * decile / 10
        tolerance = 0.0001 * row_count + 1
        assert row_count == len(scores) and edge in scores
        assert (scores < edge).sum() <= rank + tolerance and (
            scores <= edge
        ).sum() >= rank - tolerance
