"""Probability calibration for scores inflated by class weighting.

Uses Platt scaling: a logistic regression of the outcome on the score's log-odds (Platt, 1999).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
)

from duewatch.config import SCORE_COLUMN
from duewatch.functions.risk import sigmoid
from duewatch.functions.values import total
from duewatch.operators.splits import class_count_columns
from duewatch.workspace import materialize

# Scores are clipped to these bounds so that their log-odds are finite.
LOWEST_SCORE, HIGHEST_SCORE = 0.000001, 0.999999
# Newton's method converges quadratically, so no further step is needed after one this small.
CONVERGENCE_TOLERANCE = 1e-6
MAX_ITERATIONS = 100


class PlattScaler(NamedTuple):
    """A linear mapping from raw log-odds to calibrated log-odds."""

    intercept: float = 0.0
    slope: float = 1.0

    def log_odds(self, score: Column) -> Column:
        clipped = least(greatest(score, lit(LOWEST_SCORE)), lit(HIGHEST_SCORE))
        return self.intercept + self.slope * log(clipped / (1 - clipped))

    def apply(self, score: Column) -> Column:
        """Return the calibrated probability."""
        return when(score.isNotNull(), sigmoid(self.log_odds(score)))


def count_outcomes_by_score(scored_df: DataFrame) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score, the fit's sufficient statistics."""
    return materialize(scored_df.groupBy(SCORE_COLUMN).agg(*class_count_columns()))


def fit_platt_scaler(counts: DataFrame) -> PlattScaler | None:
    """Fit a maximum-likelihood scaler to the output of :func:`count_outcomes_by_score`.

    Each iteration runs one aggregation. Returns None unless the two classes' scores overlap:
    otherwise a steeper slope always fits better, or the solution is not unique.
    """
    raw_log_odds = PlattScaler().log_odds(col(SCORE_COLUMN))
    class_stats = [
        struct(
            F.sum(name).alias("size"),
            F.min(when(col(name) > 0, raw_log_odds)).alias("low"),
            F.max(when(col(name) > 0, raw_log_odds)).alias("high"),
        )
        for name in ("positives", "negatives")
    ]
    positives, negatives = counts.agg(*class_stats).first()
    if not (positives.size and negatives.size):
        return None
    if positives.high <= negatives.low or negatives.high <= positives.low:
        return None

    best_params = np.array([math.log(positives.size / negatives.size), 0.0])
    step = np.zeros(2)
    best_loss = math.inf
    for _ in range(MAX_ITERATIONS):
        loss, gradient, hessian = _compute_loss_derivatives(
            counts, PlattScaler(*(best_params + step).tolist())
        )
        if loss <= best_loss:
            best_params = best_params + step
            best_loss = loss
            step = -np.linalg.solve(hessian, gradient)
        else:
            step = step / 2
        if np.all(np.abs(step) <= CONVERGENCE_TOLERANCE * (1 + np.abs(best_params))):
            return PlattScaler(*(best_params + step).tolist())
    raise ArithmeticError(f"the calibration did not settle in {MAX_ITERATIONS} passes")


def summarise_calibration(counts: DataFrame, scaler: PlattScaler | None) -> DataFrame:
    """Return one row with the coefficients and the mean log loss before and after calibration."""
    row_count = total(col("positives") + col("negatives"))
    loss_before = try_divide(_log_loss(PlattScaler()), row_count)
    intercept, slope = scaler or (None, None)
    # The identity mapping is a candidate solution, so only rounding could make the fitted loss higher.
    loss_after = (
        least(_log_loss(scaler) / row_count, loss_before) if scaler else lit(None)
    )
    return counts.agg(
        row_count.alias("row_count"),
        lit(intercept).cast("double").alias("intercept"),
        lit(slope).cast("double").alias("slope"),
        loss_before.alias("log_loss_before"),
        loss_after.cast("double").alias("log_loss_after"),
    )


def _log_loss(scaler: PlattScaler) -> Column:
    def softplus(value: Column) -> Column:
        return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))

    log_odds = scaler.log_odds(col(SCORE_COLUMN))
    return F.sum(
        col("positives") * softplus(-log_odds) + col("negatives") * softplus(log_odds)
    )


def _compute_loss_derivatives(
    counts: DataFrame, scaler: PlattScaler
) -> tuple[float, np.ndarray, np.ndarray]:
    logit = PlattScaler().log_odds(col(SCORE_COLUMN))
    row_count = col("positives") + col("negatives")
    predicted = scaler.apply(col(SCORE_COLUMN))
    residual = row_count * predicted - col("positives")
    variance = row_count * predicted * (1 - predicted)
    terms = (
        residual,
        residual * logit,
        variance,
        variance * logit,
        variance * logit * logit,
    )
    loss, g0, g1, h00, h01, h11 = counts.agg(
        _log_loss(scaler), *map(F.sum, terms)
    ).first()
    return loss, np.array([g0, g1]), np.array([[h00, h01], [h01, h11]])
