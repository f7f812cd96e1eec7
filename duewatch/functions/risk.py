"""Column expressions that map model scores to risk segments, actions and predicted classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import exp, when

from duewatch.config import DEFAULT_RISK_BANDS, CLASS_THRESHOLD, RiskBands
from duewatch.functions.values import recode

# Collections action for each risk segment.
ACTIONS_BY_SEGMENT = {
    "Low": "Soft SMS Reminder",
    "Medium": "SMS Reminder",
    "High": "Follow Up Gentle Call",
}


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + exp(-log_odds))


def is_valid_probability(score: Column) -> Column:
    """Check whether a score is in [0, 1]. Null, NaN and out-of-range values do not pass."""
    return score.between(0, 1)


def risk_segment(score: Column, bands: RiskBands = DEFAULT_RISK_BANDS) -> Column:
    """Bucket a score into ``Low``, ``Medium`` or ``High``, or return null if it is invalid."""
    band = (
        when(score < bands.medium, "Low")
        .when(score < bands.high, "Medium")
        .otherwise("High")
    )
    return when(is_valid_probability(score), band)


def suggested_action(segment: Column) -> Column:
    """Return the collections action for a risk segment."""
    return recode(segment, ACTIONS_BY_SEGMENT)


def is_contacted(score: Column, bands: RiskBands = DEFAULT_RISK_BANDS) -> Column:
    """Check whether the score qualifies for outreach (the Medium and High segments)."""
    return score >= bands.medium


def predicted_class(score: Column, threshold: float = CLASS_THRESHOLD) -> Column:
    """Return 1 (predicted default) if the score is at least ``threshold``, or 0 if below it."""
    return (score >= threshold).cast("int")
