"""Boundary and edge-case tests for column expressions."""

from __future__ import annotations

from datetime import datetime, timezone
from math import nan

import pytest
from pyspark.sql.functions import col

from duewatch.config import ENQUIRY_POLICY
from duewatch.functions import repayment, risk, values
from duewatch.functions.dates import to_business_time
from duewatch.session import override_settings
from tests.books import MALFORMED_IDS
from tests.support import make_df


def evaluate_column_function(spark, data_type, inputs, function) -> list:
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(function(col("x"))).collect()]


def test_par30_starts_at_30_days_late(spark):
    assert evaluate_column_function(
        spark, "bigint", [-1, 29, 30, None], repayment.par_flag
    ) == [0, 0, 1, 0]


@pytest.mark.parametrize(
    ("amounts", "indicators"),
    [
        ((100.0, 100.0), (0, 0, 0, 1.0, 1.0, 0.0)),
        ((25.0, 100.0), (0, 1, 1, 0.25, 0.25, 75.0)),
        ((0.0, 100.0), (1, 0, 1, 0.0, 0.0, 100.0)),
        ((150.0, 100.0), (0, 0, 0, 1.5, 1.5, -50.0)),
        ((-10.0, 100.0), (0, 1, 1, -0.1, -0.1, 110.0)),
        ((5.0, 0.0), (0, 0, 0, 0.0, None, -5.0)),
        ((5.0, None), (0, 0, 0, 0.0, None, None)),
        ((None, 100.0), (0, 0, 0, None, None, None)),
    ],
)
def test_repayment_indicators_for_single_instalment(spark, amounts, indicators):
    paid, expected = col("paid"), col("expected")
    result_df = make_df(spark, "paid double, expected double", [amounts]).select(
        repayment.missed_payment(paid),
        repayment.partial_payment(paid, expected),
        repayment.partial_payment(paid, expected, unpaid_counts=True),
        repayment.payment_ratio(paid, expected),
        repayment.payment_ratio(paid, expected, undefined=None),
        repayment.payment_gap(paid, expected),
    )
    assert tuple(result_df.first()) == indicators


def test_score_on_boundary_is_assigned_to_higher_segment(spark):
    scores = [0.0, 0.2, 0.3, 0.5, 0.6, 1.0]
    segments = evaluate_column_function(spark, "double", scores, risk.risk_segment)
    assert segments == ["Low", "Low", "Medium", "Medium", "High", "High"]
    enquiry_segments = evaluate_column_function(
        spark, "double", scores, lambda x: risk.risk_segment(x, ENQUIRY_POLICY.bands)
    )
    assert enquiry_segments == ["Low", "Medium", "Medium", "High", "High", "High"]
    assert evaluate_column_function(spark, "double", scores, risk.predicted_class) == [
        0,
        0,
        0,
        0,
        1,
        1,
    ]


def test_invalid_score_has_null_segment(spark):
    assert (
        evaluate_column_function(
            spark, "double", [None, nan, -0.01, 1.01], risk.risk_segment
        )
        == [None] * 4
    )


def test_segments_map_to_suggested_actions(spark):
    actions = evaluate_column_function(
        spark, "string", ["Low", "Medium", "High", "low"], risk.suggested_action
    )
    assert actions == [
        "Soft SMS Reminder",
        "SMS Reminder",
        "Follow Up Gentle Call",
        None,
    ]


def test_parse_numeric_id_accepts_only_digit_strings(spark):
    parsed_ids = evaluate_column_function(
        spark, "string", ["12", " 0012 ", "9" * 18], values.parse_numeric_id
    )
    assert parsed_ids == [12, 12, 10**18 - 1]
    assert set(
        evaluate_column_function(
            spark, "string", [*MALFORMED_IDS, None], values.parse_numeric_id
        )
    ) == {None}


def test_rounds_half_to_even_after_scaling(spark):
    rounded = evaluate_column_function(
        spark, "double", [0.125, 0.375, 1.015], values.round_to_hundredths
    )
    assert rounded == [0.12, 0.38, 1.01]


def test_empty_to_null_converts_only_empty_strings(spark):
    assert evaluate_column_function(
        spark, "string", ["", " ", "a"], values.empty_to_null
    ) == [None, " ", "a"]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_business_time_ignores_session_time_zone(spark, zone):
    instant = datetime(2025, 6, 30, 22, 0, 0, 1, timezone.utc)
    with override_settings(spark, {"spark.sql.session.timeZone": zone}):
        business_times = evaluate_column_function(
            spark, "timestamp", [instant], to_business_time
        )
    assert business_times == [datetime(2025, 7, 1, 1, 0, 0, 1)]
