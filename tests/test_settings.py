"""Test month utilities, business rule validation, and checkpoint and session settings."""

from __future__ import annotations

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from duewatch.config import DEFAULT_SPLITS, RiskBands, Splits
from duewatch.months import (
    MonthRange,
    get_next_month,
    parse_month,
    get_previous_month,
    shift_month,
)
from duewatch.session import override_settings, apply_recommended_settings
from duewatch.sources.tables import read_sources
from duewatch.workspace import (
    CHECKPOINT_SETTING,
    new_output_dir,
    resolve_checkpoint_dir,
)


@pytest.mark.parametrize(
    "value", ["2026-03", "2026-03-31", date(2026, 3, 9), datetime(2026, 3, 9)]
)
def test_parse_month_returns_first_day_of_month(value):
    assert parse_month(value) == date(2026, 3, 1)


@pytest.mark.parametrize("text", ["", "2026", "2026-13", "2026-02-30", "March 2026"])
def test_parse_month_rejects_invalid_strings(text):
    with pytest.raises(ValueError, match="YYYY-MM"):
        parse_month(text)


def test_month_arithmetic_crosses_year_boundary():
    assert get_next_month("2025-12-31") == date(2026, 1, 1)
    assert get_previous_month("2026-01-01") == date(2025, 12, 1)


@given(st.dates(date(1990, 1, 1), date(2100, 1, 1)), st.integers(0, 60))
def test_month_range_includes_every_month_through_shifted_end(day, months):
    end = shift_month(day, months)
    assert shift_month(end, -months) == parse_month(day)
    assert len(set(MonthRange.of(day, end))) == months + 1


def test_inconsistent_settings_are_rejected():
    with pytest.raises(ValueError, match="before it starts"):
        MonthRange.of("2026-03", "2026-02")
    with pytest.raises(ValueError, match="overlap"):
        Splits(train=MonthRange.of("2023-01", "2025-09"))
    with pytest.raises(ValueError, match="must rise"):
        RiskBands(0.6, 0.3)


def test_prediction_months_follow_feature_months():
    assert DEFAULT_SPLITS.shifted(1).test == MonthRange.of("2026-01", "2026-03")


def make_fake_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_uses_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {CHECKPOINT_SETTING: "hdfs://store/shared/"}
    )
    assert new_output_dir(cluster_session, "report").startswith(
        "hdfs://store/shared/duewatch/report-"
    )
    assert cluster_session.sparkContext.getCheckpointDir() == "hdfs://store/shared/"


def test_only_local_mode_falls_back_to_temp_checkpoint_dir(spark):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        resolve_checkpoint_dir(make_fake_session("yarn", {}))
    local_session = make_fake_session("local[2]", {})
    local_session._jvm, local_session._jsc = spark._jvm, spark._jsc
    assert resolve_checkpoint_dir(local_session) == resolve_checkpoint_dir(
        local_session
    )


def test_recommended_settings_are_opt_in_and_preserve_explicit_values(spark, book):
    unset_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    explicit_key = "spark.sql.adaptive.enabled"
    with override_settings(spark, {unset_key: "false", explicit_key: "false"}):
        spark.conf.unset(unset_key)
        read_sources(spark, book)
        assert spark.conf.get(unset_key, None) is None
        apply_recommended_settings(spark)
        assert (spark.conf.get(unset_key), spark.conf.get(explicit_key)) == (
            "true",
            "false",
        )
