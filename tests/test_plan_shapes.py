"""Tests for the physical plan properties that jobs need in order to scale to large inputs."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from duewatch import plans
from duewatch.config import BATCH_POLICY
from duewatch.model.training import STANDARD_BOOSTING
from duewatch.operators.panel import build_panel
from duewatch.plans.research import study
from duewatch.session import override_settings
from duewatch.sources.tables import read_sources
from tests.support import NO_BROADCAST_SETTINGS, get_physical_plan

ROW_LEVEL_JOBS = [
    "credit_panel",
    "repayment_features",
    "eligible_snapshot",
    "research_features",
    "instalment_ledger",
    "outreach_list",
    "top_risk_customers",
    "roc_auc",
]


def get_plan_without_broadcast(spark, book: str, job: str, **job_kwargs) -> str:
    with override_settings(spark, NO_BROADCAST_SETTINGS):
        return get_physical_plan(getattr(plans, job)(spark, book, **job_kwargs))


def find_table_scans(plan: str, table: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet]" in node]


@pytest.mark.parametrize("job", ROW_LEVEL_JOBS)
def test_plan_has_no_single_partition_cartesian_product_broadcast_or_python_udf(
    spark, book, job
):
    plan = get_plan_without_broadcast(spark, book, job)
    assert not re.findall("SinglePartition|CartesianProduct|Broadcast|Python", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, book):
    sources = read_sources(spark, book)
    plan = get_physical_plan(
        build_panel(sources, sources.accounts, BATCH_POLICY, "2026-03")
    )
    (credit_scan,), (payments_scan,) = find_table_scans(
        plan, "credit_history"
    ), find_table_scans(plan, "monthly_payments")
    assert (
        "LessThan(expected_date,2026-04-01)" in credit_scan
        and "account_ref" not in credit_scan
    )
    assert (
        "EqualTo(country,kenya)" in payments_scan
        and "customer_type" not in payments_scan
    )


@pytest.mark.parametrize(
    "job, shuffles, account_scans",
    [("repayment_features", 8, 1), ("research_features", 20, 1)],
)
def test_shuffle_and_scan_counts_are_bounded_including_checkpointed_plans(
    spark, book, monkeypatch, job, shuffles, account_scans
):
    dataframe_class = type(spark.range(0))
    checkpointed_plans = []
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_spy)
    combined_plan = "\n\n".join(
        [get_plan_without_broadcast(spark, book, job), *checkpointed_plans]
    )
    assert len(re.findall(r"^\(\d+\) Exchange$", combined_plan, re.M)) <= shuffles
    assert len(find_table_scans(combined_plan, "accounts")) == account_scans


def test_all_features_share_one_window(spark, book):
    windows = re.findall(
        r"^\(\d+\) Window$",
        get_plan_without_broadcast(spark, book, "repayment_features"),
        re.M,
    )
    assert len(windows) == 1


def test_snapshot_applies_window_group_limit_before_shuffle(spark, book):
    assert "row_number(), 7, Partial" in get_plan_without_broadcast(
        spark, book, "eligible_snapshot"
    )


def test_single_customer_request_filters_every_scan_and_scores_once(spark, book):
    plan = get_plan_without_broadcast(
        spark, book, "score_requested_customers", customers=7
    )
    for table in ("accounts", "credit_history", "monthly_payments", "device_telemetry"):
        assert find_table_scans(plan, table)
        assert all(
            "EqualTo(customer_id,7)" in scan for scan in find_table_scans(plan, table)
        )
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.M)) == 1


def test_model_explanation_has_no_shuffle_or_join(spark, book):
    model_path = f"{book}/model_trees.parquet"
    plan = get_plan_without_broadcast(
        spark, book, "explain_research_model", model_path=model_path
    )
    assert not re.findall("Exchange|Join", plan)


def test_holdout_reports_do_not_scan_training_rows(spark, book, monkeypatch):
    reported_dfs = []
    monkeypatch.setattr(study, "report_quality", lambda df, *_: reported_dfs.append(df))
    scored_df = plans.research_model_study(
        spark, book, boosting=replace(STANDARD_BOOSTING, trees=1)
    )
    (holdout_df,) = reported_dfs
    assert "Filter" not in get_physical_plan(holdout_df)
    assert holdout_df.count() == scored_df.filter("dataset != 'train'").count() > 0
