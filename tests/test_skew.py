"""Test that skewed keys are distributed across tasks without changing results."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from duewatch import plans
from duewatch.config import BATCH_POLICY
from duewatch.operators.joins import MAX_ROWS_PER_KEY_SETTING, lookup_join, salted_join
from duewatch.operators.panel import build_panel
from duewatch.plans.definitions import render_sql_definition
from duewatch.plans.ingest import quality
from duewatch.plans.portfolio import ledger, rollups
from duewatch.session import SHUFFLE_PARTITIONS, override_settings
from duewatch.sources.schemas import (
    ACCOUNTS,
    CREDIT_HISTORY,
    INSTALMENT_PAYMENTS,
    INSTALMENT_SCHEDULES,
)
from duewatch.sources.tables import read_sources, read_table, table_path
from duewatch.workspace import materialize
from tests.books import make_account, make_instalment, write_tables
from tests.support import (
    NO_BROADCAST_SETTINGS,
    NO_COALESCE_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)

# Lower the AQE size thresholds so that test-sized partitions count as skewed.
TINY_PARTITION_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}
NO_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "false"}


def count_rows_per_task(joined_df) -> list[tuple[int, ...]]:
    """Return the total and matched row counts for each task of a join."""
    counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*"), count("matched")
    )
    return list(zip(*counts_df.collect()))[1:]


@pytest.mark.parametrize(
    "job",
    [
        "repayment_features",
        "research_features",
        "all_account_features",
        "scoring_backfill",
        "active_telemetry",
        "payments_with_account",
        "instalment_ledger",
        "payments_reconciliation",
        "join_loss_audit",
        "month_end_snapshots",
        "point_in_time_backtest",
    ],
)
def test_low_skew_threshold_does_not_change_results(spark, book, job):
    with override_settings(
        spark, {**NO_COALESCE_SETTINGS, MAX_ROWS_PER_KEY_SETTING: "9"}
    ):
        assert_same_rows(
            getattr(plans, job)(spark, book), run_sql(book, render_sql_definition(job))
        )


def test_salted_join_distributes_duplicate_and_null_keys_across_tasks(spark):
    skewed_df = spark.range(9_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(2).selectExpr("id AS key", "true AS matched")
    with override_settings(
        spark,
        {**NO_BROADCAST_SETTINGS, **NO_AQE_SETTINGS, MAX_ROWS_PER_KEY_SETTING: "50"},
    ):
        row_counts, match_counts = count_rows_per_task(
            salted_join(skewed_df, lookup_df, "key", "left")
        )
    assert (sum(row_counts), sum(match_counts)) == (9_000, 3_001) and max(
        row_counts
    ) < 2_000


def test_lookup_join_splits_skewed_key_with_aggregated_lookup(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000).alias("key")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    lookup_df = skewed_df.groupBy("key").count()
    with override_settings(spark, {**NO_BROADCAST_SETTINGS, **TINY_PARTITION_SETTINGS}):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], "left")
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "job, module", [("instalment_ledger", ledger), ("join_loss_audit", quality)]
)
def test_skewed_customer_month_is_distributed_without_aqe(
    spark, tmp_path, monkeypatch, job, module
):
    due_date = date(2026, 1, 5)
    customer_ids = [n if n % 3 else 0 for n in range(6_000)]
    credit = [
        make_instalment(customer_id, due_date, account_id=n)
        for n, customer_id in enumerate(customer_ids)
    ]
    tables = {
        ACCOUNTS: [
            make_account(customer_id, account_id=n)
            for n, customer_id in enumerate(customer_ids)
        ],
        CREDIT_HISTORY: credit,
        INSTALMENT_SCHEDULES: [
            row | {"schedule_id": n} for n, row in enumerate(credit)
        ],
        INSTALMENT_PAYMENTS: [
            {"payment_id": n, "schedule_id": n} for n in range(len(customer_ids))
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    joined_dfs = []

    def spy_salted_join(*args):
        joined_dfs.append(salted_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(module, "salted_join", spy_salted_join)
    with override_settings(
        spark,
        {**NO_BROADCAST_SETTINGS, **NO_AQE_SETTINGS, MAX_ROWS_PER_KEY_SETTING: "20"},
    ):
        assert_same_rows(
            getattr(plans, job)(spark, data_dir),
            run_sql(data_dir, render_sql_definition(job)),
        )
        row_counts, _ = count_rows_per_task(
            joined_dfs[-1].withColumn("matched", lit(True))
        )
    assert sum(row_counts) == 6_000 and max(row_counts) < 1.4 * 6_000 / 8


def test_customer_filter_is_correct_above_broadcast_limit(spark, book, monkeypatch):
    monkeypatch.setattr("duewatch.operators.joins.MAX_BROADCAST_KEYS", 0)
    job = "score_requested_customers"
    with override_settings(spark, {MAX_ROWS_PER_KEY_SETTING: "9"}):
        assert_same_rows(
            getattr(plans, job)(spark, book), run_sql(book, render_sql_definition(job))
        )


def test_distributed_ranking_for_large_top_n_matches_sql_definition(spark, book):
    with override_settings(spark, NO_COALESCE_SETTINGS):
        ranked_df = plans.top_risk_customers(spark, book, top=5_000).filter(
            "risk_rank <= 100"
        )
        assert_same_rows(
            ranked_df, run_sql(book, render_sql_definition("top_risk_customers"))
        )


def test_every_panel_join_splits_skewed_account(spark, book, tmp_path):
    skewed_rows = [
        make_instalment(2, date(2026, 1, 5), days_late=n * 7919) for n in range(20_000)
    ]
    tables = {ACCOUNTS: [make_account(2)], CREDIT_HISTORY: skewed_rows}
    skewed_sources = read_sources(spark, write_tables(tmp_path, tables))
    sources = read_sources(spark, book)._replace(
        credit=materialize(skewed_sources.credit.repartition(8))
    )
    with override_settings(
        spark,
        {**NO_BROADCAST_SETTINGS, **TINY_PARTITION_SETTINGS, **NO_COALESCE_SETTINGS},
    ):
        panel_df = build_panel(
            sources, skewed_sources.accounts, BATCH_POLICY, "2026-03"
        )
        assert panel_df.toArrow().num_rows >= len(skewed_rows)
        assert (
            len(
                re.findall(
                    r"^\(\d+\) \w+Join\(skew=true\)", get_physical_plan(panel_df), re.M
                )
            )
            == 2
        )


@pytest.mark.parametrize("customers", [2_000, 8_000])
def test_credit_rollup_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, customers
):
    monkeypatch.setattr(rollups, "INSTALMENTS_PER_TASK", 200)
    credit = [
        make_instalment(customer_id, date(2026, 1, 5))
        for customer_id in range(customers)
    ]
    data_dir = write_tables(tmp_path, {CREDIT_HISTORY: credit})
    with override_settings(spark, {SHUFFLE_PARTITIONS: "2"}):
        rollup_df = plans.monthly_credit_rollup(spark, data_dir)
        assert "ENSURE_REQUIREMENTS" not in get_physical_plan(rollup_df)
        row_counts, _ = count_rows_per_task(
            rollup_df.withColumnRenamed("median_days_late", "matched")
        )
    assert sum(row_counts) == customers and max(row_counts) < 300


def test_median_is_exact_when_month_spans_multiple_files(spark, tmp_path):
    days_late_by_customer = {
        1: [1, 4, None] * 50,
        2: [3] * 101 + [90] * 99,
        3: [None] * 9,
        4: range(31),
    }
    due_date = date(2026, 1, 5)
    job = "monthly_credit_rollup"
    credit = [
        make_instalment(c, due_date, days_late=days)
        for c in days_late_by_customer
        for days in days_late_by_customer[c]
    ]
    single_file_dir = write_tables(tmp_path, {CREDIT_HISTORY: credit})
    multi_file_dir = str(tmp_path / "spread")
    repartitioned_df = read_table(spark, single_file_dir, CREDIT_HISTORY).repartition(7)
    repartitioned_df.write.parquet(table_path(multi_file_dir, CREDIT_HISTORY))
    assert_same_rows(
        getattr(plans, job)(spark, multi_file_dir),
        run_sql(single_file_dir, render_sql_definition(job)),
    )
