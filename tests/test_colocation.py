"""Tests that customer histories use one shuffle per source and keep task sizes bounded."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from duewatch import plans
from duewatch.config import EXPORT_POLICY
from duewatch.months import shift_month
from duewatch.operators import colocation
from duewatch.operators.joins import MAX_ROWS_PER_KEY_SETTING
from duewatch.operators.ordering import HistoryWindow
from duewatch.plans.definitions import render_sql_definition
from duewatch.session import SHUFFLE_PARTITIONS, override_settings
from duewatch.sources.schemas import (
    ACCOUNTS,
    CREDIT_HISTORY,
    DEVICE_TELEMETRY,
    MONTHLY_PAYMENTS,
)
from duewatch.sources.tables import read_sources
from tests.books import make_account, make_instalment, write_tables
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

JOBS = ["research_features", "repayment_features"]
JANUARY = date(2026, 1, 1)


@pytest.mark.parametrize("job", JOBS)
def test_instalments_are_shuffled_once_and_never_checkpointed(
    spark, book, monkeypatch, job
):
    dataframe_class = type(spark.range(0))
    checkpointed_columns = []
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_columns.extend(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_spy)
    with override_settings(spark, NO_BROADCAST_SETTINGS):
        history_df = getattr(plans, job)(spark, book)
        shuffle_inputs = re.findall(
            r"^\(\d+\) Exchange\nInput (.*)$", get_physical_plan(history_df), re.M
        )
        assert "days_late" not in checkpointed_columns
        assert sum("days_late" in columns for columns in shuffle_inputs) == 1
        assert_same_rows(history_df, run_sql(book, render_sql_definition(job)))


@pytest.mark.parametrize("job", JOBS)
def test_partition_size_stays_bounded_with_many_customers(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(colocation, "SOURCE_ROWS_PER_TASK", 200)
    tables = {
        ACCOUNTS: [make_account(customer_id) for customer_id in range(2_000)],
        CREDIT_HISTORY: [
            make_instalment(customer_id, JANUARY) for customer_id in range(2_000)
        ],
    }
    with override_settings(spark, {**NO_BROADCAST_SETTINGS, SHUFFLE_PARTITIONS: "2"}):
        history_df = getattr(plans, job)(spark, write_tables(tmp_path, tables))
        partition_sizes = [
            size
            for _, size in history_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) < 300


def test_only_customers_within_row_limits_are_colocated(spark, tmp_path):
    months = [shift_month(JANUARY, -n) for n in range(150)]
    days = [
        JANUARY - timedelta(days=n)
        for n in range(colocation.MAX_REPORTS_PER_CUSTOMER + 1)
    ]
    at_limit, over_limit, join_fanout, many_accounts, daily_payer, no_account = range(
        1, 7
    )
    history_lengths = {
        at_limit: 50,
        over_limit: 51,
        join_fanout: 6,
        many_accounts: 2,
        daily_payer: 1,
    }
    credit_rows = [
        make_instalment(c, due)
        for c in history_lengths
        for due in months[: history_lengths[c]]
    ]
    for customer_id in (many_accounts, no_account):
        credit_rows += [
            make_instalment(customer_id, JANUARY, account_id=-n) for n in range(200)
        ]
    payment_dates = {at_limit: months, join_fanout: [JANUARY] * 3, daily_payer: days}
    tables = {
        ACCOUNTS: list(map(make_account, history_lengths)),
        CREDIT_HISTORY: credit_rows,
        MONTHLY_PAYMENTS: [
            {"customer_id": c, "payment_month": m}
            for c in payment_dates
            for m in payment_dates[c]
        ],
        DEVICE_TELEMETRY: [
            {"customer_id": join_fanout, "device_timestamp_month": JANUARY}
        ]
        * 3,
    }

    def add_colocation_flag(sources, layout):
        return sources.credit.withColumn("together", lit(layout is not None))

    window = HistoryWindow(
        "customer_id", ["expected_date"], lambda _: {}, before=0, after=0
    )
    with override_settings(spark, {MAX_ROWS_PER_KEY_SETTING: "50"}):
        sources = read_sources(spark, write_tables(tmp_path, tables))
        history_df = colocation.build_customer_histories(
            sources, EXPORT_POLICY, add_colocation_flag, window
        )
        assert collect_sorted_rows(
            history_df.groupBy("customer_id", "together").count()
        ) == [
            (at_limit, True, 50),
            (over_limit, False, 51),
            (join_fanout, False, 6),
            (many_accounts, True, 2),
            (daily_payer, False, 1),
        ]
