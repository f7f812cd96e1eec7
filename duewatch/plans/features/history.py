"""Feature pipeline stages exposed as standalone jobs, for inspection and downstream use."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import col, lit

from duewatch.config import AS_OF, BATCH_POLICY, LABEL_COLUMN, Policy
from duewatch.functions import repayment
from duewatch.functions.dates import truncate_to_month
from duewatch.months import MonthLike, get_next_month
from duewatch.operators import features, panel
from duewatch.operators.accounts import ACCOUNT_KEY, get_current_accounts
from duewatch.operators.features import FEATURES, ROW_KEY
from duewatch.operators.ordering import HistoryWindow
from duewatch.operators.predictions import with_account_details, with_due_dates
from duewatch.sources.schemas import ACCOUNTS, CREDIT_HISTORY
from duewatch.sources.tables import read_sources, read_table

ALL_ACCOUNT_FEATURES = (
    "avg_payment_ratio_3m",
    "missed_payments_6m",
    "max_days_late_6m",
    "days_late_last_month",
)


def latest_account(
    spark: SparkSession, data_dir: str, *, policy: Policy = BATCH_POLICY
) -> DataFrame:
    """Return each customer's latest account record in the policy's region.

    A customer can have multiple accounts, each with multiple versions, but is scored only once.
    """
    return get_current_accounts(read_table(spark, data_dir, ACCOUNTS), policy).select(
        *ACCOUNT_KEY,
        "current_account_status",
        "account_type",
        "account_created_at",
        "phone_number",
    )


def instalment_flags(
    spark: SparkSession, data_dir: str, *, policy: Policy = BATCH_POLICY
) -> DataFrame:
    """Return every instalment row with its repayment indicators, before any join or filter."""
    credit = read_table(spark, data_dir, CREDIT_HISTORY)
    days_past_due = repayment.days_past_due(
        col("final_paid_date"), col("expected_date")
    )
    return features.add_indicators(credit, policy).select(
        *ACCOUNT_KEY,
        "expected_date",
        truncate_to_month("expected_date").alias("month"),
        "missed_payment",
        "partial_payment",
        "par30",
        "payment_ratio",
        "payment_gap",
        days_past_due.alias("days_past_due"),
        repayment.late_payment(col("total_balance")).alias("late_payment"),
    )


def credit_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    policy: Policy = BATCH_POLICY,
) -> DataFrame:
    """Build the joined history used to compute features, through the as-of month.

    Accounts without instalments get one null-filled row so that the missing data is visible.
    """
    sources = read_sources(spark, data_dir)
    accounts = get_current_accounts(sources.accounts, policy)
    panel_rows = panel.build_panel(sources, accounts, policy, as_of)
    credit = panel.filter_credit_in_scope(sources.credit, policy, as_of)
    return panel.add_accounts_without_credit(panel_rows, accounts, credit)


def repayment_features(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    policy: Policy = BATCH_POLICY,
) -> DataFrame:
    """Compute the model's 13 features and the label for every row of each customer's history."""
    history = features.build_feature_history(
        read_sources(spark, data_dir), policy, as_of
    )
    return history.select(*ROW_KEY, "account_id", "month", *FEATURES, LABEL_COLUMN)


def next_due_date(
    spark: SparkSession, data_dir: str, *, as_of: MonthLike = AS_OF
) -> DataFrame:
    """Return each customer's earliest due date in the prediction month, to schedule reminders."""
    prediction_month = get_next_month(as_of)
    due_dates = panel.get_earliest_due_dates(
        read_table(spark, data_dir, CREDIT_HISTORY), prediction_month
    )
    return due_dates.select(
        "customer_id", lit(prediction_month).alias("prediction_month"), "expected_date"
    )


def eligible_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    policy: Policy = BATCH_POLICY,
) -> DataFrame:
    """Return the latest features and next due date for each eligible customer."""
    sources = read_sources(spark, data_dir)
    latest_features = features.build_feature_snapshot(
        sources, replace(policy, score_labelled_row=False), as_of
    )
    accounts = get_current_accounts(sources.accounts, policy)
    snapshot = with_due_dates(latest_features, sources.credit, as_of)
    return (
        with_account_details(snapshot, accounts, "current_account_status")
        .withColumnRenamed("expected_date", "next_due_date")
        .select(
            *ACCOUNT_KEY, "current_account_status", "month", "next_due_date", *FEATURES
        )
    )


def all_account_features(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    policy: Policy = BATCH_POLICY,
) -> DataFrame:
    """Compute trailing-window features over the combined history of all a customer's accounts.

    The scoring features use only the latest account, so they exclude earlier loans.
    """
    sort_columns = [
        "expected_date",
        "account_id",
        "expected_amount",
        "final_amount_paid",
        "days_late",
    ]
    credit = panel.filter_credit_in_scope(
        read_table(spark, data_dir, CREDIT_HISTORY), policy, as_of
    )
    instalments = features.add_indicators(
        credit.select("customer_id", *sort_columns).distinct(), policy
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_features = {
            name: features.REPAYMENT_FEATURES[name].over(window)
            for name in ALL_ACCOUNT_FEATURES
        }
        return trailing_features | features.build_label_column(window)

    history_window = HistoryWindow(
        "customer_id",
        features.build_history_sort_keys(sort_columns),
        build_window_columns,
        before=features.LOOKBACK_ROWS,
        after=1,
        totals={"months_active": lit(1)},
    )
    return history_window.apply(instalments).select(
        *ROW_KEY,
        "account_id",
        "expected_date",
        *ALL_ACCOUNT_FEATURES,
        "months_active",
        LABEL_COLUMN,
    )
