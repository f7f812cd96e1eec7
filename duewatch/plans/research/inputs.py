"""Data preparation steps for the research study, each exposed as a standalone job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from duewatch.config import AS_OF, LABEL_COLUMN, RESEARCH_POLICY, Policy
from duewatch.functions.dates import truncate_to_month
from duewatch.functions.repayment import is_default_status
from duewatch.functions.values import to_flag
from duewatch.months import MonthLike
from duewatch.operators import devices, research
from duewatch.operators.accounts import ACCOUNT_KEY, get_current_accounts, is_eligible
from duewatch.operators.cleaning import cast_ids_to_numeric
from duewatch.operators.features import ROW_KEY
from duewatch.operators.panel import filter_credit_in_scope
from duewatch.sources.schemas import (
    ACCOUNTS,
    CREDIT_HISTORY,
    DEVICE_TELEMETRY,
    STATUS_CHANGES,
)
from duewatch.sources.tables import read_sources, read_table, read_tables


def latest_account_any_region(
    spark: SparkSession, data_dir: str, *, policy: Policy = RESEARCH_POLICY
) -> DataFrame:
    """Return the study population: customers whose latest account record overall is in the region."""
    return get_current_accounts(read_table(spark, data_dir, ACCOUNTS), policy).select(
        *ACCOUNT_KEY, "current_account_status", "account_type", "account_created_at"
    )


def clean_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status events with a valid account ID, flagging statuses that indicate loan default."""
    events = cast_ids_to_numeric(
        read_table(spark, data_dir, STATUS_CHANGES), "account_id"
    )
    in_default = to_flag(is_default_status(col("current_status")))
    return events.select(
        *STATUS_CHANGES.columns, in_default.alias("account_status_in_default")
    )


def last_repossession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest repossession date for each repossessed account, across all regions."""
    return devices.get_latest_repossessions(read_table(spark, data_dir, STATUS_CHANGES))


def repossession_intervals(
    spark: SparkSession, data_dir: str, *, policy: Policy = RESEARCH_POLICY
) -> DataFrame:
    """Return the month ranges in which study customers held a device that was later repossessed."""
    accounts, status_changes = read_tables(spark, data_dir, ACCOUNTS, STATUS_CHANGES)
    return devices.get_possession_intervals(
        get_current_accounts(accounts, policy), status_changes
    )


def active_telemetry(
    spark: SparkSession, data_dir: str, *, policy: Policy = RESEARCH_POLICY
) -> DataFrame:
    """Return device readings, excluding those outside a repossessed device's possession interval."""
    accounts, *other_tables = read_tables(
        spark, data_dir, ACCOUNTS, STATUS_CHANGES, DEVICE_TELEMETRY
    )
    return research.get_readings_in_possession(
        get_current_accounts(accounts, policy), *other_tables, policy
    )


def telemetry_summary(
    spark: SparkSession, data_dir: str, *, policy: Policy = RESEARCH_POLICY
) -> DataFrame:
    """Summarise monthly device usage of repossessed accounts for the study's device features.

    Each group has a single month value, so its date span is one day. The ratios therefore reduce to
    sums and ``inactive_days`` is mostly negative. See ``telemetry_usage_by_customer`` for true ratios.
    """
    return devices.summarise_monthly_usage(
        active_telemetry(spark, data_dir, policy=policy)
    )


def research_panel(
    spark: SparkSession, data_dir: str, *, policy: Policy = RESEARCH_POLICY
) -> DataFrame:
    """Build the study's panel: all instalments joined to payments and summarised device usage."""
    status_changes = read_table(spark, data_dir, STATUS_CHANGES)
    return research.build_research_panel(
        read_sources(spark, data_dir), status_changes, policy
    )


def research_features(
    spark: SparkSession, data_dir: str, *, policy: Policy = RESEARCH_POLICY
) -> DataFrame:
    """Build the study's label and features, normalised by tenure to be comparable across plans."""
    status_changes = read_table(spark, data_dir, STATUS_CHANGES)
    history = research.build_research_history(
        read_sources(spark, data_dir), status_changes, policy
    )
    features = [*research.ROLLING_FEATURES, research.TREND_FEATURE]
    return history.select(
        *ROW_KEY, "account_id", "month", "months_active", *features, LABEL_COLUMN
    )


def forecast_population(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    policy: Policy = RESEARCH_POLICY,
) -> DataFrame:
    """Return the customers covered by the research forecast, each with their latest due month.

    Any eligible record qualifies a customer, even if it is outdated or belongs to another account.
    """
    accounts, credit = read_tables(spark, data_dir, ACCOUNTS, CREDIT_HISTORY)
    last_due_month = truncate_to_month(F.max("expected_date")).alias("month")
    latest_activity = (
        filter_credit_in_scope(credit, policy, as_of)
        .groupBy(*ACCOUNT_KEY)
        .agg(last_due_month)
    )
    record_counts = accounts.groupBy("customer_id").agg(
        count("*").alias("account_records"),
        count_if(is_eligible(policy)).alias("eligible_records"),
    )
    return (
        get_current_accounts(accounts, policy)
        .join(record_counts.filter("eligible_records > 0"), "customer_id")
        .join(latest_activity, ACCOUNT_KEY)
        .select("customer_id", "month", "account_records", "eligible_records")
    )
