"""Join billing payments to schedules and credit history, and reconcile them with monthly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, desc_nulls_last, lit

from duewatch.config import RESEARCH_POLICY, Policy
from duewatch.functions.dates import truncate_to_month
from duewatch.functions.repayment import days_past_due
from duewatch.operators.accounts import ACCOUNT_KEY, get_current_accounts
from duewatch.operators.cleaning import (
    filter_by_region,
    cast_decimals_to_double,
    drop_null_rows,
)
from duewatch.operators.joins import salted_join
from duewatch.operators.ordering import first_row_per_key
from duewatch.operators.panel import MONTH_KEY, PAYMENT_MEASURES
from duewatch.sources.schemas import (
    ACCOUNTS,
    CREDIT_HISTORY,
    INSTALMENT_PAYMENTS,
    INSTALMENT_SCHEDULES,
    MONTHLY_PAYMENTS,
)
from duewatch.sources.tables import read_tables
from duewatch.workspace import materialize


def join_payments_to_schedules(payments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Left-join payments to their schedule entries and deduplicate on ``payment_id``."""
    return salted_join(payments, schedules, "schedule_id", "left").dropDuplicates(
        ["payment_id"]
    )


def instalment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its schedule entry, days past due and monthly credit aggregates.

    Credit is aggregated per customer and month before the join to avoid fan-out. The join is
    salted to spread a skewed customer-month across several tasks.
    """
    tables = (INSTALMENT_PAYMENTS, INSTALMENT_SCHEDULES, CREDIT_HISTORY)
    payments, schedules, credit = read_tables(spark, data_dir, *tables)
    month = truncate_to_month("expected_date").alias("month")
    monthly_credit = credit.groupBy("customer_id", month).agg(
        count("*").alias("credit_rows"),
        F.sum("amount_due").alias("credit_amount_due"),
        F.max("days_late").alias("credit_max_days_late"),
    )
    joined = materialize(
        join_payments_to_schedules(payments, schedules).select("*", month)
    )
    ledger = salted_join(joined, monthly_credit, MONTH_KEY, "left").select(
        *INSTALMENT_PAYMENTS.columns,
        "customer_id",
        "expected_amount",
        "expected_date",
        days_past_due(col("paid_date"), col("expected_date")).alias("days_past_due"),
        coalesce("credit_rows", lit(0)).alias("credit_rows"),
        "credit_amount_due",
        "credit_max_days_late",
    )
    return cast_decimals_to_double(ledger)


def payments_with_account(
    spark: SparkSession, data_dir: str, *, policy: Policy = RESEARCH_POLICY
) -> DataFrame:
    """Join the region's monthly payments, which lack an account ID, to each customer's latest account."""
    payments, accounts = read_tables(spark, data_dir, MONTHLY_PAYMENTS, ACCOUNTS)
    current_accounts = get_current_accounts(accounts, policy).select(*ACCOUNT_KEY)
    joined = salted_join(
        filter_by_region(payments, policy.region),
        current_accounts,
        "customer_id",
        "inner",
    )
    return cast_decimals_to_double(
        joined.select(*ACCOUNT_KEY, "payment_month", *PAYMENT_MEASURES)
    )


def payments_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer-months whose latest reported payment total differs from the ledger sum.

    The model uses the reported totals, so its inputs are incorrect for these months. Amounts
    are compared as exact decimals.
    """
    tables = (INSTALMENT_PAYMENTS, INSTALMENT_SCHEDULES, MONTHLY_PAYMENTS)
    payments, schedules, monthly_totals = read_tables(spark, data_dir, *tables)
    joined = join_payments_to_schedules(payments, schedules)
    ledger = (
        drop_null_rows(joined, "customer_id", "paid_date", "amount_paid")
        .groupBy("customer_id", truncate_to_month("paid_date").alias("month"))
        .agg(F.sum("amount_paid").alias("ledger_amount"))
    )
    column_renames = {
        "payment_month": "month",
        "total_payment_amount": "reported_amount",
    }
    valid_totals = drop_null_rows(
        monthly_totals.withColumnsRenamed(column_renames), *MONTH_KEY, "reported_amount"
    )
    latest_first = [desc_nulls_last("sync_timestamp"), desc("reported_amount")]
    reported = first_row_per_key(valid_totals, MONTH_KEY, latest_first)

    ledger_amount = col("ledger_amount")
    reported_amount = col("reported_amount")
    difference = coalesce(reported_amount, lit(0)) - coalesce(ledger_amount, lit(0))
    mismatches = ledger.join(reported, MONTH_KEY, "full").filter(
        ~ledger_amount.eqNullSafe(reported_amount)
    )
    return cast_decimals_to_double(
        mismatches.select(
            *MONTH_KEY, ledger_amount, reported_amount, difference.alias("difference")
        )
    )
