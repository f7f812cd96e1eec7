"""Reconstruct point-in-time month-end snapshots by reversing later payments and status events.

The sources hold only current amounts and days late. Adjustments are computed once per account
and due date, as arrays with one element per month, so additional months need no extra joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    get,
    isnotnull,
    last_day,
    least,
    lit,
    months_between,
    struct,
    unix_date,
    when,
)

from duewatch.functions.dates import is_in_or_before_month
from duewatch.months import MonthRange
from duewatch.operators.cleaning import cast_ids_to_numeric, drop_null_rows
from duewatch.operators.joins import salted_join
from duewatch.sources.schemas import MONEY_TYPE

DUE_DATE_KEY = ["account_id", "expected_date"]


def compute_later_changes(
    credit: DataFrame,
    scheduled_payments: DataFrame,
    status_changes: DataFrame,
    months: MonthRange,
) -> DataFrame:
    """Compute the changes made after each month end, per account and due date.

    ``paid_later`` is the amount paid later for that due date, ``paid_later_to_date`` is its running
    total over due dates, and ``statuses`` holds the account's status at each month end.
    """
    payments = drop_null_rows(scheduled_payments, *DUE_DATE_KEY).filter(
        ~is_in_or_before_month("paid_date", months.first)
    )
    due_dates = drop_null_rows(credit, *DUE_DATE_KEY).select(*DUE_DATE_KEY)
    amount = col("amount_paid")
    paid_after_month_ends = (
        F.sum(when(~is_in_or_before_month("paid_date", month), amount))
        for month in months
    )
    per_due_date = (
        due_dates.unionByName(payments, allowMissingColumns=True)
        .filter(is_in_or_before_month("expected_date", months.last))
        .groupBy(*DUE_DATE_KEY)
        .agg(array(*paid_after_month_ends).alias("paid_later"))
    )
    # This window is safe from skew: after aggregation, an account has at most one row per day.
    running_window = Window.partitionBy("account_id").orderBy("expected_date")
    running_totals = (
        F.sum(col("paid_later")[month_index]).over(running_window)
        for month_index, _ in enumerate(months)
    )
    return per_due_date.withColumn("paid_later_to_date", array(*running_totals)).join(
        _get_month_end_statuses(status_changes, months), "account_id", "left"
    )


def join_later_changes(instalments: DataFrame, changes: DataFrame) -> DataFrame:
    """Join the output of :func:`compute_later_changes` to scanned or materialized instalments."""
    return salted_join(instalments, changes, DUE_DATE_KEY, "left")


def rewind_instalments(instalments: DataFrame, months: MonthRange) -> DataFrame:
    """Roll back :func:`join_later_changes` rows to their ``as_of_month``; add ``status_then``."""
    month_index = months_between("as_of_month", lit(months.first)).cast("int")
    days_since_due = datediff(last_day("as_of_month"), "expected_date")

    def adjust_amount(amount_column: str, change_column: str, sign: int) -> Column:
        decimal_amount = col(amount_column).cast(MONEY_TYPE) + sign * coalesce(
            get(change_column, month_index), lit(0)
        )
        return decimal_amount.cast("double")

    return instalments.withColumns(
        {
            "final_amount_paid": adjust_amount("final_amount_paid", "paid_later", -1),
            "total_balance": adjust_amount("total_balance", "paid_later_to_date", 1),
            "days_late": when(
                isnotnull("days_late"), least("days_late", days_since_due)
            ),
            "status_then": get("statuses", month_index),
        }
    ).drop("paid_later", "paid_later_to_date", "statuses")


def _get_month_end_statuses(status_changes: DataFrame, months: MonthRange) -> DataFrame:
    """Return month-end statuses per account; same-day ties take the first status by code point."""
    status = col("current_status")
    sort_key = struct(-unix_date("status_date"), status.isNull(), status)
    latest_events = (
        F.min(when(is_in_or_before_month("status_date", month), sort_key))
        for month in months
    )
    events_by_account = cast_ids_to_numeric(status_changes, "account_id").groupBy(
        "account_id"
    )
    return events_by_account.agg(
        array(*(event["current_status"] for event in latest_events)).alias("statuses")
    )
