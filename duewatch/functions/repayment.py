"""Row-level repayment indicators for instalments and account status events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lower, try_divide, when

from duewatch.config import PAR_DAYS
from duewatch.functions.values import to_flag

# Lowercase account statuses that indicate the customer has defaulted.
DEFAULT_STATUSES = (
    "repossession",
    "rejected",
    "write off",
    "pending repossession",
    "refunded",
    "arrears",
)


def par_flag(days_late: Column, days: int = PAR_DAYS) -> Column:
    """Return 1 if the instalment is at least ``days`` past due, else 0 (including for null)."""
    return to_flag(days_late >= days)


def missed_payment(paid: Column) -> Column:
    """Return 1 if the amount paid is exactly zero, else 0 (including for null)."""
    return to_flag(paid == 0)


def partial_payment(
    paid: Column, expected: Column, unpaid_counts: bool = False
) -> Column:
    """Return 1 if underpaid, else 0. Zero payments count only if ``unpaid_counts`` is set."""
    is_underpaid = paid < expected
    return to_flag(is_underpaid if unpaid_counts else is_underpaid & (paid != 0))


def payment_ratio(
    paid: Column, expected: Column, undefined: float | None = 0.0
) -> Column:
    """Return ``paid / expected``, uncapped, or ``undefined`` if ``expected`` is zero or null."""
    ratio = try_divide(paid.cast("double"), expected.cast("double"))
    return when(expected != 0, ratio).otherwise(undefined)


def payment_gap(paid: Column, expected: Column) -> Column:
    """Return the outstanding amount on the instalment, negative if overpaid."""
    return expected.cast("double") - paid.cast("double")


def days_past_due(paid_date: Column, expected_date: Column) -> Column:
    """Return the days from the due date to the payment date, negative if paid early."""
    return datediff(paid_date, expected_date)


def late_payment(balance: Column) -> Column:
    """Return ``Yes`` if there is an outstanding balance, otherwise ``No``."""
    return when(balance > 0, "Yes").otherwise("No")


def is_default_status(status: Column) -> Column:
    """Check whether the status indicates a default (case-insensitive)."""
    return lower(status).isin(*DEFAULT_STATUSES)


def is_repossession(status: Column) -> Column:
    """Check whether the status indicates that the device was repossessed (case-insensitive)."""
    return lower(status) == "repossession"
