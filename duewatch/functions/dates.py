"""Column expressions for months, date cutoffs and business time zone conversion."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    lit,
    timestamp_add,
    trunc,
    unix_micros,
)

from duewatch.config import BUSINESS_UTC_OFFSET
from duewatch.months import MonthLike, MonthRange, get_next_month


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def format_month(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return date_format(date_col, "yyyy-MM")


def is_in_or_before_month(column: str, month: MonthLike) -> Column:
    """Check whether the date is in or before ``month``. A plain comparison allows file skipping."""
    return col(column) < lit(get_next_month(month))


def is_in_months(column: str, months: MonthRange) -> Column:
    """Check whether the date falls within the inclusive month range."""
    return (col(column) >= lit(months.first)) & is_in_or_before_month(
        column, months.last
    )


def to_business_time(
    instant: Column | str, utc_offset: timedelta = BUSINESS_UTC_OFFSET
) -> Column:
    """Convert a timestamp to local business time, independent of the session time zone."""
    local_micros = unix_micros(instant) + utc_offset // timedelta(microseconds=1)
    return timestamp_add(
        "MICROSECOND", local_micros, timestamp_ntz_literal("1970-01-01")
    )


def timestamp_ntz_literal(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal, the type used to store load and run timestamps."""
    return lit(datetime.fromisoformat(text).isoformat()).cast("timestamp_ntz")
