"""Device use, and the repossessions that end it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, greatest, lit, stddev_samp

from duewatch.functions.dates import to_business_time, truncate_to_month
from duewatch.functions.repayment import is_repossession
from duewatch.functions.values import round_to_hundredths, total
from duewatch.operators.accounts import ACCOUNT_KEY
from duewatch.operators.cleaning import (
    filter_by_region,
    cast_ids_to_numeric,
    drop_null_rows,
    replace_nans_with_null,
)
from duewatch.operators.joins import lookup_join, salted_join

DEVICE_MONTH = "device_timestamp_month"
USAGE_MEASURES = [
    "days_with_data",
    "total_time_interval_mins",
    "total_energy_consumption_kwh",
]
MINUTES_PER_DAY = 24 * 60


def get_device_readings(telemetry: DataFrame, region: str) -> DataFrame:
    """Return the region's monthly usage (days, minutes and energy), with NaN replaced by null."""
    readings = filter_by_region(telemetry, region).select(
        "customer_id", DEVICE_MONTH, *USAGE_MEASURES
    )
    return replace_nans_with_null(readings)


def get_latest_repossessions(status_changes: DataFrame) -> DataFrame:
    """Return the latest repossession date, ``repossessed_on``, for each repossessed account."""
    events = status_changes.filter(is_repossession(col("current_status")))
    latest_date = F.max("status_date").alias("repossessed_on")
    return (
        cast_ids_to_numeric(events, "account_id").groupBy("account_id").agg(latest_date)
    )


def get_possession_intervals(
    accounts: DataFrame, status_changes: DataFrame
) -> DataFrame:
    """Return the first and last month of device possession for each repossessed account."""
    repossessed = lookup_join(
        accounts, get_latest_repossessions(status_changes), ["account_id"], "inner"
    )
    return repossessed.select(
        *ACCOUNT_KEY,
        "repossessed_on",
        truncate_to_month(to_business_time("account_created_at").cast("date")).alias(
            "start_month"
        ),
        truncate_to_month("repossessed_on").alias("end_month"),
    )


def filter_to_possession_intervals(
    readings: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Drop readings outside the customer's possession interval, as they belong to another user.

    All readings are kept if the customer has no interval or either bound is null.
    """
    start = col("start_month")
    end = col("end_month")
    return (
        salted_join(readings, intervals, "customer_id", "left")
        .filter(start.isNull() | end.isNull() | col(DEVICE_MONTH).between(start, end))
        .select(*ACCOUNT_KEY, DEVICE_MONTH, *USAGE_MEASURES)
    )


def summarise_usage(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate usage per group, normalised by the span from its first to last reported month.

    A group with a single month has a zero span, which is treated as one day and one minute. Rows
    with a null key or month are dropped.
    """
    groups = drop_null_rows(readings, *keys, DEVICE_MONTH).groupBy(*keys)
    first_month = F.min(DEVICE_MONTH)
    last_month = F.max(DEVICE_MONTH)
    span_days = datediff(last_month, first_month).cast("bigint")
    days = greatest(span_days, lit(1))
    minutes = greatest(span_days * MINUTES_PER_DAY, lit(1))
    return groups.agg(
        first_month.alias("first_month"),
        last_month.alias("last_month"),
        (total("days_with_data") / days).alias("pct_times_used"),
        (total("total_time_interval_mins") / minutes).alias("normalized_time_usage"),
        (days - total("days_with_data")).alias("inactive_days"),
        stddev_samp("days_with_data").alias("std_days_with_data"),
        avg("total_energy_consumption_kwh").alias("mean_energy"),
    )


def summarise_monthly_usage(active_readings: DataFrame) -> DataFrame:
    """Summarise usage per repossessed account and month, rounded to two decimal places."""
    keys = [*ACCOUNT_KEY, DEVICE_MONTH]
    cols_to_round = (
        "std_days_with_data",
        "mean_energy",
        "pct_times_used",
        "normalized_time_usage",
    )
    return summarise_usage(active_readings, keys).select(
        *keys,
        *(round_to_hundredths(col(name)).alias(name) for name in cols_to_round),
        "inactive_days",
    )
