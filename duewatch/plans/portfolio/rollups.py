"""Aggregate instalments and device readings to one row per customer-month or customer."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, spark_partition_id, when

from duewatch.config import REGION
from duewatch.functions.dates import truncate_to_month
from duewatch.functions.repayment import late_payment
from duewatch.functions.values import sum_money, total
from duewatch.operators import devices
from duewatch.operators.cleaning import drop_null_rows
from duewatch.operators.panel import MONTH_KEY
from duewatch.sources.schemas import CREDIT_HISTORY, DEVICE_TELEMETRY
from duewatch.sources.tables import read_table

# Grouping and sorting hold a task's rows in memory, so the partition count must scale with input.
INSTALMENTS_PER_TASK = 250_000


def monthly_credit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amount due, amount paid, balance and median days late per customer-month.

    All of a customer's accounts are included. Each input partition is first pre-aggregated to one
    row per customer-month and ``days_late`` value. The exact median is computed from those counts,
    so a skewed customer-month's raw rows never have to fit in a single task.
    """
    credit = read_table(spark, data_dir, CREDIT_HISTORY)
    amount_columns = ("expected_amount", "final_amount_paid", "total_balance")
    default_parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        default_parallelism, math.ceil(credit.count() / INSTALMENTS_PER_TASK)
    )
    group_keys = [*MONTH_KEY, "days_late", "piece"]
    days_late_counts = (
        drop_null_rows(credit, "customer_id", "expected_date")
        .withColumns(
            {"month": truncate_to_month("expected_date"), "piece": spark_partition_id()}
        )
        .repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(
            count("days_late").alias("times"),
            *(F.sum(name).alias(name) for name in amount_columns),
        )
        .repartition(num_partitions, *MONTH_KEY)
    )
    window = Window.partitionBy(*MONTH_KEY).orderBy("days_late")
    cumulative_count, total_count = (
        F.sum("times").over(window.rowsBetween(Window.unboundedPreceding, frame_end))
        for frame_end in (Window.currentRow, Window.unboundedFollowing)
    )
    # The midpoint falls within one value's cumulative range, or between two that are then averaged.
    spans_midpoint = (total_count / 2).between(
        cumulative_count - col("times"), cumulative_count
    )
    return (
        days_late_counts.withColumn("middle", when(spans_midpoint, col("days_late")))
        .groupBy(*MONTH_KEY)
        .agg(
            *(sum_money(name).alias(name) for name in amount_columns),
            avg("middle").alias("median_days_late"),
        )
        .withColumn("late_payment", late_payment(col("total_balance")))
    )


def monthly_telemetry_rollup(
    spark: SparkSession, data_dir: str, *, region: str = REGION
) -> DataFrame:
    """Sum device usage per customer and month, so it can be joined to a history without fan-out."""
    keys = ["customer_id", devices.DEVICE_MONTH]
    readings = devices.get_device_readings(
        read_table(spark, data_dir, DEVICE_TELEMETRY), region
    )
    sums = (total(name).alias(name) for name in devices.USAGE_MEASURES)
    return drop_null_rows(readings, *keys).groupBy(*keys).agg(*sums)


def telemetry_usage_by_customer(
    spark: SparkSession, data_dir: str, *, region: str = REGION
) -> DataFrame:
    """Summarise device usage and its variability per customer; idle devices are rarely paid for."""
    readings = devices.get_device_readings(
        read_table(spark, data_dir, DEVICE_TELEMETRY), region
    )
    return devices.summarise_usage(readings, ["customer_id"]).fillna(
        {"std_days_with_data": 0.0}
    )
