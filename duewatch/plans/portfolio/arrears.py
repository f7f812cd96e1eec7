"""Portfolio PAR30 reports: monthly rates, state transitions and vintage curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    first,
    lead,
    months_between,
    try_divide,
    when,
)

from duewatch.config import AS_OF, LABEL_COLUMN, REGION
from duewatch.functions.dates import truncate_to_month, is_in_or_before_month
from duewatch.functions.repayment import par_flag
from duewatch.functions.values import sum_money
from duewatch.months import MonthLike
from duewatch.operators.cleaning import filter_by_region, drop_null_rows
from duewatch.sources.schemas import CREDIT_HISTORY
from duewatch.sources.tables import read_table


def par30_by_month(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    region: str = REGION,
) -> DataFrame:
    """Compute the two portfolio KPIs, PAR30 rate and collection rate, per due month."""
    credit = filter_by_region(read_table(spark, data_dir, CREDIT_HISTORY), region)
    due_instalments = (
        drop_null_rows(credit, "customer_id")
        .filter(is_in_or_before_month("expected_date", as_of))
        .distinct()
    )
    amount_columns = ("expected_amount", "final_amount_paid")
    per_customer = due_instalments.groupBy(
        "customer_id", truncate_to_month("expected_date").alias("month")
    ).agg(
        F.max(par_flag(col("days_late"))).alias("par30"),
        *(F.sum(name).alias(name) for name in amount_columns),
    )
    monthly = per_customer.groupBy("month").agg(
        count("*").alias("customers"),
        F.sum("par30").alias("par30_customers"),
        avg("par30").alias("par30_rate"),
        *(sum_money(name).alias(name) for name in amount_columns),
    )
    collection_rate = try_divide("final_amount_paid", "expected_amount")
    return monthly.withColumn("collection_rate", collection_rate)


def par30_transitions(
    spark: SparkSession, data_dir: str, *, as_of: MonthLike = AS_OF
) -> DataFrame:
    """Count accounts per due month by their current and next PAR30 state."""
    next_par30 = lead("par30").over(Window.partitionBy("account_id").orderBy("month"))
    transitions = _aggregate_account_months(spark, data_dir, as_of).withColumn(
        LABEL_COLUMN, next_par30
    )
    from_state_total = F.sum("account_count").over(Window.partitionBy("month", "par30"))
    return (
        drop_null_rows(transitions, LABEL_COLUMN)
        .groupBy("month", "par30", LABEL_COLUMN)
        .agg(count("*").alias("account_count"))
        .withColumn("share", col("account_count") / from_state_total)
    )


def par30_by_tenure(
    spark: SparkSession, data_dir: str, *, as_of: MonthLike = AS_OF
) -> DataFrame:
    """Compute vintage curves: each monthly cohort's cumulative ever-PAR30 rate by tenure."""
    month = col("month")
    account_window = Window.partitionBy("account_id")
    cohort_month = F.min(month).over(account_window)
    first_par30_month = F.min(when(col("par30") == 1, month)).over(account_window)
    with_tenure = _aggregate_account_months(spark, data_dir, as_of).select(
        cohort_month.alias("cohort_month"),
        months_between(month, cohort_month).cast("int").alias("tenure_months"),
        (month == first_par30_month).alias("is_first_late"),
    )
    cohort_counts = with_tenure.groupBy("cohort_month", "tenure_months").agg(
        count("*").alias("accounts"), count_if("is_first_late").alias("newly_late")
    )
    # Every account has a row at tenure 0, so a cohort's first count is the cohort size.
    cumulative_window = Window.partitionBy("cohort_month").orderBy("tenure_months")
    cohort_size = first("accounts").over(cumulative_window)
    ever_par30 = F.sum("newly_late").over(cumulative_window)
    return cohort_counts.select(
        "cohort_month",
        "tenure_months",
        cohort_size.alias("cohort_accounts"),
        ever_par30.alias("ever_par30"),
        (ever_par30 / cohort_size).alias("ever_par30_rate"),
    )


def _aggregate_account_months(
    spark: SparkSession, data_dir: str, as_of: MonthLike
) -> DataFrame:
    """Aggregate to one row per account and due month, which bounds per-account window sizes."""
    credit = drop_null_rows(read_table(spark, data_dir, CREDIT_HISTORY), "account_id")
    return (
        credit.filter(is_in_or_before_month("expected_date", as_of))
        .groupBy("account_id", truncate_to_month("expected_date").alias("month"))
        .agg(F.max(par_flag(col("days_late"))).alias("par30"))
    )
