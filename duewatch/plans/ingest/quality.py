"""Data quality checks for source issues that would silently distort scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from duewatch.config import AS_OF, BATCH_POLICY, Policy
from duewatch.functions.dates import (
    format_month,
    truncate_to_month,
    is_in_or_before_month,
)
from duewatch.functions.values import any_null, sum_money
from duewatch.months import MonthLike
from duewatch.operators import profiling
from duewatch.operators.accounts import (
    ACCOUNT_KEY,
    get_current_accounts,
    parse_customer_ids,
)
from duewatch.operators.cleaning import drop_null_rows
from duewatch.operators.joins import salted_join, stack
from duewatch.operators.panel import (
    MONTH_KEY,
    get_payment_versions,
    get_telemetry_versions,
)
from duewatch.sources import schemas
from duewatch.sources.tables import SCORING_TABLES, read_table, read_tables
from duewatch.workspace import materialize

# Categorical columns that downstream filters match by exact value.
CATEGORY_COLUMNS = {
    schemas.ACCOUNTS: ("current_account_status", "account_type", "company_region"),
    schemas.CREDIT_HISTORY: ("country", "account_type", "installment_type"),
    schemas.STATUS_CHANGES: ("current_status",),
}

# A HyperLogLog sketch with 2 ** 15 registers has a standard error of about 0.6%.
SKETCH_BITS = 15


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, completeness and month range of every source column."""
    tables = (*SCORING_TABLES, schemas.STATUS_CHANGES, schemas.CUSTOMER_REQUESTS)
    profiles = {
        table.name: profiling.profile_columns(
            read_table(spark, data_dir, table, keep_unknown=True)
        )
        for table in tables
    }
    return stack(profiles, "source_table")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank status, type and region values by frequency to find rare spellings that filters miss."""
    table_dfs = zip(CATEGORY_COLUMNS, read_tables(spark, data_dir, *CATEGORY_COLUMNS))
    return profiling.rank_categories(
        {table.name: df.select(*CATEGORY_COLUMNS[table]) for table, df in table_dfs}
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise customer overlap between sources, to show how many a join would drop."""
    *scoring_dfs, requests = read_tables(
        spark, data_dir, *SCORING_TABLES, schemas.CUSTOMER_REQUESTS
    )
    customers_by_source = {
        table.name: df for table, df in zip(SCORING_TABLES, scoring_dfs)
    }
    customers_by_source[schemas.CUSTOMER_REQUESTS.name] = parse_customer_ids(
        requests, "customerid"
    )
    return profiling.customer_overlap(customers_by_source)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct customers per activity source by month, year and overall.

    Only small monthly HLL sketches are shuffled; they are merged for the yearly and overall counts.
    """
    activity_dfs = read_tables(spark, data_dir, *schemas.ACTIVITY_DATE_COLUMNS)
    activity_by_source = {
        table.name: df.select(
            "customer_id", truncate_to_month(date_column).alias("month")
        )
        for (table, date_column), df in zip(
            schemas.ACTIVITY_DATE_COLUMNS.items(), activity_dfs
        )
    }
    sketch = hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch")
    periods = array(format_month("month"), date_format("month", "yyyy"), lit("all"))
    distinct_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        drop_null_rows(stack(activity_by_source, "source_table"), *MONTH_KEY)
        .groupBy("source_table", "month")
        .agg(count("*").alias("row_count"), sketch)
        .withColumn("period", explode(periods))
        .groupBy("source_table", "period")
        .agg(
            F.sum("row_count").alias("row_count"), distinct_estimate.alias("customers")
        )
    )


def source_grain_audit(
    spark: SparkSession, data_dir: str, *, policy: Policy = BATCH_POLICY
) -> DataFrame:
    """Find customer-months with conflicting record versions and report their join fan-out.

    Feature windows are row-based, so each extra row displaces a real month from the window.
    """
    tables = (schemas.MONTHLY_PAYMENTS, schemas.DEVICE_TELEMETRY)
    payments, telemetry = read_tables(spark, data_dir, *tables)
    versions = {
        "payment_versions": get_payment_versions(payments, policy).select(*MONTH_KEY),
        "telemetry_versions": get_telemetry_versions(telemetry, policy).select(
            *MONTH_KEY
        ),
    }
    version_counts = (count_if(col("kind") == kind).alias(kind) for kind in versions)
    payment_fan_out, telemetry_fan_out = (greatest(kind, lit(1)) for kind in versions)
    return (
        stack(versions, "kind")
        .groupBy(*MONTH_KEY)
        .agg(*version_counts)
        .withColumn("fan_out", payment_fan_out * telemetry_fan_out)
        .filter("fan_out > 1")
    )


def join_loss_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    policy: Policy = BATCH_POLICY,
) -> DataFrame:
    """Summarise instalment rows, customers and expected amount by outcome (used or drop reason)."""
    accounts, credit = read_tables(
        spark, data_dir, schemas.ACCOUNTS, schemas.CREDIT_HISTORY
    )
    has_null_key = any_null([*ACCOUNT_KEY, "expected_date"])
    pre_join_drop_reason = when(has_null_key, "null_key").when(
        ~is_in_or_before_month("expected_date", as_of), "after_cutoff"
    )
    account_totals = credit.groupBy(
        *ACCOUNT_KEY, pre_join_drop_reason.alias("own_fault")
    ).agg(
        count("*").alias("row_count"), F.sum("expected_amount").alias("expected_amount")
    )

    known_customers = accounts.select(
        "customer_id", lit(True).alias("is_known")
    ).distinct()
    current_accounts = get_current_accounts(accounts, policy).select(
        "customer_id",
        lit(True).alias("is_in_region"),
        col("account_id").alias("current_id"),
    )
    outcome = (
        when(col("own_fault").isNotNull(), col("own_fault"))
        .when(col("is_known").isNull(), "unknown_customer")
        .when(col("is_in_region").isNull(), "other_region")
        .when(col("account_id") == col("current_id"), "used")
        .otherwise("other_account")
    )
    customers = known_customers.join(current_accounts, "customer_id", "left")
    return (
        salted_join(materialize(account_totals), customers, "customer_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
            sum_money("expected_amount").alias("expected_amount"),
        )
    )
