"""Build customer histories with one shuffle per source by co-partitioning on customer.

Deduplication, month joins and history ordering all operate within a customer, so they need no
further shuffle once the sources are partitioned by customer. Skewed customers that might overload
a task are detected first, from the key columns alone, and are spread across tasks at each step.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    greatest,
    lit,
    month,
    pmod,
    shiftright,
    when,
    year,
)

from duewatch.config import Policy
from duewatch.operators.accounts import ACCOUNT_KEY, get_current_accounts
from duewatch.operators.cleaning import drop_null_rows
from duewatch.operators.joins import (
    prepare_lookup_join,
    prepare_key_filter,
    get_max_rows_per_key,
)
from duewatch.operators.ordering import HistoryWindow
from duewatch.session import SHUFFLE_PARTITIONS
from duewatch.sources.tables import Sources
from duewatch.workspace import materialize

CUSTOMER_KEY = "customer_id"

# The partition count scales with the source row count to keep per-task sorts and hash tables small.
SOURCE_ROWS_PER_TASK = 500_000
# Each instalment is compared with all of its customer's monthly reports, so their count is limited.
MAX_REPORTS_PER_CUSTOMER = 1_000
# Four 64-bit words cover 21 years of distinct months. Longer histories only inflate the estimate.
MONTH_BITMAP_WORDS = 4


@dataclass(frozen=True)
class CustomerPartitioning:
    """Hash partitioning by customer into at least ``tasks`` partitions."""

    tasks: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by customer, dropping rows with a null customer ID."""
        df = drop_null_rows(df, CUSTOMER_KEY)
        if self.tasks > int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)):
            return df.repartition(self.tasks, CUSTOMER_KEY)
        return df.repartition(CUSTOMER_KEY)


def colocated_join(
    left: DataFrame, right: DataFrame, column: str, how: str
) -> DataFrame:
    """Join two DataFrames co-partitioned by customer on the customer key and ``column``.

    ``column`` is matched with a single-value range, as an equality would trigger another shuffle.
    """
    right = right.withColumnsRenamed({CUSTOMER_KEY: "_customer", column: "_value"})
    value = col("_value")
    join_condition = (col(CUSTOMER_KEY) == col("_customer")) & col(column).between(
        value, value
    )
    return left.join(right, join_condition, how).drop("_customer", "_value")


def build_customer_histories(
    sources: Sources,
    policy: Policy,
    build_rows: Callable[[Sources, CustomerPartitioning | None], DataFrame],
    window: HistoryWindow,
) -> DataFrame:
    """Apply ``window`` to the rows that ``build_rows`` returns for each current account.

    ``build_rows`` is called with a partitioning for regular customers and with None for skewed
    customers, if there are any. Its output must not depend on the partitioning.
    """
    sizes = materialize(_estimate_customer_sizes(sources))
    summary = sizes.agg(
        F.sum("rows"), bool_or("has_many_accounts"), bool_or("is_large")
    )
    source_row_count, any_with_many_accounts, has_skew = summary.first()
    partitioning = CustomerPartitioning(
        math.ceil((source_row_count or 0) / SOURCE_ROWS_PER_TASK)
    )
    if any_with_many_accounts:
        multi_account_customers = sizes.filter("has_many_accounts").select(CUSTOMER_KEY)
        sources = sources._replace(
            credit=_drop_non_current_account_rows(
                sources, multi_account_customers, policy
            )
        )
    if not has_skew:
        return window.apply_whole(build_rows(sources, partitioning))

    join_skewed = prepare_lookup_join(
        sizes.filter("is_large").select(CUSTOMER_KEY), CUSTOMER_KEY
    )
    regular_df = build_rows(
        Sources(*(join_skewed(df, "left_anti") for df in sources)), partitioning
    )
    skewed_df = build_rows(
        Sources(*(join_skewed(df, "left_semi") for df in sources)), None
    )
    return window.apply_whole(regular_df).unionByName(window.apply(skewed_df))


def _drop_non_current_account_rows(
    sources: Sources, customers: DataFrame, policy: Policy
) -> DataFrame:
    """Drop the credit rows of ``customers`` that do not belong to their current account."""
    current_accounts = customers.join(
        get_current_accounts(sources.accounts, policy), CUSTOMER_KEY, "left"
    )
    current_keys = prepare_key_filter(
        current_accounts.select(*ACCOUNT_KEY).toDF("_holder", "_current")
    )
    is_non_current = (
        ~col("account_id").eqNullSafe(col("_current")) | col("_current").isNull()
    )
    return sources.credit.join(
        current_keys, (col(CUSTOMER_KEY) == col("_holder")) & is_non_current, "anti"
    )


def _estimate_customer_sizes(sources: Sources) -> DataFrame:
    """Count source ``rows`` per customer and flag those whose input or history may overload a task.

    A history covers one account and has a row for each combination of instalment, payment report
    and device report in a month. ``has_many_accounts`` flags customers who exceed the limit only
    when their accounts are combined.
    """
    monthly_sources = {
        "_paid": (sources.payments, "payment_month"),
        "_used": (sources.telemetry, "device_timestamp_month"),
    }
    keys = sources.credit.select(*ACCOUNT_KEY, lit(True).alias("_due"))
    for name, (reports, month_col) in monthly_sources.items():
        month_index = pmod(
            12 * year(month_col) + month(month_col), 64 * MONTH_BITMAP_WORDS
        ).alias(name)
        keys = keys.unionByName(
            reports.select(CUSTOMER_KEY, month_index), allowMissingColumns=True
        )

    # Reports have no account ID, so all of a customer's reports fall into one group.
    account_groups = drop_null_rows(keys, CUSTOMER_KEY).groupBy(*ACCOUNT_KEY)
    counts = account_groups.agg(
        count("*").alias("own_rows"),
        count("_due").alias("instalments"),
        greatest(*map(count, monthly_sources)).alias("reports"),
        math.prod(map(_max_monthly_reports_bound, monthly_sources), start=1.0).alias(
            "pairs"
        ),
    )
    limit = get_max_rows_per_key(keys.sparkSession)
    is_large = (F.max("instalments") * F.max("pairs") > limit) | (
        F.max("reports") > MAX_REPORTS_PER_CUSTOMER
    )
    return counts.groupBy(CUSTOMER_KEY).agg(
        F.sum("own_rows").alias("rows"),
        is_large.alias("is_large"),
        (~is_large & (F.sum("instalments") > limit)).alias("has_many_accounts"),
    )


def _max_monthly_reports_bound(number: str) -> Column:
    """Return an upper bound on a group's reports per month, given the month index column ``number``.

    Each of the other distinct months accounts for at least one report. Counting distinct months
    with a bitmap avoids shuffling individual reports.
    """
    bit = call_function("shiftleft", lit(1).cast("bigint"), col(number) % 64)
    words = (
        when(shiftright(number, 6) == n, bit).otherwise(0)
        for n in range(MONTH_BITMAP_WORDS)
    )
    return count(number) - sum(bit_count(bit_or(word)) for word in words) + 1
