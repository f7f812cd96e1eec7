"""Build the panel: one account's instalments per customer, with monthly payments and device usage.

Exact duplicates are removed, while conflicting versions of a month are all kept and fan out the
instalment. Each source is deduplicated before the joins. The result is the same as deduplicating
afterwards, but duplicates are dropped map-side instead of being multiplied by the duplicates on
the other side of the join.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline_outer, struct

from duewatch.config import Policy
from duewatch.functions.dates import (
    truncate_to_month,
    is_in_or_before_month,
    is_in_months,
)
from duewatch.months import MonthLike, MonthRange
from duewatch.operators.accounts import ACCOUNT_KEY
from duewatch.operators.cleaning import (
    filter_by_region,
    cast_decimals_to_double,
    drop_null_rows,
    replace_nans_with_null,
)
from duewatch.operators.colocation import CustomerPartitioning, colocated_join
from duewatch.operators.joins import lookup_join, find_skewed_keys
from duewatch.sources.schemas import CREDIT_HISTORY
from duewatch.sources.tables import Sources
from duewatch.workspace import materialize

MONTH_KEY = ["customer_id", "month"]
INSTALMENT_COLUMNS = [
    name for name in CREDIT_HISTORY.required if name not in ACCOUNT_KEY
]
PAYMENT_MEASURES = ["total_payment_count", "total_payment_amount"]
DEVICE_MEASURES = [
    "days_with_data",
    "total_time_interval_mins",
    "avg_time_interval_mins",
    "avg_energy_consumption_kwh",
    "total_energy_consumption_kwh",
]


def build_panel(
    sources: Sources,
    accounts: DataFrame,
    policy: Policy,
    as_of: MonthLike | None,
    partitioning: CustomerPartitioning | None = None,
    *,
    count_first: bool = False,
) -> DataFrame:
    """Join the dated instalments of ``accounts`` to payments and device usage, up to ``as_of``.

    With ``partitioning``, the joins are co-located, which only suits non-skewed customers. Without
    it, ``count_first`` materializes and counts the instalments to avoid reshuffling the reports.
    """
    credit = filter_credit_in_scope(sources.credit, policy, as_of)
    if not policy.compare_whole_rows:
        credit = credit.select(*ACCOUNT_KEY, *INSTALMENT_COLUMNS)
    reports = {
        "payment": get_payment_reports(sources.payments, policy, as_of),
        "reading": _get_telemetry_reports(sources.telemetry, policy, as_of),
    }
    if partitioning:
        account_keys = partitioning.deal(materialize(accounts.select(*ACCOUNT_KEY)))
        account_credit = colocated_join(
            partitioning.deal(credit), account_keys, "account_id", "left_semi"
        )
        panel = deduplicate_instalments(account_credit)
        for report_df in reports.values():
            panel = colocated_join(
                panel, partitioning.deal(report_df).distinct(), "month", "left"
            )
    else:
        join_reports = _join_versions_split_by_skew if count_first else _join_versions
        panel = join_reports(get_account_instalments(accounts, credit), reports)
        for name in reports:
            panel = panel.select("*", inline_outer(name)).drop(name)
    measures = [*PAYMENT_MEASURES, *DEVICE_MEASURES]
    return cast_decimals_to_double(
        panel.select(*ACCOUNT_KEY, "month", *INSTALMENT_COLUMNS, *measures)
    )


def filter_credit_in_scope(
    credit: DataFrame, policy: Policy, as_of: MonthLike | None
) -> DataFrame:
    """Return the dated instalments in the policy's scope, with no cutoff if ``as_of`` is None."""
    if policy.regional_credit_only:
        credit = filter_by_region(credit, policy.region)
    return _filter_as_of(credit, "expected_date", as_of)


def get_account_instalments(accounts: DataFrame, credit: DataFrame) -> DataFrame:
    """Return the distinct credit rows of the given accounts, with a ``month`` column.

    Joining on both customer and account avoids skew from customers with many accounts.
    """
    account_credit = credit.join(
        accounts.select(*ACCOUNT_KEY), ACCOUNT_KEY, "left_semi"
    )
    return deduplicate_instalments(account_credit)


def deduplicate_instalments(credit: DataFrame) -> DataFrame:
    """Remove duplicate credit rows and add a ``month`` column."""
    return credit.distinct().withColumn("month", truncate_to_month("expected_date"))


def get_payment_versions(
    payments: DataFrame, policy: Policy, as_of: MonthLike | None = None
) -> DataFrame:
    """Return the distinct payment totals for each customer and month in the region."""
    return get_payment_reports(payments, policy, as_of).distinct()


def get_telemetry_versions(
    telemetry: DataFrame, policy: Policy, as_of: MonthLike | None = None
) -> DataFrame:
    """Return the distinct device readings for each customer and month in the region."""
    return _get_telemetry_reports(telemetry, policy, as_of).distinct()


def add_accounts_without_credit(
    panel: DataFrame, accounts: DataFrame, credit: DataFrame
) -> DataFrame:
    """Append a row containing only the IDs for each account that has no row in ``credit``.

    An outer join from accounts is equivalent, but Spark cannot split skewed partitions on its
    credit side.
    """
    credit_keys = credit.select(*ACCOUNT_KEY).distinct()
    unmatched_accounts = accounts.select(*ACCOUNT_KEY).join(
        credit_keys, ACCOUNT_KEY, "left_anti"
    )
    return panel.unionByName(unmatched_accounts, allowMissingColumns=True)


def get_earliest_due_dates(credit: DataFrame, month: MonthLike) -> DataFrame:
    """Return each customer's earliest ``expected_date`` in the month, whether paid or not."""
    due_in_month = drop_null_rows(credit, "customer_id").filter(
        is_in_months("expected_date", MonthRange.of(month))
    )
    return due_in_month.groupBy("customer_id").agg(
        F.min("expected_date").alias("expected_date")
    )


def get_payment_reports(
    payments: DataFrame, policy: Policy, as_of: MonthLike | None
) -> DataFrame:
    """Return the payment totals for each customer and month in the region, including duplicates."""
    extra_dedup_columns = ["customer_created_date"] if policy.compare_whole_rows else []
    filtered_df = _filter_as_of(
        filter_by_region(payments, policy.region), "payment_month", as_of
    )
    month = col("payment_month").alias("month")
    return filtered_df.select(
        "customer_id", month, *PAYMENT_MEASURES, *extra_dedup_columns
    )


def _get_telemetry_reports(
    telemetry: DataFrame, policy: Policy, as_of: MonthLike | None
) -> DataFrame:
    filtered_df = _filter_as_of(
        filter_by_region(telemetry, policy.region), "device_timestamp_month", as_of
    )
    month = col("device_timestamp_month").alias("month")
    # Adding zero normalizes -0.0 to 0.0, so the two are treated as duplicates.
    measures = ((col(name) + 0).alias(name) for name in DEVICE_MEASURES)
    return replace_nans_with_null(filtered_df.select("customer_id", month, *measures))


def _join_versions(
    instalments: DataFrame, reports: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each month's reports, shuffling them twice so that AQE can split skewed partitions."""
    return lookup_join(instalments, _versions(reports), MONTH_KEY, "left")


def _join_versions_split_by_skew(
    instalments: DataFrame, reports: Mapping[str, DataFrame]
) -> DataFrame:
    """Like :func:`_join_versions`, with the second shuffle only for skewed customers.

    For all other customers, the join reuses the partitioning of the aggregated reports.
    """
    instalments = materialize(instalments)
    skewed_customers = find_skewed_keys(instalments, "customer_id")
    if skewed_customers is None:
        return instalments.join(_versions(reports), MONTH_KEY, "left")

    def filter_by_skew(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, skewed_customers, ["customer_id"], how)

    non_skewed_df = filter_by_skew(instalments, "left_anti").join(
        _versions(reports), MONTH_KEY, "left"
    )
    skewed_reports = {
        name: filter_by_skew(df, "left_semi") for name, df in reports.items()
    }
    return non_skewed_df.unionByName(
        _join_versions(filter_by_skew(instalments, "left_semi"), skewed_reports)
    )


def _versions(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Collect each source's distinct reports into a small array, one row per customer and month.

    All sources share one shuffle and are deduplicated map-side before it.
    """
    struct_dfs = (
        df.select(*MONTH_KEY, struct(*df.drop(*MONTH_KEY).columns).alias(name))
        for name, df in reports.items()
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs
    )
    return combined_df.groupBy(*MONTH_KEY).agg(
        *(collect_set(name).alias(name) for name in reports)
    )


def _filter_as_of(
    df: DataFrame, date_column: str, as_of: MonthLike | None
) -> DataFrame:
    df = drop_null_rows(df, "customer_id", date_column)
    return df if as_of is None else df.filter(is_in_or_before_month(date_column, as_of))
