"""Research study history: no date cutoff, device usage during ownership, tenure-scaled features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, greatest, lit

from duewatch.config import Policy
from duewatch.functions.values import to_flag
from duewatch.operators import devices
from duewatch.operators.accounts import ACCOUNT_KEY, get_current_accounts
from duewatch.operators.cleaning import (
    cast_decimals_to_double,
    replace_empty_strings_with_null,
)
from duewatch.operators.colocation import (
    CustomerPartitioning,
    build_customer_histories,
    colocated_join,
)
from duewatch.operators.features import (
    FEATURES,
    LOOKBACK_ROWS,
    REPAYMENT_FEATURES,
    RollingFeature,
    build_feature_columns,
    prepare_history_rows,
    build_label_column,
    build_history_sort_keys,
)
from duewatch.operators.ordering import HistoryWindow
from duewatch.operators.panel import (
    INSTALMENT_COLUMNS,
    MONTH_KEY,
    PAYMENT_MEASURES,
    deduplicate_instalments,
    get_account_instalments,
    get_payment_reports,
    get_payment_versions,
    add_accounts_without_credit,
)
from duewatch.sources.tables import Sources
from duewatch.workspace import materialize

USAGE_COLUMNS = ["mean_energy", "inactive_days"]
ROLLING_FEATURES = {
    **REPAYMENT_FEATURES,
    "avg_energy_3m": RollingFeature(avg, "mean_energy", 3),
    "inactive_days_3m": RollingFeature(avg, "inactive_days", 3),
}
TREND_FEATURE = "payment_ratio_trend"
MODEL_FEATURES = (*FEATURES, TREND_FEATURE)

# Number of times the study divides each feature by customer tenure. The default is once.
TENURE_DIVISIONS = {
    "payment_ratio_1m": 0,
    "avg_payment_ratio_3m": 0,
    "avg_payment_ratio_6m": 2,
    "days_late_last_month": 0,
}


def get_readings_in_possession(
    accounts: DataFrame, status_changes: DataFrame, telemetry: DataFrame, policy: Policy
) -> DataFrame:
    """The region's device readings, less those from before a sale or after a repossession.

    ``accounts`` holds the current record of each customer.
    """
    intervals = devices.get_possession_intervals(accounts, status_changes)
    return devices.filter_to_possession_intervals(
        devices.get_device_readings(telemetry, policy.region), intervals
    )


def build_research_panel(
    sources: Sources,
    status_changes: DataFrame,
    policy: Policy,
    partitioning: CustomerPartitioning | None = None,
) -> DataFrame:
    """Return all instalments of each customer's current account, including future and undated ones.

    With ``partitioning``, the joins are co-located, which only suits non-skewed customers.
    """
    current_accounts = get_current_accounts(sources.accounts, policy)
    accounts = materialize(current_accounts.select(*ACCOUNT_KEY, "account_created_at"))
    credit_columns = ["country", *INSTALMENT_COLUMNS]
    credit = replace_empty_strings_with_null(
        sources.credit.select(*ACCOUNT_KEY, *credit_columns)
    )
    readings = get_readings_in_possession(
        accounts, status_changes, sources.telemetry, policy
    )
    usage = devices.summarise_monthly_usage(readings).withColumnRenamed(
        devices.DEVICE_MONTH, "month"
    )
    columns = [
        *ACCOUNT_KEY,
        "month",
        *credit_columns,
        *PAYMENT_MEASURES,
        *USAGE_COLUMNS,
    ]
    if partitioning:
        account_credit = colocated_join(
            partitioning.deal(accounts), partitioning.deal(credit), "account_id", "left"
        )
        payments = partitioning.deal(
            get_payment_reports(sources.payments, policy, None)
        ).distinct()
        panel = deduplicate_instalments(account_credit)
        for monthly_df in (partitioning.deal(usage.drop("account_id")), payments):
            panel = colocated_join(panel, monthly_df, "month", "left")
        return cast_decimals_to_double(panel.select(*columns))

    panel = (
        get_account_instalments(accounts, credit)
        .join(usage, [*ACCOUNT_KEY, "month"], "left")
        .join(get_payment_versions(sources.payments, policy), MONTH_KEY, "left")
        .select(*columns)
    )
    return add_accounts_without_credit(cast_decimals_to_double(panel), accounts, credit)


def build_research_history(
    sources: Sources, status_changes: DataFrame, policy: Policy
) -> DataFrame:
    """Build the study panel with ``row_no``, ``months_active``, scaled features, trend, label."""

    def build_history_rows(
        source_subset: Sources, partitioning: CustomerPartitioning | None
    ) -> DataFrame:
        panel = build_research_panel(
            source_subset, status_changes, policy, partitioning
        )
        return prepare_history_rows(panel, policy, *USAGE_COLUMNS)

    history_window = HistoryWindow(
        "customer_id",
        build_history_sort_keys(),
        lambda window: build_feature_columns(window, ROLLING_FEATURES)
        | build_label_column(window),
        before=LOOKBACK_ROWS,
        after=1,
        totals={"months_active": to_flag(col("month").isNotNull())},
    )
    return (
        build_customer_histories(sources, policy, build_history_rows, history_window)
        .withColumns({name: _scale_by_tenure(name) for name in ROLLING_FEATURES})
        .withColumn(
            TREND_FEATURE, col("avg_payment_ratio_3m") - col("avg_payment_ratio_6m")
        )
    )


def _scale_by_tenure(feature: str) -> Column:
    value = col(feature)
    for _ in range(TENURE_DIVISIONS.get(feature, 1)):
        value /= greatest("months_active", lit(1))
    return value
