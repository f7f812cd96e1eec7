"""Repayment features and the PAR30 label, computed over each customer's history.

Features use only preceding rows and the label uses the next row, so a row's own outcome leaks into
neither. Suffixes such as ``_3m`` count history rows, not calendar months.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    when,
)

from duewatch.config import LABEL_COLUMN, Policy
from duewatch.functions import repayment
from duewatch.months import MonthLike, MonthRange
from duewatch.operators.accounts import (
    ACCOUNT_KEY,
    get_current_accounts,
    get_eligible_accounts,
)
from duewatch.operators.colocation import CustomerPartitioning, build_customer_histories
from duewatch.operators.ordering import ROW_NO, HistoryWindow, top_n_per_key
from duewatch.operators.panel import build_panel
from duewatch.sources.tables import Sources


class RollingFeature(NamedTuple):
    """A rolling aggregate of one column over the previous ``rows`` rows."""

    aggregate: Callable[[str], Column]
    column: str
    rows: int

    def over(self, window: WindowSpec) -> Column:
        """Return the aggregate, or null if the window frame is incomplete or contains a null."""
        if self.rows == 1:
            return lag(self.column).over(window)
        frame = window.rowsBetween(-self.rows, -1)
        is_complete = count(self.column).over(frame) == self.rows
        return when(is_complete, self.aggregate(self.column).over(frame))


# Model input features, in the order used by saved models.
REPAYMENT_FEATURES = {
    "payment_ratio_1m": RollingFeature(last, "payment_ratio", 1),
    "avg_payment_ratio_3m": RollingFeature(avg, "payment_ratio", 3),
    "avg_payment_ratio_6m": RollingFeature(avg, "payment_ratio", 6),
    "missed_payments_3m": RollingFeature(F.sum, "missed_payment", 3),
    "missed_payments_6m": RollingFeature(F.sum, "missed_payment", 6),
    "partial_payments_3m": RollingFeature(F.sum, "partial_payment", 3),
    "avg_gap_3m": RollingFeature(avg, "payment_gap", 3),
    "avg_balance_3m": RollingFeature(avg, "total_balance", 3),
    "payment_count_3m": RollingFeature(F.sum, "total_payment_count", 3),
    "payment_amount_3m": RollingFeature(F.sum, "total_payment_amount", 3),
    "days_late_last_month": RollingFeature(last, "days_late", 1),
    "max_days_late_3m": RollingFeature(F.max, "days_late", 3),
    "max_days_late_6m": RollingFeature(F.max, "days_late", 6),
}
FEATURES = tuple(REPAYMENT_FEATURES)
LOOKBACK_ROWS = max(feature.rows for feature in REPAYMENT_FEATURES.values())

ROW_KEY = ["customer_id", ROW_NO]

# Histories are sorted by due date. The remaining columns are tie-breakers that cover every feature
# input, so the order of any rows that still tie does not affect the results.
HISTORY_ORDER = (
    "expected_date",
    "expected_amount",
    "final_amount_paid",
    "days_late",
    "total_balance",
    "total_payment_count",
    "total_payment_amount",
    "account_type",
)


def add_indicators(instalments: DataFrame, policy: Policy) -> DataFrame:
    """Add row-level indicators: missed payment, partial payment, payment ratio, gap and PAR30."""
    paid = col("final_amount_paid")
    expected = col("expected_amount")
    return instalments.withColumns(
        {
            "missed_payment": repayment.missed_payment(paid),
            "partial_payment": repayment.partial_payment(
                paid, expected, policy.unpaid_is_partial
            ),
            "payment_ratio": repayment.payment_ratio(
                paid, expected, policy.undefined_ratio
            ),
            "payment_gap": repayment.payment_gap(paid, expected),
            "par30": repayment.par_flag(col("days_late")),
        }
    )


def prepare_history_rows(
    panel: DataFrame, policy: Policy, *extra_cols: str
) -> DataFrame:
    """Select the panel columns needed for sorting and features, and add the indicators."""
    return add_indicators(
        panel.select(*ACCOUNT_KEY, "month", *HISTORY_ORDER, *extra_cols), policy
    )


def build_feature_columns(
    window: WindowSpec, features: Mapping[str, RollingFeature] = REPAYMENT_FEATURES
) -> dict[str, Column]:
    """Build the feature columns as doubles. ``window`` must order a customer's rows oldest first."""
    return {
        name: feature.over(window).cast("double") for name, feature in features.items()
    }


def build_label_column(window: WindowSpec) -> dict[str, Column]:
    """Build the label column: the next row's PAR30 flag, or null on the last row."""
    return {LABEL_COLUMN: lead("par30").over(window)}


def build_history_sort_keys(columns: Sequence[str] = HISTORY_ORDER) -> list[Column]:
    """Return the ascending sort keys for a history, with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def build_feature_history(
    sources: Sources, policy: Policy, as_of: MonthLike | None
) -> DataFrame:
    """Return every customer's panel rows with ``row_no``, indicators, features and label."""

    def build_rows(
        source_subset: Sources, partitioning: CustomerPartitioning | None
    ) -> DataFrame:
        accounts = get_current_accounts(source_subset.accounts, policy)
        return prepare_history_rows(
            build_panel(source_subset, accounts, policy, as_of, partitioning), policy
        )

    history_window = HistoryWindow(
        "customer_id",
        build_history_sort_keys(),
        lambda window: build_feature_columns(window) | build_label_column(window),
        before=LOOKBACK_ROWS,
        after=1,
    )
    return build_customer_histories(sources, policy, build_rows, history_window)


def build_feature_snapshot(
    sources: Sources,
    policy: Policy,
    as_of: MonthLike,
    eligible_accounts: DataFrame | None = None,
) -> DataFrame:
    """Return the panel row to score for each eligible customer, with its features.

    That row depends only on the most recent history, so earlier rows are dropped before the shuffle
    by customer. This keeps window partitions small even for skewed customers. Pass
    ``eligible_accounts`` to avoid recomputing them.
    """
    eligible_accounts = (
        get_eligible_accounts(sources.accounts, policy)
        if eligible_accounts is None
        else eligible_accounts
    )
    panel = build_panel(sources, eligible_accounts, policy, as_of, count_first=True)
    scored_rank = 2 if policy.score_labelled_row else 1
    newest_first = [desc_nulls_first(name) for name in HISTORY_ORDER]
    recent_df = top_n_per_key(
        panel, ["customer_id"], newest_first, scored_rank + LOOKBACK_ROWS, "_from_end"
    )
    window = Window.partitionBy("customer_id").orderBy(desc("_from_end"))
    return (
        prepare_history_rows(recent_df, policy, "_from_end")
        .withColumns(build_feature_columns(window))
        .filter(col("_from_end") == scored_rank)
        .drop("_from_end")
    )


def build_monthly_feature_snapshots(
    sources: Sources, policy: Policy, months: MonthRange
) -> DataFrame:
    """Compute :func:`build_feature_snapshot` for each ``as_of`` month in a range in a single pass.

    An earlier cutoff only truncates a history and does not change the remaining rows' features.
    Each row is therefore the snapshot from the month it becomes the row to score until the month
    a newer row supersedes it.
    """
    rows_after = 1 if policy.score_labelled_row else 0

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return build_feature_columns(window) | {
            "_scored_from": lead("month", rows_after).over(window),
            "_replaced_in": lead("month", rows_after + 1).over(window),
        }

    panel = build_panel(
        sources, get_eligible_accounts(sources.accounts, policy), policy, months.last
    )
    history_window = HistoryWindow(
        "customer_id",
        build_history_sort_keys(),
        build_window_columns,
        LOOKBACK_ROWS,
        rows_after + 1,
    )
    valid_from = greatest("_scored_from", lit(months.first))
    valid_to = least(add_months("_replaced_in", -1), lit(months.last))
    return (
        history_window.apply(prepare_history_rows(panel, policy))
        .filter(col("_scored_from").isNotNull() & (valid_from <= valid_to))
        .withColumn(
            "as_of", explode(sequence(valid_from, valid_to, expr("INTERVAL 1 MONTH")))
        )
        .drop("_scored_from", "_replaced_in")
    )
