"""Streaming live tables. Each function takes a stream of one source table and a working directory.

All except ``track_daily_collections`` keep bounded per-key state in the stored table itself. They
use min, max or latest-N aggregations, so out-of-order and duplicate rows do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    bool_or,
    collect_list,
    count,
    desc,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from duewatch.config import (
    AS_OF,
    DEFAULT_RISK_BANDS,
    PAR_DAYS,
    REGION,
    SCORE_COLUMN,
    RiskBands,
)
from duewatch.functions import repayment
from duewatch.functions.dates import is_in_or_before_month
from duewatch.functions.risk import risk_segment
from duewatch.functions.values import total
from duewatch.months import MonthLike
from duewatch.operators.accounts import get_latest_account_records
from duewatch.operators.cleaning import (
    filter_by_region,
    cast_ids_to_numeric,
    drop_null_rows,
)
from duewatch.operators.features import LOOKBACK_ROWS
from duewatch.operators.joins import prepare_key_filter
from duewatch.operators.ordering import top_n_per_key
from duewatch.sources.schemas import ACCOUNTS
from duewatch.sources.store import TableSpec
from duewatch.streaming.live_table import LiveTable
from duewatch.workspace import materialize

# Monetary amounts are accumulated across batches as exact decimals and exposed as doubles.
COLLECTION_SUMS = {
    "payments": "bigint",
    "unmatched_payments": "bigint",
    "par30_payments": "bigint",
    "amount": "decimal(28,2)",
    "late_amount": "decimal(28,2)",
}
COLLECTIONS_SPEC = TableSpec(
    {
        "paid_date": "date",
        "payments": "bigint",
        "amount_paid": "double",
        **COLLECTION_SUMS,
        "par30_amount": "double",
    },
    key=("paid_date",),
)


def track_latest_accounts(
    accounts: DataFrame, folder: str, region: str = REGION
) -> LiveTable:
    """Track each customer's latest account record in the region; older records never replace it."""
    columns = {"customer_id": "bigint", **ACCOUNTS.columns}
    return LiveTable(
        filter_by_region(accounts, region, "company_region"),
        TableSpec(columns, ("customer_id",)),
        folder,
        get_latest_account_records,
        get_latest_account_records,
        bookkeeping=("company_region", "account_created_at"),
    )


def track_defaults(status_changes: DataFrame, folder: str) -> LiveTable:
    """Track the first default date and last repossession date of each account that has defaulted."""
    status = F.col("current_status")
    status_date = F.col("status_date")
    defaults = status_changes.filter(repayment.is_default_status(status))
    events = cast_ids_to_numeric(defaults, "account_id").select(
        "account_id",
        status_date.alias("first_default_date"),
        repayment.is_repossession(status).alias("repossessed"),
        when(repayment.is_repossession(status), status_date).alias(
            "last_repossession_date"
        ),
    )

    def aggregate_by_account(df: DataFrame) -> DataFrame:
        return df.groupBy("account_id").agg(
            F.min("first_default_date").alias("first_default_date"),
            bool_or("repossessed").alias("repossessed"),
            F.max("last_repossession_date").alias("last_repossession_date"),
        )

    spec = TableSpec(dict(events.dtypes), ("account_id",))
    return LiveTable(events, spec, folder, aggregate_by_account, aggregate_by_account)


def track_segments(
    predictions: DataFrame, folder: str, bands: RiskBands = DEFAULT_RISK_BANDS
) -> LiveTable:
    """Track each customer's risk segment in their two latest prediction months.

    Each month uses its most recent scoring run.
    """
    segment = risk_segment(F.col(SCORE_COLUMN), bands).alias("risk_segment")
    runs = predictions.select("customer_id", "prediction_month", "created_at", segment)
    output_columns = {
        "prediction_month": _get_recent_entry(0)["prediction_month"],
        "risk_segment": _get_recent_entry(0)["risk_segment"],
        "previous_month": _get_recent_entry(1)["prediction_month"],
        "previous_segment": _get_recent_entry(1)["risk_segment"],
    }
    return _track_recent(runs, 2, output_columns, folder)


def track_account_features(
    credit: DataFrame, folder: str, as_of: MonthLike = AS_OF
) -> LiveTable:
    """Track delinquency features over the instalments before each account's latest up to ``as_of``.

    A correction replaces the instalment's earlier version. Ties on load time are broken by most
    days late, then by highest amount paid. Instalments after ``as_of`` are not stored, so changing
    ``as_of`` requires a new ``folder``.
    """
    instalments = drop_null_rows(credit, "account_id").filter(
        is_in_or_before_month("expected_date", as_of)
    )
    versions = instalments.select(
        "account_id",
        "expected_date",
        "sync_timestamp",
        "days_late",
        "final_amount_paid",
    )

    def max_days_late(window_size: int) -> Column:
        non_null_days = array_compact(
            F.slice(F.col("recent.days_late"), 2, window_size)
        )
        return when(size(non_null_days) == window_size, array_max(non_null_days))

    def count_missed_payments(window_size: int) -> Column:
        amounts_paid = (
            _get_recent_entry(lag)["final_amount_paid"]
            for lag in range(1, window_size + 1)
        )
        missed_count = sum(map(repayment.missed_payment, amounts_paid))
        return when(size("recent") > window_size, missed_count.cast("bigint"))

    output_columns = {
        "expected_date": _get_recent_entry(0)["expected_date"],
        "days_late_last_month": _get_recent_entry(1)["days_late"],
        "max_days_late_3m": max_days_late(3),
        "max_days_late_6m": max_days_late(6),
        "missed_payments_3m": count_missed_payments(3),
        "missed_payments_6m": count_missed_payments(6),
    }
    return _track_recent(versions, LOOKBACK_ROWS + 1, output_columns, folder)


def track_daily_collections(
    payments: DataFrame,
    schedules: DataFrame,
    folder: str,
    state_partitions: int | None = None,
) -> LiveTable:
    """Track daily collections, including payments that match no schedule or are PAR30-late.

    Sums are not idempotent, so two kinds of duplicates are handled. Spark's state store
    deduplicates payments by id, with no watermark because a duplicate can arrive arbitrarily late.
    The table also records the last batch applied, so a replayed batch is not counted twice.
    """
    unique_payments = drop_null_rows(payments, "paid_date").dropDuplicates(
        ["payment_id"]
    )
    is_late = (
        repayment.days_past_due(F.col("paid_date"), F.col("expected_date")) >= PAR_DAYS
    )
    payment_count = F.col("payments")
    amount = F.col("amount")

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        sums = (
            total(name).cast(dtype).alias(name)
            for name, dtype in COLLECTION_SUMS.items()
        )
        daily_totals = df.groupBy("paid_date").agg(*sums)
        output_columns = {"amount_paid": amount, "par30_amount": F.col("late_amount")}
        return daily_totals.withColumns(
            {name: col.cast("double") for name, col in output_columns.items()}
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate to limit join skew: each schedule id, including null, has at most one row per day.
        payment_totals = materialize(
            batch_df.groupBy("schedule_id", "paid_date").agg(
                count("*").alias("payments"), F.sum("amount_paid").alias("amount")
            )
        )
        schedule_ids = prepare_key_filter(
            payment_totals.select("schedule_id").distinct()
        )
        matched_schedules = schedules.join(
            schedule_ids, "schedule_id", "left_semi"
        ).withColumn("known", lit(True))
        metrics = {
            "unmatched_payments": when(F.col("known").isNull(), payment_count),
            "par30_payments": when(is_late, payment_count),
            "late_amount": when(is_late, amount),
        }
        return aggregate_by_day(
            payment_totals.join(matched_schedules, "schedule_id", "left").withColumns(
                metrics
            )
        )

    internal_columns = ("amount", "late_amount")
    return LiveTable(
        unique_payments,
        COLLECTIONS_SPEC,
        folder,
        aggregate_batch,
        aggregate_by_day,
        internal_columns,
        state_partitions,
    )


def _get_recent_entry(lag: int) -> Column:
    return get("recent", lag)


def _track_recent(
    events: DataFrame, max_entries: int, output_columns: dict[str, Column], folder: str
) -> LiveTable:
    """Store the latest ``max_entries`` entries per key, newest first, in the array ``recent``.

    The columns of ``events`` must be the key, the entry date, and then the columns that rank
    versions of an entry (nulls rank lowest). An evicted entry can never be among the latest again.
    """
    key, *fields = events.columns

    def collect_latest_entries(df: DataFrame) -> DataFrame:
        entries = df.groupBy(key, fields[0]).agg(F.max(struct(*fields)).alias("entry"))
        latest = top_n_per_key(entries, [key], [desc(fields[0])], max_entries, "place")
        recent = sort_array(collect_list("entry"), asc=False).alias("recent")
        return latest.groupBy(key).agg(recent).withColumns(output_columns)

    def merge_aggregates(aggregates: DataFrame) -> DataFrame:
        return collect_latest_entries(aggregates.select(key, inline("recent")))

    spec = TableSpec(dict(collect_latest_entries(events).dtypes), (key,))
    return LiveTable(
        events,
        spec,
        folder,
        collect_latest_entries,
        merge_aggregates,
        bookkeeping=("recent",),
    )
