"""Tests for feature engineering, using small histories with hand-calculated expected values."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timezone

import pytest

from duewatch import plans
from duewatch.config import BATCH_POLICY, ENQUIRY_POLICY, EXPORT_POLICY, LABEL_COLUMN
from duewatch.months import MonthRange, shift_month
from duewatch.operators import features
from duewatch.operators.features import FEATURES
from duewatch.sources.schemas import (
    ACCOUNTS,
    CREDIT_HISTORY,
    DEVICE_TELEMETRY,
    MONTHLY_PAYMENTS,
)
from duewatch.sources.tables import read_sources
from tests.books import make_account, make_instalment, write_tables
from tests.support import collect_dicts, collect_sorted_rows

# A customer who pays increasingly late and then stops paying.
# Fields: due date, expected amount, amount paid, days late, balance, amount received.
DELINQUENT_HISTORY = [
    (date(2025, 9, 2), 4999, 4999, 0, 0, 4999),
    (date(2025, 10, 25), 3809, 3809, 0, 0, 3810),
    (date(2025, 11, 25), 3809, 3809, 29, 0, 3810),
    (date(2025, 12, 25), 3809, 3809, 29, 0, 3810),
    (date(2026, 1, 25), 3809, 3809, 30, 0, 3810),
    (date(2026, 2, 25), 3809, 4, 14, 3805, 3810),
    (date(2026, 3, 25), 3809, 0, 0, 7614, None),
    (date(2026, 4, 25), 3809, 0, 0, 11423, None),
]
EXPECTED_DELINQUENT_FEATURES = {
    "payment_ratio_1m": [None, 1, 1, 1, 1, 1, 0.001050144395],
    "avg_payment_ratio_3m": [None] * 3 + [1, 1, 1, 0.667016714798],
    "avg_payment_ratio_6m": [None] * 6 + [0.833508357399],
    "missed_payments_3m": [None] * 3 + [0, 0, 0, 0],
    "missed_payments_6m": [None] * 6 + [0],
    "partial_payments_3m": [None] * 3 + [0, 0, 0, 1],
    "avg_gap_3m": [None] * 3 + [0, 0, 0, 1268.333333333333],
    "avg_balance_3m": [None] * 3 + [0, 0, 0, 1268.333333333333],
    "payment_count_3m": [None] * 3 + [3, 3, 3, 3],
    "payment_amount_3m": [None] * 3 + [12619, 11430, 11430, 11430],
    "days_late_last_month": [None, 0, 0, 29, 29, 30, 14],
    "max_days_late_3m": [None] * 3 + [29, 29, 30, 30],
    "max_days_late_6m": [None] * 6 + [30],
}


def make_monthly_instalments(
    customer_id: int, num_months: int, start_month: str = "2025-09"
) -> list[dict]:
    return [
        make_instalment(customer_id, shift_month(start_month, offset))
        for offset in range(num_months)
    ]


def make_reading(customer_id: int, days_with_data: int) -> dict:
    common_fields = {"country": "kenya", "device_timestamp_month": date(2025, 9, 1)}
    return {
        "customer_id": customer_id,
        "days_with_data": days_with_data,
        **common_fields,
    }


@pytest.fixture(scope="module")
def small_book(tmp_path_factory) -> str:
    """Write a small set of source tables and return its path.

    Customer 1 is delinquent, 2 has one instalment, 3 has none, 4 has duplicate telemetry,
    5 has conflicting telemetry, 6 has moved to another region, and 7 has ten instalments.
    """
    columns = ("expected_amount", "final_amount_paid", "days_late", "total_balance")
    delinquent_rows = [
        make_instalment(1, due, **dict(zip(columns, values)))
        for due, *values in DELINQUENT_HISTORY
    ]
    base_payment = {"customer_id": 1, "country": "kenya", "total_payment_count": 1}
    moved_at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    tables = {
        ACCOUNTS: [
            *map(make_account, range(1, 8)),
            make_account(
                6, account_id=601, company_region="uganda", updated_at=moved_at
            ),
        ],
        CREDIT_HISTORY: delinquent_rows
        + make_monthly_instalments(2, 1)
        + make_monthly_instalments(4, 2)
        + make_monthly_instalments(5, 2)
        + make_monthly_instalments(7, 10),
        MONTHLY_PAYMENTS: [
            base_payment
            | {"payment_month": due.replace(day=1), "total_payment_amount": received}
            for due, *_, received in DELINQUENT_HISTORY
            if received
        ],
        DEVICE_TELEMETRY: [
            make_reading(4, 9),
            make_reading(4, 9),
            make_reading(5, 9),
            make_reading(5, 10),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("small"), tables)


@pytest.fixture(scope="module")
def history(spark, small_book) -> list[dict]:
    history_df = features.build_feature_history(
        read_sources(spark, small_book), ENQUIRY_POLICY, "2026-03"
    )
    return collect_dicts(history_df.orderBy("customer_id", "row_no"))


def column(rows: list[dict], customer_id: int, column_name: str) -> list:
    return [row[column_name] for row in rows if row["customer_id"] == customer_id]


@pytest.mark.parametrize("feature", FEATURES)
def test_delinquent_customer_features_match_expected_values(history, feature):
    assert column(history, 1, feature) == pytest.approx(
        EXPECTED_DELINQUENT_FEATURES[feature], abs=1e-9
    )


def test_label_is_par30_of_next_row(history):
    assert column(history, 1, "par30") == [0, 0, 0, 0, 1, 0, 0]
    assert column(history, 1, LABEL_COLUMN) == [0, 0, 0, 1, 0, 0, None]


def test_enquiry_policy_counts_unpaid_instalment_as_missed_and_partial(history):
    assert column(history, 1, "missed_payment")[-2:] == [0, 1]
    assert column(history, 1, "partial_payment")[-2:] == [1, 1]


def test_identical_telemetry_is_deduplicated_but_conflicting_rows_fan_out(history):
    assert column(history, 4, "row_no") == [1, 2]
    assert column(history, 5, "row_no") == [1, 2, 3]


def test_account_without_credit_history_appears_only_in_panel(
    spark, small_book, history
):
    (row,) = plans.credit_panel(spark, small_book).filter("customer_id = 3").collect()
    assert [value for value in row if value is not None] == [3, 300]
    assert column(history, 3, "row_no") == []


def test_batch_snapshot_uses_latest_labelled_row_and_export_uses_latest_row(
    spark, small_book
):
    sources = read_sources(spark, small_book)
    snapshots = (
        features.build_feature_snapshot(sources, p, "2026-03")
        for p in (BATCH_POLICY, EXPORT_POLICY)
    )
    batch_months, export_months = (
        dict(collect_sorted_rows(df.select("customer_id", "month"))) for df in snapshots
    )
    assert (batch_months[1], export_months[1]) == (date(2026, 2, 1), date(2026, 3, 1))
    assert 2 in export_months and 2 not in batch_months


def test_next_due_date_uses_instalments_after_cutoff(spark, small_book):
    snapshot = collect_dicts(plans.eligible_snapshot(spark, small_book))
    assert column(snapshot, 1, "next_due_date") == [date(2026, 4, 25)]
    assert column(snapshot, 2, "next_due_date") == [None]


def test_newer_account_in_other_region_excludes_customer_from_study_only(
    spark, small_book
):
    assert column(
        collect_dicts(plans.latest_account(spark, small_book)), 6, "account_id"
    ) == [600]
    assert (
        plans.latest_account_any_region(spark, small_book)
        .filter("customer_id = 6")
        .isEmpty()
    )
    uganda_df = plans.latest_account(
        spark, small_book, policy=replace(BATCH_POLICY, region="uganda")
    )
    assert collect_sorted_rows(uganda_df.select("account_id")) == [(601,)]


def test_tenure_includes_future_instalments_and_6m_ratio_is_scaled_twice(
    spark, small_book
):
    features_df = plans.research_features(spark, small_book)
    row = features_df.filter("customer_id = 7 AND row_no = 7").first()
    assert (row.months_active, row.avg_payment_ratio_3m) == (10, 1)
    assert (row.avg_payment_ratio_6m, row.payment_ratio_trend) == pytest.approx(
        (0.01, 0.99)
    )


@pytest.mark.parametrize(
    "policy", [BATCH_POLICY, EXPORT_POLICY], ids=["labelled", "last"]
)
def test_multi_month_snapshots_match_single_month_runs(spark, book, policy):
    sources = read_sources(spark, book)
    months = MonthRange.of("2025-12", "2026-01")
    columns = ["customer_id", "month", *FEATURES]
    snapshots_df = features.build_monthly_feature_snapshots(sources, policy, months)
    snapshot_rows = collect_sorted_rows(snapshots_df.select("as_of", *columns))
    for month in months:
        expected = collect_sorted_rows(
            features.build_feature_snapshot(sources, policy, month).select(*columns)
        )
        assert [row[1:] for row in snapshot_rows if row[0] == month] == expected
