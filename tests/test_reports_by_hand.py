"""Test reports on small datasets against hand-computed expected rows.

Each dataset includes a null, a duplicate and a boundary value.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from math import log, nan

import pyarrow.parquet as pq
import pytest

from duewatch import plans
from duewatch.sources import schemas
from tests.books import TABLES, make_account, make_instalment, write_tables
from tests.support import collect_sorted_rows

DEC, JAN, FEB, MAR, APR = date(2025, 12, 1), *(
    date(2026, month, 1) for month in range(1, 5)
)
LOADED = datetime(2026, 5, 6)
RELOADED = datetime(2026, 5, 8)

# The model predicts 0.5 if the customer's previous row was 30 or more days late, otherwise 0.2.
SPLIT_FIELDS = {
    "feature": "days_late_last_month",
    "threshold": 30.0,
    "missing_left": True,
    "gain": 1.0,
}
NODES = [
    {"node_id": 0, "cover": 2.0, "left_id": 1, "right_id": 2, **SPLIT_FIELDS},
    {"node_id": 1, "cover": 1.0, "leaf_value": log(0.25)},
    {"node_id": 2, "cover": 1.0, "leaf_value": 0.0},
]
MODEL = [{"tree_id": 1, "nodes": NODES}]

ARREARS_INSTALMENTS = [
    make_instalment(1, JAN, days_late=29),
    make_instalment(1, JAN, days_late=29),
    make_instalment(1, MAR.replace(day=31), days_late=30, final_amount_paid=40),
    make_instalment(1, APR, days_late=0),
    make_instalment(2, JAN.replace(day=31), days_late=30, final_amount_paid=None),
    make_instalment(2, FEB, days_late=None, expected_amount=0, final_amount_paid=0),
    make_instalment(3, JAN, days_late=5, country="Kenya"),
    make_instalment(3, FEB, days_late=5, country="Kenya"),
    make_instalment(4, None, days_late=99),
]


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def make_readings(*rows: tuple) -> list[dict]:
    columns = (
        "customer_id device_timestamp_month days_with_data total_time_interval_mins"
    )
    readings = make_rows(f"{columns} total_energy_consumption_kwh", *rows)
    return [{"country": "kenya"} | row for row in readings]


def make_scores(*rows: tuple) -> list[dict]:
    columns = "customer_id prediction_month par30_probability created_at"
    return [{"created_at": LOADED} | row for row in make_rows(columns, *rows)]


def payments(*rows: tuple) -> list[dict]:
    return make_rows(" ".join(schemas.INSTALMENT_PAYMENTS.columns), *rows)


def make_schedules(*rows: tuple) -> list[dict]:
    return make_rows(" ".join(schemas.INSTALMENT_SCHEDULES.columns), *rows)


def make_status_changes(*rows: tuple) -> list[dict]:
    return make_rows(" ".join(schemas.STATUS_CHANGES.columns), *rows)


BILLING_TABLES = {
    "instalment_schedules": make_schedules(
        (1, 7, 100, JAN.replace(day=31)), (2, 8, 50, None)
    ),
    "instalment_payments": payments(
        (1, 700, 1, 60.1, FEB),
        (1, 700, 1, 60.1, FEB),
        (2, 700, 1, -10, JAN.replace(day=30)),
        (3, 800, 2, 50, FEB),
        (4, None, None, 5, None),
    ),
}
REPOSSESSION_TABLES = {
    # The first account was created at exactly midnight on 1 February in the business time zone.
    "accounts": [
        make_account(
            1, account_created_at=datetime(2026, 1, 31, 21, tzinfo=timezone.utc)
        ),
        make_account(2),
        make_account(3),
    ],
    "status_changes": make_status_changes(
        ("100", "Repossession", FEB),
        (" 0100", "REPOSSESSION", MAR.replace(day=31)),
        (" 0100", "REPOSSESSION", MAR.replace(day=31)),
        ("200", "repossession", None),
        ("300", "Repossession ", FEB),
    ),
    "device_telemetry": make_readings(
        (1, JAN, 9, 9, 9.0),
        (1, FEB, 10, 100, 1.0),
        (1, FEB, 10, 100, 1.0),
        (1, FEB, 13, None, 2.0),
        (1, MAR, None, None, nan),
        (1, APR, 9, 9, 9.0),
        (1, None, 9, 9, 9.0),
        (2, None, 2, 2, 2.0),
        (3, APR, 3, 3, 3.0),
    ),
}


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a job on the given tables and checks its rows, ignoring order."""

    def assert_job_output(
        job: str, expected: list[tuple], **table_rows: list[dict]
    ) -> None:
        data_dir = write_tables(
            tmp_path / job,
            {t: table_rows[t.name] for t in TABLES if t.name in table_rows},
        )
        actual = collect_sorted_rows(getattr(plans, job)(spark, data_dir))
        assert len(actual) == len(expected), actual
        for row in expected:
            actual.remove(pytest.approx(row))

    return assert_job_output


def test_par30_by_month(expect):
    expected = [
        (JAN, 2, 1, 0.5, 200, 100, 0.5),
        (FEB, 1, 0, 0, 0, 0, None),
        (MAR, 1, 1, 1, 100, 40, 0.4),
    ]
    expect("par30_by_month", expected, credit_history=ARREARS_INSTALMENTS)


def test_par30_transitions(expect):
    expected = [(JAN, 0, 0, 1, 0.5), (JAN, 0, 1, 1, 0.5), (JAN, 1, 0, 1, 1.0)]
    expect("par30_transitions", expected, credit_history=ARREARS_INSTALMENTS)


def test_par30_by_tenure(expect):
    expected = [(JAN, 0, 3, 1, 1 / 3), (JAN, 1, 3, 1, 1 / 3), (JAN, 2, 3, 2, 2 / 3)]
    expect("par30_by_tenure", expected, credit_history=ARREARS_INSTALMENTS)


def test_monthly_credit_rollup(expect):
    credit = [make_instalment(1, JAN, days_late=days) for days in (1, 1, 4, 90, None)]
    credit += [
        make_instalment(
            1, FEB, days_late=None, final_amount_paid=None, total_balance=0.01
        )
    ]
    expected = [(1, JAN, 500, 500, 0, 2.5, "No"), (1, FEB, 100, 0, 0.01, None, "Yes")]
    expect(
        "monthly_credit_rollup",
        expected,
        credit_history=[*credit, make_instalment(1, None)],
    )


def test_monthly_telemetry_rollup(expect):
    rows = make_readings(
        *[(1, JAN, 31, 5, 1.5)] * 2, (1, FEB, None, None, nan), (1, None)
    )
    expected = [(1, JAN, 62, 10, 3.0), (1, FEB, 0, 0, 0.0)]
    expect("monthly_telemetry_rollup", expected, device_telemetry=rows)


def test_instalment_ledger(expect):
    credit = [
        make_instalment(7, JAN, amount_due=5, days_late=days) for days in (3, 3, None)
    ]
    schedule = (7, 100, JAN.replace(day=31))
    expected = [
        (1, 700, 1, 60.1, FEB, *schedule, 1, 3, 15, 3),
        (2, 700, 1, -10, JAN.replace(day=30), *schedule, -1, 3, 15, 3),
        (3, 800, 2, 50, FEB, 8, 50, None, None, 0, None, None),
        (4, None, None, 5, None, None, None, None, None, 0, None, None),
    ]
    unmatched_credit = [make_instalment(7, FEB, days_late=99), make_instalment(8, None)]
    expect(
        "instalment_ledger",
        expected,
        credit_history=credit + unmatched_credit,
        **BILLING_TABLES,
    )


def test_payments_reconciliation(expect):
    reported = make_rows(
        "customer_id payment_month total_payment_amount sync_timestamp",
        (7, FEB, 99, None),
        (7, FEB, 60.1, LOADED),
        (8, FEB, 50, LOADED),
        (8, FEB, 50.01, LOADED),
        (9, FEB, 0, LOADED),
        (9, FEB, None, RELOADED),
    )
    expected = [
        (7, JAN, -10, None, 10),
        (8, FEB, 50, 50.01, 0.01),
        (9, FEB, None, 0, 0),
    ]
    expect(
        "payments_reconciliation", expected, monthly_payments=reported, **BILLING_TABLES
    )


def test_join_loss_audit(expect):
    accounts = [
        make_account(1),
        make_account(2, company_region="uganda"),
        make_account(3, account_id=None),
    ]
    credit = [*ARREARS_INSTALMENTS, make_instalment(5, JAN, expected_amount=None)]
    expected = [
        ("used", 3, 1, 300),
        ("after_cutoff", 1, 1, 100),
        ("other_region", 2, 1, 100),
        ("other_account", 2, 1, 200),
        ("null_key", 1, 1, 100),
        ("unknown_customer", 1, 1, 0),
    ]
    expect("join_loss_audit", expected, accounts=accounts, credit_history=credit)


def test_source_grain_audit(expect):
    totals = [(1, JAN, 5), (1, JAN, 5), (1, JAN, 5.01), (1, FEB, None), (1, FEB, None)]
    columns = "country customer_id payment_month total_payment_amount"
    usage_rows = [(1, JAN, days) for days in (1, 2, None)] + [(2, JAN, 1), (2, JAN, 2)]
    expect(
        "source_grain_audit",
        [(1, JAN, 2, 3, 6), (2, JAN, 0, 2, 2)],
        monthly_payments=make_rows(columns, *(("kenya", *row) for row in totals)),
        device_telemetry=make_readings(
            *usage_rows, (1, FEB, 1, 1, nan), (1, FEB, 1, 1, None)
        ),
    )


def test_score_drift(expect):
    # The baseline is 0.1 to 1.0, one score per bin. Both valid January scores fall in the first bin.
    baseline = [(n, date(2025, 9, 1), n / 10) for n in range(1, 11)]
    january = [
        (1, JAN, 0.1),
        (1, JAN, 0.1),
        (2, JAN, 0.0),
        (3, JAN, 0.5),
        (3, JAN, None, RELOADED),
    ]
    psi = (1 - 0.1) * log(1 / 0.1) + 9 * (0.0001 - 0.1) * log(0.0001 / 0.1)
    expect(
        "score_drift",
        [(JAN, 2, 0.05, psi)],
        score_archive=make_scores(*baseline, *january),
    )


def test_segment_migration(expect):
    scores = [
        (1, JAN, 0.3),
        (1, FEB, 0.6),
        (1, FEB, 0.6),
        (2, JAN, nan),
        (2, FEB, 0.29),
        (2, APR, 1),
    ]
    expected = [
        (JAN, "Unscored", "Medium", 1),
        (FEB, "Medium", "High", 1),
        (FEB, "Unscored", "Low", 1),
        (APR, "Unscored", "High", 1),
    ]
    expect("segment_migration", expected, score_archive=make_scores(*scores))


def test_repossession_intervals(expect):
    expected = [(1, 100, MAR.replace(day=31), FEB, MAR), (2, 200, None, None, None)]
    expect("repossession_intervals", expected, **REPOSSESSION_TABLES)


def test_active_telemetry(expect):
    expected = [
        (1, 100, FEB, 10, 100, 1.0),
        (1, 100, FEB, 10, 100, 1.0),
        (1, 100, FEB, 13, None, 2.0),
        (1, 100, MAR, None, None, None),
        (2, 200, None, 2, 2, 2.0),
        (3, None, APR, 3, 3, 3.0),
    ]
    expect("active_telemetry", expected, **REPOSSESSION_TABLES)


def test_telemetry_summary(expect):
    expected = [
        (1, 100, FEB, 1.73, 1.33, 33, 200, -32),
        (1, 100, MAR, None, None, 0, 0, 1),
    ]
    expect("telemetry_summary", expected, **REPOSSESSION_TABLES)


def test_missed_defaults(expect):
    scores = make_scores(
        (1, JAN, 0.1), (2, JAN, 0.29), (2, JAN, 0.29), (2, FEB, 0.6), (2, MAR, 0.9)
    )
    expected = [(2, JAN, 0.29, "Low", 1), (2, FEB, 0.6, "High", 0)]
    credit = [*ARREARS_INSTALMENTS, make_instalment(5, JAN, days_late=30)]
    scores += make_scores((5, JAN, 0.3))
    expect("missed_defaults", expected, score_archive=scores, credit_history=credit)


def test_model_comparison(expect):
    # January is predicted from November's row, whose lag feature comes from October.
    october = {1: 30, 2: 29, 3: None}
    outcomes = {1: 30, 2: 30, 3: 29}
    credit = [
        make_instalment(c, date(2025, 10, 1), days_late=days)
        for c, days in october.items()
    ]
    credit += [
        make_instalment(c, month)
        for c in october
        for month in (date(2025, 11, 1), DEC, DEC)
    ]
    credit += [make_instalment(c, JAN, days_late=days) for c, days in outcomes.items()]
    expect(
        "model_comparison",
        [("issued", 3, 2, 0.5, 0.0, 1.0), ("saved_model", 3, 2, 0.3, 0.75, 0.5)],
        accounts=[make_account(c) for c in october],
        credit_history=credit,
        score_archive=make_scores(
            (1, JAN, 0.3), (2, JAN, 0.4), (3, JAN, 0.8), (4, JAN, 0.9)
        ),
        model_trees=MODEL,
    )


def test_exposure_excludes_prepayments_and_uses_latest_restatement(expect):
    def make_april_instalment(
        customer_id: int, amount: float | None, paid: float = 0, **overrides
    ) -> dict:
        values = {
            "expected_amount": amount,
            "final_amount_paid": paid,
            "sync_timestamp": LOADED,
        }
        return make_instalment(customer_id, APR, **values | overrides)

    april = [
        make_april_instalment(1, 1000, paid=1000, final_paid_date=MAR.replace(day=31)),
        make_april_instalment(2, 200, paid=200, final_paid_date=APR),
        make_april_instalment(2, 200, paid=200, final_paid_date=APR),
        make_april_instalment(3, 5000),
        make_april_instalment(3, 30, sync_timestamp=RELOADED),
        make_april_instalment(4, 10, paid=6, final_paid_date=MAR),
        make_april_instalment(5, 10, paid=99, final_paid_date=MAR),
        make_april_instalment(6, None),
    ]
    expect(
        "exposure_by_segment",
        [("Low", 6, 234, 0.2 * 234)],
        accounts=[make_account(c) for c in range(1, 7)],
        credit_history=april
        + [make_instalment(c, month) for c in range(1, 7) for month in (FEB, MAR)],
        model_trees=MODEL,
    )


# The instalment due on 31 December was partly paid on 31 January and settled in February, 45 days late.
LATE_PAYER_TABLES = {
    "accounts": [make_account(1, current_account_status="Write Off")],
    "credit_history": [
        make_instalment(1, DEC.replace(day=31), days_late=45),
        make_instalment(1, JAN.replace(day=2), days_late=40, total_balance=None),
        make_instalment(1, JAN.replace(day=20), days_late=None, final_amount_paid=None),
        make_instalment(1, JAN.replace(day=20), days_late=None, final_amount_paid=None),
        make_instalment(1, MAR, days_late=30),
    ],
    "instalment_schedules": make_schedules((1, 1, 100, DEC.replace(day=31))),
    "instalment_payments": payments(
        (1, 100, 1, 30.1, JAN.replace(day=31)),
        (2, 100, 1, 69.9, FEB.replace(day=14)),
        (2, 100, 1, 69.9, FEB.replace(day=14)),
        (3, 100, None, 500, APR),
    ),
    "status_changes": make_status_changes(
        ("100", "Current", JAN),
        ("100", "Arrears", JAN),
        ("100", None, JAN),
        ("100", "Write Off", FEB),
    ),
    "model_trees": MODEL,
}


def test_month_end_snapshots(expect):
    first_due = DEC.replace(day=31)
    second_due = JAN.replace(day=2)
    third_due = JAN.replace(day=20)
    expected = [
        (DEC, 1, 100, first_due, 0, 100, 0, None),
        (JAN, 1, 100, first_due, 30.1, 69.9, 31, "Arrears"),
        (JAN, 1, 100, second_due, 100, None, 29, "Arrears"),
        *[(JAN, 1, 100, third_due, None, 69.9, None, "Arrears")] * 2,
        (FEB, 1, 100, first_due, 100, 0, 45, "Write Off"),
        (FEB, 1, 100, second_due, 100, None, 40, "Write Off"),
        *[(FEB, 1, 100, third_due, None, 0, None, "Write Off")] * 2,
    ]
    expect("month_end_snapshots", expected, **LATE_PAYER_TABLES)


def test_point_in_time_backtest(spark, expect, tmp_path):
    expect(
        "point_in_time_backtest",
        [(JAN, 1, 3, "Arrears", 0.2, 0.5, 1)],
        **LATE_PAYER_TABLES,
    )
    plans.point_in_time_backtest(
        spark, tmp_path / "point_in_time_backtest", output_dir=tmp_path
    )
    report = pq.read_table(tmp_path / "reports" / "hindsight").to_pylist()
    capture_rates = {
        (row["as_of_month"], row["scores"]): row["capture_rate"] for row in report
    }
    assert capture_rates == {(JAN, "point_in_time"): 0, (JAN, "hindsight"): 1}
