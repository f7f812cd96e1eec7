"""Loan book test data. All values, including phone numbers and corrupted text, are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from duewatch.months import shift_month
from duewatch.operators.features import FEATURES
from duewatch.sources import schemas

TableData = dict[schemas.Table, list[dict]]

NODE_TYPE = pa.struct(
    {
        "node_id": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_id": pa.int32(),
        "right_id": pa.int32(),
        "missing_left": pa.bool_(),
        "gain": pa.float64(),
        "cover": pa.float64(),
        "leaf_value": pa.float64(),
    }
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.MONEY_TYPE: pa.decimal128(14, 2),
    schemas.MODEL_TREES.required["nodes"]: pa.list_(NODE_TYPE),
}
TABLES = [table for table in vars(schemas).values() if isinstance(table, schemas.Table)]

LOADED_AT = datetime(2026, 5, 6, 12)
COUNTRIES = ["kenya"] * 20 + ["uganda", "Kenya", "kenya ", ""]
STATUSES = ["Current"] * 6 + [
    "Advance",
    "Arrears",
    "Pending Repossession",
    "Write Off",
    "current",
]
EVENT_STATUSES = [
    "Repossession",
    "REPOSSESSION",
    "repossession ",
    "Arrears",
    "Current",
    "",
    "é",
    "～",
    "😀",
]
PHONES = ["000-0000", "", ' ask for "the shop",\nafter six ', "नंबर " * 300]
MALFORMED_IDS = [
    "",
    "AC12",
    "12-1",
    "12.0",
    "1e5",
    "-3",
    "+4",
    "１２",
    "5\n",
    "\t6",
    "9" * 19,
]
EDGE_CASE_SCORES = [
    0.0,
    1.0,
    0.3,
    0.6,
    0.29,
    0.57,
    0.07,
    0.25,
    0.25,
    0.25,
    None,
    math.nan,
    -0.1,
    1.5,
]


def write_tables(
    folder: Path, table_data: Mapping[schemas.Table, Sequence[dict]]
) -> str:
    """Write all tables to ``folder``. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for table in TABLES:
        write_rows(folder / f"{table.name}.parquet", table, table_data.get(table, []))
    return str(folder)


def write_rows(path: Path, table: schemas.Table, rows: Sequence[dict]) -> None:
    """Write ``rows`` to a single Parquet file using the table's schema."""
    columns = {}
    for name, dtype in table.columns.items():
        values = [row.get(name) for row in rows]
        if dtype == schemas.MONEY_TYPE:
            values = [
                None if value is None else Decimal(f"{value:.2f}") for value in values
            ]
        if dtype in ARROW_TYPES:
            columns[name] = pa.array(values, ARROW_TYPES[dtype])
    pq.write_table(pa.table(columns), path)


def make_account(customer_id: int, **changes: object) -> dict:
    """Build an account record that is eligible for scoring under every policy."""
    return {
        "customer_id": customer_id,
        "account_id": customer_id * 100,
        "current_account_status": "Current",
        "account_type": "PAYG",
        "company_region": "kenya",
        **changes,
    }


def make_instalment(customer_id: int, due_date: date | None, **changes: object) -> dict:
    """Build an instalment of 100 on the ``make_account`` account, paid in full and on time."""
    return {
        "customer_id": customer_id,
        "account_id": customer_id * 100,
        "country": "kenya",
        "account_type": "PAYG",
        "expected_date": due_date,
        "expected_amount": 100,
        "final_amount_paid": 100,
        "days_late": 0,
        "total_balance": 0,
        **changes,
    }


def make_random_trees(
    rng: random.Random, features: Sequence[str] = FEATURES, n_trees: int = 12
) -> list[dict]:
    """Build a random tree ensemble.

    It has non-contiguous ids, shuffled nodes, a single-leaf tree and features repeated on a path.
    """

    def build_subtree(depth: int, node_ids: count) -> list[dict]:
        node = {"node_id": next(node_ids), "cover": rng.uniform(1, 50)}
        if depth == 0 or (node["node_id"] and rng.random() < 0.2):
            return [node | {"leaf_value": rng.uniform(-0.7, 0.6)}]
        feature = rng.choice(features)
        if feature.startswith(("avg", "payment_ratio", "payment_amount")):
            threshold = rng.uniform(0, 1 if "ratio" in feature else 300)
        else:
            threshold = rng.choice([1, 29, 30, 45] if "days" in feature else [1, 2, 4])
        left = build_subtree(depth - 1, node_ids)
        right = build_subtree(depth - 1, node_ids)
        node |= {
            "feature": feature,
            "threshold": threshold,
            "missing_left": rng.random() < 0.5,
        }
        node |= {"left_id": left[0]["node_id"], "right_id": right[0]["node_id"]}
        return [node | {"gain": rng.uniform(1, 99)}, *left, *right]

    trees = [build_subtree(depth, count()) for depth in [0, 4, *[3] * (n_trees - 2)]]
    tree_ids = rng.sample(range(-5, 100), n_trees)
    return [
        {"tree_id": i, "nodes": rng.sample(t, len(t))} for i, t in zip(tree_ids, trees)
    ]


def make_edge_case_tables(seed: int = 7, n_customers: int = 60) -> TableData:
    """Build a loan book with nulls, duplicates, conflicting versions, ties and a skewed customer."""
    rng = random.Random(seed)
    table_data: TableData = {table: [] for table in TABLES}
    for customer_id in range(1, n_customers + 1):
        for loan_index in range(30 if customer_id == 1 else rng.choice([1, 1, 2])):
            _add_loan(table_data, rng, customer_id, customer_id * 100 + loan_index)
        if rng.random() < 0.6:
            raw_id = rng.choice(["{}", "{}", " {} ", "00{}"]).format(customer_id)
            table_data[schemas.CUSTOMER_REQUESTS].append({"customerid": raw_id})
    credit = table_data[schemas.CREDIT_HISTORY]
    customer_months = {
        (row["customer_id"], row["expected_date"].replace(day=1)) for row in credit
    }
    for customer_id, month in sorted(customer_months):
        _add_customer_month(table_data, rng, customer_id, month)
    table_data[schemas.CUSTOMER_REQUESTS] += [
        {"customerid": text} for text in [*MALFORMED_IDS, "1", "999"]
    ]
    table_data[schemas.STATUS_CHANGES] += [
        {"account_id": text, "current_status": "Repossession"} for text in MALFORMED_IDS
    ]

    non_nullable = {"payment_id", "prediction_month", "created_at"}
    for table, rows in table_data.items():
        is_schedules = table is schemas.INSTALMENT_SCHEDULES
        keys = {"schedule_id"} if is_schedules else set()
        keys |= {"customer_id"} if table is schemas.SCORE_ARCHIVE else set()
        dirty_rows = [
            _drop_random_fields(rng, row, non_nullable | keys) for row in rows
        ]
        dirty_rows += (
            [] if is_schedules else rng.choices(dirty_rows, k=len(dirty_rows) // 8)
        )
        table_data[table] = rng.sample(dirty_rows, len(dirty_rows))
    table_data[schemas.MODEL_TREES] = make_random_trees(rng)
    # Put many accounts in good standing at some point, so past months have customers to score.
    table_data[schemas.STATUS_CHANGES] += [
        {
            "account_id": f"{n}00",
            "current_status": "Current",
            "status_date": date(2025, 10, 31),
        }
        for n in range(2, n_customers, 2)
    ]
    return table_data


def _add_loan(
    table_data: TableData, rng: random.Random, customer_id: int, account_id: int
) -> None:
    start_month = shift_month("2024-01", rng.randrange(-16, 26))
    created_at = datetime(start_month.year, start_month.month, 1, tzinfo=timezone.utc)
    for _ in range(rng.choice([1, 1, 2])):
        record = make_account(
            customer_id,
            account_id=account_id,
            current_account_status=rng.choice(STATUSES),
            account_type=rng.choice(["PAYG"] * 12 + ["CASH", ""]),
            company_region=rng.choice(COUNTRIES),
            updated_at=datetime(
                2026, rng.choice([1, 2]), 1, 0, 0, 0, 123456, timezone.utc
            ),
            account_created_at=created_at
            + timedelta(hours=rng.choice([-4, -3, -1, 100, 2000])),
            phone_number=rng.choice(PHONES),
        )
        table_data[schemas.ACCOUNTS].append(record)
    for _ in range(rng.randrange(4)):
        status_date = start_month + timedelta(days=rng.randrange(500))
        event = {
            "current_status": rng.choice(EVENT_STATUSES),
            "status_date": status_date,
        }
        event["account_id"] = rng.choice(["{}", " 0{} "]).format(account_id)
        table_data[schemas.STATUS_CHANGES].append(event)

    is_delinquent = False
    for period in range(rng.choice([0, 1, 2, 7, 15, 24, 30, 36])):
        is_delinquent ^= rng.random() < 0.12
        due_date = shift_month(start_month, period + rng.choice([0] * 9 + [1])).replace(
            day=rng.choice([1, 28])
        )
        expected_amount = rng.choice([100.1] * 12 + [0, 250])
        paid_amount = rng.choice(
            [0, 0, 40.05, -5] if is_delinquent else [expected_amount] * 6 + [120.2, 60]
        )
        days_late = rng.choice([29, 30, 45, 90] if is_delinquent else [-3, 0, 0, 1, 12])
        row = make_instalment(
            customer_id,
            due_date,
            account_id=account_id,
            country=rng.choice(COUNTRIES),
            account_type=rng.choice(["PAYG"] * 9 + ["", "payg"]),
            installment_type="installment" if period else "deposit",
            account_ref="",
            expected_amount=expected_amount,
            final_amount_paid=paid_amount,
            final_paid_date=rng.choice(
                [due_date + timedelta(days=days_late)] * 9 + [date(1970, 1, 1)]
            ),
            amount_due=expected_amount - paid_amount,
            days_late=days_late,
            total_balance=rng.choice([0, 0.1, 0.2, -0.3, 310.7]),
            sync_timestamp=_random_load_time(rng),
        )
        correction = rng.choice(
            [None] * 20 + [{"days_late": days_late + 31}, {"is_due": 1}]
        )
        table_data[schemas.CREDIT_HISTORY] += (
            [row, row | correction] if correction else [row]
        )

        schedule_id = len(table_data[schemas.INSTALMENT_SCHEDULES])
        table_data[schemas.INSTALMENT_SCHEDULES].append(
            row | {"schedule_id": schedule_id}
        )
        for amount in rng.choice(
            [[], [paid_amount], [paid_amount], [0.1, 0.2], [50, -50]]
        ):
            payment = {
                "payment_id": len(table_data[schemas.INSTALMENT_PAYMENTS]),
                "account_id": account_id,
                "schedule_id": rng.choice([schedule_id] * 15 + [-1]),
                "amount_paid": amount,
                "paid_date": due_date + timedelta(days=days_late),
            }
            table_data[schemas.INSTALMENT_PAYMENTS].append(payment)


def _add_customer_month(
    table_data: TableData, rng: random.Random, customer_id: int, month: date
) -> None:
    def make_row_versions(month_column: str) -> list[dict]:
        return [
            {
                "customer_id": customer_id,
                "country": rng.choice(COUNTRIES),
                month_column: month.replace(day=rng.choice([1] * 25 + [15])),
                "sync_timestamp": _random_load_time(rng),
            }
            for _ in range(rng.choice([0, 2, 2] + [1] * 12))
        ]

    for row in make_row_versions("payment_month"):
        row["customer_created_date"] = date(2022, 1, rng.choice([1, 1, 2]))
        row["total_payment_count"] = rng.choice([1, 1, 2])
        row["total_payment_amount"] = rng.choice([100.1, 100.1, 100.11, 0.3, 0])
        table_data[schemas.MONTHLY_PAYMENTS].append(row)
    for row in make_row_versions("device_timestamp_month"):
        row["days_with_data"] = rng.choice([0, 12, 31])
        row["total_time_interval_mins"] = 600
        row["avg_time_interval_mins"] = math.nan
        row["avg_energy_consumption_kwh"] = rng.choice([0.5, math.nan, None])
        row["total_energy_consumption_kwh"] = rng.choice([0.125, 1.015, 7.0, math.nan])
        table_data[schemas.DEVICE_TELEMETRY].append(row)
    for delay_days in rng.choice([[], [0], [0], [0], [0, 2], [0, 400]]):
        prediction = {
            "customer_id": customer_id,
            "prediction_month": month,
            "account_type": rng.choice(["PAYG", ""]),
            "current_account_status": rng.choice(STATUSES),
            "expected_date": month.replace(day=28),
            "par30_probability": (
                rng.choice(EDGE_CASE_SCORES) if rng.random() < 0.4 else rng.random()
            ),
            "created_at": datetime(month.year, month.month, 1)
            + timedelta(days=delay_days),
        }
        table_data[schemas.SCORE_ARCHIVE].append(prediction)


def _random_load_time(rng: random.Random) -> datetime:
    return rng.choice([LOADED_AT] * 120 + [datetime(2026, 5, 7), datetime(2026, 5, 9)])


def _drop_random_fields(
    rng: random.Random, row: dict, required_fields: Collection[str]
) -> dict:
    return {
        name: value
        for name, value in row.items()
        if name in required_fields or rng.random() > 0.03
    }
