"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Ordered mapping of column names to Spark SQL types.
ColumnTypes = Mapping[str, str]

MONEY_TYPE = "decimal(14,2)"


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def quoted(column: str) -> str:
    """Backtick-quote a column name that comes from the data and may contain dots or spaces."""
    return "`" + column.replace("`", "``") + "`"


def to_ddl(columns: ColumnTypes) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def require_columns(df: DataFrame, names: Iterable[str], source_name: str) -> None:
    """Raise :class:`SchemaError` listing any required columns missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise SchemaError(f"{source_name} lacks the columns {', '.join(missing)}")


@dataclass(frozen=True, eq=False)
class Table:
    """The name and schema of an input table.

    Attributes:
        name: The table name, also used for its Parquet file or directory.
        required: Columns that must be present for the table to pass validation.
        optional: Columns that may be absent. A job that needs a missing one fails at analysis
            time; missing columns are never filled with nulls.
    """

    name: str
    required: ColumnTypes
    optional: ColumnTypes = field(default_factory=dict)

    @property
    def columns(self) -> ColumnTypes:
        """All declared columns."""
        return {**self.required, **self.optional}

    def conform(self, df: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Validate the required columns, then cast and order the declared columns.

        Undeclared columns are dropped unless ``keep_unknown`` is set, so that they cannot collide
        with columns a job adds.
        """
        require_columns(df, self.required, f"table {self.name}")
        actual_types = dict(df.dtypes)
        declared_types = self.columns
        declared_exprs = [
            (
                name
                if actual_types[name] == data_type
                else f"CAST({name} AS {data_type}) AS {name}"
            )
            for name, data_type in declared_types.items()
            if name in actual_types
        ]
        unknown_columns = [
            quoted(name)
            for name in actual_types
            if keep_unknown and name not in declared_types
        ]
        return df.selectExpr(*declared_exprs, *unknown_columns)


ACCOUNTS = Table(
    "accounts",
    {
        "account_id": "bigint",
        "customer_id": "bigint",
        "current_account_status": "string",
        "account_type": "string",
        "updated_at": "timestamp",
        "company_region": "string",
        "account_created_at": "timestamp",
        "phone_number": "string",
    },
)

CREDIT_HISTORY = Table(
    "credit_history",
    {
        "customer_id": "bigint",
        "account_id": "bigint",
        "account_type": "string",
        "installment_type": "string",
        "expected_date": "date",
        "expected_amount": MONEY_TYPE,
        "final_amount_paid": MONEY_TYPE,
        "final_paid_date": "date",
        "amount_due": MONEY_TYPE,
        "days_late": "bigint",
        "total_balance": MONEY_TYPE,
    },
    optional={
        "country": "string",
        "customer_wallet_is_migrated": "bigint",
        "customer_wallet_id": "string",
        "account_ref": "string",
        "account_status": "string",
        "deposit_amount": MONEY_TYPE,
        "installment_amount": MONEY_TYPE,
        "total_payplan_amount": MONEY_TYPE,
        "total_number_payments": "bigint",
        "payment_sequence": "bigint",
        "is_fully_paid": "bigint",
        "is_due": "bigint",
        "overdue_balance": MONEY_TYPE,
        "future_balance": MONEY_TYPE,
        "sync_timestamp": "timestamp_ntz",
    },
)

MONTHLY_PAYMENTS = Table(
    "monthly_payments",
    {
        "customer_id": "bigint",
        "country": "string",
        "payment_month": "date",
        "total_payment_count": "bigint",
        "total_payment_amount": MONEY_TYPE,
    },
    optional={
        "customer_type": "string",
        "customer_created_date": "date",
        "sync_timestamp": "timestamp_ntz",
    },
)

DEVICE_TELEMETRY = Table(
    "device_telemetry",
    {
        "customer_id": "bigint",
        "country": "string",
        "device_timestamp_month": "date",
        "days_with_data": "bigint",
        "total_time_interval_mins": "bigint",
        "avg_time_interval_mins": "double",
        "avg_energy_consumption_kwh": "double",
        "total_energy_consumption_kwh": "double",
    },
    optional={
        "device_id_count": "bigint",
        "account_id_count": "bigint",
        "total_telemetry_record_count": "bigint",
        "sync_timestamp": "timestamp_ntz",
    },
)

STATUS_CHANGES = Table(
    "status_changes",
    {"account_id": "string", "current_status": "string", "status_date": "date"},
)

CUSTOMER_REQUESTS = Table("cds", {"customerid": "string"})

INSTALMENT_SCHEDULES = Table(
    "instalment_schedules",
    {
        "schedule_id": "bigint",
        "customer_id": "bigint",
        "expected_amount": MONEY_TYPE,
        "expected_date": "date",
    },
)

INSTALMENT_PAYMENTS = Table(
    "instalment_payments",
    {
        "payment_id": "bigint",
        "account_id": "bigint",
        "schedule_id": "bigint",
        "amount_paid": MONEY_TYPE,
        "paid_date": "date",
    },
)

SCORE_ARCHIVE = Table(
    "score_archive",
    {
        "customer_id": "bigint",
        "prediction_month": "date",
        "account_type": "string",
        "current_account_status": "string",
        "expected_date": "date",
        "par30_probability": "double",
        "created_at": "timestamp_ntz",
    },
)

MODEL_TREES = Table(
    "model_trees",
    {
        "tree_id": "bigint",
        "nodes": (
            "array<struct<node_id:int,feature:string,threshold:double,left_id:int,right_id:int,"
            "missing_left:boolean,gain:double,cover:double,leaf_value:double>>"
        ),
    },
    optional={"features": "array<string>"},
)

# Maps each customer activity table to the date column that determines a row's month.
ACTIVITY_DATE_COLUMNS = {
    CREDIT_HISTORY: "expected_date",
    MONTHLY_PAYMENTS: "payment_month",
    DEVICE_TELEMETRY: "device_timestamp_month",
}

# Maps each table that scoring filters by region to its region column.
REGION_COLUMNS = {
    ACCOUNTS: "company_region",
    MONTHLY_PAYMENTS: "country",
    DEVICE_TELEMETRY: "country",
}
