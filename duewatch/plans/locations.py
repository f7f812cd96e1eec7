"""Shared job helpers for opening stores, loading the model and resolving customer requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duewatch.config import SCORE_COLUMN
from duewatch.model.ensemble import TreeEnsemble, load_model
from duewatch.operators.accounts import CustomerFilter, parse_customer_ids
from duewatch.operators.features import FEATURES
from duewatch.operators.outcomes import final_predictions
from duewatch.sources.schemas import CUSTOMER_REQUESTS, MODEL_TREES, SCORE_ARCHIVE
from duewatch.sources.store import CREATED_AT, TableSpec, Store, read_latest_version
from duewatch.sources.tables import read_table, table_path
from duewatch.workspace import join_path

FEATURE_STORE_SPEC = TableSpec(
    {
        "customer_id": "bigint",
        "account_id": "bigint",
        "month": "date",
        **dict.fromkeys(FEATURES, "double"),
        CREATED_AT: "timestamp_ntz",
    },
    key=("customer_id", "account_id"),
)

PREDICTION_STORE_SPEC = TableSpec(
    {
        "customer_id": "bigint",
        "phone_number": "string",
        "account_type": "string",
        "current_account_status": "string",
        "prediction_month": "date",
        "expected_date": "date",
        SCORE_COLUMN: "double",
        "risk_segment": "string",
        "action": "string",
        CREATED_AT: "timestamp_ntz",
    },
    key=("customer_id", "prediction_month"),
)

PREDICTION_HISTORY_SPEC = TableSpec(
    SCORE_ARCHIVE.columns,
    key=PREDICTION_STORE_SPEC.key,
    partition_by="prediction_month",
)

# A single customer ID, a DataFrame with a ``customer_id`` column, or None to use the request table.
CustomerRequests = int | DataFrame | None


def open_feature_store(spark: SparkSession, output_dir: str) -> Store:
    """Open the store of features last used to score each customer."""
    return Store(spark, join_path(output_dir, "feature_store"), FEATURE_STORE_SPEC)


def open_prediction_store(spark: SparkSession, output_dir: str) -> Store:
    """Open the store of predictions from the latest monthly run."""
    return Store(
        spark, join_path(output_dir, "prediction_store"), PREDICTION_STORE_SPEC
    )


def open_prediction_history(spark: SparkSession, output_dir: str) -> Store:
    """Open the store of final predictions for all months."""
    return open_prediction_history_at(
        spark, join_path(output_dir, "prediction_history")
    )


def open_prediction_history_at(spark: SparkSession, path: str) -> Store:
    """Open the prediction history at ``path``.

    Only a later run replaces a row, so upserts are idempotent and order-independent.
    """
    return Store(spark, path, PREDICTION_HISTORY_SPEC, combine=final_predictions)


def saved_model(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> TreeEnsemble:
    """Load the model from ``model_path``, defaulting to the one in ``data_dir``."""
    return load_model(spark, model_path or table_path(data_dir, MODEL_TREES))


def read_raw_predictions(
    spark: SparkSession, data_dir: str, store_path: str | None
) -> DataFrame:
    """Read a store's published rows, or a plain Parquet table, without casting column types."""
    path = store_path or table_path(data_dir, SCORE_ARCHIVE)
    version = read_latest_version(spark, path)
    return (
        Store(spark, path, version.layout).read()
        if version
        else spark.read.parquet(path)
    )


def read_stored_predictions(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Read predictions from the store or history at ``store_path``, defaulting to the archive."""
    return SCORE_ARCHIVE.conform(read_raw_predictions(spark, data_dir, store_path))


def resolve_requested_customers(
    spark: SparkSession, data_dir: str, customers: CustomerRequests
) -> CustomerFilter:
    """Resolve a request to a single customer ID or a DataFrame of distinct IDs."""
    if customers is None:
        return parse_customer_ids(
            read_table(spark, data_dir, CUSTOMER_REQUESTS), "customerid"
        )
    if isinstance(customers, DataFrame):
        return parse_customer_ids(customers, "customer_id")
    return int(customers)


def join_results_to_requests(
    customers: CustomerFilter, results: DataFrame
) -> DataFrame:
    """Return one row per requested customer, with ``found`` flagging a match in ``results``."""
    if not isinstance(customers, DataFrame):
        customer_id = lit(customers).cast("bigint").alias("customer_id")
        customers = results.sparkSession.range(1).select(customer_id)
    flagged_results = results.select(lit(True).alias("found"), "*")
    return customers.join(flagged_results, "customer_id", "left").fillna(
        {"found": False}
    )
