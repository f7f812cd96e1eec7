"""On-demand scoring and exports for specific customers.

``customers`` is a single ID, a DataFrame with a ``customer_id`` column, or None to use the request
table in ``data_dir``. Sources are filtered to these customers first, which does not affect results
because a customer's features depend only on their own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from duewatch.config import AS_OF, BATCH_POLICY, ENQUIRY_POLICY, SCORE_COLUMN, Policy
from duewatch.model.scoring import with_scores
from duewatch.months import MonthLike
from duewatch.operators.accounts import (
    CustomerFilter,
    get_eligible_accounts,
    filter_by_customers,
)
from duewatch.operators.features import FEATURES, ROW_KEY, build_feature_history
from duewatch.operators.ordering import ROW_NO, first_row_per_key
from duewatch.operators.panel import PAYMENT_MEASURES, filter_credit_in_scope
from duewatch.operators.predictions import with_due_dates
from duewatch.plans import locations
from duewatch.plans.locations import PREDICTION_STORE_SPEC, CustomerRequests
from duewatch.plans.scoring.batch import predict_next_month
from duewatch.session import map_concurrently
from duewatch.sources.files import export_csv
from duewatch.sources.store import CREATED_AT
from duewatch.sources.tables import Sources, read_sources
from duewatch.workspace import join_path, materialize, new_output_dir

EVIDENCE_COLUMNS = [
    *ROW_KEY,
    "account_id",
    "month",
    "expected_date",
    "expected_amount",
    "final_amount_paid",
    "days_late",
    "total_balance",
    *PAYMENT_MEASURES,
    "missed_payment",
    "partial_payment",
    "payment_ratio",
    "payment_gap",
    "par30",
    *FEATURES,
]


def score_requested_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    customers: CustomerRequests = None,
    as_of: MonthLike = AS_OF,
    model_path: str | None = None,
    policy: Policy = BATCH_POLICY,
) -> DataFrame:
    """Score the requested customers with the monthly batch logic, without writing any output.

    ``found`` is false for customers who are unknown, ineligible or have insufficient history.
    """
    requested = locations.resolve_requested_customers(spark, data_dir, customers)
    model = locations.saved_model(spark, data_dir, model_path)
    sources = _read_customer_sources(spark, data_dir, requested)
    eligible = get_eligible_accounts(sources.accounts, policy)
    predictions = predict_next_month(sources, eligible, model, policy, as_of)
    columns = [name for name in PREDICTION_STORE_SPEC.columns if name != CREATED_AT]
    return locations.join_results_to_requests(requested, predictions.select(*columns))


def customer_history_export(
    spark: SparkSession,
    data_dir: str,
    *,
    customers: CustomerRequests = None,
    as_of: MonthLike = AS_OF,
    output_dir: str | None = None,
    policy: Policy = ENQUIRY_POLICY,
) -> DataFrame:
    """Export the requested customers' instalments, indicators and features to CSV for manual review."""
    requested = locations.resolve_requested_customers(spark, data_dir, customers)
    history = build_feature_history(
        _read_customer_sources(spark, data_dir, requested), policy, as_of
    )
    output_dir = output_dir or new_output_dir(spark, "enquiry")
    return export_csv(
        history.select(*EVIDENCE_COLUMNS), join_path(output_dir, "history.csv")
    )


def explain_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    customers: CustomerRequests = None,
    as_of: MonthLike = AS_OF,
    model_path: str | None = None,
    output_dir: str | None = None,
    policy: Policy = ENQUIRY_POLICY,
) -> DataFrame:
    """Score the requested customers regardless of account status and write three CSV exports.

    The exports contain the predictions, the input features and the underlying history.
    Returns the predictions with their features.
    """
    output_dir = output_dir or new_output_dir(spark, "enquiry")
    requested = locations.resolve_requested_customers(spark, data_dir, customers)
    sources = _read_customer_sources(spark, data_dir, requested)
    model = locations.saved_model(spark, data_dir, model_path)

    history = materialize(
        build_feature_history(sources, policy, as_of).select(*EVIDENCE_COLUMNS)
    )
    scored = with_scores(
        first_row_per_key(history, ["customer_id"], [desc(ROW_NO)]), model, policy.bands
    )
    predictions = with_due_dates(
        scored, filter_credit_in_scope(sources.credit, policy, as_of=None), as_of
    )
    prediction_columns = [
        "customer_id",
        "prediction_month",
        "expected_date",
        SCORE_COLUMN,
        "risk_segment",
    ]
    results = materialize(predictions.select(*prediction_columns, *FEATURES))

    exports = {
        "predictions.csv": results.select(*prediction_columns),
        "features_used.csv": results.select("customer_id", *FEATURES),
        "history.csv": history,
    }
    map_concurrently(
        spark,
        lambda name: export_csv(exports[name], join_path(output_dir, name)),
        exports,
    )
    return results


def _read_customer_sources(
    spark: SparkSession, data_dir: str, customers: CustomerFilter
) -> Sources:
    return Sources(*filter_by_customers(customers, *read_sources(spark, data_dir)))
