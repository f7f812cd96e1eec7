"""Queries over stored predictions that do not run the model.

``store_path`` points to a prediction store or history and defaults to the archive in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from duewatch.config import (
    DEFAULT_RISK_BANDS,
    BATCH_POLICY,
    SCORE_COLUMN,
    Policy,
    RiskBands,
)
from duewatch.functions.risk import (
    is_contacted,
    is_valid_probability,
    risk_segment,
    suggested_action,
)
from duewatch.operators.accounts import get_current_accounts, filter_by_customers
from duewatch.operators.ordering import top_n_per_key
from duewatch.operators.outcomes import (
    PREDICTION_KEY,
    get_latest_predictions,
    get_valid_predictions,
)
from duewatch.plans.locations import (
    CustomerRequests,
    join_results_to_requests,
    resolve_requested_customers,
    read_stored_predictions,
)
from duewatch.sources.schemas import ACCOUNTS
from duewatch.sources.tables import read_table


def stored_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    store_path: str | None = None,
    bands: RiskBands = DEFAULT_RISK_BANDS,
) -> DataFrame:
    """Return each customer's latest risk segment.

    An invalid latest score yields a null segment; there is no fallback to an older score.
    """
    latest = get_latest_predictions(
        read_stored_predictions(spark, data_dir, store_path)
    )
    return latest.select(
        *PREDICTION_KEY, risk_segment(col(SCORE_COLUMN), bands).alias("risk_segment")
    )


def stored_segment_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    customers: CustomerRequests = None,
    store_path: str | None = None,
    bands: RiskBands = DEFAULT_RISK_BANDS,
) -> DataFrame:
    """Look up each requested customer's latest risk segment and whether they were ever scored."""
    requested = resolve_requested_customers(spark, data_dir, customers)
    (predictions,) = filter_by_customers(
        requested, read_stored_predictions(spark, data_dir, store_path)
    )
    segment = risk_segment(col(SCORE_COLUMN), bands).alias("risk_segment")
    return join_results_to_requests(
        requested, get_latest_predictions(predictions).select("customer_id", segment)
    )


def outreach_list(
    spark: SparkSession,
    data_dir: str,
    *,
    store_path: str | None = None,
    policy: Policy = BATCH_POLICY,
) -> DataFrame:
    """List current Medium and High risk customers for the call centre, with phone and due date."""
    score = col(SCORE_COLUMN)
    segment = risk_segment(score, policy.bands)
    latest = get_latest_predictions(
        read_stored_predictions(spark, data_dir, store_path)
    )
    at_risk = latest.filter(
        is_valid_probability(score) & is_contacted(score, policy.bands)
    )
    accounts = get_current_accounts(read_table(spark, data_dir, ACCOUNTS), policy)
    phone_numbers = accounts.select("customer_id", "phone_number")
    return at_risk.join(phone_numbers, "customer_id", "left").select(
        "customer_id",
        "phone_number",
        "prediction_month",
        "expected_date",
        SCORE_COLUMN,
        segment.alias("risk_segment"),
        suggested_action(segment).alias("action"),
    )


def top_risk_customers(
    spark: SparkSession, data_dir: str, *, top: int = 100, store_path: str | None = None
) -> DataFrame:
    """Return the ``top`` highest-risk customers per prediction month, to prioritise visits."""
    predictions = get_valid_predictions(
        read_stored_predictions(spark, data_dir, store_path)
    )
    order_by = [desc(SCORE_COLUMN), "customer_id"]
    ranked = top_n_per_key(
        predictions, ["prediction_month"], order_by, top, "risk_rank"
    )
    return ranked.select(
        "prediction_month", "risk_rank", "customer_id", "expected_date", SCORE_COLUMN
    )
