"""CSV export of predictions for customers in good standing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duewatch.config import AS_OF, EXPORT_POLICY, SCORE_COLUMN, Policy
from duewatch.model.scoring import with_scores
from duewatch.months import MonthLike
from duewatch.operators.accounts import get_current_accounts
from duewatch.operators.features import build_feature_snapshot
from duewatch.operators.panel import filter_credit_in_scope
from duewatch.operators.predictions import with_account_details, with_due_dates
from duewatch.plans.locations import saved_model
from duewatch.sources.files import export_csv
from duewatch.sources.tables import read_sources
from duewatch.workspace import join_path, new_output_dir

ACCOUNT_DETAIL_COLUMNS = ["account_type", "current_account_status"]


def predict_to_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    model_path: str | None = None,
    output_dir: str | None = None,
    policy: Policy = EXPORT_POLICY,
) -> DataFrame:
    """Export next month's predictions to CSV without updating the stores.

    Unlike the monthly batch, this scores each customer's latest row. Returns the exported rows.
    """
    sources = read_sources(spark, data_dir)
    model = saved_model(spark, data_dir, model_path)
    accounts = get_current_accounts(sources.accounts, policy)
    schedule = filter_credit_in_scope(sources.credit, policy, as_of=None)
    snapshot = with_due_dates(
        build_feature_snapshot(sources, policy, as_of), schedule, as_of
    )
    snapshot = with_account_details(snapshot, accounts, *ACCOUNT_DETAIL_COLUMNS)
    predictions = with_scores(snapshot, model, policy.bands).select(
        "customer_id",
        "prediction_month",
        "expected_date",
        *ACCOUNT_DETAIL_COLUMNS,
        SCORE_COLUMN,
        "risk_segment",
    )
    output_dir = output_dir or new_output_dir(spark, "export")
    return export_csv(predictions, join_path(output_dir, "predictions.csv"))
