"""Historical scoring: score every history row, or backfill the monthly batch predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col

from duewatch.config import AS_OF, BATCH_POLICY, SCORE_COLUMN, Policy
from duewatch.model.scoring import with_scores
from duewatch.months import MonthLike, MonthRange, get_next_month
from duewatch.operators.features import (
    ROW_KEY,
    build_feature_history,
    build_monthly_feature_snapshots,
)
from duewatch.plans.locations import PREDICTION_STORE_SPEC, saved_model
from duewatch.sources.store import TableSpec, Store
from duewatch.sources.tables import read_sources
from duewatch.workspace import join_path, new_output_dir

BACKFILL_START_MONTH = "2025-10"

BACKFILL_SPEC = TableSpec(
    {
        "customer_id": "bigint",
        "prediction_month": "date",
        "feature_month": "date",
        SCORE_COLUMN: "double",
        "risk_segment": "string",
    },
    key=PREDICTION_STORE_SPEC.key,
    partition_by="prediction_month",
)


def saved_model_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    model_path: str | None = None,
    policy: Policy = BATCH_POLICY,
) -> DataFrame:
    """Score every history row with the saved model to show each customer's risk over time."""
    history = build_feature_history(read_sources(spark, data_dir), policy, as_of)
    scored = with_scores(
        history, saved_model(spark, data_dir, model_path), policy.bands
    )
    return scored.select(*ROW_KEY, "month", "margin", SCORE_COLUMN, "risk_segment")


def scoring_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_as_of: MonthLike = BACKFILL_START_MONTH,
    last_as_of: MonthLike = AS_OF,
    resume: bool = False,
    model_path: str | None = None,
    output_dir: str | None = None,
    policy: Policy = BATCH_POLICY,
) -> DataFrame:
    """Backfill the monthly batch predictions for each as-of month in a range.

    All months are computed in one pass over the sources. Each overwrites only its own partition,
    and ``resume`` skips existing partitions. The sources keep only current account statuses and
    days late, so the backfill is not point-in-time correct: it sees data unavailable at the time.
    """
    output_dir = output_dir or new_output_dir(spark, "backfill")
    store = Store(spark, join_path(output_dir, "backfill"), BACKFILL_SPEC)
    pending_months = [
        month
        for month in MonthRange.of(first_as_of, last_as_of)
        if not (resume and store.has_partition(get_next_month(month)))
    ]
    if pending_months:
        month_range = MonthRange(pending_months[0], pending_months[-1])
        snapshots = build_monthly_feature_snapshots(
            read_sources(spark, data_dir), policy, month_range
        )
        pending_snapshots = snapshots.filter(
            col("as_of").isin(pending_months)
        ).withColumns(
            {"prediction_month": add_months("as_of", 1), "feature_month": col("month")}
        )
        scored = with_scores(
            pending_snapshots, saved_model(spark, data_dir, model_path), policy.bands
        )
        store.replace_partitions(scored, map(get_next_month, pending_months))
    return store.read()
