"""Monthly prediction reports: financial exposure for managers and risk reasons for call agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, greatest, lit, when

from duewatch.config import AS_OF, BATCH_POLICY, SCORE_COLUMN, Policy
from duewatch.functions.dates import is_in_or_before_month, is_in_months
from duewatch.functions.values import sum_money, total
from duewatch.model.scoring import with_scores
from duewatch.model.shapley import compute_contributions
from duewatch.months import MonthLike, MonthRange, get_next_month
from duewatch.operators.accounts import ACCOUNT_KEY
from duewatch.operators.features import build_feature_snapshot
from duewatch.operators.ordering import first_row_per_key, top_n_per_key
from duewatch.operators.panel import filter_credit_in_scope
from duewatch.plans.locations import saved_model
from duewatch.sources.tables import read_sources

# Descending sort keys for deduplicating instalment versions: load time first, then tie-breakers.
VERSION_ORDER = (
    "sync_timestamp",
    "expected_amount",
    "final_amount_paid",
    "final_paid_date",
)


def exposure_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    model_path: str | None = None,
    policy: Policy = BATCH_POLICY,
) -> DataFrame:
    """Compute next month's outstanding amount per risk segment, both total and score-weighted.

    Instalments are deduplicated to their latest loaded version. Amounts paid by the end of the
    as-of month are subtracted, so a prepaid instalment adds nothing. The source records only the
    last payment date, so an instalment with any payment after that month counts in full.
    """
    sources = read_sources(spark, data_dir)
    model = saved_model(spark, data_dir, model_path)
    schedule = filter_credit_in_scope(sources.credit, policy, as_of=None)
    due_next_month = schedule.filter(
        is_in_months("expected_date", MonthRange.of(get_next_month(as_of)))
    )
    latest_versions = first_row_per_key(
        due_next_month, [*ACCOUNT_KEY, "expected_date"], [*map(desc, VERSION_ORDER)]
    )
    prepaid_amount = when(
        is_in_or_before_month("final_paid_date", as_of), col("final_amount_paid")
    )
    outstanding_amount = greatest(
        col("expected_amount") - coalesce(prepaid_amount, lit(0)), lit(0)
    )
    customer_exposure = latest_versions.groupBy("customer_id").agg(
        F.sum(outstanding_amount).alias("owed")
    )
    snapshot = build_feature_snapshot(sources, policy, as_of).join(
        customer_exposure, "customer_id", "left"
    )
    return (
        with_scores(snapshot, model, policy.bands)
        .groupBy("risk_segment")
        .agg(
            count("*").alias("customers"),
            sum_money("owed").alias("amount_due"),
            total(col("owed") * col(SCORE_COLUMN)).alias("weighted_amount_due"),
        )
    )


def prediction_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 3,
    as_of: MonthLike = AS_OF,
    model_path: str | None = None,
    policy: Policy = BATCH_POLICY,
) -> DataFrame:
    """Return the ``top`` risk-increasing features for each customer in the monthly batch.

    Only positive contributions count as reasons, so a low-risk customer may have fewer or none.
    """
    snapshot = build_feature_snapshot(read_sources(spark, data_dir), policy, as_of)
    contributions = compute_contributions(
        snapshot, saved_model(spark, data_dir, model_path), ["customer_id"]
    )
    positive_contributions = contributions.filter(col("contribution") > 0)
    order_by = [desc("contribution"), "feature"]
    return top_n_per_key(
        positive_contributions, ["customer_id"], order_by, top, "reason_rank"
    ).select("customer_id", "reason_rank", "feature", "feature_value", "contribution")
