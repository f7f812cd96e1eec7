"""Public job entry points.

Each job takes a SparkSession and a data directory and returns a DataFrame; all other arguments are
optional keywords. Jobs that write output accept ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""

from duewatch.plans.evaluation.hindsight import (
    month_end_snapshots,
    point_in_time_backtest,
)
from duewatch.plans.evaluation.monitoring import (
    approx_decile_edges,
    approx_roc_auc,
    score_drift,
    segment_migration,
)
from duewatch.plans.evaluation.outcomes import (
    calibration_check,
    capture_rate,
    classification_report,
    cumulative_gains,
    decile_summary,
    missed_defaults,
    outreach_quadrants,
    risk_deciles,
    risk_ranking_curve,
    roc_auc,
    score_calibration,
    scored_outcomes,
    segment_summary,
    threshold_sweep,
)
from duewatch.plans.evaluation.saved_model import (
    compare_importances,
    evaluation_history,
    gain_importance,
    model_comparison,
    saved_model_backtest,
    shap_values,
    shap_values_background,
)
from duewatch.plans.features.history import (
    all_account_features,
    credit_panel,
    eligible_snapshot,
    instalment_flags,
    latest_account,
    next_due_date,
    repayment_features,
)
from duewatch.plans.ingest.quality import (
    approx_distinct_customers,
    category_counts,
    join_loss_audit,
    profile_sources,
    source_coverage,
    source_grain_audit,
)
from duewatch.plans.portfolio.arrears import (
    par30_by_month,
    par30_by_tenure,
    par30_transitions,
)
from duewatch.plans.portfolio.ledger import (
    instalment_ledger,
    payments_reconciliation,
    payments_with_account,
)
from duewatch.plans.portfolio.rollups import (
    monthly_credit_rollup,
    monthly_telemetry_rollup,
    telemetry_usage_by_customer,
)
from duewatch.plans.predictions.lookups import (
    outreach_list,
    stored_segment_lookup,
    stored_segments,
    top_risk_customers,
)
from duewatch.plans.research.inputs import (
    active_telemetry,
    clean_status_changes,
    forecast_population,
    last_repossession,
    latest_account_any_region,
    repossession_intervals,
    research_features,
    research_panel,
    telemetry_summary,
)
from duewatch.plans.research.study import (
    explain_research_model,
    research_forecast,
    research_model_study,
    train_deep_model,
)
from duewatch.plans.scoring.backfill import saved_model_scores, scoring_backfill
from duewatch.plans.scoring.briefings import exposure_by_segment, prediction_reasons
from duewatch.plans.scoring.enquiries import (
    customer_history_export,
    explain_customers,
    score_requested_customers,
)
from duewatch.plans.scoring.exports import predict_to_csv
from duewatch.plans.scoring.refresh import (
    feature_store_refresh,
    incremental_feature_refresh,
)
from duewatch.plans.training.datasets import (
    feature_profile,
    split_summary,
    training_set_export,
)
from duewatch.plans.training.models import (
    train_and_predict,
    train_par30_model,
    walk_forward_retraining,
)

__all__ = [
    "active_telemetry",
    "all_account_features",
    "approx_decile_edges",
    "approx_distinct_customers",
    "approx_roc_auc",
    "calibration_check",
    "capture_rate",
    "category_counts",
    "classification_report",
    "clean_status_changes",
    "compare_importances",
    "credit_panel",
    "cumulative_gains",
    "customer_history_export",
    "decile_summary",
    "eligible_snapshot",
    "evaluation_history",
    "explain_customers",
    "explain_research_model",
    "exposure_by_segment",
    "feature_profile",
    "feature_store_refresh",
    "forecast_population",
    "gain_importance",
    "incremental_feature_refresh",
    "instalment_flags",
    "instalment_ledger",
    "join_loss_audit",
    "last_repossession",
    "latest_account",
    "latest_account_any_region",
    "missed_defaults",
    "model_comparison",
    "month_end_snapshots",
    "monthly_credit_rollup",
    "monthly_telemetry_rollup",
    "next_due_date",
    "outreach_list",
    "outreach_quadrants",
    "par30_by_month",
    "par30_by_tenure",
    "par30_transitions",
    "payments_reconciliation",
    "payments_with_account",
    "point_in_time_backtest",
    "predict_to_csv",
    "prediction_reasons",
    "profile_sources",
    "repayment_features",
    "repossession_intervals",
    "research_features",
    "research_forecast",
    "research_model_study",
    "research_panel",
    "risk_deciles",
    "risk_ranking_curve",
    "roc_auc",
    "saved_model_backtest",
    "saved_model_scores",
    "score_calibration",
    "score_drift",
    "score_requested_customers",
    "scored_outcomes",
    "scoring_backfill",
    "segment_migration",
    "segment_summary",
    "shap_values",
    "shap_values_background",
    "source_coverage",
    "source_grain_audit",
    "split_summary",
    "stored_segment_lookup",
    "stored_segments",
    "telemetry_summary",
    "telemetry_usage_by_customer",
    "threshold_sweep",
    "top_risk_customers",
    "train_and_predict",
    "train_deep_model",
    "train_par30_model",
    "training_set_export",
    "walk_forward_retraining",
]
