"""Monthly monitoring for score drift and model degradation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    percentile_approx,
    posexplode,
)

from duewatch.config import (
    DEFAULT_RISK_BANDS,
    SCORE_COLUMN,
    DEFAULT_SPLITS,
    RiskBands,
    Splits,
)
from duewatch.functions.dates import is_in_or_before_month
from duewatch.functions.risk import risk_segment
from duewatch.functions.values import to_flag
from duewatch.operators import metrics
from duewatch.operators.outcomes import (
    PREDICTION_KEY,
    get_valid_predictions,
    join_outcomes,
)
from duewatch.operators.quantiles import DECILES, assign_bin, compute_quantile_edges
from duewatch.plans.locations import read_stored_predictions
from duewatch.sources.schemas import CREDIT_HISTORY
from duewatch.sources.tables import read_table
from duewatch.workspace import materialize

# Lower bound on a bin's share, which keeps the PSI finite when a bin is empty.
MIN_BIN_SHARE = 0.0001


def score_drift(
    spark: SparkSession, data_dir: str, *, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Measure score drift in each later month against the training period baseline.

    ``psi`` is the population stability index over the training period's deciles. It needs no
    labels, so it is available a month or two before AUC. Retrain if it exceeds about 0.25.
    """
    train_months = splits.shifted(1).train
    predictions = read_stored_predictions(spark, data_dir)
    since_train_start = predictions.filter(
        col("prediction_month") >= lit(train_months.first)
    )
    scores = materialize(
        get_valid_predictions(since_train_start).select(
            "prediction_month", SCORE_COLUMN
        )
    )
    in_baseline = is_in_or_before_month("prediction_month", train_months.last)
    edges = compute_quantile_edges(scores.filter(in_baseline))

    binned = scores.withColumn("bin", assign_bin(col(SCORE_COLUMN), edges))
    bin_shares = [_bin_share(bin_number) for bin_number in range(1, DECILES + 1)]
    baseline_shares = binned.filter(in_baseline).agg(*bin_shares).first()
    psi = sum(
        (actual - expected) * log(actual / expected)
        for actual, expected in zip(bin_shares, baseline_shares)
    )
    monitored_scores = binned.filter(~in_baseline & lit(bool(edges)))
    return monitored_scores.groupBy("prediction_month").agg(
        count("*").alias("customers"),
        avg(SCORE_COLUMN).alias("avg_probability"),
        psi.alias("psi"),
    )


def segment_migration(
    spark: SparkSession, data_dir: str, *, bands: RiskBands = DEFAULT_RISK_BANDS
) -> DataFrame:
    """Count customers by month-over-month risk segment transition."""
    segment = risk_segment(col(SCORE_COLUMN), bands)
    predictions = get_valid_predictions(read_stored_predictions(spark, data_dir))
    current_segments = predictions.select(*PREDICTION_KEY, segment.alias("to_segment"))
    next_month = add_months("prediction_month", 1).alias("prediction_month")
    previous_segments = predictions.select(
        "customer_id", next_month, segment.alias("from_segment")
    )
    return (
        current_segments.join(previous_segments, PREDICTION_KEY, "left")
        .fillna({"from_segment": "Unscored"})
        .groupBy("prediction_month", "from_segment", "to_segment")
        .agg(count("*").alias("customers"))
    )


def approx_decile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's nine decile edges with a quantile sketch (rank error within 0.01%)."""
    quantiles = [k / DECILES for k in range(1, DECILES)]
    edges = percentile_approx(SCORE_COLUMN, quantiles, metrics.SKETCH_ACCURACY).alias(
        "edges"
    )
    return (
        get_valid_predictions(read_stored_predictions(spark, data_dir))
        .groupBy("prediction_month")
        .agg(count("*").alias("row_count"), edges)
        .select("*", posexplode("edges").alias("position", "edge"))
        .select(
            "prediction_month",
            (col("position") + 1).alias("edge_no"),
            "row_count",
            "edge",
        )
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per prediction month with quantile sketches, for low-cost monitoring."""
    predictions = read_stored_predictions(spark, data_dir)
    credit = read_table(spark, data_dir, CREDIT_HISTORY)
    return metrics.compute_approx_auc(
        join_outcomes(predictions, credit, months=None), ["prediction_month"]
    )


def _bin_share(bin_number: int) -> Column:
    return greatest(avg(to_flag(col("bin") == bin_number)), lit(MIN_BIN_SHARE))
