"""Feature importance rankings by split gain and by mean absolute SHAP value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number

from duewatch.operators.cleaning import drop_null_rows


def aggregate_split_gains(nodes_df: DataFrame) -> DataFrame:
    """Return the number of ``splits`` and the mean ``gain`` for each feature used in a split."""
    by_feature = drop_null_rows(nodes_df, "feature").groupBy("feature")
    return by_feature.agg(count("*").alias("splits"), avg("gain").alias("gain"))


def top_features_by_gain(gains_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows of :func:`aggregate_split_gains` by gain, adding ``gain_rank``."""
    return gains_df.withColumn("gain_rank", _rank_by("gain")).filter(
        col("gain_rank") <= top_n
    )


def rank_by_contribution(contributions_df: DataFrame, gains_df: DataFrame) -> DataFrame:
    """Rank features by mean absolute ``contribution``, including each feature's gain."""
    mean_shap_df = contributions_df.groupBy("feature").agg(
        avg(F.abs("contribution")).alias("mean_abs_shap")
    )
    joined_df = mean_shap_df.join(gains_df.drop("splits"), "feature", "full").fillna(
        0.0
    )
    return joined_df.withColumn("shap_rank", _rank_by("mean_abs_shap"))


def _rank_by(metric_col: str) -> Column:
    """Rank in descending order. With one row per feature, the window needs no partitioning."""
    return row_number().over(Window.orderBy(desc(metric_col), "feature"))
