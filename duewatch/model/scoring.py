"""Batch scoring of DataFrames with a tree ensemble.

As a single SQL expression, a few hundred trees exceed the JVM method size limit and Spark disables
whole-stage codegen. Vectorized NumPy operations on Arrow batches are faster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from duewatch.config import DEFAULT_RISK_BANDS, LABEL_COLUMN, SCORE_COLUMN, RiskBands
from duewatch.functions.risk import sigmoid, risk_segment
from duewatch.model.ensemble import TreeEnsemble
from duewatch.model.trees import FeatureBatch, iter_cumulative_margins
from duewatch.sources.schemas import require_columns


def get_feature_columns(df: DataFrame, model: TreeEnsemble) -> list[Column | str]:
    """Return the feature columns as doubles, in the order the model expects."""
    require_columns(df, model.features, "the model's input")
    dtypes = dict(df.dtypes)
    return [
        name if dtypes[name] == "double" else col(name).cast("double")
        for name in model.features
    ]


def with_scores(
    df: DataFrame, model: TreeEnsemble, bands: RiskBands = DEFAULT_RISK_BANDS
) -> DataFrame:
    """Add each row's ``margin`` (log-odds), probability and ``risk_segment``, without a shuffle."""
    trees = model.trees

    @arrow_udf("double")
    def predict_margin(*columns: pa.Array) -> pa.Array:
        *_, margins = iter_cumulative_margins(trees, FeatureBatch(columns))
        return pa.array(margins)

    return (
        df.withColumn("margin", predict_margin(*get_feature_columns(df, model)))
        .withColumn(SCORE_COLUMN, sigmoid(col("margin")))
        .withColumn("risk_segment", risk_segment(col(SCORE_COLUMN), bands))
    )


def error_history(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return the misclassification count and rate per ``dataset`` after each boosting round.

    Each batch is pre-aggregated to one count per tree as it is scored, which avoids exploding the
    input to one row per record and tree.
    """
    trees = model.trees

    def count_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dataset in batch.column(0).unique().to_pylist():
                _, labels, *columns = batch.filter(
                    pc.equal(batch.column(0), dataset)
                ).columns
                defaulted = labels.to_numpy() == 1
                margins_by_round = iter_cumulative_margins(trees, FeatureBatch(columns))
                errors = [
                    int(np.count_nonzero((margins > 0) != defaulted))
                    for margins in margins_by_round
                ]
                yield pa.record_batch(
                    {"dataset": [dataset], "size": [len(labels)], "wrong": [errors]}
                )

    input_df = df.select("dataset", LABEL_COLUMN, *get_feature_columns(df, model))
    counts_df = input_df.mapInArrow(
        count_errors, "dataset string, size bigint, wrong array<bigint>"
    )
    return (
        counts_df.select("dataset", "size", posexplode("wrong").alias("tree", "wrong"))
        .groupBy("dataset", (col("tree") + 1).alias("boost_round"))
        .agg(
            F.sum("wrong").alias("errors"),
            (F.sum("wrong") / F.sum("size")).alias("error_rate"),
        )
    )
