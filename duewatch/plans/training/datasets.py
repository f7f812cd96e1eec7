"""Training set export, split summaries and feature profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    try_divide,
    when,
)

from duewatch.config import (
    AS_OF,
    BATCH_POLICY,
    LABEL_COLUMN,
    POSITIVE_WEIGHT_FACTOR,
    DEFAULT_SPLITS,
    Policy,
    Splits,
)
from duewatch.functions.values import any_null
from duewatch.months import MonthLike
from duewatch.operators.features import FEATURES, ROW_KEY, build_feature_history
from duewatch.operators.profiling import describe_numbers
from duewatch.operators.splits import (
    count_classes,
    assign_split,
    filter_labelled,
    filter_by_split,
    split_by_time,
)
from duewatch.sources.files import export_parquet, write_parquet
from duewatch.sources.tables import read_sources
from duewatch.workspace import join_path, materialize, new_output_dir


def load_labelled_features(
    spark: SparkSession, data_dir: str, as_of: MonthLike, policy: Policy
) -> DataFrame:
    """Return the key, month, features and label of each labelled row in the feature history."""
    history_df = build_feature_history(read_sources(spark, data_dir), policy, as_of)
    return filter_labelled(history_df).select(
        *ROW_KEY, "month", *FEATURES, LABEL_COLUMN
    )


def training_set_export(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    output_dir: str | None = None,
    policy: Policy = BATCH_POLICY,
    splits: Splits = DEFAULT_SPLITS,
) -> DataFrame:
    """Export the training set with splits and sample weights, for training with external tools.

    ``training_set`` is partitioned by split, and ``training_features`` lists the features in model
    order. Only positive rows (defaults) in the train split are upweighted, so that metrics on the
    other splits remain unbiased.
    """
    output_dir = output_dir or new_output_dir(spark, "training-set")
    split_df = materialize(
        split_by_time(load_labelled_features(spark, data_dir, as_of, policy), splits)
    )
    positive_weight = count_classes(
        filter_by_split(split_df, "train")
    ).positive_weight()
    is_train_positive = (col("dataset") == "train") & (col(LABEL_COLUMN) == 1)
    weight = when(is_train_positive, positive_weight).otherwise(1.0).alias("weight")

    indexed_features = posexplode(lit(list(FEATURES))).alias("position", "feature")
    feature_list_df = spark.range(1, numPartitions=1).select(indexed_features)
    write_parquet(feature_list_df, join_path(output_dir, "training_features"))
    weighted_df = split_df.select(
        *ROW_KEY, "month", "dataset", *FEATURES, LABEL_COLUMN, weight
    )
    return export_parquet(
        weighted_df, join_path(output_dir, "training_set"), ["dataset"]
    )


def split_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    policy: Policy = BATCH_POLICY,
    splits: Splits = DEFAULT_SPLITS,
) -> DataFrame:
    """Summarise size, class balance and completeness per split, including ``unused`` rows."""
    dataset = coalesce(assign_split("month", splits), lit("unused")).alias("dataset")
    positives = count_if(col(LABEL_COLUMN) == 1)
    negatives = count_if(col(LABEL_COLUMN) == 0)
    labelled_df = load_labelled_features(spark, data_dir, as_of, policy)
    return labelled_df.groupBy(dataset).agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customers"),
        positives.alias("positives"),
        count_if(~any_null(FEATURES)).alias("complete_rows"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        try_divide(POSITIVE_WEIGHT_FACTOR * negatives, positives).alias(
            "positive_weight"
        ),
    )


def feature_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: MonthLike = AS_OF,
    policy: Policy = BATCH_POLICY,
    splits: Splits = DEFAULT_SPLITS,
) -> DataFrame:
    """Profile each feature's missing values and distribution per split, to detect feature drift."""
    split_df = split_by_time(
        load_labelled_features(spark, data_dir, as_of, policy), splits
    )
    return describe_numbers(split_df, FEATURES, ["dataset"])
