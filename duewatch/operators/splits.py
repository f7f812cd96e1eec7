"""Time-based dataset splits and class weighting for imbalanced labels."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, when

from duewatch.config import LABEL_COLUMN, POSITIVE_WEIGHT_FACTOR, Splits
from duewatch.functions.dates import is_in_months
from duewatch.operators.cleaning import drop_null_rows


class ClassCounts(NamedTuple):
    """Row counts for the positive (default) and negative (non-default) classes."""

    positives: int
    negatives: int

    def positive_weight(self, factor: float = POSITIVE_WEIGHT_FACTOR) -> float:
        """Return the positive class weight, relative to a negative class weight of 1."""
        return factor * self.negatives / self.positives if self.positives else 1.0


def filter_labelled(history: DataFrame) -> DataFrame:
    """Return the rows with a non-null label."""
    return drop_null_rows(history, LABEL_COLUMN)


def assign_split(month_column: str, splits: Splits) -> Column:
    """Return the name of the split containing the month, or null if there is none."""
    periods = splits.by_name.items()
    return coalesce(
        *(when(is_in_months(month_column, months), name) for name, months in periods)
    )


def split_by_time(history: DataFrame, splits: Splits) -> DataFrame:
    """Assign labelled rows to a ``dataset`` split by ``month``; drop rows outside all splits."""
    labelled_df = filter_labelled(history).withColumn(
        "dataset", assign_split("month", splits)
    )
    return drop_null_rows(labelled_df, "dataset")


def filter_by_split(df: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows in the named splits."""
    return df.filter(col("dataset").isin(*split_names))


def class_count_columns() -> list[Column]:
    """Return the aggregate expressions for the ``positives`` and ``negatives`` counts."""
    label = col(LABEL_COLUMN)
    return [
        count_if(label == 1).alias("positives"),
        count_if(label == 0).alias("negatives"),
    ]


def count_classes(df: DataFrame) -> ClassCounts:
    """Count both classes in one pass."""
    return ClassCounts(*df.agg(*class_count_columns()).first())
