"""Select archived predictions and join them to actual repayment outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by

from duewatch.config import LABEL_COLUMN, SCORE_COLUMN
from duewatch.functions.dates import truncate_to_month, is_in_months
from duewatch.functions.repayment import par_flag
from duewatch.functions.risk import is_valid_probability
from duewatch.months import MonthRange
from duewatch.operators.ordering import first_row_per_key
from duewatch.operators.panel import MONTH_KEY

PREDICTION_KEY = ["customer_id", "prediction_month"]


def final_predictions(archive: DataFrame) -> DataFrame:
    """Return the latest run's row per customer and prediction month; tied rows are duplicates."""
    value_columns = [name for name in archive.columns if name not in PREDICTION_KEY]
    latest_values = (max_by(name, "created_at").alias(name) for name in value_columns)
    return archive.groupBy(*PREDICTION_KEY).agg(*latest_values)


def get_latest_predictions(archive: DataFrame) -> DataFrame:
    """Return the latest run for each customer's latest month, ignoring reruns of older months."""
    return first_row_per_key(
        archive, ["customer_id"], [desc("prediction_month"), desc("created_at")]
    )


def get_valid_predictions(archive: DataFrame) -> DataFrame:
    """Return final predictions with a valid probability, never falling back to an earlier run."""
    return final_predictions(archive).filter(is_valid_probability(col(SCORE_COLUMN)))


def join_outcomes(
    archive: DataFrame, credit: DataFrame, months: MonthRange | None
) -> DataFrame:
    """Return valid predictions for customers with instalments due, labelled 1 if any reached PAR30.

    Instalments are first aggregated to one row per customer and month, so a customer with many
    accounts does not skew the join.
    """
    if months is not None:
        archive = archive.filter(is_in_months("prediction_month", months))
        credit = credit.filter(is_in_months("expected_date", months))
    label = F.max(par_flag(col("days_late"))).alias(LABEL_COLUMN)
    outcomes = credit.groupBy(
        "customer_id", truncate_to_month("expected_date").alias("month")
    ).agg(label)
    predictions = get_valid_predictions(archive).withColumn(
        "month", truncate_to_month("prediction_month")
    )
    return predictions.join(outcomes, MONTH_KEY).select(
        *PREDICTION_KEY, SCORE_COLUMN, LABEL_COLUMN
    )
