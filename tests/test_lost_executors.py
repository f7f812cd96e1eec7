"""Tests that jobs can recompute any data held in executor memory or on local disk."""

from __future__ import annotations

import pytest

from duewatch import plans
from duewatch.plans.definitions import render_sql_definition
from tests.support import assert_same_rows, run_sql


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle outputs and cached blocks, as Spark does when executors are lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("job", ["saved_model_scores", "cumulative_gains", "roc_auc"])
def test_result_is_recomputed_after_losing_all_executors(spark, book, job):
    result_df = getattr(plans, job)(spark, book)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_same_rows(result_df, run_sql(book, render_sql_definition(job)))
