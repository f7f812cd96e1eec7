"""Test the outputs and rerun behaviour of the scoring jobs."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from duewatch import plans
from duewatch.plans.definitions import render_sql_definition
from duewatch.plans.locations import (
    open_feature_store,
)
from duewatch.sources.files import read_csv
from duewatch.sources.schemas import (
    ACCOUNTS,
    CREDIT_HISTORY,
    SCORE_ARCHIVE,
    SchemaError,
)
from tests.books import make_account, make_instalment, write_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def run_sql_definition(data_dir: str, name: str, **settings: str):
    return run_sql(data_dir, render_sql_definition(name, **settings))


def test_single_customer_scoring_matches_batch_scoring(spark, book):
    batch_results = run_sql_definition(book, "score_requested_customers")
    for found in (True, False):
        expected = batch_results.filter(pc.field("found") == found).slice(0, 1)
        customer_id = expected["customer_id"][0].as_py()
        assert_same_rows(
            plans.score_requested_customers(spark, book, customers=customer_id),
            expected,
        )


def test_segment_lookup_handles_duplicate_unknown_and_null_ids(spark, book):
    ids_df = spark.sql("SELECT explode(array(1, 1, 999, NULL)) AS customer_id")
    result_df = plans.stored_segment_lookup(spark, book, customers=ids_df)
    assert collect_sorted_rows(result_df.select("customer_id", "found")) == [
        (1, True),
        (999, False),
    ]


def test_explain_customers_writes_three_csv_exports(spark, book, tmp_path):
    explained_df = plans.explain_customers(spark, book, output_dir=str(tmp_path))
    history_df = spark.createDataFrame(
        run_sql_definition(book, "customer_history_export")
    )
    prediction_columns = explained_df.columns[:5]
    exports = {
        "predictions.csv": explained_df.select(*prediction_columns),
        "features_used.csv": explained_df.drop(*prediction_columns[1:]),
        "history.csv": history_df,
    }
    for name, expected in exports.items():
        assert_same_rows(
            read_csv(spark, str(tmp_path / name), expected.schema), expected
        )


def test_backfill_resumes_and_reruns_without_rewriting_other_months(
    spark, book, tmp_path
):
    def run_backfill(**settings):
        return plans.scoring_backfill(spark, book, output_dir=str(tmp_path), **settings)

    run_backfill(first_as_of="2025-12", last_as_of="2025-12")
    run_backfill(resume=True)
    assert_same_rows(
        run_backfill(first_as_of="2026-03"),
        run_sql_definition(book, "scoring_backfill"),
    )
    assert len(list(tmp_path.rglob("prediction_month=2026-01-01"))) == 1


def test_incremental_refresh_recomputes_only_customers_with_late_rows_on_each_run(
    spark, tmp_path
):
    january = date(2026, 1, 5)
    february = date(2026, 2, 5)
    late_sync = datetime(2026, 5, 7)
    credit = [make_instalment(c, january) for c in (1, 2, 3)] + [
        make_instalment(c, february) for c in (1, 2)
    ]
    credit += [
        make_instalment(c, date(2026, 3, 5), sync_timestamp=late_sync) for c in (2, 3)
    ]
    accounts = [make_account(customer_id) for customer_id in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path / "data", {ACCOUNTS: accounts, CREDIT_HISTORY: credit}
    )

    timestamps = []
    for _ in range(2):
        result_df = plans.incremental_feature_refresh(
            spark, data_dir, output_dir=str(tmp_path)
        )
        months = collect_sorted_rows(
            result_df.selectExpr("customer_id", "month(month)", "refreshed")
        )
        assert months == [(1, 1, False), (2, 2, True), (3, 1, True)]
        store_df = open_feature_store(spark, str(tmp_path)).read()
        timestamps.append(
            dict(collect_sorted_rows(store_df.select("customer_id", "created_at")))
        )
    assert timestamps[0][1] == timestamps[1][1] < timestamps[0][2] < timestamps[1][2]


def test_incremental_refresh_rejects_store_with_different_as_of_month(
    spark, book, tmp_path
):
    february_df = plans.feature_store_refresh(
        spark, book, as_of="2026-02", output_dir=tmp_path
    )
    with pytest.raises(ValueError, match="as of 2026-02-01, not 2026-03-01"):
        plans.incremental_feature_refresh(spark, book, output_dir=tmp_path)
    assert_same_rows(
        open_feature_store(spark, tmp_path).read().drop("created_at"), february_df
    )


def test_rerunning_one_snapshot_month_preserves_other_partitions(spark, book, tmp_path):
    plans.month_end_snapshots(spark, book, output_dir=tmp_path)
    january_range = {"first_as_of": "2026-01", "last_as_of": "2026-01"}
    rerun_df = plans.month_end_snapshots(
        spark, book, output_dir=tmp_path, **january_range
    )
    assert_same_rows(rerun_df, run_sql_definition(book, "month_end_snapshots"))
    assert len(list(tmp_path.rglob("as_of_month=*"))) == 7


def test_exported_split_can_be_read_independently(spark, book, tmp_path):
    exported_df = plans.training_set_export(spark, book, output_dir=str(tmp_path))
    test_split_df = spark.read.parquet(str(tmp_path / "training_set" / "dataset=test"))
    assert_same_rows(
        test_split_df, exported_df.filter("dataset = 'test'").drop("dataset")
    )
    feature_names = pq.read_table(tmp_path / "training_features").sort_by("position")[
        "feature"
    ]
    assert feature_names.to_pylist() == exported_df.columns[4:-2]
