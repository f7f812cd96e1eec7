"""Test live tables with late-arriving rows, corrections, redeliveries and restarts."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone
from math import nan

import pytest
from pyspark.errors import StreamingQueryException

from duewatch import streaming
from duewatch.sources import schemas
from duewatch.streaming.live_table import ROCKSDB_PROVIDER, STATE_STORE_SETTING
from tests.books import make_account, make_instalment, write_rows
from tests.support import make_df, collect_sorted_rows, count_parquet_rows


def month_start(month: int) -> date:
    return date(2025, month, 1)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a helper that runs a tracker over files, one per micro-batch.

    A crash is injected just after the second batch is written. Spark has not yet committed that
    batch to the checkpoint, so the restarted stream replays it.
    """
    original_take_in = streaming.LiveTable.take_in
    batch_ids = []

    def take_in_then_crash(self, batch, batch_id):
        original_take_in(self, batch, batch_id)
        batch_ids.append(batch_id)
        if len(batch_ids) == 2:
            raise InterruptedError("staged crash")

    def run_tracker(tracker, table, *batches):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for index, rows in enumerate(batches):
            write_rows(input_dir / f"{index}.parquet", table, rows)
            os.utime(input_dir / f"{index}.parquet", (index + 1, index + 1))

        def make_live_table() -> streaming.LiveTable:
            stream = streaming.read_stream(
                spark, str(input_dir), table, files_per_batch=1
            )
            return tracker(stream, str(tmp_path / "live"))

        with pytest.raises(StreamingQueryException, match="staged crash"):
            make_live_table().catch_up()
        result = collect_sorted_rows(make_live_table().catch_up())
        assert batch_ids == [0, 1, *range(1, len(batches))]
        return result

    monkeypatch.setattr(streaming.LiveTable, "take_in", take_in_then_crash)
    return run_tracker


def test_read_stream_allows_empty_directory_but_rejects_missing_columns(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    events = streaming.read_stream(spark, str(input_dir), schemas.STATUS_CHANGES)
    assert streaming.track_defaults(events, str(tmp_path / "live")).catch_up().isEmpty()

    write_rows(
        input_dir / "wrong.parquet", schemas.CUSTOMER_REQUESTS, [{"customerid": "1"}]
    )
    with pytest.raises(schemas.SchemaError, match="status_date"):
        streaming.read_stream(spark, str(input_dir), schemas.STATUS_CHANGES)


def test_older_account_record_does_not_overwrite_newer_record(feed):
    old, new = (datetime(2026, month, 1, tzinfo=timezone.utc) for month in (1, 2))
    stored = feed(
        streaming.track_latest_accounts,
        schemas.ACCOUNTS,
        [
            make_account(1, updated_at=new, phone_number="new"),
            make_account(2, phone_number="undated"),
        ],
        [
            make_account(1, updated_at=old),
            make_account(2, updated_at=old, phone_number="a"),
        ],
        [
            make_account(
                2, updated_at=old, account_created_at=old, phone_number="wins the tie"
            ),
            make_account(2, updated_at=new, company_region="Kenya"),
            make_account(3, company_region=None),
            make_account(4) | {"customer_id": None},
        ],
    )
    assert stored == [
        (1, 100, "Current", "PAYG", new, "new"),
        (2, 200, "Current", "PAYG", old, "wins the tie"),
    ]


def test_defaults_track_earliest_and_latest_dates_across_batches(feed):
    def make_events(*rows):
        return [dict(zip(schemas.STATUS_CHANGES.columns, row)) for row in rows]

    stored = feed(
        streaming.track_defaults,
        schemas.STATUS_CHANGES,
        make_events(
            ("AC1", "Arrears", month_start(1)),
            ("3", "Current", month_start(1)),
            ("4", "arrears ", month_start(1)),
        ),
        make_events(("1", "REPOSSESSION", month_start(6)), ("2", "Write Off", None)),
        make_events(
            ("01", "arrears", month_start(2)),
            ("1", "Repossession", month_start(4)),
            ("1", "Refunded", month_start(9)),
        ),
    )
    assert stored == [(1, month_start(2), True, month_start(6)), (2, None, False, None)]


def test_segments_use_latest_score_for_two_most_recent_months(feed):
    def make_score(customer_id: int, month: int, score: float, run_month: int) -> dict:
        time_fields = {
            "prediction_month": month_start(month),
            "created_at": datetime(2025, run_month, 1),
        }
        return {"customer_id": customer_id, "par30_probability": score, **time_fields}

    stored = feed(
        streaming.track_segments,
        schemas.SCORE_ARCHIVE,
        [
            make_score(1, 5, 0.9, run_month=6),
            make_score(1, 1, 0.9, run_month=1),
            make_score(2, 5, 0.1, run_month=5),
        ],
        [make_score(1, 3, 0.1, run_month=3), make_score(2, 5, nan, run_month=6)],
        [
            make_score(1, 3, 0.3, run_month=9),
            make_score(1, 5, 0.1, run_month=5),
            make_score(1, 1, 0.1, run_month=12),
        ],
    )
    assert stored == [
        (1, month_start(5), "High", month_start(3), "Medium"),
        (2, month_start(5), None, None, None),
    ]


def test_corrections_and_late_arriving_instalments_update_features(feed):
    corrected_at = datetime(2026, 1, 1)
    stored = feed(
        streaming.track_account_features,
        schemas.CREDIT_HISTORY,
        [
            make_instalment(1, month_start(month), days_late=10 * month)
            for month in (1, 2, 3, 5, 6, 7, 8, 9)
        ],
        [
            make_instalment(
                1,
                month_start(8),
                days_late=1,
                final_amount_paid=0,
                sync_timestamp=corrected_at,
            )
        ],
        [
            make_instalment(1, month_start(4), days_late=99, final_amount_paid=0),
            make_instalment(
                1, month_start(2), days_late=500, sync_timestamp=corrected_at
            ),
            make_instalment(1, date(2026, 4, 1)),
            *(
                make_instalment(2, month_start(month), days_late=None)
                for month in (1, 2, 3, 4)
            ),
        ],
    )
    assert stored == [
        (100, month_start(9), 1, 70, 99, 1, 2),
        (200, month_start(4), None, None, None, 0, None),
    ]


def test_redelivered_payments_are_deduplicated(spark, feed):
    def make_payments(*rows):
        columns = ("payment_id", "schedule_id", "amount_paid", "paid_date")
        return [dict(zip(columns, row)) for row in rows]

    schedules_df = make_df(
        spark,
        "schedule_id bigint, expected_date date",
        [(1, month_start(4)), (2, None)],
    )
    late = (1, 1, 10.1, month_start(5))
    on_time = (2, 1, 5, month_start(4))
    stored = feed(
        lambda stream, output_dir: streaming.track_daily_collections(
            stream, schedules_df, output_dir
        ),
        schemas.INSTALMENT_PAYMENTS,
        make_payments(late, late, (3, None, 0.2, month_start(5))),
        make_payments(on_time, (4, 2, None, month_start(5)), (5, 1, 9, None)),
        make_payments(late, on_time, (6, 77, -0.3, month_start(5))),
    )
    assert stored == [
        (month_start(4), 1, 5.0, 0, 0, 0.0),
        (month_start(5), 4, 10.0, 2, 1, 10.1),
    ]


def test_batch_replay_is_idempotent_for_running_totals(spark, feed, tmp_path):
    def make_payments(ids: range, amount: float):
        return [
            {"payment_id": n, "amount_paid": amount, "paid_date": month_start(5)}
            for n in ids
        ]

    schedules_df = make_df(spark, "schedule_id bigint, expected_date date", [])
    stored = feed(
        lambda stream, output_dir: streaming.track_daily_collections(
            stream, schedules_df, output_dir
        ),
        schemas.INSTALMENT_PAYMENTS,
        make_payments(range(10), 100),
        make_payments(range(10, 11), 5),
        make_payments(range(10, 11), 5),
    )
    assert stored == [(month_start(5), 11, 1005.0, 11, 0, 0.0)]

    offsets = (tmp_path / "live" / "progress" / "offsets" / "0").read_text()
    assert (
        ROCKSDB_PROVIDER in offsets
        and spark.conf.get(STATE_STORE_SETTING, None) is None
    )


def test_small_batch_writes_only_changed_keys(feed, tmp_path):
    all_accounts = [make_account(n) for n in range(500)]
    updated_at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    batches = all_accounts, [make_account(7, updated_at=updated_at)]
    assert len(feed(streaming.track_latest_accounts, schemas.ACCOUNTS, *batches)) == 500
    assert count_parquet_rows(tmp_path / "live") == 501
