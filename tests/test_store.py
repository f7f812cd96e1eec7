"""Test that stores reject invalid batches, minimize rewrites and recover from interrupted writes."""

from __future__ import annotations

import random
from datetime import date
from math import nan
from pathlib import Path
from unittest.mock import Mock

import pytest

from duewatch.sources import store as store_module
from duewatch.sources.schemas import SchemaError
from duewatch.sources.store import (
    PrimaryKeyViolation,
    TableSpec,
    Store,
    read_latest_version,
)
from tests.support import make_df, collect_sorted_rows, count_parquet_rows

COLUMNS = {"id": "bigint", "month": "date", "score": "double"}
KEY = ("id", "month")
TABLE_SPECS = {
    "plain": TableSpec(COLUMNS, KEY),
    "by_month": TableSpec(COLUMNS, KEY, partition_by="month"),
}
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
FIRST_BATCH = [(1, JANUARY, 0.1), (1, FEBRUARY, 0.2), (2, FEBRUARY, 0.3)]
SECOND_BATCH = [(2, FEBRUARY, 0.9), (3, FEBRUARY, None)]


def load(spark, rows):
    return make_df(spark, "id bigint, month date, score double", rows)


def make_populated_store(spark, base_dir: Path, layout: str) -> Store:
    store = Store(spark, str(base_dir / "store"), TABLE_SPECS[layout])
    store.replace(load(spark, FIRST_BATCH))
    return store


def test_write_conforms_to_schema_and_sets_created_at(spark, tmp_path):
    store = Store(
        spark, str(tmp_path), TableSpec({**COLUMNS, "created_at": "timestamp_ntz"}, KEY)
    )
    store.replace(
        make_df(
            spark, "score double, x int, month date, id int", [(nan, 0, JANUARY, 1)]
        )
    )
    ((*values, created_at),) = collect_sorted_rows(store.read())
    assert values == [1, JANUARY, None] and created_at is not None


def test_rejected_write_leaves_store_unchanged(spark, tmp_path):
    store = make_populated_store(spark, tmp_path, "plain")
    for write in (store.replace, store.upsert):
        with pytest.raises(PrimaryKeyViolation, match="'row_count': 2"):
            write(load(spark, [(7, JANUARY, 0.5)] * 2))
        with pytest.raises(PrimaryKeyViolation, match="'id': None"):
            write(load(spark, [(None, JANUARY, 0.5)]))
        with pytest.raises(SchemaError, match="lacks the columns score"):
            write(load(spark, SECOND_BATCH).drop("score"))
        with pytest.raises(SchemaError, match="id is string"):
            write(
                make_df(
                    spark, "id string, month date, score double", [("1", JANUARY, 0.5)]
                )
            )
    assert collect_sorted_rows(store.read()) == FIRST_BATCH


def test_replace_overwrites_all_existing_rows(spark, tmp_path):
    store = make_populated_store(spark, tmp_path, "by_month")
    store.replace(load(spark, SECOND_BATCH))
    assert collect_sorted_rows(store.read()) == SECOND_BATCH


def test_upsert_does_not_rewrite_other_partitions(spark, tmp_path):
    store = make_populated_store(spark, tmp_path, "by_month")
    store.upsert(load(spark, SECOND_BATCH))
    assert collect_sorted_rows(store.read()) == FIRST_BATCH[:2] + SECOND_BATCH
    assert len(list(tmp_path.rglob(f"month={JANUARY}"))) == 1


def test_small_upsert_into_large_table_writes_only_batch_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path), TABLE_SPECS["plain"])
    store.replace(load(spark, [(n, FEBRUARY, 0.0) for n in range(5_000)]))
    store.upsert(load(spark, SECOND_BATCH))
    assert count_parquet_rows(tmp_path) == 5_000 + len(SECOND_BATCH)
    assert store.read().count() == 5_000
    assert collect_sorted_rows(store.read().filter("NOT score <=> 0")) == SECOND_BATCH


def test_repeated_upserts_and_deletes_are_compacted_correctly(spark, tmp_path):
    store = Store(spark, str(tmp_path), TABLE_SPECS["plain"])
    rng = random.Random(0)
    expected = dict.fromkeys(range(30), -1.0)
    store.replace(load(spark, [(n, JANUARY, score) for n, score in expected.items()]))
    for step in range(8):
        deleted_id, *upserted_ids = rng.sample(range(40), 4)
        rows = [(n, JANUARY, step) for n in upserted_ids]
        deleted_rows = [(deleted_id, JANUARY, None)]
        store.upsert(load(spark, rows), deleted_keys=load(spark, deleted_rows))
        expected = {
            n: s for n, s in expected.items() if n != deleted_id
        } | dict.fromkeys(upserted_ids, step)
        assert dict(collect_sorted_rows(store.read().drop("month"))) == expected
        assert len(read_latest_version(spark, store.path).folders) <= 3
    assert len(store.unused_folders()) > 5


def test_replace_partitions_clears_partition_without_new_rows(spark, tmp_path):
    store = make_populated_store(spark, tmp_path, "by_month")
    with pytest.raises(ValueError, match="also has rows"):
        store.replace_partitions(load(spark, SECOND_BATCH), [JANUARY])
    store.replace_partitions(load(spark, []), [FEBRUARY])
    assert collect_sorted_rows(store.read()) == FIRST_BATCH[:1]


@pytest.mark.parametrize("write", ["replace", "upsert"])
@pytest.mark.parametrize("layout", TABLE_SPECS)
def test_interrupted_write_leaves_previous_version_readable(
    spark, tmp_path, monkeypatch, layout, write
):
    store = make_populated_store(spark, tmp_path, layout)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(
            store_module, "publish_text", Mock(side_effect=InterruptedError)
        )
        getattr(store, write)(load(spark, SECOND_BATCH))
    assert collect_sorted_rows(store.read()) == FIRST_BATCH
    getattr(store, write)(load(spark, SECOND_BATCH))
    assert (
        collect_sorted_rows(store.read())
        == (FIRST_BATCH[:2] if write == "upsert" else []) + SECOND_BATCH
    )


def test_commit_fails_after_concurrent_write(spark, tmp_path):
    store = make_populated_store(spark, tmp_path, "plain")
    commit = store.prepare(load(spark, []))
    store.replace(load(spark, SECOND_BATCH))
    with pytest.raises(FileExistsError, match="another writer"):
        commit()
    assert collect_sorted_rows(store.read()) == SECOND_BATCH


def test_upsert_rejects_mismatched_table_spec(spark, tmp_path):
    mismatched_store = Store(
        spark,
        make_populated_store(spark, tmp_path, "plain").path,
        TABLE_SPECS["by_month"],
    )
    with pytest.raises(SchemaError, match="another definition"):
        mismatched_store.upsert(load(spark, SECOND_BATCH))
