"""Test schema enforcement, CSV round trips and profiling of raw tables."""

from __future__ import annotations

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duewatch import plans
from duewatch.sources.files import export_csv
from duewatch.sources.schemas import (
    ACTIVITY_DATE_COLUMNS,
    INSTALMENT_SCHEDULES,
    SchemaError,
)
from duewatch.sources.tables import read_table
from tests.books import PHONES
from tests.support import (
    make_df,
    collect_dicts,
    collect_sorted_rows,
    run_sql,
    get_sample_data_dir,
)


def test_read_table_casts_to_schema_and_allows_extra_columns(spark, tmp_path):
    row = {
        "schedule_id": "7",
        "customer_id": 1,
        "expected_amount": 2.5,
        "note": "extra",
    }
    path = tmp_path / "instalment_schedules.parquet"
    pq.write_table(pa.Table.from_pylist([row | {"expected_date": "2026-03-04"}]), path)
    schedules_df = read_table(spark, str(tmp_path), INSTALMENT_SCHEDULES)
    assert schedules_df.dtypes == list(INSTALMENT_SCHEDULES.columns.items())
    assert collect_sorted_rows(schedules_df) == [(7, 1, 2.5, date(2026, 3, 4))]
    all_columns_df = read_table(
        spark, str(tmp_path), INSTALMENT_SCHEDULES, keep_unknown=True
    )
    assert all_columns_df.columns == [*schedules_df.columns, "note"]


def test_missing_column_raises_schema_error(spark, tmp_path):
    pq.write_table(pa.table({"customer_id": [1]}), tmp_path / "credit_history.parquet")
    with pytest.raises(SchemaError, match="credit_history lacks .* expected_date"):
        plans.next_due_date(spark, str(tmp_path))


def test_csv_export_overwrites_and_round_trips_exactly(spark, tmp_path):
    texts = [*PHONES, None, "back\\slash", "null"]
    rows = [(text, 1 / (n + 3), date(2026, 3, n + 1)) for n, text in enumerate(texts)]
    df = make_df(
        spark, "note string, share double, day date", [*rows, ("x", None, None)]
    )
    export_csv(df.union(df), str(tmp_path))
    assert collect_sorted_rows(export_csv(df, str(tmp_path))) == collect_sorted_rows(df)


def test_profile_matches_brute_force_computation(spark, book):
    profile = collect_dicts(plans.profile_sources(spark, book))
    table_names = {row["source_table"] for row in profile}
    tables = {name: pq.read_table(f"{book}/{name}.parquet") for name in table_names}
    assert len(tables) == 6 and len(profile) == sum(
        t.num_columns for t in tables.values()
    )
    for row in profile:
        table = tables[row["source_table"]]
        values = table[row["column_name"]].drop_null().to_pylist()
        values = [v for v in values if not (isinstance(v, float) and math.isnan(v))]
        months = [value.replace(day=1) for value in values if type(value) is date]
        assert (row["row_count"], row["column_count"]) == table.shape
        assert row["filled_values"] == len(values)
        assert row["first_month"] == min(months, default=None)
        assert row["last_month"] == max(months, default=None)


@pytest.mark.parametrize("scale", [None, "sf0.1"])
def test_approx_distinct_customers_is_within_three_percent(spark, book, scale):
    data_dir = get_sample_data_dir(scale) if scale else book
    count_query = " UNION ALL ".join(
        f"SELECT '{table.name}', strftime({date_column}, '{period_format}'), count(*), count(DISTINCT customer_id)"
        f" FROM {table.name} WHERE customer_id IS NOT NULL AND {date_column} IS NOT NULL GROUP BY ALL"
        for table, date_column in ACTIVITY_DATE_COLUMNS.items()
        for period_format in ("%Y-%m", "%Y", "all")
    )
    exact = collect_sorted_rows(run_sql(data_dir, count_query))
    estimated = collect_sorted_rows(plans.approx_distinct_customers(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )
