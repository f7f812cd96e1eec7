"""Tests for the command-line interface."""

from __future__ import annotations

import json
from datetime import date

import pytest

from duewatch import cli, plans
from duewatch.config import DEFAULT_SPLITS, RiskBands


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in plans.__all__)


def test_options_are_parsed_into_typed_settings():
    periods = "2023-01:2025-08,2025-09:2025-11,2025-12:2026-02"
    cli_args = (
        f"missed_defaults data --month 2026-02-10 --bands 0.2,0.5 --splits {periods}"
    )
    options = cli.build_parser().parse_args(cli_args.split())
    assert (options.month, options.bands) == (date(2026, 2, 1), RiskBands(0.2, 0.5))
    assert options.splits == DEFAULT_SPLITS


def test_invalid_month_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["next_due_date", "data", "--as-of", "March"])
    assert "--as-of" in capsys.readouterr().err


def test_result_can_be_filtered_projected_and_printed(spark, book, capsys):
    cli_args = "--as-of 2025-06 --where customer_id=1 --columns prediction_month"
    cli.main(["next_due_date", book, *cli_args.split()])
    assert capsys.readouterr().out.count("2025-07-01") == 1


def test_result_can_be_saved_as_json_lines(spark, book, tmp_path):
    cli.main(
        [
            "latest_account",
            book,
            "--region",
            "uganda",
            "--save",
            str(tmp_path / "out.json"),
        ]
    )
    lines = [
        line
        for part_file in tmp_path.glob("out.json/*.json")
        for line in part_file.open()
    ]
    uganda_accounts_df = spark.read.parquet(f"{book}/accounts.parquet").filter(
        "company_region = 'uganda'"
    )
    customer_ids = {row.customer_id for row in uganda_accounts_df.collect()} - {None}
    assert (
        sorted(json.loads(line)["customer_id"] for line in lines)
        == sorted(customer_ids)
        != []
    )
