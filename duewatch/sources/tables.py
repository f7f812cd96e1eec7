"""Readers for input tables, each a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from duewatch.session import map_concurrently
from duewatch.sources.schemas import (
    ACCOUNTS,
    CREDIT_HISTORY,
    DEVICE_TELEMETRY,
    MONTHLY_PAYMENTS,
    Table,
)
from duewatch.workspace import join_path

SCORING_TABLES = (ACCOUNTS, CREDIT_HISTORY, MONTHLY_PAYMENTS, DEVICE_TELEMETRY)


class Sources(NamedTuple):
    """The four source tables used to build features."""

    accounts: DataFrame
    credit: DataFrame
    payments: DataFrame
    telemetry: DataFrame


def table_path(data_dir: str, table: Table) -> str:
    """Return the table's path under ``data_dir``."""
    return join_path(data_dir, f"{table.name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, table: Table, keep_unknown: bool = False
) -> DataFrame:
    """Read a table and conform it to its declared schema.

    The schema is validated against the files rather than passed to the reader, which would fill
    missing columns with nulls and silently produce incorrect results.
    """
    return table.conform(spark.read.parquet(table_path(data_dir, table)), keep_unknown)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, listing their files concurrently."""
    return map_concurrently(
        spark, lambda table: read_table(spark, data_dir, table), tables
    )


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the four source tables used for scoring."""
    return Sources(*read_tables(spark, data_dir, *SCORING_TABLES))
