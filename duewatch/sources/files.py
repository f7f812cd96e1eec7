"""I/O for CSV exports, report tables and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duewatch.session import map_concurrently
from duewatch.sources.schemas import quoted
from duewatch.workspace import join_path, locate

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing on a header or value that does not match the schema.

    ``nullValue`` is set to an unused sentinel so that quoted empty strings stay distinct from nulls.
    """
    return spark.read.options(**CSV_OPTIONS).csv(
        path,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue="\0",
    )


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the directory at ``path`` with CSV files, one per task, and read them back."""
    df.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")
    return read_csv(df.sparkSession, path, df.schema)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet table.

    The rebalance hint avoids small files while still splitting large partitions across tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def export_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    write_parquet(df, path, partition_by)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*map(quoted, df.columns))


def export_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each report to ``<output_dir>/reports/<name>`` and read it back, keyed by name."""

    def export_report(name: str) -> DataFrame:
        return export_parquet(reports[name], join_path(output_dir, "reports", name))

    return dict(zip(reports, map_concurrently(spark, export_report, reports)))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains anything besides ``_temporary`` and ``_SUCCESS``."""
    return any(name not in ("_temporary", "_SUCCESS") for name in list_dir(spark, path))


def require_distinct_dirs(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Raise ``ValueError`` if the input and output directories resolve to the same path."""
    locations = (locate(spark, directory) for directory in (data_dir, output_dir))
    source, target = (
        file_system.makeQualified(hadoop_path).toString()
        for file_system, hadoop_path in locations
    )
    if source == target:
        raise ValueError(f"the output would replace the input tables in {data_dir}")


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, directory)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(
            spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        ).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing and renaming. ``path`` must not exist."""
    file_system, hadoop_path = locate(spark, path)
    _, temp_path = locate(
        spark, join_path(hadoop_path.getParent().toString(), f"_{uuid.uuid4().hex}")
    )
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"another writer has published {path} first")
