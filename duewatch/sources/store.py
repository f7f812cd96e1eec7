"""Versioned Parquet tables that enforce a schema and a primary key on write.

Data files are immutable. Each write creates a new folder under ``_data`` and then commits a small
manifest under ``_versions`` listing the folders that make up the table. Readers use the latest
manifest, so writes are atomic and an interrupted write leaves the table unchanged.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, isnull, lit

from duewatch.functions.dates import to_business_time
from duewatch.functions.values import any_null, nan_to_null
from duewatch.operators.ordering import first_row_per_key
from duewatch.sources.files import list_dir, publish_text, read_text, write_parquet
from duewatch.sources.schemas import ColumnTypes, SchemaError, to_ddl, require_columns
from duewatch.workspace import join_path

CREATED_AT = "created_at"
VERSIONS, DATA = "_versions", "_data"
# Tombstone flag: marks a row that records the deletion of its key.
DELETED = "_deleted"
# A delta folder is compacted into the previous folder once it reaches this fraction of its row count.
COMPACTION_RATIO = 0.5

# Maps a declared type to the input types that may be widened to it.
TYPE_WIDENINGS = {
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("float", "int", "bigint"),
}

# Merges rows from several writes into one per key. Must be order-independent and safe to reapply.
MergeFunction = Callable[[DataFrame], DataFrame]


class PrimaryKeyViolation(ValueError):
    """Raised when the input contains null or duplicate primary keys."""


def find_key_violations(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return null or duplicate keys with their ``row_count`` and any extra aggregates."""
    key_counts_df = df.groupBy(*key).agg(count("*").alias("row_count"), *extra_aggs)
    return key_counts_df.filter(any_null(key) | (col("row_count") > 1))


def require_unique_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise :class:`PrimaryKeyViolation` with sample keys if any key is null or duplicated."""
    examples = find_key_violations(df, key).take(5) if key else []
    if examples:
        raise PrimaryKeyViolation(
            f"null or repeated keys, such as {[row.asDict() for row in examples]}"
        )


@dataclass(frozen=True)
class TableSpec:
    """The schema, primary key and partitioning of a stored table.

    Attributes:
        columns: The ordered column types. ``created_at`` defaults to the write time.
        key: The primary key. A table without one can be overwritten but not upserted.
        partition_by: The partition column: a low-cardinality key column, such as a month.
    """

    columns: ColumnTypes
    key: tuple[str, ...]
    partition_by: str | None = None

    def __post_init__(self) -> None:
        if self.key and self.partition_by not in (None, *self.key):
            raise ValueError("a table can be divided only by a column of its key")

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the schema, cast and order its columns, and convert NaN to null."""
        if CREATED_AT in self.columns and CREATED_AT not in df.columns:
            df = df.withColumn(CREATED_AT, to_business_time(current_timestamp()))
        require_columns(df, self.columns, "the load")
        actual_types = dict(df.dtypes)
        select_exprs = []
        for name, declared_type in self.columns.items():
            if actual_types[name] not in (
                declared_type,
                *TYPE_WIDENINGS.get(declared_type, ()),
            ):
                raise SchemaError(
                    f"column {name} is {actual_types[name]}, but must be {declared_type}"
                )
            column = col(name).cast(declared_type)
            select_exprs.append(
                (nan_to_null(column) if declared_type == "double" else column).alias(
                    name
                )
            )
        return df.select(*select_exprs)


class DataFolder(NamedTuple):
    """The data files of one write. In a partitioned table, only the listed partitions are active."""

    name: str
    partitions: list[str] | None = None


class TableVersion(NamedTuple):
    """A parsed manifest: the version number, table spec, data folders (oldest first) and label."""

    number: int
    layout: TableSpec
    folders: list[DataFolder]
    label: str | None


def read_latest_version(spark: SparkSession, path: str) -> TableVersion | None:
    """Return the latest version of the store at ``path``, or None if it has no commits."""
    manifest_names = [
        name for name in list_dir(spark, join_path(path, VERSIONS)) if name.isdigit()
    ]
    if not manifest_names:
        return None
    manifest = json.loads(
        read_text(spark, join_path(path, VERSIONS, manifest_names[-1]))
    )
    layout = TableSpec(
        manifest["columns"], tuple(manifest["key"]), manifest["partition_by"]
    )
    folders = [DataFolder(*folder) for folder in manifest["folders"]]
    return TableVersion(int(manifest_names[-1]), layout, folders, manifest["label"])


class Store:
    """A single-writer Parquet table with a primary key.

    Every write is validated before it is committed and can be retried. An optional ``label``,
    such as the as-of month or batch ID, is committed atomically with the data. Without
    ``combine``, an upserted row replaces the stored row with the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableSpec,
        combine: MergeFunction | None = None,
    ) -> None:
        self.spark = spark
        self.path = join_path(path)
        self.layout = layout
        self._combine = combine

    def is_filled(self) -> bool:
        """Return whether any write has been committed."""
        return self._version().number > 0

    def label(self) -> str | None:
        """Return the label of the latest version."""
        return self._version().label

    def has_partition(self, value: object) -> bool:
        """Return whether the partition for ``value`` has been written, even if it is empty."""
        return any(
            str(value) in folder.partitions for folder in self._version().folders
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions and rejected writes; safe to delete once no job reads them."""
        referenced_names = {folder.name for folder in self._version().folders}
        names = list_dir(self.spark, join_path(self.path, DATA))
        return [
            join_path(self.path, DATA, name)
            for name in names
            if name not in referenced_names
        ]

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        folders = self._version().folders
        df = self._scan(folders) if self.layout.partition_by else self._resolve(folders)
        return df.filter(isnull(DELETED)).select(*self.layout.columns)

    def prepare(self, df: DataFrame, label: str | None = None) -> Callable[[], None]:
        """Stage and validate a full overwrite, and return a callback that commits it.

        A job that writes several stores stages them all first, so a validation failure changes none.
        """
        version = self._version()
        folder = self._write(self.layout.conform(df))
        return lambda: self._publish(version, [folder], label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``."""
        self.prepare(df, label)()

    def replace_partitions(
        self, df: DataFrame, partition_values: Iterable[object]
    ) -> None:
        """Overwrite the given partitions with ``df``, emptying those for which it has no rows."""
        version = self._version()
        target_partitions = set(map(str, partition_values))
        new_folder = self._write(self.layout.conform(df))
        if unexpected_partitions := set(new_folder.partitions) - target_partitions:
            raise ValueError(
                f"the load also has rows for {sorted(unexpected_partitions)}"
            )
        retained = (
            DataFolder(name, sorted(set(partitions) - target_partitions))
            for name, partitions in version.folders
        )
        folders = [*retained, DataFolder(new_folder.name, sorted(target_partitions))]
        self._publish(
            version, [folder for folder in folders if folder.partitions], version.label
        )

    def upsert(
        self,
        df: DataFrame,
        deleted_keys: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key, at a cost that scales with the input.

        A partitioned table rewrites only the affected partitions. An unpartitioned table appends a
        delta folder and compacts folders only when they are of similar size. This keeps the folder
        count low and rewrites each row only a logarithmic number of times.
        """
        version = self._version()
        updates_df = self.layout.conform(df)
        if deleted_keys is not None:
            if self._combine or self.layout.partition_by:
                raise ValueError(
                    "only an undivided table of plain rows can delete keys"
                )
            tombstones_df = deleted_keys.select(
                *self.layout.key, lit(True).alias(DELETED)
            )
            updates_df = updates_df.unionByName(tombstones_df, allowMissingColumns=True)
        new_folder = self._write(updates_df)

        if self.layout.partition_by:
            affected_partitions = set(new_folder.partitions)
            to_merge = [
                DataFolder(name, sorted(affected_partitions & set(partitions)))
                for name, partitions in version.folders
            ]
            to_merge = [folder for folder in to_merge if folder.partitions]
            retained = [
                DataFolder(name, sorted(set(partitions) - affected_partitions))
                for name, partitions in version.folders
            ]
            retained = [folder for folder in retained if folder.partitions]
        else:
            retained, to_merge = list(version.folders), []
            while retained and self._count(
                [*to_merge, new_folder]
            ) >= COMPACTION_RATIO * self._count(retained[-1:]):
                to_merge.insert(0, retained.pop())
        if to_merge:
            merged_df = self._resolve([*to_merge, new_folder])
            new_folder = self._write(
                merged_df if retained else merged_df.filter(isnull(DELETED))
            )
        self._publish(version, [*retained, new_folder], label or version.label)

    def _version(self) -> TableVersion:
        version = read_latest_version(self.spark, self.path) or TableVersion(
            0, self.layout, [], None
        )
        if version.layout != self.layout:
            raise SchemaError(
                f"{self.path} holds a table of another definition: {version.layout}"
            )
        return version

    def _publish(
        self,
        previous_version: TableVersion,
        folders: list[DataFolder],
        label: str | None,
    ) -> None:
        manifest = json.dumps({**vars(self.layout), "folders": folders, "label": label})
        manifest_name = f"{previous_version.number + 1:012d}"
        publish_text(
            self.spark, join_path(self.path, VERSIONS, manifest_name), manifest
        )

    def _write(self, df: DataFrame) -> DataFolder:
        """Write a new folder and validate its files, so the committed data is exactly what was validated."""
        folder = DataFolder(uuid.uuid4().hex)
        partition_column = self.layout.partition_by
        path = join_path(self.path, DATA, folder.name)
        write_parquet(df, path, [partition_column] if partition_column else [])
        require_unique_key(self._scan([folder]), self.layout.key)
        if not partition_column:
            return folder
        partition_rows = (
            self._scan([folder]).select(partition_column).distinct().collect()
        )
        return DataFolder(
            folder.name, sorted(str(value) for (value,) in partition_rows)
        )

    def _scan(self, folders: Sequence[DataFolder]) -> DataFrame:
        """Union the folders' active partitions, with ``_age`` counting up from 0 for the newest folder."""
        columns = {**self.layout.columns, DELETED: "boolean"}

        def read_folder(age: int, folder: DataFolder) -> DataFrame:
            path = join_path(self.path, DATA, folder.name)
            df = self.spark.read.schema(to_ddl(columns)).parquet(path)
            if folder.partitions is not None:
                partition_value = col(self.layout.partition_by).cast("string")
                df = df.filter(partition_value.isin(folder.partitions))
            return df.withColumn("_age", lit(age))

        if not folders:
            null_columns = (
                lit(None).cast(data_type).alias(name)
                for name, data_type in columns.items()
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        return reduce(
            DataFrame.unionByName,
            map(read_folder, range(len(folders)), reversed(folders)),
        )

    def _count(self, folders: Sequence[DataFolder]) -> int:
        return self._scan(folders).count()

    def _resolve(self, folders: Sequence[DataFolder]) -> DataFrame:
        """Merge folders into one row per key. Base rows with no later change bypass the merge."""
        if len(folders) < 2:
            return self._scan(folders)
        key = list(self.layout.key)
        base_df = self._scan(folders[:1]).withColumn("_age", lit(len(folders)))
        changes_df = self._scan(folders[1:])
        candidates_df = base_df.join(changes_df, key, "left_semi").unionByName(
            changes_df
        )
        if self._combine:
            merged_df = self.layout.conform(
                self._combine(candidates_df.select(*self.layout.columns))
            )
        else:
            merged_df = first_row_per_key(candidates_df, key, ["_age"])
        unchanged_df = base_df.join(changes_df, key, "left_anti")
        return unchanged_df.unionByName(merged_df, allowMissingColumns=True).drop(
            "_age"
        )
