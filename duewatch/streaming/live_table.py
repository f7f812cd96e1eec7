"""A keyed table maintained by streaming upserts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duewatch.session import SHUFFLE_PARTITIONS, override_settings
from duewatch.sources.schemas import Table, to_ddl, require_columns
from duewatch.sources.store import MergeFunction, TableSpec, Store
from duewatch.workspace import join_path

FILES_PER_BATCH = 1_000
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession,
    source_dir: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema.

    Any existing data is first checked for missing columns, including optional ones, because the
    reader would fill them with nulls.
    """
    schema = to_ddl(table.columns)
    if not spark.read.schema(schema).parquet(source_dir).isEmpty():
        require_columns(
            spark.read.parquet(source_dir), table.columns, f"the stream in {source_dir}"
        )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source_dir)


@dataclass(frozen=True)
class LiveTable:
    """A stream and the target table into which each micro-batch is upserted.

    A micro-batch writes only the keys it changes, without scanning the rest of the table. The batch
    ID is committed atomically with the data, so a batch replayed after a restart is detected and
    skipped. No watermark is used, so late data is never dropped.

    Attributes:
        changes: The streaming DataFrame.
        layout: The target table's spec.
        folder: Base directory, with the table in ``table`` and the checkpoint in ``progress``.
        summarise: Aggregates a micro-batch to one row per key.
        combine: Merges the partial aggregates of several micro-batches into one row per key.
        bookkeeping: Internal columns needed only by ``combine`` and dropped by :meth:`read`.
        state_partitions: The number of state store partitions. This is fixed on the first run and
            defaults to the session's number of shuffle partitions.
    """

    changes: DataFrame
    layout: TableSpec
    folder: str
    summarise: Callable[[DataFrame], DataFrame]
    combine: MergeFunction
    bookkeeping: tuple[str, ...] = ()
    state_partitions: int | None = None

    @property
    def store(self) -> Store:
        path = join_path(self.folder, "table")
        return Store(self.changes.sparkSession, path, self.layout, self.combine)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at an interval such as ``"5 minutes"``.

        Without an interval, the query processes all available data and stops. State is kept in
        RocksDB rather than on the JVM heap, unless the session configures another provider.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.changes.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(self.take_in)
            .option("checkpointLocation", join_path(self.folder, "progress"))
        )
        spark = self.changes.sparkSession
        settings = {
            STATE_STORE_SETTING: spark.conf.get(STATE_STORE_SETTING, None)
            or ROCKSDB_PROVIDER
        }
        if self.state_partitions:
            settings[SHUFFLE_PARTITIONS] = str(self.state_partitions)
        with override_settings(spark, settings):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the table."""
        self.start().awaitTermination()
        return self.read()

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, unless it has already been committed."""
        if batch_id > int(self.store.label() or -1):
            self.store.upsert(self.summarise(batch_df), label=str(batch_id))
        else:
            # Spark rebuilds its streaming state only if the replayed batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""
        return self.store.read().drop(*self.bookkeeping)
