"""Checkpoint and scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from duewatch.session import override_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
SCRATCH_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}


def join_path(base_path: str, *parts: str) -> str:
    """Join path parts, preserving a URI scheme such as ``hdfs://``."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, setting it on the context if none is set.

    Only local mode may fall back to a temporary directory, because on a cluster it would not be
    shared between nodes. The temporary directory is deleted when the application exits.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = _register_cleanup_on_exit(
            spark, tempfile.mkdtemp(prefix="duewatch-")
        )
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_output_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for output with no explicit location."""
    return join_path(
        resolve_checkpoint_dir(spark), "duewatch", f"{prefix}-{uuid.uuid4().hex}"
    )


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory under the checkpoint directory, deleted on application exit."""
    return _register_cleanup_on_exit(spark, new_output_dir(spark, prefix))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, for results that are read repeatedly."""
    resolve_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_scratch_table(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` as compressed Parquet to a scratch directory and read it back.

    Unlike a checkpoint, this supports column pruning and frees upstream shuffle files
    immediately, which suits the large intermediate results of a long job.
    """
    spark = df.sparkSession
    path = join_path(create_scratch_dir(spark, prefix), "rows")
    with override_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        df.write.options(**SCRATCH_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _register_cleanup_on_exit(spark: SparkSession, owned_dir: str) -> str:
    file_system, hadoop_path = locate(spark, owned_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return owned_dir
