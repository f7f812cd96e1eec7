"""Skew-tolerant joins, and a tagged union shared by the reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from duewatch.functions.values import any_null
from duewatch.workspace import materialize

MAX_ROWS_PER_KEY_SETTING = "spark.duewatch.maxRowsPerKey"
MAX_ROWS_PER_KEY = 50_000
MAX_BROADCAST_KEYS = 500_000

SALT = "_salt"


def get_max_rows_per_key(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(MAX_ROWS_PER_KEY_SETTING, str(MAX_ROWS_PER_KEY)))


def prepare_key_filter(keys_df: DataFrame) -> DataFrame:
    """Prepare a narrow table of distinct IDs for filtering large tables.

    The IDs are materialized and counted. A small set is broadcast to avoid shuffling each large
    table; a larger one uses a regular join.
    """
    return _materialize_and_maybe_broadcast(keys_df)[0]


def prepare_lookup_join(
    lookup_df: DataFrame, *keys: str
) -> Callable[[DataFrame, str], DataFrame]:
    """Prepare a narrow lookup table with one row per key, and return a function that joins to it.

    The table is materialized and counted. A small one is broadcast and a larger one uses a salted
    join, so skewed keys are spread across tasks either way.
    """
    lookup_df, count = _materialize_and_maybe_broadcast(lookup_df)
    if count <= MAX_BROADCAST_KEYS:
        return lambda df, how: df.join(lookup_df, list(keys), how)
    return lambda df, how: salted_join(df, lookup_df, keys, how)


def find_skewed_keys(df: DataFrame, *keys: str) -> DataFrame | None:
    """Return keys above the per-key row limit with their count as ``_size``, or None if none."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    skewed_keys, count = _materialize_and_maybe_broadcast(
        key_counts.filter(col("_size") > get_max_rows_per_key(df.sparkSession))
    )
    return skewed_keys if count else None


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a DataFrame that is too expensive to count first to a lookup with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. A lookup that was just grouped by the same keys would skip its shuffle,
    leaving a skewed key in one task. Adding the keys' hash to the join key forces that shuffle
    without changing the result. Spark still broadcasts a lookup that it measures as small.
    """
    left, right = (side.withColumn(SALT, xxhash64(*keys)) for side in (df, lookup_df))
    return left.join(right, [*keys, SALT], how).drop(SALT)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str
) -> DataFrame:
    """Join scanned or materialized rows, including duplicates, to a lookup with one row per key.

    AQE detects skew from compressed bytes, and duplicates compress to almost nothing, so row counts
    are used instead. Rows of a skewed key are spread evenly over salt buckets by scan position,
    which is stable across task retries, and the lookup row is replicated for each bucket. Rows with
    a null key never match and are spread across all partitions.
    """
    keys = [key] if isinstance(key, str) else list(key)
    skewed_keys = find_skewed_keys(df, *keys)
    if skewed_keys is None:
        return df.join(lookup_df, keys, how)
    num_buckets = coalesce(
        ceil(col("_size") / get_max_rows_per_key(df.sparkSession)), lit(1)
    )
    position_hash = col(SALT)
    left = (
        df.withColumn(SALT, xxhash64(monotonically_increasing_id()))
        .join(skewed_keys, keys, "left")
        .withColumn(
            SALT,
            when(any_null(keys), position_hash).otherwise(
                pmod(position_hash, num_buckets)
            ),
        )
    )
    salt_values = explode(sequence(lit(0), num_buckets - 1))
    right = lookup_df.join(skewed_keys, keys, "left").withColumn(SALT, salt_values)
    return left.drop("_size").join(right.drop("_size"), [*keys, SALT], how).drop(SALT)


def stack(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union DataFrames with the same columns, recording each row's source in ``source_column``."""
    tagged_dfs = (
        df.select(lit(name).alias(source_column), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def _materialize_and_maybe_broadcast(df: DataFrame) -> tuple[DataFrame, int]:
    df = materialize(df)
    count = df.count()
    return broadcast(df) if count <= MAX_BROADCAST_KEYS else df, count
