"""Skew-tolerant ranking, running totals and window operations.

A plain window sends all rows of a key to one task. That is fine for a typical customer, but not
for an institution that holds a third of the portfolio, nor for a global ranking.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from duewatch.operators.joins import lookup_join, get_max_rows_per_key, find_skewed_keys
from duewatch.session import SHUFFLE_PARTITIONS
from duewatch.workspace import materialize

BLOCK_ID = "_block"
ROW_NO = "row_no"
# Up to this many rows per key, Spark also applies a partial limit in each task before the shuffle.
MAX_PARTIAL_LIMIT = 1_000

SortOrder = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_column``.

    A key of any size contributes at most ``n`` rows per input partition to the shuffle or, if
    ``n`` is too large for that, is ranked in parallel across tasks.
    """
    if n > MAX_PARTIAL_LIMIT:
        ranked = add_running_totals(df, keys, order, {rank_column: lit(1)}).drop(
            f"{rank_column}_total"
        )
        return ranked.filter(col(rank_column) <= n).withColumn(
            rank_column, col(rank_column).cast("int")
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row per key."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")


def assign_range_blocks(
    df: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition rows into blocks of similar size, numbered in sort order in ``BLOCK_ID``.

    Range boundaries are sampled from the data and differ between executions, so the result must be
    materialized if more than one branch of a plan reads it.
    """
    return df.repartitionByRange(*by, *order).withColumn(BLOCK_ID, spark_partition_id())


def repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Repartition by block ID so a per-block window does not hash several blocks to one task."""
    num_partitions = int(blocks.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return blocks.repartitionById(num_partitions, BLOCK_ID)


def add_running_totals(
    df: DataFrame, by: Sequence[str], order: SortOrder, counts: Mapping[str, Column]
) -> DataFrame:
    """Add exact running sums in ``order`` within groups of any size.

    Each value in ``counts`` must be a non-null integer. It produces ``<name>`` with the sum up to
    and including the current row, and ``<name>_total`` with the group total. Blocks are summed in
    parallel, each starting with an extra offset row that holds the sum of all preceding blocks.
    ``order`` should not produce large ties, as tied rows share a block.
    """
    blocks = materialize(assign_range_blocks(df.withColumns(dict(counts)), by, order))
    block_sums = blocks.groupBy(*by, BLOCK_ID).agg(
        *(F.sum(name).alias(name) for name in counts)
    )

    group_window = Window.partitionBy(*by).orderBy(BLOCK_ID)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_rows = block_sums.select(
        *by,
        BLOCK_ID,
        lit(True).alias("_opening"),
        *(F.sum(name).over(preceding_window).alias(name) for name in counts),
        *(F.sum(name).over(unbounded_window).alias(f"{name}_total") for name in counts),
    )

    block_window = Window.partitionBy(*by, BLOCK_ID).orderBy(
        asc_nulls_last("_opening"), *order
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sum_columns = [*counts, *(f"{name}_total" for name in counts)]
    return (
        repartition_by_block(blocks.unionByName(offset_rows, allowMissingColumns=True))
        .withColumns({name: F.sum(name).over(running_window) for name in sum_columns})
        .filter(col("_opening").isNull())
        .drop(BLOCK_ID, "_opening")
    )


@dataclass(frozen=True)
class HistoryWindow:
    """Window columns computed over the ordered history of each key.

    Attributes:
        key: The partition key column. It must not be null.
        order: The sort order within a key, which ``row_no`` numbers from 1.
        columns: Builds the new columns over a given ordered window.
        before: The maximum number of preceding rows those columns read.
        after: The maximum number of following rows those columns read.
        totals: Non-null integer expressions to sum over the whole history.
    """

    key: str
    order: SortOrder
    columns: Callable[[WindowSpec], Mapping[str, Column]]
    before: int
    after: int
    totals: Mapping[str, Column] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``row_no``, the window columns and the totals to ``df``, which should be narrow.

        The input is materialized and counted first. Histories longer than
        ``spark.duewatch.maxRowsPerKey`` are processed in chunks, and all others with a plain
        window. Both paths produce the same values.
        """
        df = materialize(df)
        skewed_keys = find_skewed_keys(df, self.key)
        if skewed_keys is None:
            return self.apply_whole(df)

        # Break ties by row position in the checkpoint, which is stable across task retries.
        with_tiebreaker = df.withColumn("_tie", monotonically_increasing_id())
        skewed_df = lookup_join(with_tiebreaker, skewed_keys, [self.key], "left_semi")
        non_skewed_df = lookup_join(df, skewed_keys, [self.key], "left_anti")
        chunk_size = max(
            get_max_rows_per_key(df.sparkSession), self.before, self.after, 1
        )
        return self.apply_whole(non_skewed_df).unionByName(
            self._in_pieces(skewed_df, chunk_size)
        )

    def apply_whole(self, df: DataFrame) -> DataFrame:
        """Like :meth:`apply`, for histories that are already known to fit in one task each."""
        window = Window.partitionBy(self.key).orderBy(*self.order)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {
            name: F.sum(value).over(unbounded_window)
            for name, value in self.totals.items()
        }
        row_no = F.row_number().over(window).cast("bigint")
        return df.withColumns({ROW_NO: row_no, **totals, **self.columns(window)})

    def _in_pieces(self, df: DataFrame, chunk_size: int) -> DataFrame:
        """Number the rows and apply the window in chunks, padded with rows from adjacent chunks."""
        counts = {ROW_NO: lit(1), **self.totals}
        numbered = (
            add_running_totals(df, [self.key], [*self.order, "_tie"], counts)
            .withColumns({name: col(f"{name}_total") for name in self.totals})
            .drop("_tie", *(f"{name}_total" for name in counts))
        )

        def get_chunk_id(row_no: Column) -> Column:
            return floor((row_no - 1) / chunk_size)

        row_no = col(ROW_NO)
        target_chunks = sequence(
            get_chunk_id(row_no - self.after), get_chunk_id(row_no + self.before)
        )
        window = Window.partitionBy(self.key, "_piece").orderBy(ROW_NO)
        return (
            numbered.withColumn("_piece", explode(target_chunks))
            .withColumns(dict(self.columns(window)))
            .filter(col("_piece") == get_chunk_id(row_no))
            .drop("_piece")
        )
