"""Exact score quantiles, computed without sorting or shuffling the scores."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, width_bucket

from duewatch.config import SCORE_COLUMN
from duewatch.functions.values import to_flag
from duewatch.workspace import materialize

DECILES = 10
HISTOGRAM_BINS_PER_PASS = 2_000
# Above this many candidate rows, materializing them is cheaper than rescanning all rows.
SET_ASIDE_ABOVE = 100_000


class HistogramBin(NamedTuple):
    """A score range from ``low`` to ``high``, and its positions in the global sort order."""

    low: float
    high: float
    positions: range


def compute_quantile_edges(scored: DataFrame, bins: int = DECILES) -> list[float]:
    """Return the edges between equal-frequency bins, or an empty list if there are no rows.

    Edge ``k`` is the score at position ``(n - 1) * k // bins`` of the ``n`` sorted scores. Each
    pass finds the histogram bin containing that position, and the next pass subdivides only that
    bin, until it holds a single value. Each pass collects a few thousand counts regardless of the
    input size. ``scored`` must contain probabilities and should be materialized.
    """
    scores = scored.select(SCORE_COLUMN)
    histogram = _subdivide_bins(scores, [HistogramBin(0.0, 1.0, range(0))])
    if not histogram:
        return []
    last_position = histogram[-1].positions[-1]
    target_positions = [last_position * k // bins for k in range(1, bins)]
    while True:
        target_bins = [
            next(b for b in histogram if position in b.positions)
            for position in target_positions
        ]
        unresolved_bins = list(dict.fromkeys(b for b in target_bins if b.low < b.high))
        if not unresolved_bins:
            return [b.low for b in target_bins]
        if sum(len(b.positions) for b in unresolved_bins) > SET_ASIDE_ABOVE:
            scores = materialize(
                scores.filter(_locate_sub_bin(unresolved_bins).isNotNull())
            )
        histogram = [
            b for b in target_bins if b not in unresolved_bins
        ] + _subdivide_bins(scores, unresolved_bins)


def assign_bin(score: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based bin. Equal scores share a bin; a score on an edge takes the lower one."""
    return sum((to_flag(score > edge) for edge in edges), lit(1))


def add_risk_deciles(scored: DataFrame) -> DataFrame:
    """Add ``risk_decile``, computed across all rows, where 10 is the highest risk."""
    return scored.withColumn(
        "risk_decile", assign_bin(col(SCORE_COLUMN), compute_quantile_edges(scored))
    )


def _locate_sub_bin(parent_bins: Sequence[HistogramBin]) -> Column:
    """Return the index of the bin containing the score and its equal-width sub-bin number."""
    score = col(SCORE_COLUMN)

    def locate_in_bin(index: int, parent: HistogramBin) -> Column:
        bucket = width_bucket(
            score, lit(parent.low), lit(parent.high), HISTOGRAM_BINS_PER_PASS
        )
        sub_bin_id = struct(lit(index).alias("cell"), bucket.alias("number"))
        return when(score.between(parent.low, parent.high), sub_bin_id)

    return coalesce(
        *(locate_in_bin(index, parent) for index, parent in enumerate(parent_bins))
    )


def _subdivide_bins(
    scores: DataFrame, parent_bins: Sequence[HistogramBin]
) -> list[HistogramBin]:
    histogram = (
        scores.withColumn("part", _locate_sub_bin(parent_bins))
        .filter(col("part").isNotNull())
        .groupBy("part.cell", "part.number")
        .agg(F.min(SCORE_COLUMN), F.max(SCORE_COLUMN), F.count("*"))
    )
    offsets = [parent.positions.start for parent in parent_bins]
    sub_bins = []
    for index, _, low, high, count in sorted(histogram.collect()):
        sub_bins.append(
            HistogramBin(low, high, range(offsets[index], offsets[index] + count))
        )
        offsets[index] += count
    return sub_bins
