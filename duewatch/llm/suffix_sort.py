"""Suffix sorting within a task's buckets, using merge sort with hash-based comparisons.

Two suffixes are ordered by the byte after their longest common prefix (LCP), which a binary search
over prefix hashes finds in logarithmic time. All merges at a level are vectorised together. The
final order is verified against the raw bytes, so a hash collision only affects performance.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from duewatch.llm.arrays import PrefixHashes, expand_counts, find_run_boundaries

# Each merge is split into lanes of this many output elements, which are processed in lockstep.
LANE_WIDTH = 16
PAIRS_PER_SCAN = 1 << 14

PairFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Suffixes:
    """Suffixes of a text, each truncated to its depth and compared only within its bucket."""

    text: np.ndarray
    starts: np.ndarray
    depths: np.ndarray
    buckets: np.ndarray

    def first_occurrences(self, hashes: PrefixHashes) -> np.ndarray:
        """Return a mask of the first occurrence of each distinct suffix within its bucket."""
        order, duplicate_idx = self.sort(hashes)
        is_first = np.ones(len(order), bool)
        is_first[order[duplicate_idx]] = False
        return is_first

    def sort(self, hashes: PrefixHashes) -> tuple[np.ndarray, np.ndarray]:
        """Return the stable suffix array, grouped by bucket, and the positions of duplicates in it.

        A duplicate is a suffix equal to its predecessor in the same bucket.
        """
        bucket_order = np.argsort(self.buckets, kind="stable")
        boundaries = find_run_boundaries(self.buckets[bucket_order])
        non_first_idx = np.delete(np.arange(len(bucket_order)), boundaries[:-1])
        for lcp_fn in (
            partial(self._hashed_extension, hashes.load(self.text)),
            self._extension,
        ):
            order = merge_sort(
                bucket_order, boundaries, lambda a, b: self._compare(a, b, lcp_fn) < 0
            )
            previous = order[non_first_idx - 1]
            current = order[non_first_idx]
            comparisons = self._compare(previous, current, self._extension)
            if np.all((comparisons < 0) | ((comparisons == 0) & (previous < current))):
                break
        return order, non_first_idx[comparisons == 0]

    def _compare(
        self, a: np.ndarray, b: np.ndarray, lcp_fn: PairFunction
    ) -> np.ndarray:
        """Compare suffixes pairwise: negative if ``a`` sorts first, zero if equal, else positive."""
        lcp = lcp_fn(a, b)
        return self._byte_at(a, lcp) - self._byte_at(b, lcp)

    def _byte_at(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        values = self.text.take(self.starts[suffixes] + offsets, mode="clip").astype(
            np.int16
        )
        return np.where(offsets < self.depths[suffixes], values, -1)

    def _hashed_extension(
        self, hashes: PrefixHashes, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return each pair's LCP length using prefix hashes. May be wrong if hashes collide."""
        left, right = self.starts[a], self.starts[b]

        def prefixes_match(length: np.ndarray) -> np.ndarray:
            return hashes.between(left, left + length) == hashes.between(
                right, right + length
            )

        lcp = np.minimum(self.depths[a], self.depths[b])
        mismatch_idx = np.flatnonzero(~prefixes_match(lcp))
        left, right, limit = left[mismatch_idx], right[mismatch_idx], lcp[mismatch_idx]
        matched_len = np.zeros_like(limit)
        for power in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate_len = np.minimum(matched_len + (1 << power), limit)
            matched_len = np.where(
                prefixes_match(candidate_len), candidate_len, matched_len
            )
        lcp[mismatch_idx] = matched_len
        return lcp

    def _extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return each pair's exact LCP length by comparing bytes."""
        lcp = np.minimum(self.depths[a], self.depths[b])
        width = int(lcp.max(initial=0)) + 1
        windows = sliding_window_view(np.pad(self.text, (0, width)), width)
        for start in range(0, len(a), PAIRS_PER_SCAN):
            pairs = slice(start, start + PAIRS_PER_SCAN)
            is_mismatch = (
                windows[self.starts[a[pairs]]] != windows[self.starts[b[pairs]]]
            )
            is_mismatch[:, -1] = True
            lcp[pairs] = np.minimum(lcp[pairs], is_mismatch.argmax(axis=1))
        return lcp


def merge_sort(
    items: np.ndarray, boundaries: np.ndarray, less_than: PairFunction
) -> np.ndarray:
    """Stably sort the items between consecutive boundaries with a vectorised bottom-up merge sort."""
    starts = boundaries[:-1]
    stops = boundaries[1:]
    width = 1
    while (unsorted := stops - starts > width).any():
        starts, stops = starts[unsorted], stops[unsorted]
        bucket, merge_idx = expand_counts((stops - starts + width - 1) // (2 * width))
        low = starts[bucket] + 2 * width * merge_idx
        items = _merge_runs(
            items,
            low,
            low + width,
            np.minimum(low + 2 * width, stops[bucket]),
            less_than,
        )
        width *= 2
    return items


def _merge_runs(
    items: np.ndarray,
    low: np.ndarray,
    middle: np.ndarray,
    high: np.ndarray,
    less_than: PairFunction,
) -> np.ndarray:
    """Merge each sorted run ``low:middle`` with the adjacent run ``middle:high``."""
    merge_idx, lane_idx = expand_counts(-((low - high) // LANE_WIDTH))
    low = low[merge_idx]
    middle = middle[merge_idx]
    high = high[merge_idx]
    lane_offset = lane_idx * LANE_WIDTH

    # Binary search for how many of the outputs preceding each lane come from the left run.
    min_left = np.maximum(lane_offset - (high - middle), 0)
    max_left = np.minimum(lane_offset, middle - low)
    while (pending := np.flatnonzero(min_left < max_left)).size:
        pivot = (min_left[pending] + max_left[pending]) // 2
        last_right = middle[pending] + lane_offset[pending] - pivot - 1
        is_upper_bound = less_than(items[last_right], items[low[pending] + pivot])
        max_left[pending[is_upper_bound]] = pivot[is_upper_bound]
        min_left[pending[~is_upper_bound]] = pivot[~is_upper_bound] + 1

    merged = items.copy()
    left = low + min_left
    right = middle + lane_offset - min_left
    out_pos = low + lane_offset
    for _ in range(LANE_WIDTH):
        from_right = left >= middle
        to_compare = np.flatnonzero(~from_right & (right < high))
        from_right[to_compare] = less_than(
            items[right[to_compare]], items[left[to_compare]]
        )
        merged[out_pos] = items[np.where(from_right, right, left)]
        active = np.flatnonzero(out_pos + 1 < high)
        if not active.size:
            break
        left = (left + ~from_right)[active]
        right = (right + from_right)[active]
        out_pos = out_pos[active] + 1
        middle, high = middle[active], high[active]
    return merged
