"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

# Any odd number is a valid base for hashing modulo 2**64; this one has well-mixed bits.
HASH_BASE = 0x9E3779B97F4A7C15


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and 0-based positions in each run."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def assign_run_ids(values: np.ndarray) -> np.ndarray:
    """Label each element with the 0-based index of its run of consecutive equal values."""
    run_lengths = np.diff(find_run_boundaries(values))
    return np.repeat(np.arange(len(run_lengths)), run_lengths)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Split batches at row boundaries into slices with about ``target_bytes`` in ``column``."""
    for batch in batches:
        _, offsets = get_bytes_and_offsets(batch[column])
        for start, stop in pairwise(find_run_boundaries(offsets[:-1] // target_bytes)):
            yield batch.slice(start, stop - start)


def align_batches_to_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by a numeric key so no group is split. Groups must fit in memory."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_boundaries(batch[key].to_numpy())[-2]
        if last_group_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


class PrefixHashes:
    """Polynomial prefix hashes of a text, for computing any substring hash in constant time.

    Reuse one instance across texts via :meth:`load` to avoid recomputing the powers of the base.
    """

    def __init__(self, base: int = HASH_BASE):
        self._base = base
        self._powers = self._inverses = self._sums = np.empty(0, np.uint64)

    def load(self, text: np.ndarray) -> PrefixHashes:
        """Compute the prefix hashes of a byte array, replacing those of the previous text."""
        size = len(text) + 1
        if size > len(self._powers):
            capacity = size + size // 4
            self._powers = np.cumprod(np.full(capacity, self._base, np.uint64))
            inverse = np.full(capacity, pow(self._base, -1, 1 << 64), np.uint64)
            inverse[0] = 1
            self._inverses = np.cumprod(inverse)
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(text * self._powers[: len(text)], out=self._sums[1:])
        return self

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the substring hash for each half-open range ``[start, stop)``."""
        return (self._sums[stop] - self._sums[start]) * self._inverses[start]

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` bytes, in order."""
        differences = self._sums[length:] - self._sums[:-length]
        return differences * self._inverses[: len(differences)]
