"""Wavelet matrix used to store a shard's token ids.

Plane 0 holds the most significant bit of every id. The ids are then stably partitioned by that bit,
zeros first, and the next plane holds their next bit in that order. Rank and select map positions
between planes, so the planes both store and index the ids.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BLOCK_BITS = 512


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little")


# Row k selects the first k bits of a block.
PREFIX_MASKS = _pack_bits(np.tri(BLOCK_BITS, k=-1, dtype=bool)).view(np.uint64)


class BitPlane:
    """A packed bit vector with a cumulative popcount per block for rank and select queries."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self.length = packed, length
        padded = packed.ljust((length // BLOCK_BITS + 1) * BLOCK_BITS // 8, b"\0")
        self._blocks = np.frombuffer(padded, np.uint64).reshape(-1, BLOCK_BITS // 64)
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = length - int(popcounts.sum())

    def unpack(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        packed = self._blocks.view(np.uint8).ravel()
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self._blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block_idx, bit_offset = np.divmod(positions, BLOCK_BITS)
        prefix_popcounts = np.bitwise_count(
            self._blocks[block_idx] & PREFIX_MASKS[bit_offset]
        )
        ones = self._ones_before[block_idx] + prefix_popcounts.sum(
            axis=1, dtype=np.int64
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * BLOCK_BITS - block_ranks
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * BLOCK_BITS
        step = BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map the positions of ids that have ``bit`` in this plane to the next plane."""
        return self.rank(bit, positions) + bit * self.zeros


class WaveletMatrix:
    """A token id sequence with access, rank and search in time logarithmic in the vocabulary size."""

    def __init__(self, planes: Sequence[bytes], length: int):
        self.planes = [BitPlane(packed, length) for packed in planes]
        self.length = length

    @staticmethod
    def encode(ids: np.ndarray, bit_width: int) -> list[bytes]:
        """Encode ids as packed bit planes. All ids must be below ``2 ** bit_width``."""
        ids = ids.astype(np.min_scalar_type((1 << bit_width) - 1))
        planes = []
        for level in reversed(range(bit_width)):
            is_set = ids & (1 << level) != 0
            planes.append(_pack_bits(is_set).tobytes())
            ids = np.concatenate([ids.compress(~is_set), ids.compress(is_set)])
        return planes

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting each stable partition, starting from the last plane."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for level, plane in enumerate(reversed(self.planes)):
            is_set = plane.unpack()
            partitioned = ids
            ids = np.empty_like(ids)
            ids[np.flatnonzero(~is_set)] = partitioned[: plane.zeros]
            ids[np.flatnonzero(is_set)] = partitioned[plane.zeros :] | (1 << level)
        return ids.astype("<u4")

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bit = plane.at(positions)
            ids = ids << 1 | bit
            positions = plane.descend(bit, positions)
        return ids

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of a token before each position."""
        bounds = self._descend(token, np.concatenate([[0], positions]))
        return bounds[1:] - bounds[0]

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of a token, in ascending order."""
        positions = np.arange(*self._descend(token, np.array([0, self.length])))
        for level, plane in enumerate(reversed(self.planes)):
            bit = token >> level & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Map positions by a token's bits to the final order, where its occurrences are contiguous."""
        if token >> len(self.planes):
            return np.zeros_like(positions)
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            positions = plane.descend(token >> level & 1, positions)
        return positions
