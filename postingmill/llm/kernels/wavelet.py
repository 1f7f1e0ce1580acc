"""Wavelet matrix: an id sequence stored as bit planes that can be queried without decoding.

Plane 0 holds the most significant bit of every id. Between planes the ids are stably partitioned
by the current bit, zeros first, so a rank query maps a position to the next plane (Claude,
Navarro and Ordóñez, "The wavelet matrix", 2015).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, BLOCK_BITS, 64)
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


@dataclass(frozen=True)
class BitPlane:
    """A rank/select bit vector: blocks of 64-bit words and the popcount before each block."""

    size: int
    blocks: np.ndarray
    ones_ahead: np.ndarray

    @classmethod
    def pack(cls, bits: np.ndarray) -> Self:
        """Pack a boolean array into a bit plane."""
        packed = np.packbits(bits, bitorder="little")
        padded = np.zeros((len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8, np.uint8)
        padded[: len(packed)] = packed
        blocks = padded.view("<u8").reshape(-1, len(_WORD_STARTS))
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return cls(len(bits), blocks, (np.cumsum(popcounts) - popcounts).astype("<u4"))

    @classmethod
    def from_buffers(cls, size: int, bits: bytes, ranks: bytes) -> Self:
        """Deserialize a plane from the raw bytes of ``blocks`` and ``ones_ahead``."""
        blocks = np.frombuffer(bits, "<u8").reshape(-1, len(_WORD_STARTS))
        return cls(size, blocks, np.frombuffer(ranks, "<u4"))

    def unpack(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        packed = self.blocks.view(np.uint8)
        return np.unpackbits(packed, count=self.size, bitorder="little").view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        words = (
            self.blocks[block]
            & _LOW_BIT_MASKS[np.clip(offset[:, None] - _WORD_STARTS, 0, 64)]
        )
        ones = self.ones_ahead[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        block_starts = np.arange(len(self.blocks)) * BLOCK_BITS
        block_ranks = self.ones_ahead if bit else block_starts - self.ones_ahead
        positions = block_starts[np.searchsorted(block_ranks, ranks, side="right") - 1]
        step = BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def down(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions that hold ``bit`` to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self._zeros()

    def up(self, bit: int, positions: np.ndarray) -> np.ndarray:
        """Map positions in the next plane back to this one; the inverse of ``down``."""
        return self.select(bit, positions - bit * self._zeros())

    def _zeros(self) -> int:
        return int(self.rank(0, np.array([self.size]))[0])


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of non-negative ids, stored with one plane per bit of the largest id."""

    planes: list[BitPlane]

    @classmethod
    def build(cls, ids: np.ndarray) -> Self:
        """Build a wavelet matrix from a non-empty array of ids."""
        max_id = max(int(ids.max()), 1)
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = ids & 1 << shift != 0
            planes.append(BitPlane.pack(bits))
            if shift:
                ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes)

    def to_array(self) -> np.ndarray:
        """Decode all ids in their original order."""
        ids = np.zeros(
            self.planes[0].size, np.min_scalar_type((1 << len(self.planes)) - 1)
        )
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack()
            zero_positions = np.flatnonzero(~bits)
            restored_ids = np.empty_like(ids)
            restored_ids[zero_positions] = ids[: len(zero_positions)]
            restored_ids[np.flatnonzero(bits)] = ids[len(zero_positions) :] | 1 << shift
            ids = restored_ids
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            ids = ids << 1 | bits
            positions = plane.down(bits, positions)
        return ids

    def count(self, token_id: int) -> int:
        """Count the occurrences of an id."""
        start, stop = self._final_range(token_id)
        return int(stop - start)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of an id in ascending order."""
        positions = np.arange(*self._final_range(token_id))
        for shift, plane in enumerate(reversed(self.planes)):
            positions = plane.up(token_id >> shift & 1, positions)
        return positions

    def _final_range(self, token_id: int) -> np.ndarray:
        """Return the contiguous range [start, stop) that an id occupies after the last plane."""
        if token_id >> len(self.planes):
            return np.array([0, 0])
        bounds = np.array([0, self.planes[0].size])
        for shift, plane in zip(
            reversed(range(len(self.planes))), self.planes, strict=True
        ):
            bounds = plane.down(token_id >> shift & 1, bounds)
        return bounds
