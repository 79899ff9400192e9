"""Elias-Fano encoding of non-decreasing integers, with random access through select queries.

Each of n values up to u is split in two. The low floor(log2(u / n)) bits are stored verbatim and
the high bits in unary: value i sets bit ``high + i`` of a bit vector. This takes under
3 + log2(u / n) bits per value, about 1.5 bits above the theoretical minimum. To read value i,
select finds the i-th set bit using a rank index with a 32-bit prefix count per 512-bit block.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_BLOCK_BYTES = 64

# Header fields: value count, low-bit width and block count.
_HEADER = struct.Struct("<IBI")

# Entry [byte, k] is the position of the k-th set bit in that byte.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    length: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of fewer than 2^32 unsigned 64-bit integers."""
        values, length = np.asarray(values, np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the numbers must not decrease")
        max_value = int(values.max(initial=0))
        width = max((max_value // max(length, 1)).bit_length() - 1, 0)
        as_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        low = np.unpackbits(as_bytes, axis=1, bitorder="little")[:, :width]
        n_blocks = ((max_value >> width) + length) // (8 * _BLOCK_BYTES) + 1
        unary = np.zeros(n_blocks * 8 * _BLOCK_BYTES, bool)
        unary[(values >> width).astype(np.int64) + np.arange(length)] = True
        high = np.packbits(unary, bitorder="little").reshape(n_blocks, _BLOCK_BYTES)
        popcounts = np.bitwise_count(high).sum(axis=1)
        ones_before = (np.cumsum(popcounts) - popcounts).astype("<u4")
        return cls(
            length, width, np.packbits(low, bitorder="little"), high, ones_before
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        length, width, n_blocks = _HEADER.unpack(stream.read(_HEADER.size))

        def read_array(count: int, dtype: str) -> np.ndarray:
            return np.frombuffer(
                stream.read(count * np.dtype(dtype).itemsize), dtype, count
            )

        low = read_array(-(-length * width // 8), "u1")
        high = read_array(n_blocks * _BLOCK_BYTES, "u1").reshape(n_blocks, _BLOCK_BYTES)
        return cls(length, width, low, high, read_array(n_blocks, "<u4"))

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.length, self.low_width, len(self.high))
        return (
            header
            + self.low.tobytes()
            + self.high.tobytes()
            + self.ones_before.tobytes()
        )

    def at(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at ``indexes`` without decoding the rest of the sequence."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self.length)).any():
            raise IndexError(f"there are {self.length} numbers")
        values = (self._select(indexes) - indexes).astype(np.uint64) << self.low_width
        for bit in range(self.low_width):
            position = indexes * self.low_width + bit
            values |= ((self.low[position >> 3] >> (position & 7)) & 1).astype(
                np.uint64
            ) << bit
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit at each rank, searching by block, byte, then bit."""
        block = np.searchsorted(self.ones_before, ranks.astype(np.uint32), "right") - 1
        ranks = ranks - self.ones_before[block]
        popcounts = np.bitwise_count(self.high[block])
        precedes_target = np.cumsum(popcounts, axis=1, dtype=np.int16) <= ranks[:, None]
        byte = precedes_target.sum(axis=1)
        ranks = ranks - (popcounts * precedes_target).sum(axis=1, dtype=np.int64)
        return (
            8 * (block * _BLOCK_BYTES + byte)
            + _SELECT_IN_BYTE[self.high[block, byte], ranks]
        )
