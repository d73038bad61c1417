"""Elias-Fano encoding of a non-decreasing sequence, with a select index for random access.

Each of n values up to u is split into its low log2(u/n) bits, which are stored verbatim, and its
high bits. The i-th value sets bit ``high + i`` of a bit vector, so its high bits can be recovered
from the position of the i-th set bit. This takes about 2 + log2(u/n) bits per value, within one
bit of the information-theoretic minimum. See Vigna, "Quasi-succinct indices" (WSDM 2013).
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# The select index stores one 32-bit position per this many set bits, costing 1/8 bit per value.
SELECT_STRIDE = 256

# Value count, width of the low bits, and bit vector size in bytes.
_HEADER = struct.Struct("<IBI")


@dataclass(frozen=True)
class EliasFano:
    """A compressed, ascending sequence of up to a billion unsigned 64-bit values. Duplicates are allowed."""

    count: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    select_index: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype("<u8")
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs values in ascending order")
        count = len(values)
        low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        lows = np.unpackbits(
            values.view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
        )[:, :low_width]
        set_bits = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
        highs = np.zeros(set_bits.max(initial=-1) + 1, bool)
        highs[set_bits] = True
        packed = (np.packbits(bits, bitorder="little") for bits in (lows, highs))
        return cls(count, low_width, *packed, set_bits[::SELECT_STRIDE].astype("<u4"))

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_width, high_bytes = _HEADER.unpack_from(data)
        low_bytes = (count * low_width + 7) // 8
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        lows, highs, select_index = np.split(body, [low_bytes, low_bytes + high_bytes])
        return cls(count, low_width, lows, highs, select_index.view("<u4"))

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_width, len(self.highs))
        return b"".join([header, self.lows, self.highs, self.select_index])

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.between(index, index + 1)[0])

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``[start, stop)``, decoding only the bits around that range."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"no values {start} to {stop} among {self.count}")
        if start == stop:
            return np.empty(0, np.uint64)
        highs = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        lows = _unpack_bits(
            self.lows, start * self.low_width, stop * self.low_width
        ).reshape(stop - start, self.low_width)
        return highs << np.uint64(self.low_width) | lows @ (
            1 << np.arange(self.low_width, dtype=np.uint64)
        )

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the position of the i-th set bit for each i in ``[start, stop)``."""
        block, offset = divmod(start, SELECT_STRIDE)
        end_block = (stop - 1) // SELECT_STRIDE + 1
        start_bit = int(self.select_index[block])
        end_bit = (
            int(self.select_index[end_block])
            if end_block < len(self.select_index)
            else 8 * len(self.highs)
        )
        return (
            np.flatnonzero(_unpack_bits(self.highs, start_bit, end_bit))[
                offset : offset + stop - start
            ]
            + start_bit
        )


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : (stop + 7) // 8], bitorder="little")[
        start % 8 :
    ][: stop - start]
