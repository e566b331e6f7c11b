"""Elias-Fano encoding of ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each.

The low bits of each value are stored verbatim. The high part is unary-coded as the number of zeros
before the value's set bit in a bit vector, so decoding it requires a select query. The position of
every 256th set bit is sampled, and select scans forward from the closest preceding sample.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_ONES_PER_SAMPLE = 256
# Header fields: value count, low-part width in bits, and high bit vector size in bytes.
_HEADER = struct.Struct("<IBI")
_SAMPLE_TYPE = np.dtype("<u4")

_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_ONES_IN_BYTE = _BYTE_BITS.sum(axis=1, dtype=np.int64)
_SELECT_IN_BYTE = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    """A compressed, non-decreasing sequence of unsigned 64-bit integers."""

    size: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano coding needs values in ascending order")
        mean_gap = int(values[-1]) // len(values) if len(values) else 0
        width = max(mean_gap.bit_length() - 1, 0)
        low_bits = np.empty((len(values), width), np.uint8)
        for shift in range(width):
            low_bits[:, shift] = values >> shift & 1
        set_bits = (values >> width).astype(np.int64) + np.arange(len(values))
        low, high = (
            np.packbits(bits, bitorder="little")
            for bits in (low_bits, np.bincount(set_bits))
        )
        return cls(
            len(values),
            width,
            low,
            high,
            set_bits[::_ONES_PER_SAMPLE].astype(_SAMPLE_TYPE),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        size, width, n_high = _HEADER.unpack_from(data)
        n_low = -(-size * width // 8)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        low, high, samples = np.split(body, [n_low, n_low + n_high])
        return cls(size, width, low, high, samples.view(_SAMPLE_TYPE))

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.size, self.low_width, len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.size)):
            raise IndexError(f"The sequence has {self.size} values")
        values = (self._select(indices) - indices).astype(np.uint64) << self.low_width
        for shift in range(self.low_width):
            bit = indices * self.low_width + shift
            values |= _BYTE_BITS[self.low[bit >> 3], bit & 7].astype(np.uint64) << shift
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given zero-based ``ranks``."""
        byte, bit = np.divmod(
            self.samples[ranks // _ONES_PER_SAMPLE].astype(np.int64), 8
        )
        to_skip = (
            ranks % _ONES_PER_SAMPLE + _ONES_IN_BYTE[self.high[byte] & (1 << bit) - 1]
        )
        active = np.arange(len(ranks))
        while len(active):
            n_ones = _ONES_IN_BYTE[self.high[byte[active]]]
            should_advance = to_skip[active] >= n_ones
            active = active[should_advance]
            to_skip[active] -= n_ones[should_advance]
            byte[active] += 1
        return byte * 8 + _SELECT_IN_BYTE[self.high[byte], to_skip]
