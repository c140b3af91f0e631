"""Elias-Fano encoding of sorted integers, with random access.

See Vigna, "Quasi-Succinct Indices" (2013). For n values up to u, the lowest log2(u / n) bits are stored verbatim.
The upper bits of value i are encoded by setting bit ``upper + i`` of a bit array, which takes at most three bits per
value. The select operation (finding the i-th set bit) starts from the sampled position of every 128th set bit.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO, Self

import numpy as np

_SAMPLE_STEP = 128
# Header fields: value count, number of low bits, and the lengths of the three arrays that follow.
_HEADER_FORMAT = "<5I"


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, sorted_values: np.ndarray | list[int]) -> Self:
        """Encode ascending unsigned 64-bit values. The input may be empty or contain duplicates."""
        values = np.asarray(sorted_values, dtype=np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values are not in ascending order")
        mean_gap = int(values.max(initial=0)) // max(len(values), 1)
        low_bits = max(mean_gap.bit_length() - 1, 0)
        value_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        set_bit_positions = (values >> low_bits).astype(np.int64) + np.arange(
            len(values)
        )
        high = np.zeros(set_bit_positions.max(initial=0) + 1, np.uint8)
        high[set_bit_positions] = 1
        samples = set_bit_positions[::_SAMPLE_STEP].astype("<u4")
        return cls(
            len(values),
            low_bits,
            _words(value_bits[:, :low_bits].ravel()),
            _words(high),
            samples,
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        count, low_bits, n_low, n_high, n_samples = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        low, high = (
            np.frombuffer(stream.read(8 * length), "<u8") for length in (n_low, n_high)
        )
        return cls(
            count, low_bits, low, high, np.frombuffer(stream.read(4 * n_samples), "<u4")
        )

    def to_bytes(self) -> bytes:
        arrays = (self.low, self.high, self.samples)
        header = struct.pack(
            _HEADER_FORMAT, self.count, self.low_bits, *map(len, arrays)
        )
        return header + b"".join(array.tobytes() for array in arrays)

    def at(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at the given indices without decoding the full sequence."""
        ranks = np.asarray(ranks).astype(np.uint64)
        if (ranks >= self.count).any():
            raise IndexError(f"There are only {self.count} values")
        word_index, shift = np.divmod(ranks * self.low_bits, 64)
        overflow_bits = (
            self.low[np.minimum(word_index + 1, len(self.low) - 1)] << 1 << (63 - shift)
        )
        low = (self.low[word_index] >> shift | overflow_bits) & (
            (1 << self.low_bits) - 1
        )
        return (self._select(ranks) - ranks) << self.low_bits | low

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        sample_index, to_skip = np.divmod(ranks, _SAMPLE_STEP)
        word_index, shift = np.divmod(self.samples[sample_index].astype(np.uint64), 64)
        bits = self.high[word_index] >> shift << shift
        pending = np.arange(len(ranks))
        while len(
            pending := pending[np.bitwise_count(bits[pending]) <= to_skip[pending]]
        ):
            to_skip[pending] -= np.bitwise_count(bits[pending])
            word_index[pending] += 1
            bits[pending] = self.high[word_index[pending]]
        position = word_index * 64
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(bits & ((1 << half_width) - 1))
            in_upper_half = lower_popcount <= to_skip
            to_skip[in_upper_half] -= lower_popcount[in_upper_half]
            position[in_upper_half] += half_width
            bits[in_upper_half] >>= half_width
        return position


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view(
        "<u8"
    )
