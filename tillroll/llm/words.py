"""Dictionary-encode texts to process each distinct word once, then combine the results per text."""

import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.tasks import lengths_to_offsets

WHITESPACE_CHARS = " \n"
PUNCTUATION_CHARS = ".,"

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """A batch of texts where text i consists of ``distinct[code]`` for each of ``codes[bounds[i]:bounds[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, delimiters: str = WHITESPACE_CHARS + PUNCTUATION_CHARS
    ) -> Self:
        """Split texts into words at the delimiters and dictionary-encode them.

        Splits occur before ``WHITESPACE_CHARS`` that follow a visible character and before ``PUNCTUATION_CHARS``
        that follow an ASCII letter. No characters are dropped, so words keep their leading whitespace.
        """
        data, text_offsets = _get_bytes_and_offsets(texts)
        positions = np.flatnonzero(
            np.isin(np.arange(256), list(delimiters.encode()))[data]
        )
        prev1, prev2, prev3 = (
            data.take(positions - lag, mode="clip") for lag in (1, 2, 3)
        )
        # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
        follows_visible = (
            (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions] = np.where(
            data[positions] <= 0x20, follows_visible, _IS_LETTER[prev1]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )

    def summed(self, values: pa.Array) -> np.ndarray:
        """Return the sum for each text, given one number per distinct word."""
        return np.diff(lengths_to_offsets(values.to_numpy()[self.codes])[self.bounds])

    def joined(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of all texts and their offsets, given one binary value per distinct word."""
        data, word_offsets = _get_bytes_and_offsets(values.take(self.codes))
        return data, word_offsets[self.bounds]


class WordCache:
    """Memoizes a per-word function up to ``max_bytes``. There is no eviction, since frequent words appear early.

    Entries are stored in Arrow arrays, which use a fifth of the memory of a Python dict.
    """

    def __init__(
        self,
        compute: Callable[[str], Any],
        result_type: pa.DataType,
        max_bytes: int = 20 << 20,
    ):
        self._compute, self._room = compute, max_bytes
        self._words = pa.array([], pa.large_string())
        self._results = pa.array([], result_type)

    def each(self, distinct_words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._words, distinct_words)
        result_indices = np.full(len(distinct_words), -1)
        result_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        is_cache_miss = result_indices < 0
        new_words = distinct_words.filter(is_cache_miss)
        new_results = pa.array(
            map(self._compute, new_words.to_numpy(zero_copy_only=False)),
            self._results.type,
        )
        result_indices[is_cache_miss] = len(self._results) + np.arange(len(new_words))
        results = pa.concat_arrays([self._results, new_results])
        if (new_bytes := new_words.nbytes + new_results.nbytes) <= self._room:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
            self._room -= new_bytes
        return results.take(result_indices)


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of an Arrow array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
