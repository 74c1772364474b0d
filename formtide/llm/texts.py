"""NumPy representations of texts and their words, processed in blocks of a few megabytes.

A word is a run of characters other than the ASCII space, tab and line breaks (U+0009 to U+000D).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from formtide.llm.arrays import (
    to_binary_array,
    get_buffers,
    sizes_to_offsets,
    get_parent_indices,
    sum_by_range,
)

BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class TextBlock:
    """UTF-8 texts in a contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Wrap an Arrow string or binary column, treating nulls as empty texts."""
        return cls(*get_buffers(column.cast(pa.large_binary()).fill_null(b"")))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        return (data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def lowered(self) -> Self:
        """Return a copy with only the ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return TextBlock(self.data | (is_upper.view(np.uint8) << 5), self.offsets)

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        is_member = np.zeros(256, bool)
        is_member[list(byte_set)] = True
        return sum_by_range(is_member[self.data], self.offsets)

    def code_points(self) -> np.ndarray:
        """Count the Unicode code points in each text."""
        return sum_by_range(is_utf8_start_byte(self.data), self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text that is stable across processes."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self), np.uint64, len(self))

    def words(self) -> "Words":
        """Split each text into words."""
        in_word = ~is_space(self.data)
        prev_in_word = np.concatenate([[False], in_word])
        prev_in_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~prev_in_word[:-1])
        next_in_word = np.concatenate([in_word, [False]])
        next_in_word[self.offsets] = False
        ends = np.flatnonzero(in_word & ~next_in_word[1:]) + 1
        encoded = to_binary_array(
            self.data[in_word], sizes_to_offsets(ends - starts)
        ).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        return Words(encoded.dictionary, codes, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text block, stored as indices into ``distinct``.

    Text ``i`` has the words ``codes[offsets[i]:offsets[i + 1]]``. Values that depend only on the
    word itself are computed once per distinct word and then looked up by code.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Count the words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return get_parent_indices(self.offsets)

    def spellings(self) -> TextBlock:
        """Return the vocabulary as a ``TextBlock`` with one entry per distinct word."""
        return TextBlock.of(self.distinct)

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, given per distinct word, over the words of each text."""
        return sum_by_range(vocab_values[self.codes], self.offsets)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


def iter_block_slices(sizes: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_byte_lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each string in a column, or 0 for nulls."""
    return pc.binary_length(column).fill_null(0).to_numpy()


def text_blocks(column: pa.Array) -> Iterator[TextBlock]:
    """Yield a column's texts in order, in blocks of bounded size. Texts are never split."""
    return (
        TextBlock.of(column[row_slice])
        for row_slice in iter_block_slices(get_byte_lengths(column))
    )
