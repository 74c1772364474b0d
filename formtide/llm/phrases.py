"""Phrase extraction from text blocks, with a fixed-size Bloom filter to select phrases to count.

Texts are ASCII-lowercased and split into segments at punctuation and line breaks. A phrase is a
word n-gram within one segment. Its key, a hash of its language and words, is only used to prune
candidates: counts are always grouped by the actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

from formtide.llm.arrays import to_binary_array, mix64
from formtide.llm.texts import TextBlock, Words, iter_block_slices, get_byte_lengths

# Lowercases ASCII letters and maps segment delimiters to newlines.
_NORMALISATION_TABLE = bytes.maketrans(b".,;:!?\v\f\r", b"\n" * 9).lower()
# A key's low 18 bits select three bit positions in a cell; the remaining bits select the cell.
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12), 18


@dataclass(frozen=True)
class PhraseBloomFilter:
    """A Bloom filter of phrase keys: no false negatives, and more false positives as it fills."""

    cells: np.ndarray

    @classmethod
    def empty(cls, n_bytes: int) -> Self:
        """Create an empty filter, with its size rounded down to a power of two."""
        return cls(np.zeros(1 << (n_bytes // 16).bit_length(), np.uint64))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        cells = self.cells.take(
            (keys >> _CELL_SHIFT).view(np.int64) & (len(self.cells) - 1)
        )
        return (
            reduce(and_, (cells >> (keys >> shift & 63) for shift in _BIT_SHIFTS)) & 1
        ) == 1

    def with_keys(self, df: DataFrame) -> Self:
        """Return a copy with each row's ``key`` added, collecting at most one row per cell."""
        cell_index = shiftrightunsigned("key", _CELL_SHIFT) % len(self.cells)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        updates = (
            df.groupBy(cell_index.cast("int")).agg(bit_or(expr(mask_sql))).toArrow()
        )
        cells = self.cells.copy()
        cells[updates[0].to_numpy()] |= updates[1].to_numpy().view(np.uint64)
        return PhraseBloomFilter(cells)


@dataclass(frozen=True)
class PhraseBlock:
    """A block's ``words``, each with its language and distance to its segment's end (``room``)."""

    pieces: TextBlock
    words: Words
    languages: pa.DictionaryArray
    room: np.ndarray

    @classmethod
    def of(cls, texts: TextBlock, languages: pa.Array) -> Self:
        """Split texts into segments and words. Each text must have a non-null language."""
        data = np.frombuffer(
            texts.data.tobytes().translate(_NORMALISATION_TABLE), np.uint8
        )
        bounds = np.sort(
            np.concatenate([texts.offsets, np.flatnonzero(data == ord("\n"))])
        )
        segments = TextBlock(data, bounds)
        words = segments.words()
        text_indices = np.repeat(
            np.searchsorted(texts.offsets, bounds[:-1], "right") - 1, words.counts()
        )
        n_remaining = np.repeat(words.offsets[1:], words.counts()) - np.arange(
            len(words.codes)
        )
        return cls(
            segments,
            words,
            languages.dictionary_encode().take(text_indices),
            n_remaining,
        )

    def keys(self, max_words: int) -> list[np.ndarray]:
        """Return the key of the phrase starting at each word, for lengths 1 to ``max_words``."""
        hashes = self.words.spellings().hashes()[self.words.codes]
        keys = [
            TextBlock.of(self.languages.dictionary).hashes()[
                self.languages.indices.to_numpy()
            ]
        ]
        for offset in range(max_words):
            keys.append(mix64(keys[-1] + np.roll(hashes, -offset)))
        return keys[1:]

    def candidates(
        self, keys: list[np.ndarray], bloom_filter: PhraseBloomFilter
    ) -> list[np.ndarray]:
        """Return a start-position mask per length for proposed phrases and their negative border.

        Every unigram is a candidate. A longer n-gram is a candidate if both of its (n-1)-grams are
        candidates that pass the filter. Candidates can be one word longer than ``keys`` covers.
        """
        masks = [np.ones(len(self.room), bool)]
        for length, ngram_keys in enumerate(keys, 1):
            in_filter = masks[-1].copy()
            in_filter[masks[-1]] = bloom_filter.holds(ngram_keys[masks[-1]])
            masks.append(in_filter & np.roll(in_filter, -1) & (self.room > length))
        return masks

    def pieces_around(self, starts: np.ndarray) -> pa.RecordBatch:
        """Return one ``lang`` and ``text`` row per segment containing a position in ``starts``."""
        segment_indices = np.unique(
            np.searchsorted(self.words.offsets, starts, "right") - 1
        )
        texts = to_binary_array(self.pieces.data, self.pieces.offsets).take(
            segment_indices
        )
        languages = self.languages.take(
            self.words.offsets[segment_indices]
        ).dictionary_decode()
        return pa.record_batch({"lang": languages, "text": texts.cast(pa.binary())})

    def count(self, starts: np.ndarray, length: int) -> pa.Table:
        """Return the ``count`` of each ``length``-word phrase at the given start positions.

        The ``entry`` key is each word followed by a space, then a newline and the language. Spark
        aggregates much faster on one concatenated key than on several grouping columns.
        """
        word_cols = {
            f"word_{n}": self.words.codes[starts + n].astype(np.int32)
            for n in range(length)
        }
        phrases = pa.table({"lang": self.languages.indices.take(starts), **word_cols})
        counts = phrases.group_by(phrases.column_names, False).aggregate(
            [([], "count_all")]
        )
        vocab = self.words.distinct
        lang_tags = pa.array(
            [b"\n" + lang for lang in TextBlock.of(self.languages.dictionary)],
            vocab.type,
        )
        parts = [
            *(vocab.take(counts[name]) for name in word_cols),
            lang_tags.take(counts["lang"]),
        ]
        entries = pc.binary_join_element_wise(*parts, pa.scalar(b" ", vocab.type))
        return pa.table(
            {"entry": entries.cast(pa.binary()), "count": counts["count_all"]}
        )


def iter_phrase_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[PhraseBlock]:
    """Yield blocks of a few megabytes from ``lang`` and ``text`` rows. No text spans two blocks."""
    for batch in batches:
        for row_slice in iter_block_slices(get_byte_lengths(batch["text"])):
            yield PhraseBlock.of(
                TextBlock.of(batch["text"][row_slice]), batch["lang"][row_slice]
            )
