"""Word n-gram shingle sets, MinHash sketches and compact 4-bit digests."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from formtide.llm.arrays import mix64
from formtide.llm.texts import TextBlock, text_blocks

# Hash of the single shingle produced for a text with no words.
EMPTY_SHINGLE_HASH = 0
SKETCH_SIZE = 128
TOKEN_DTYPE = np.dtype("<u2")

_SEEDS = mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64))
_MULTIPLIERS = _SEEDS.astype(np.uint32) | 1
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words, and the inclusive Jaccard ``threshold`` for similar texts."""

    width: int = 5
    threshold: float = 0.8
    ignores_case: bool = False

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Need shingles of a word or more, and a threshold in (0, 1]."
            )

    def sets_of(self, texts: TextBlock) -> list[np.ndarray]:
        """Return the shingle set of each text in a block. Case folding is ASCII-only."""
        return build_shingle_sets(
            texts.lowered() if self.ignores_case else texts, self.width
        )

    def sets_in(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Yield the shingle set of each text in an Arrow column."""
        return (
            shingles
            for block in text_blocks(column)
            for shingles in self.sets_of(block)
        )


def build_shingle_sets(texts: TextBlock, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text shorter than ``width`` gets one shingle of all its words, so no set is empty.
    """
    words = texts.words()
    # Zero-pad each text so that its shingles do not extend into the next text.
    hashes = words.spellings().hashes()[words.codes]
    padded = np.insert(hashes, np.repeat(words.offsets[1:], width), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        shingles = mix64(shingles + padded[shift : shift + len(shingles)])
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(words.counts() - width + 1, 1)
    return [_sorted_unique(shingles[start:end]) for start, end in zip(starts, ends)]


def sketch(shingles: np.ndarray) -> bytes:
    """Return the MinHash sketch of a shingle set.

    Two sketches match at each token with probability equal to the sets' Jaccard similarity.
    """
    min_hashes = np.full(SKETCH_SIZE, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        batch = shingles[start : start + _SHINGLES_PER_BATCH].astype(np.uint32)
        min_hashes = np.minimum(min_hashes, (_MULTIPLIERS[:, None] * batch).min(axis=1))
    return mix64(_SEEDS + min_hashes).astype(TOKEN_DTYPE).tobytes()


def digest(sketch: bytes) -> bytes:
    """Compress a sketch to four bits per token (b-bit MinHash).

    Digests match wherever their sketches do, with occasional collisions elsewhere.
    """
    nibbles = (np.frombuffer(sketch, TOKEN_DTYPE) & 0x0F).astype(np.uint8)
    return (nibbles[::2] << 4 | nibbles[1::2]).tobytes()


def count_digest_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count matching tokens for each pair of digests, given as rows of 64-bit integers."""
    diff_bits = left ^ right
    diff_bits |= diff_bits >> 2
    diff_bits |= diff_bits >> 1
    return SKETCH_SIZE - np.bitwise_count(diff_bits & 0x1111111111111111).sum(axis=1)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]
