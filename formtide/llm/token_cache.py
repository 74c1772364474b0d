"""Cache token ids to avoid re-encoding repeated words.

Byte-level tokenizers split a text by ``SPLIT_PATTERN`` and encode each match independently. A text
can therefore be split at any guaranteed match boundary, and the token ids of its chunks
concatenated. Most chunks are previously seen words, so their ids are looked up in bulk.
"""

import os
from array import array
from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formtide.llm.arrays import to_binary_array, get_buffers
from formtide.llm.texts import TextBlock, is_space

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Non-ASCII Unicode whitespace code points.
_MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in _MULTIBYTE_SPACES
]

_CACHED_CHUNKS = 650_000
_MAX_CACHED_CHUNK_LENGTH = 32
_CHUNK_INDEX_MASK = (1 << 24) - 1


def find_tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class CachedEncoder:
    """Encodes text blocks, calling ``encode_chunk`` only on cache misses.

    Texts are split into chunks only if ``splits_by_pattern`` is set, meaning that the tokenizer
    uses ``SPLIT_PATTERN``.
    """

    def __init__(
        self, encode_chunk: Callable[[bytes], list[int]], splits_by_pattern: bool = True
    ) -> None:
        self._encode_chunk = encode_chunk
        self._splits_by_pattern = splits_by_pattern
        self._known = _ChunkCache()

    def encode(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        split_offsets = (
            _find_safe_split_offsets(texts)
            if self._splits_by_pattern
            else texts.offsets
        )
        chunks = to_binary_array(texts.data, split_offsets).dictionary_encode()
        data, offsets = get_buffers(
            self._packed_ids(chunks.dictionary).take(chunks.indices)
        )
        return (
            data.view(np.int32),
            offsets[np.searchsorted(split_offsets, texts.offsets)] // 4,
        )

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        cached_ids = self._known.ids_of(chunks)
        is_miss = cached_ids.is_null()
        misses = chunks.filter(is_miss).to_numpy(zero_copy_only=False)
        new_ids = [array("i", self._encode_chunk(chunk)).tobytes() for chunk in misses]
        self._known.add(zip(misses, new_ids))
        return pc.replace_with_mask(
            cached_ids, is_miss, pa.array(new_ids, pa.large_binary())
        )


class _ChunkCache:
    """Interleaves chunks and packed token ids in one buffer, using far less memory than a dict.

    The sorted keys hold a chunk's hash in the high bits and its index in the low bits. Lookups
    also compare the chunk's bytes to rule out hash collisions.
    """

    def __init__(self) -> None:
        self._keys = np.empty(0, np.int64)
        self._data = bytearray()
        self._offsets = array("q", [0])

    def ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of each chunk, or null on a cache miss."""
        if not len(self._keys):
            return pa.nulls(len(chunks), pa.large_binary())
        hashes = np.fromiter(map(hash, chunks.to_numpy(zero_copy_only=False)), np.int64)
        positions = np.searchsorted(self._keys, hashes & ~_CHUNK_INDEX_MASK)
        chunk_indices = self._keys.take(positions, mode="clip") & _CHUNK_INDEX_MASK
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        entries = pa.Array.from_buffers(pa.large_binary(), 2 * len(self._keys), buffers)
        is_hit = pc.equal(entries.take(2 * chunk_indices), chunks)
        return entries.take(pc.if_else(is_hit, 2 * chunk_indices + 1, None))

    def add(self, entries: Iterable[tuple[bytes, bytes]]) -> None:
        """Cache ``(chunk, packed ids)`` pairs up to capacity, skipping chunks that are too long."""
        if len(self._keys) >= _CACHED_CHUNKS:
            # Evict the newer half, since frequent words tend to be cached early.
            self._keys = self._keys[
                self._keys & _CHUNK_INDEX_MASK < _CACHED_CHUNKS // 2
            ]
            del self._offsets[2 * len(self._keys) + 1 :]
            del self._data[self._offsets[-1] :]
        cacheable = (
            entry for entry in entries if len(entry[0]) <= _MAX_CACHED_CHUNK_LENGTH
        )
        n_cached, keys = len(self._keys), []
        for index, (chunk, ids) in enumerate(
            islice(cacheable, _CACHED_CHUNKS - n_cached), n_cached
        ):
            keys.append(hash(chunk) & ~_CHUNK_INDEX_MASK | index)
            self._data += chunk + ids
            self._offsets.extend((len(self._data) - len(ids), len(self._data)))
        keys = np.sort(np.array(keys, np.int64))
        self._keys = np.insert(self._keys, np.searchsorted(self._keys, keys), keys)


def _find_safe_split_offsets(texts: TextBlock) -> np.ndarray:
    """Return byte offsets that no ``SPLIT_PATTERN`` match or lookahead crosses.

    These are text boundaries, the starts of whitespace runs, and positions where an ASCII letter
    is followed by an ASCII non-letter.
    """
    data = texts.data
    is_whitespace = is_space(data)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_whitespace[1:] & ~is_whitespace[:-1]) | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )
    multibyte_ends = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80)) + 2
    suffixes = data[multibyte_ends - 2].astype(np.int32) << 8 | data[multibyte_ends - 1]
    is_boundary[multibyte_ends[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
