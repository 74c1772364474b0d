"""Tests for token cache memory usage, eviction and hash collision handling."""

import tracemalloc

import pyarrow as pa

from formtide.llm import token_cache
from formtide.llm.texts import TextBlock
from formtide.llm.token_cache import CachedEncoder


def encode_numbers(encoder, numbers):
    """Encode each number as a word and assert that the token IDs equal the input bytes."""
    text = "".join(f" {number:07}" for number in numbers)
    ids, _ = encoder.encode(TextBlock.of(pa.array([text])))
    assert ids.tolist() == list(text.encode())


def test_memory_overhead_per_cache_entry_is_bounded():
    encoder = CachedEncoder(list)
    n_words = 50_000
    payload_bytes = 8 + 8 * 4
    encode_numbers(encoder, [0])
    tracemalloc.start()
    try:
        encode_numbers(encoder, range(n_words))
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert payload_bytes <= retained_bytes / n_words < payload_bytes + 40


def test_full_cache_evicts_newer_half_and_accepts_new_entries(monkeypatch):
    monkeypatch.setattr(token_cache, "_CACHED_CHUNKS", 20)
    cache_misses = []
    encoder = CachedEncoder(
        lambda chunk: cache_misses.append(int(chunk)) or list(chunk)
    )
    for numbers in (range(30), [40], [], [*range(12), 40]):
        encode_numbers(encoder, numbers)
    assert cache_misses == [*range(30), 40, 10, 11]


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(token_cache, "hash", lambda chunk: 0, raising=False)
    encoder = CachedEncoder(list)
    for numbers in (range(5), range(10)):
        encode_numbers(encoder, numbers)
