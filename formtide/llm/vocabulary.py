"""Count corpus tokens and map them to a bounded set of token IDs for a neural model.

A text is tokenized into its ASCII-lowercased words, followed by an end-of-text token (the empty
byte string). The most frequent tokens get dedicated IDs. All others are bucketed by a hash of
their suffix, which preserves some information about language and part of speech.
"""

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, desc, substring

from formtide.llm.tasks import iter_text_blocks
from formtide.llm.texts import TextBlock, Words
from formtide.workspace import materialize

SMOOTHING = 0.1
N_SUFFIX_BUCKETS = 512

_SUFFIX_BYTES = 3
_MAX_TOKEN_BYTES = 36
_BLOCKS_PER_AGGREGATION = 8


def tokens_of(texts: TextBlock) -> Words:
    """Split texts into tokens of bounded byte length."""
    words = texts.lowered().words()
    distinct = pa.concat_arrays(
        [_hash_long_words(words.distinct), pa.array([b""], words.distinct.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return Words(distinct, codes, words.offsets + np.arange(len(words.offsets)))


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return the exact ``count`` of every distinct ``token`` in the ``text`` column."""
    partial_counts = texts.select("text").mapInArrow(
        _count_partition_tokens, "token binary, count long"
    )
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A bounded summary of the token counts, small enough to send to executors.

    ``common`` lists the most frequent tokens in descending order, with their ``common_counts``.
    The first ``n_own`` have dedicated input and output IDs. IDs below ``N_SUFFIX_BUCKETS`` are
    suffix buckets. ``unigram`` is the smoothed distribution over IDs, in which each suffix bucket
    also reserves mass for one unseen token.
    """

    n_tokens: int
    n_distinct: int
    common: pa.Array
    common_counts: np.ndarray
    n_own: int
    unigram: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, max_common: int, max_dedicated: int) -> Self:
        """Build a vocabulary from token counts, capping the common tokens and dedicated IDs."""
        suffix_bucket = (
            crc32(substring("token", -_SUFFIX_BYTES, _SUFFIX_BYTES)) % N_SUFFIX_BUCKETS
        )
        bucket_stats = (
            counts.groupBy(suffix_bucket).agg(F.sum("count"), count("*")).toArrow()
        )
        bucket_ids, n_tokens, n_distinct = (
            column.to_numpy() for column in bucket_stats.columns
        )
        top_tokens = _collect_top_tokens(counts, max_common)
        tokens = top_tokens["token"].combine_chunks().cast(pa.large_binary())
        common_counts = top_tokens["count"].to_numpy()

        dedicated_masses = common_counts[:max_dedicated] + SMOOTHING
        bucket_masses = (
            np.bincount(bucket_ids, n_tokens + SMOOTHING * n_distinct, N_SUFFIX_BUCKETS)
            - np.bincount(
                _hash_suffixes(tokens[:max_dedicated]),
                dedicated_masses,
                N_SUFFIX_BUCKETS,
            )
            + SMOOTHING
        )
        masses = np.concatenate([bucket_masses, dedicated_masses])
        totals = int(n_tokens.sum()), int(n_distinct.sum())
        return cls(
            *totals, tokens, common_counts, len(dedicated_masses), masses / masses.sum()
        )

    def endings(self) -> np.ndarray:
        """Return the suffix bucket of every token ID."""
        return np.concatenate(
            [np.arange(N_SUFFIX_BUCKETS), _hash_suffixes(self.common[: self.n_own])]
        )

    def ranks(self, tokens: Words) -> np.ndarray:
        """Return each distinct token's index in ``common``, or ``len(common)`` if it is absent."""
        return (
            pc.index_in(tokens.distinct, self.common)
            .fill_null(len(self.common))
            .to_numpy()
        )

    def windows(self, tokens: Words, ranks: np.ndarray) -> np.ndarray:
        """Return one trigram per token: the IDs of the two preceding tokens, then its own."""
        suffix_buckets = _hash_suffixes(tokens.distinct)
        token_ids = np.where(
            ranks < self.n_own, N_SUFFIX_BUCKETS + ranks, suffix_buckets
        )[tokens.codes]
        windows = np.empty((len(token_ids), 3), np.int32)
        windows[:, 2] = token_ids
        for position in (1, 0):
            token_ids = np.roll(token_ids, 1)
            token_ids[tokens.offsets[:-1]] = len(self.unigram)
            windows[:, position] = token_ids
        return windows


def _hash_long_words(words: pa.Array) -> pa.Array:
    """Replace each long word with a space (never part of a word), its SHA-256 digest and suffix."""
    is_long = pc.greater(pc.binary_length(words), _MAX_TOKEN_BYTES)
    long_words = words.filter(is_long).to_pylist()
    hashed = (
        b" " + hashlib.sha256(word).digest() + word[-_SUFFIX_BYTES:]
        for word in long_words
    )
    return pc.replace_with_mask(words, is_long, pa.array(hashed, words.type))


def _count_partition_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts before the shuffle, a few blocks at a time to bound memory."""
    blocks = map(tokens_of, iter_text_blocks(batches))
    block_counts = ((tokens.distinct, np.bincount(tokens.codes)) for tokens in blocks)
    while chunk := list(islice(block_counts, _BLOCKS_PER_AGGREGATION)):
        token_arrays, counts = zip(*chunk)
        merged = pa.concat_arrays(token_arrays).dictionary_encode()
        sums = np.bincount(merged.indices, np.concatenate(counts)).astype(np.int64)
        yield pa.record_batch(
            {"token": merged.dictionary.cast(pa.binary()), "count": sums}
        )


def _collect_top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent tokens, dropping ties that span the cutoff.

    The cutoff comes from a histogram of the counts. N tokens have fewer than sqrt(2N) distinct
    counts, and at most the top ``limit`` of them can qualify.
    """
    histogram = counts.groupBy("count").agg(count("*").alias("tokens"))
    histogram = histogram.orderBy(desc("count")).limit(limit + 1).toArrow()
    excluded_counts = histogram["count"].to_numpy()[
        histogram["tokens"].to_numpy().cumsum() > limit
    ]
    top_tokens = counts.where(
        col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return top_tokens.sort_by([("count", "descending"), ("token", "ascending")])


def _hash_suffixes(tokens: pa.Array) -> np.ndarray:
    suffixes = pc.binary_slice(tokens, -_SUFFIX_BYTES, 1 << 40).dictionary_encode()
    hashes = np.fromiter(map(zlib.crc32, TextBlock.of(suffixes.dictionary)), np.int64)
    return (hashes % N_SUFFIX_BUCKETS).astype(np.int32)[suffixes.indices.to_numpy()]
