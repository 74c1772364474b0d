"""Linear-time byte-level BPE encoding and lossless decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that BPE encodes the pair's concatenated bytes as the same two tokens. The encoder therefore
never runs merges over a text. It takes the longest token at each position, found by an Aho-Corasick
automaton, and backtracks to shorter ones when adjacent tokens are incompatible.
"""

import base64
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from formtide.llm.arrays import (
    to_binary_array,
    get_buffers,
    to_list_array,
    sizes_to_offsets,
)
from formtide.llm.split_pattern import pinned_split_pattern
from formtide.llm.tasks import cache_per_worker, with_text_columns
from formtide.llm.texts import TextBlock, iter_block_slices
from formtide.llm.token_cache import CachedEncoder

_PAIR_CACHE_SIZE = 1 << 18
_IDS_PER_BLOCK = 1 << 20
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as file:
        entries = [line.split() for line in file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_texts(
    docs: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Add ``ids``, the token ids of each text. Ids are ranks, and there are no special tokens.

    Each ``SPLIT_PATTERN`` match is encoded independently: as a single token if it is in the
    vocabulary, and otherwise as if merging the lowest-ranked pair first, leftmost on ties. Letters
    and numbers are classified using the same Unicode version as tiktoken.

    Null or empty text gives an empty list. Texts and words are never truncated, duplicate rows are
    preserved, and no shuffle is needed. An existing ``ids`` column is overwritten.
    """
    get_encoder = _make_encoder_getter(docs.sparkSession, ranks)

    def encode(texts: TextBlock) -> dict:
        return {"ids": to_list_array(*get_encoder().encode(texts))}

    return with_text_columns(docs, text_col, "ids array<int>", encode)


def decode_ids(
    df: DataFrame, ranks: Mapping[bytes, int], ids_col: str = "ids"
) -> DataFrame:
    """Add ``decoded``, the bytes decoded from each list of token ids.

    The result is binary, since a list may end in the middle of a character. A null or empty list
    gives empty bytes, and a null or unknown id gives U+FFFD. Overwrites any ``decoded`` column.
    """
    decode = _make_decoder(ranks)

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = pc.list_value_length(batch).fill_null(0).to_numpy()
            for block in iter_block_slices(counts, _IDS_PER_BLOCK):
                ids = batch[block].flatten().fill_null(-1).to_numpy()
                yield decode(ids, sizes_to_offsets(counts[block]))

    return df.withColumn("decoded", decode_batches(ids_col))


def encode_and_decode(
    docs: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one Python worker to verify a round trip."""
    get_encoder = _make_encoder_getter(docs.sparkSession, ranks)
    decode = _make_decoder(ranks)

    def round_trip(texts: TextBlock) -> dict:
        ids, offsets = get_encoder().encode(texts)
        return {"ids": to_list_array(ids, offsets), "decoded": decode(ids, offsets)}

    return with_text_columns(
        docs, text_col, "ids array<int>, decoded binary", round_trip
    )


def _make_encoder_getter(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[], CachedEncoder]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    pattern = pinned_split_pattern()
    return cache_per_worker(
        spark, lambda: CachedEncoder(BacktrackingEncoder(ranks, pattern).encode)
    )


def _make_decoder(
    ranks: Mapping[bytes, int],
) -> Callable[[np.ndarray, np.ndarray], pa.Array]:
    token_by_rank = {rank: token for token, rank in ranks.items()}
    unknown_id = max(token_by_rank) + 1
    tokens = [token_by_rank.get(rank, _UNKNOWN_TOKEN) for rank in range(unknown_id + 1)]
    vocabulary = pa.array(tokens, pa.large_binary())

    def decode(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        lookup_ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, token_offsets = get_buffers(vocabulary.take(lookup_ids))
        return to_binary_array(data, token_offsets[offsets]).cast(pa.binary())

    return decode


class BacktrackingEncoder:
    """BPE encoder for single texts. Stores bytes as Latin-1 strings for the automaton to search."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._shorter = {
            token: self._longest_proper_prefix(token) for token in self._ranks
        }
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._split = regex.compile(pattern).findall
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)

    def encode(self, text: bytes) -> list[int]:
        """Return the token ids of UTF-8 text. Invalid UTF-8 bytes are encoded too."""
        ranks, ids = self._ranks, []
        for match in self._split(text.decode("utf-8", "surrogateescape")):
            piece = match.encode("utf-8", "surrogateescape").decode("latin-1")
            ids += (
                [ranks[piece]]
                if piece in ranks
                else map(ranks.get, self._tokens(piece))
            )
        return ids

    def _tokens(self, piece: str) -> list[str]:
        """Find the unique sequence of compatible tokens for ``piece`` by depth-first search.

        Each prefix also has a unique sequence, so no position is visited twice and the search
        takes linear time.
        """
        # Matches are ordered by end index, so the longest match at each start is written last.
        longest = [""] * (len(piece) + 1)
        for end_index, (offset, token) in self._automaton.iter(piece):
            longest[end_index - offset] = token
        is_compatible = self._compatible
        prefix_by_token = self._shorter
        stack, position, token = [""], 0, longest[0]
        while position < len(piece):
            if not token:
                popped = stack.pop()
                position -= len(popped)
                token = prefix_by_token[popped]
            elif is_compatible(stack[-1], token):
                stack.append(token)
                position += len(token)
                token = longest[position]
            else:
                token = prefix_by_token[token]
        return stack[1:]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE encodes ``left + right`` as the same tokens. ``left`` may be empty."""
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, inf)
                for first, second in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])

    def _longest_proper_prefix(self, token: str) -> str:
        prefix = token[:-1]
        while prefix and prefix not in self._ranks:
            prefix = prefix[:-1]
        return prefix
