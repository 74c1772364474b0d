"""Pack training examples into sequences using three-dimensional vector bin packing.

A sequence has limits on tokens, segments and loss tokens (those that contribute to the loss), so
each chunk of an example has a three-dimensional demand vector. Sequences are filled using the
dot-product heuristic of Panigrahy, Talwar, Uyeda and Wieder (2011): among the chunks that still fit,
pick the one whose demand has the largest weighted dot product with the remaining capacity.

The three steps are ``tokenize_and_chunk``, ``assign_sequences`` and ``assemble_sequences``.
"""

import codecs
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from formtide.llm.arrays import to_binary_array, sizes_to_offsets
from formtide.llm.salting import with_salts
from formtide.llm.tasks import cache_per_worker, to_utf8_bytes
from formtide.llm.texts import TextBlock, iter_block_slices, get_byte_lengths
from formtide.llm.token_cache import CachedEncoder

ID_BYTES = 4

# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_LEVEL_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1_024
    segments: int = 128
    loss_tokens: int = 1_024

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1.")


def tokenize_and_chunk(
    examples_df: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Tokenize examples, splitting only those that do not fit in a single sequence.

    An example consists of an optional prompt, its text and ``end_id``; only the prompt is excluded
    from the loss. Each chunk has the example's id, ``start`` (token offset within the example),
    ``length``, ``loss_tokens`` (number of trailing tokens included in the loss), ``doc_tokens`` (the
    example's total token count) and ``ids``, encoded as little-endian uint32. Special-token strings
    in the input are treated as ordinary text.

    A null or empty example consists of just the end token. Rows with null ids and duplicate rows are
    tokenized as usual, and all other input columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        examples_df.sparkSession, partial(_load_encoder, definition)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in iter_block_slices(
                get_byte_lengths(batch["prompt"]) + get_byte_lengths(batch["text"])
            ):
                yield _build_chunk_batch(
                    batch[block_slice], get_encoder(), limits, end_id
                )

    input_df = examples_df.select(
        col(id_col).alias("id"),
        to_utf8_bytes(prompt_col or lit("")).alias("prompt"),
        to_utf8_bytes(text_col).alias("text"),
    )
    schema = (
        f"id {input_df.schema['id'].dataType.simpleString()}, "
        "start long, length long, loss_tokens long, doc_tokens long, ids binary"
    )
    return input_df.mapInArrow(tokenize_partition, schema).withColumnRenamed(
        "id", id_col
    )


def assign_sequences(
    chunks_df: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 4_096,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Chunks must have ``length`` and ``loss_tokens`` within the limits; nulls count as 0. Other columns
    are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Chunks are
    hash-partitioned into pools of about ``pool_size``, packed independently to bound memory per task.

    Ties are broken by longer chunk, then by row hash, so the result does not depend on input
    partitioning. The exception is a row duplicated often enough to skew a pool, whose copies are
    salted by input position. Sequence ids are unique but not consecutive.
    """
    struct_df = chunks_df.drop("sequence_id", "offset").select(
        struct("*").alias("piece")
    )
    salted_df, n_chunks = with_salts(
        struct_df.withColumn("key", xxhash64("piece")), hot_rows=pool_size
    )
    n_pools = max(1, math.ceil(n_chunks / pool_size))
    pooled_df = salted_df.withColumn(
        "pool", pmod(xxhash64("key", "salt"), lit(n_pools))
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        chunks = pool.sort_by("key")["piece"].combine_chunks()
        sizes = (
            chunks.field(name).fill_null(0).to_numpy()
            for name in ("length", "loss_tokens")
        )
        local_ids, offsets = pack_sequences(*sizes, limits)
        sequence_ids = local_ids * n_pools + pool["pool"][0].as_py()
        return pa.table(
            {"piece": chunks, "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([struct_df.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    assigned_df = pooled_df.groupBy("pool").applyInArrow(pack_pool, schema)
    return assigned_df.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    assigned_df: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Concatenate assigned chunks into one row per sequence, ready for a data loader.

    ``ids`` is padded to the token limit, unless ``n_tokens`` is a power of two and can be batched
    as is. ``segment_lengths`` and ``segment_loss_tokens`` define the attention and loss masks: the
    loss is computed on the last ``segment_loss_tokens`` tokens of each segment.
    """
    segment = struct("offset", "length", "loss_tokens", "ids")
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(segment)).alias("segments"),
    )
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(limits.tokens)
    token_ids = aggregate("segments.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        rpad(token_ids, (padded_length * ID_BYTES).cast("int"), padding).alias("ids"),
        col("segments.length").alias("segment_lengths"),
        col("segments.loss_tokens").alias("segment_loss_tokens"),
    )


def pack_sequences(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool of chunks and return each chunk's sequence id and offset.

    Each dimension is scaled by its limit and weighted by the pool's mean demand for it, so the most
    constrained dimension has the highest weight. Chunks with equal demands are scored once.
    """
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    demands = np.column_stack([lengths, np.ones_like(lengths), loss_tokens])
    if (demands > capacity).any() or (demands < 0).any():
        raise ValueError(
            f"A piece does not fit into {limits}; cut it by the same limits first."
        )
    negated_demands, group_ids = np.unique(-demands, axis=0, return_inverse=True)
    unique_demands = -negated_demands
    pending_chunks = [[] for _ in unique_demands]
    for chunk_index, group_id in enumerate(group_ids.tolist()):
        pending_chunks[group_id].append(chunk_index)
    weighted_demands = (
        unique_demands * demands.mean(axis=0) / capacity.astype(float) ** 3
    )
    token_demands = unique_demands[:, 0].copy()
    loss_demands = unique_demands[:, 2].copy()

    sequence_ids, offsets = np.empty((2, len(demands)), np.int64)
    sequence_id, remaining = 0, capacity
    for _ in range(len(demands)):
        fits = (token_demands <= remaining[0]) & (loss_demands <= remaining[2])
        if not remaining[1] or not fits.any():
            sequence_id = sequence_id + 1
            remaining = capacity
            fits = token_demands <= limits.tokens
        group_id = np.where(fits, weighted_demands @ remaining, -1.0).argmax()
        chunk_index = pending_chunks[group_id].pop()
        sequence_ids[chunk_index], offsets[chunk_index] = (
            sequence_id,
            limits.tokens - remaining[0],
        )
        remaining = remaining - unique_demands[group_id]
        if not pending_chunks[group_id]:
            token_demands[group_id] = limits.tokens + 1
    return sequence_ids, offsets


def _load_encoder(definition: str) -> CachedEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    splits_by_pattern = _splits_by_pattern(json.loads(definition))
    tokenize_word = tokenizer.model.tokenize

    def encode(text_bytes: bytes) -> list[int]:
        text = text_bytes.decode(errors="replace")
        if splits_by_pattern and text.removeprefix(" ").isalpha():
            # A plain word is a single regex match, so skip pre-tokenization, which is slower than merging.
            byte_level_text, _ = codecs.charmap_decode(
                text_bytes, "strict", _BYTE_LEVEL_ALPHABET
            )
            return [token.id for token in tokenize_word(byte_level_text)]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return CachedEncoder(encode, splits_by_pattern)


def _splits_by_pattern(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", ()))
    )


def _build_chunk_batch(
    examples: pa.RecordBatch,
    encoder: CachedEncoder,
    limits: SequenceLimits,
    end_id: int,
) -> pa.RecordBatch:
    prompts, texts = (
        np.split(ids, offsets[1:-1])
        for ids, offsets in (
            encoder.encode(TextBlock.of(examples[c])) for c in ("prompt", "text")
        )
    )
    end_token = np.array([end_id], np.int32)
    ids = np.concatenate(
        [part for parts in zip(prompts, texts) for part in (*parts, end_token)]
    )
    chunks = [
        (row_index, *chunk)
        for row_index, (prompt, text) in enumerate(zip(prompts, texts))
        for chunk in _split_example(len(prompt), len(prompt) + len(text) + 1, limits)
    ]
    row_indices, starts, lengths, loss_tokens, doc_tokens = np.array(chunks).T
    return pa.record_batch(
        {
            "id": examples["id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "loss_tokens": loss_tokens,
            "doc_tokens": doc_tokens,
            "ids": to_binary_array(ids.astype("<u4"), sizes_to_offsets(lengths)).cast(
                pa.binary()
            ),
        }
    )


def _split_example(
    n_prompt: int, n_tokens: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int, int]]:
    """Split into the longest chunks that fit, yielding ``(start, length, loss_tokens, doc_tokens)``."""
    start = 0
    while start < n_tokens:
        loss_start = max(start, n_prompt)
        end = min(n_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, end - start, max(0, end - loss_start), n_tokens
        start = end
