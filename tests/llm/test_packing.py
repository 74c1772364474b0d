"""Tests that sequence packing preserves all tokens, respects limits and minimises padding."""

import math
from collections import Counter, defaultdict
from dataclasses import astuple
from fractions import Fraction
from operator import le, sub

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from formtide.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_sequences,
    assign_sequences,
    tokenize_and_chunk,
)
from formtide.llm.queries import PACKING_TOKENIZER_FILE
from formtide.llm.token_cache import find_tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, collect_records


def make_reference_encoder(filename=PACKING_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(find_tokenizer_file(filename))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def group_ids_by_document(pieces):
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(ids_by_doc[piece["doc_id"]])
        ids_by_doc[piece["doc_id"]] += unpack_token_ids(piece["ids"])
    assert all(
        piece["doc_tokens"] == len(ids_by_doc[piece["doc_id"]]) for piece in pieces
    )
    return ids_by_doc


def assert_within_limits(pieces, limits):
    tokens = Counter()
    segments = Counter()
    loss_tokens = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequence_id = piece["sequence_id"]
        assert piece["offset"] == tokens[sequence_id]
        tokens[sequence_id] += piece["length"]
        segments[sequence_id] += 1
        loss_tokens[sequence_id] += piece["loss_tokens"]
    assert (
        max(tokens.values()) <= limits.tokens
        and max(segments.values()) <= limits.segments
    )
    assert max(loss_tokens.values()) <= limits.loss_tokens


@pytest.mark.parametrize("name", [PACKING_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_each_token_appears_in_exactly_one_piece(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|>, 12ab",
        prose(0, 40_000),
        *map(prose, range(30)),
    ]
    docs_df = documents(spark, texts, start="clash", offset=1, prompt="ignored")
    pieces = collect_records(
        assign_sequences(tokenize_and_chunk(docs_df, find_tokenizer_file(name)))
    )
    encode = make_reference_encoder(name)
    assert group_ids_by_document(pieces) == {
        n: [*encode(text), 0] for n, text in enumerate(texts)
    }
    assert_within_limits(pieces, SequenceLimits())


def test_excludes_prompts_from_loss_and_splits_only_oversized_examples(spark):
    limits = SequenceLimits(tokens=100, segments=3, loss_tokens=40)
    encode = make_reference_encoder()
    answers = [prose(n, n) for n in range(30)]
    examples_df = documents(spark, answers, question="What is it?")
    tokenized_df = tokenize_and_chunk(
        examples_df,
        find_tokenizer_file(PACKING_TOKENIZER_FILE),
        limits,
        end_id=7,
        prompt_col="question",
    )
    pieces = collect_records(assign_sequences(tokenized_df, limits))
    assert_within_limits(pieces, limits)
    for doc_id, ids in group_ids_by_document(pieces).items():
        answer_ids = [*encode(answers[doc_id]), 7]
        loss_counts = [
            piece["loss_tokens"] for piece in pieces if piece["doc_id"] == doc_id
        ]
        assert ids == encode("What is it?") + answer_ids and sum(loss_counts) == len(
            answer_ids
        )
        assert (len(loss_counts) == 1) == (len(answer_ids) <= 40)


def test_pairs_pieces_with_complementary_loss_token_counts():
    lengths = np.array([50] * 20)
    loss_tokens = np.array([45] * 10 + [5] * 10)
    sequence_ids, _ = pack_sequences(lengths, loss_tokens, SequenceLimits(100, 4, 50))
    assert np.bincount(sequence_ids, loss_tokens).tolist() == [50] * 10


@pytest.mark.parametrize(
    "limits",
    [SequenceLimits(), SequenceLimits(segments=4), SequenceLimits(loss_tokens=400)],
)
def test_sequence_count_is_near_lower_bound(limits):
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 400, 2_000)
    loss_tokens = rng.integers(0, lengths + 1)
    lower_bounds = np.divide(
        [lengths.sum(), len(lengths), loss_tokens.sum()], astuple(limits)
    )
    assert pack_sequences(lengths, loss_tokens, limits)[0].max() + 1 <= 1.1 * max(
        lower_bounds
    )


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="does not fit"):
        pack_sequences(np.array([2_000]), np.array([1]), SequenceLimits())


def make_pieces_df(spark, lengths):
    table = pa.table(
        {"length": lengths, "loss_tokens": lengths, "pool": ["clash"] * len(lengths)}
    )
    return spark.createDataFrame(table).withColumn("sequence_id", lit("old"))


def test_packing_is_independent_of_input_partitioning(spark):
    pieces_df = make_pieces_df(spark, [*range(1, 300), 7, 7])
    first, second = (
        collect_records(assign_sequences(df, pool_size=50), "sequence_id", "offset")
        for df in (pieces_df.coalesce(1), pieces_df.repartition(3))
    )
    assert first == second


def test_duplicate_rows_do_not_skew_pools(spark):
    lengths = [10] * 300 + list(range(1, 101))
    pieces = collect_records(
        assign_sequences(make_pieces_df(spark, lengths), pool_size=50), "length"
    )
    assert [piece["length"] for piece in pieces] == sorted(lengths)
    assert max(Counter(piece["sequence_id"] % 8 for piece in pieces).values()) < 70
    assert_within_limits(pieces, SequenceLimits())


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def make_piece(sequence_id, offset, *ids):
        return sequence_id, offset, len(ids), 1, np.array(ids, "<u4").tobytes()

    rows = [make_piece(0, 2, 300), make_piece(0, 0, 1, 2), make_piece(1, 0, 4, 5)]
    schema = "sequence_id long, offset long, length long, loss_tokens long, ids binary"
    sequences_df = assemble_sequences(
        spark.createDataFrame(rows, schema), SequenceLimits(tokens=5), pad_id=9
    )
    actual = [
        (unpack_token_ids(s["ids"]), s["segment_lengths"])
        for s in collect_records(sequences_df, "sequence_id")
    ]
    assert actual == [([1, 2, 300, 9, 9], [2, 1]), ([4, 5], [2])]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    path = find_tokenizer_file(PACKING_TOKENIZER_FILE)
    packed_df = assign_sequences(
        tokenize_and_chunk(documents(spark, ["a", "a"], ids=[None, None]), path)
    )
    assert [
        (p["doc_id"], p["offset"]) for p in collect_records(packed_df, "offset")
    ] == [(None, 0), (None, 2)]
    assert (
        collect_records(
            assign_sequences(tokenize_and_chunk(documents(spark, []), path))
        )
        == []
    )


def reference_sequences(demands, capacity):
    """Greedily pack each sequence, rescoring pending pieces at each step with exact fractions."""
    weights = [
        Fraction(sum(amounts), limit**3)
        for amounts, limit in zip(zip(*demands), capacity)
    ]
    pending, sequences = list(demands), []
    while pending:
        free_capacity, sequence = capacity, []
        while candidates := [
            demand for demand in pending if all(map(le, demand, free_capacity))
        ]:
            best = max(
                (sum(map(math.prod, zip(weights, demand, free_capacity))), demand)
                for demand in candidates
            )[1]
            pending.remove(best)
            sequence.append(best)
            free_capacity = tuple(map(sub, free_capacity, best))
        sequences.append(sequence)
    return sequences


def test_packing_matches_reference_dot_product_heuristic(spark):
    limits = SequenceLimits(tokens=101, segments=5, loss_tokens=59)
    rng = np.random.default_rng(0)
    demands = [
        (n, 1, int(rng.integers(n + 1))) for n in rng.integers(1, 60, 120).tolist()
    ]
    pieces_df = spark.createDataFrame(
        demands, "length long, segments long, loss_tokens long"
    )
    sequences = defaultdict(list)
    for piece in collect_records(
        assign_sequences(pieces_df, limits), "sequence_id", "offset"
    ):
        sequences[piece["sequence_id"]].append(
            (piece["length"], 1, piece["loss_tokens"])
        )
    assert list(sequences.values()) == reference_sequences(demands, astuple(limits))
