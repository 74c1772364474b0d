"""Test that byte-level BPE encoding matches tiktoken and that decoding restores the input."""

import random
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from formtide.llm import token_cache
from formtide.llm.byte_bpe import (
    BacktrackingEncoder,
    decode_ids,
    encode_and_decode,
    encode_texts,
    read_ranks,
)
from formtide.llm.queries import BPE_RANKS_FILE
from formtide.llm.split_pattern import pinned_split_pattern
from formtide.llm.texts import TextBlock
from formtide.llm.token_cache import SPLIT_PATTERN, CachedEncoder, find_tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, collect_records

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
ANY_TEXT = st.text(st.characters(codec="utf-8"))


def make_tiktoken_encoder(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


def encode_block(encoder, texts):
    ids, offsets = encoder.encode(TextBlock.of(pa.array(texts, pa.string())))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(find_tokenizer_file(BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def encoders(ranks):
    return CachedEncoder(
        BacktrackingEncoder(ranks, pinned_split_pattern()).encode
    ), make_tiktoken_encoder(ranks)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text("aeS'tl1.é日  \n\t\xa0\x85\u2003\x1c", max_size=14) | ANY_TEXT,
        max_size=4,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, texts):
    encoder, reference_encode = encoders
    assert encode_block(encoder, texts) == [reference_encode(text) for text in texts]


def test_unicode_character_classes_match_tiktoken(encoders):
    encoder, reference_encode = encoders
    all_chars = [chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000]
    texts = [
        f"a{c} {c}1" for n, c in enumerate(all_chars) if c < "\u3100" or n % 20 == 0
    ]
    texts += [
        "".join(f" {c}'s" for c in all_chars[n : n + 500])
        for n in range(0, len(all_chars), 500)
    ]
    assert encode_block(encoder, texts) == [reference_encode(text) for text in texts]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
    st.text("abc", max_size=30),
)
def test_respects_arbitrary_merge_ranks_with_unreachable_tokens(tokens, text):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    encoder = BacktrackingEncoder(ranks, pinned_split_pattern())
    assert encoder.encode(text.encode()) == make_tiktoken_encoder(ranks)(text)


def test_full_cache_does_not_affect_encoding(encoders, monkeypatch):
    monkeypatch.setattr(token_cache, "_CACHED_CHUNKS", 20)
    encoder, reference_encode = encoders
    for text in map(prose, range(3)):
        assert encode_block(encoder, [text]) == [reference_encode(text)]


def test_round_trip_with_edge_case_and_very_long_texts(spark, ranks):
    long_word = "".join(random.Random(0).choices("etaoin", k=50_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 20_001,
        long_word,
        prose(0, 400_000),
        "same",
        "same",
    ]
    docs = documents(spark, texts, ids=range(len(texts)), decoded=1).selectExpr(
        "*", "2 as ids"
    )
    rows = collect_records(decode_ids(encode_texts(docs, ranks), ranks))
    reference_encode = make_tiktoken_encoder(ranks)
    assert [row["ids"] for row in rows] == [
        reference_encode(text or "") for text in texts
    ]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    assert collect_records(encode_and_decode(docs, ranks)) == rows


def test_decoding_replaces_unknown_ids_and_preserves_partial_utf8(spark):
    input_rows = [(0, None), (1, []), (2, [97, None, -1, 999]), (3, [0xC3])]
    rows = collect_records(
        decode_ids(
            spark.createDataFrame(input_rows, "doc_id long, ids array<int>"), BYTE_RANKS
        )
    )
    assert [row["decoded"] for row in rows] == [
        b"",
        b"",
        ("a" + "\ufffd" * 3).encode(),
        b"\xc3",
    ]


def test_accepts_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert (
        collect_records(
            decode_ids(encode_texts(documents(spark, []), BYTE_RANKS), BYTE_RANKS)
        )
        == []
    )
    with pytest.raises(ValueError, match="256 bytes"):
        encode_texts(documents(spark, []), {b"a": 0})
