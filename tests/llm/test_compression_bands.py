"""Test word statistics against a reference and the rejection of non-prose by compression ratio."""

import base64
import random
from collections import Counter

import pytest
import zstandard

from formtide.llm.compression_bands import QualityRules, apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD,
    documents,
    junk,
    prose,
    collect_records,
)


def reference_statistics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def noise(n_words):
    rng = random.Random(0)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(n_words)
    )


def get_rejection_reasons(spark, texts, rules=QualityRules()):
    rows = collect_records(apply_quality_rules(documents(spark, texts), rules))
    assert all(row["kept"] == (row["reason"] is None) for row in rows)
    return [row["reason"] for row in rows]


def test_statistics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b c",
        "a a a a",
        *map(junk, range(4)),
        prose(1),
        prose(1),
    ]
    texts.append(prose(2, 400_000))
    for text, row in zip(
        texts,
        collect_records(apply_quality_rules(documents(spark, texts))),
        strict=True,
    ):
        assert reference_statistics(text or "").items() <= row.items()


def test_compression_ratio_covers_full_text_and_is_null_for_empty_text(spark):
    text = prose(0, 5_000)
    rows = collect_records(apply_quality_rules(documents(spark, [text, "", None])))
    expected_ratio = len(zstandard.compress(text.encode(), 3)) / len(text)
    assert [row["ratio"] for row in rows] == [pytest.approx(expected_ratio), None, None]
    assert [row["n_chunks"] for row in rows] == [-(-len(text) // 1024), 0, 0]


def test_keeps_prose_of_varying_lengths(spark):
    lengths = (50, 51, 200, 2_000, 100_000)
    texts = [prose(n, n, language) for n in lengths for language in (0, 1)]
    assert set(get_rejection_reasons(spark, texts)) == {None}


def test_each_rule_reports_its_rejection_reason(spark):
    sequential_urls = " ".join(
        f"https://example.com/catalogue/item/{n}" for n in range(200)
    )
    cases = {
        prose(0, 49): "too_short",
        " ".join([prose(0, 40)] * 2): "repeated_words",
        sequential_urls: "repetitive",
        noise(200): "incompressible",
        f"{prose(0, 1_500)} {sequential_urls}": "odd_chunks",
        f"{prose(0, 1_500)} {noise(350)}": "odd_chunks",
    }
    assert get_rejection_reasons(spark, [None, *cases]) == [
        "too_short",
        *cases.values(),
    ]


def test_allows_at_most_half_of_words_to_repeat(spark):
    unique_words = [f"w{n * n}x{n}" for n in range(80)]
    texts = [" ".join(unique_words[:n] + unique_words[:25]) for n in (75, 74)]
    assert get_rejection_reasons(spark, texts) == [None, "repeated_words"]


def test_ratio_thresholds_depend_on_text_length(spark):
    strict_when_long = QualityRules(bands=((1_000, 0.1, 1.0), (10_000, 0.9, 1.0)))
    assert get_rejection_reasons(
        spark, [prose(0), prose(0, 3_000)], strict_when_long
    ) == [None, "repetitive"]


def test_handles_conflicting_columns_null_ids_and_empty_input(spark):
    docs = documents(
        spark, [prose(0)] * 2, ids=[None, None], kept="old", n_words=-1, note="mine"
    )
    rows = collect_records(apply_quality_rules(docs))
    assert [(r["kept"], r["n_words"], r["note"]) for r in rows] == [
        (True, 120, "mine")
    ] * 2
    assert collect_records(apply_quality_rules(documents(spark, []))) == []


def test_outlier_chunk_counts_match_reference(spark):
    noise = base64.b85encode(random.Random(0).randbytes(4_000)).decode()
    texts = [
        prose(0, 500)[:size] + tail
        for size in (0, 1_500)
        for tail in (noise, "ab " * 900)
    ]
    texts += [noise[:1_023], noise[:1_024], noise[:1_025] + prose(1, 900, language=1)]
    count_columns = ("n_chunks", "n_repetitive_chunks", "n_incompressible_chunks")
    for text, row in zip(
        texts,
        collect_records(apply_quality_rules(documents(spark, texts))),
        strict=True,
    ):
        data = text.encode()
        chunks = [
            data[start : start + 1_024] for start in range(0, len(data) - 1_023, 1_024)
        ]
        chunks += [data[-1_024:]] if chunks and len(data) % 1_024 else []
        ratios = [len(zstandard.compress(chunk, 3)) / 1_024 for chunk in chunks]
        outlier_counts = sum(ratio < 0.28 for ratio in ratios), sum(
            ratio > 0.77 for ratio in ratios
        )
        assert [row[name] for name in count_columns] == [len(chunks), *outlier_counts]
