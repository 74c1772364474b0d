"""Compare phrase mining and ranking with brute-force counts, regardless of sampled candidates."""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from formtide.llm import collocations
from formtide.llm.collocations import MiningConfig, frequent_phrases, rank_collocations
from formtide.llm.phrases import PhraseBloomFilter, PhraseBlock
from formtide.llm.texts import TextBlock
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import to_sorted_tuples

RANKING_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "lang_words",
    "score",
)
MINING_SETTINGS = MiningConfig(min_count=5, sample_share=0.5, filter_bytes=1 << 16)


def reference_counts(rows):
    counts = Counter()
    for lang, text in rows:
        lowered = (text or "").encode().lower().decode()
        for segment in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", segment)
            ngrams = (
                words[i : i + n] for n in range(1, 5) for i in range(len(words) - n + 1)
            )
            counts.update(("und" if lang is None else lang, *ngram) for ngram in ngrams)
    return counts


def reference_ranking(rows, min_count=30, limit=2_000):
    counts, totals = reference_counts(rows), Counter()
    for (lang, *words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    candidates = {
        key: freq for key, freq in counts.items() if len(key) > 2 and freq >= min_count
    }
    subsumed = {
        (lang, *words[i : i + n])
        for (lang, *words), freq in candidates.items()
        for n in range(2, len(words))
        for i in range(len(words) - n + 1)
        if 100 * freq >= 80 * counts[lang, *words[i : i + n]]
    }
    scored = []
    for (lang, *words), freq in candidates.items():
        if (lang, *words) not in subsumed:
            splits = range(1, len(words))
            split_counts = [
                (counts[lang, *words[:i]], counts[lang, *words[i:]]) for i in splits
            ]
            scores = [2_000_000 * freq // sum(pair) for pair in split_counts]
            weakest_split = split_counts[scores.index(min(scores))]
            scored.append(
                (lang, -min(scores), -freq, " ".join(words).encode(), *weakest_split)
            )
    ranking, ranks = [], Counter()
    for lang, score, freq, phrase, *split_counts in sorted(scored):
        ranks[lang] += 1
        ranking.append(
            (
                lang,
                ranks[lang],
                phrase.decode(),
                -freq,
                *split_counts,
                totals[lang],
                -score,
            )
        )
    return [row for row in ranking if row[1] <= limit]


def corpus(spark, rows):
    names = enumerate(["lang", "text"])
    columns = {
        name: pa.array([row[n] for row in rows], pa.string()) for n, name in names
    }
    conflicting_cols = {
        name: pa.repeat("mine", len(rows)) for name in ("phrase", "count", "key")
    }
    return spark.createDataFrame(pa.table(columns | conflicting_cols)).coalesce(2)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    fragments = [
        "New York ",
        "new\tyork city ",
        "É ",
        "é ",
        "ha ",
        "ha ha ",
        "\uffff 😀 ",
        "a\xa0b ",
    ]
    fragments += ["x", "😀 \uffff", ".", ", ", "\r\n", "\v", "?"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    texts += [prose(0, 30_000), *[prose(1, 40)] * 40, *EDGE_CASE_TEXTS * 20]
    return [(rng.choice(["en", "de", "", "und", None]), text) for text in texts]


@pytest.mark.parametrize(
    ("changes", "n_passes"),
    [({"sample_share": 0}, 4), ({"sample_share": 1}, 1), ({"filter_bytes": 8}, 1)],
)
def test_counts_are_exact_for_any_candidate_set(
    spark, rows, monkeypatch, changes, n_passes
):
    count_pass, passes = collocations._count_pass, []
    monkeypatch.setattr(
        collocations, "_count_pass", lambda *args: passes.append(1) or count_pass(*args)
    )
    phrases_df = frequent_phrases(
        corpus(spark, rows), replace(MINING_SETTINGS, **changes)
    )
    counts = reference_counts(rows).items()
    expected = [
        (lang, " ".join(words), len(words), n) for (lang, *words), n in counts if n >= 5
    ]
    assert to_sorted_tuples(
        phrases_df.select("lang", "phrase", "n_words", "count")
    ) == sorted(expected)
    assert len(passes) == n_passes


def test_ranking_matches_reference(spark, rows, tiny_hot_keys):
    ranked_df = rank_collocations(
        frequent_phrases(corpus(spark, rows), MINING_SETTINGS), limit=25
    )
    assert to_sorted_tuples(ranked_df.select(*RANKING_COLUMNS)) == reference_ranking(
        rows, min_count=5, limit=25
    )


def test_counts_only_candidates_and_their_negative_border(spark):
    def make_block(text):
        return PhraseBlock.of(TextBlock.of(pa.array([text])), pa.array(["en"]))

    unigram_keys, bigram_keys = make_block("a b c").keys(2)
    keys = pa.table(
        {"key": np.concatenate([unigram_keys, bigram_keys[:2]]).view(np.int64)}
    )
    bloom_filter = PhraseBloomFilter.empty(1 << 10).with_keys(
        spark.createDataFrame(keys)
    )
    block = make_block("a b c a z b. c")
    masks = block.candidates(block.keys(3), bloom_filter)
    assert [np.flatnonzero(mask).tolist() for mask in masks] == [
        [*range(7)],
        [0, 1, 2],
        [0],
        [],
    ]


def test_ranking_handles_large_counts_ties_and_subsumption_threshold(spark):
    unit = 10**17
    counts = dict.fromkeys("abc", 90 * unit) | {"a b": 50 * unit, "b c": 50 * unit + 1}
    counts["a b c"] = 40 * unit
    records = [
        ("en", phrase, len(phrase.split()), count, 7)
        for phrase, count in counts.items()
    ]
    schema = "lang string, phrase string, n_words int, count long, lang_words long"
    ranked_df = rank_collocations(spark.createDataFrame(records, schema).coalesce(1))
    assert to_sorted_tuples(ranked_df.select(*RANKING_COLUMNS)) == [
        ("en", 1, "a b c", 40 * unit, 90 * unit, 50 * unit + 1, 7, 571_428),
        ("en", 2, "b c", 50 * unit + 1, 90 * unit, 90 * unit, 7, 555_555),
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "")]])
def test_empty_corpus_returns_no_phrases(spark, rows):
    assert (
        to_sorted_tuples(
            rank_collocations(frequent_phrases(corpus(spark, rows), MINING_SETTINGS))
        )
        == []
    )
