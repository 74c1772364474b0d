"""Test MinHash components against brute force, and star contraction against union-find."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from formtide.llm import exact_links, homes
from formtide.llm import star_components as stars
from formtide.llm.minhash import (
    MinHashConfig,
    drop_minhash_duplicates,
    minhash_components,
)
from formtide.llm.queries import NEAR_DUPLICATE_SIMILARITY
from formtide.llm.texts import TextBlock
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    prose,
    collect_records,
)
from tests.llm.test_jaccard_join import make_numbered_text
from tests.support import to_sorted_tuples


def plain_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3)) if words}


def find_min_reachable_nodes(n_nodes, edges):
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def reference_components(texts):
    sets = list(map(plain_set, texts))
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (m, n) for (m, a), (n, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    return [
        {
            "doc_id": n,
            "n_shingles": len(sets[n]),
            "component_id": label,
            "kept": n == label,
        }
        for n, label in enumerate(find_min_reachable_nodes(len(texts), edges))
    ]


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "node long, peer long").coalesce(2)


@pytest.mark.parametrize("lengths", [[700], [0, 1, 20_000, 5, 20_000, 40_000, 9]])
def test_signatures_match_universal_hash_minima(lengths):
    texts = [make_numbered_text(n, 0, length) for n, length in enumerate(lengths)]
    config = MinHashConfig(bands=4, rows=2)
    sets = NEAR_DUPLICATE_SIMILARITY.sets_of(TextBlock.of(pa.array(texts)))
    coefficients = config.coefficients().T.tolist()
    expected = [
        [
            min((a * (x >> 32) + b) % 2**64 >> 32 for x in shingles.tolist())
            for a, b in coefficients
        ]
        for shingles in sets
    ]
    assert config.signatures(sets).tolist() == expected


def test_signature_and_band_match_rates_are_consistent_with_independent_trials():
    texts = [
        make_numbered_text(pair, start, 179) for pair in range(500) for start in (0, 20)
    ]
    config = MinHashConfig()
    signatures = config.signatures(
        NEAR_DUPLICATE_SIMILARITY.sets_of(TextBlock.of(pa.array(texts)))
    )
    is_equal = signatures[::2] == signatures[1::2]
    assert (
        is_equal.mean() == pytest.approx(0.8, abs=0.005)
        and is_equal.mean(axis=1).std() < 0.032
    )
    assert is_equal.reshape(-1, config.rows).all(axis=1).mean() == pytest.approx(
        0.8**5, abs=0.01
    )
    assert (
        0.6 * config.n_hashes < config.least_agreement(0.8) < is_equal.sum(axis=1).min()
    )
    assert (
        config.band_recall(0.8) > 1 - 2e-7
        and config.least_agreement(1.0) == config.n_hashes
    )


def test_star_components_match_union_find_with_high_degree_node(spark, tiny_hot_keys):
    rng = random.Random(0)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(120)]
    edges += [(399, neighbour) for neighbour in range(290, 399)]
    components_df = stars.star_components(
        make_edges_df(spark, [*edges, *edges, (7, 7), (5, None)])
    )
    expected = enumerate(find_min_reachable_nodes(400, edges))
    assert to_sorted_tuples(components_df) == [
        (node, label) for node, label in expected if label < node
    ]


def test_long_chain_converges_in_logarithmic_rounds(spark, monkeypatch):
    large_star, rounds = stars.large_star, []
    monkeypatch.setattr(
        stars, "large_star", lambda *args: rounds.append(1) or large_star(*args)
    )
    components_df = stars.star_components(
        make_edges_df(spark, [(n, n + 1) for n in range(-5, 59)])
    )
    assert (
        to_sorted_tuples(components_df) == [(node, -5) for node in range(-4, 60)]
        and len(rounds) <= 6
    )


def test_components_match_brute_force(spark):
    long_text = prose(0, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(prose, range(20)),
        prose(1).upper(),
        "ONE",
        "é ñ",
        "É ñ",
    ]
    texts += [
        replace_words(prose(1), 30),
        replace_words(prose(2), 9, 40, 60, 80),
        long_text,
        replace_words(long_text, 7),
    ]
    texts += [
        make_numbered_text("edge", 0, 3),
        make_numbered_text("edge", 0, 4),
        make_numbered_text("edge", 0, 6),
    ]
    texts += [
        make_numbered_text("chain", 10 * step, 100) for step in (3, 0, 5, 1, 4, 2)
    ]
    docs = documents(spark, texts, node="a", kept="b", digest="c")
    assert collect_records(
        minhash_components(docs, NEAR_DUPLICATE_SIMILARITY)
    ) == reference_components(texts)


def test_large_buckets_preserve_connectivity(spark, monkeypatch, tiny_hot_keys):
    monkeypatch.setattr(homes, "BLOCK_SETS", 16)
    template = prose("template", 100)
    texts = [f"{template} {prose(n, 4 + n % 30)}" for n in range(150)]
    texts += [replace_words(text, 120) for text in texts[25:30]] + [prose("copy")] * 60
    texts += [
        replace_words(prose("near", 100), *range(n, 100, 17 + n % 40))
        for n in range(80)
    ]
    components_df = minhash_components(
        documents(spark, texts),
        NEAR_DUPLICATE_SIMILARITY,
        MinHashConfig(bucket_limit=8),
    )
    assert collect_records(components_df) == reference_components(texts)


def test_large_cluster_connects_via_centre_and_templated_pages_are_not_compared(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_links, "_links", None)
    original = make_numbered_text("word", 0, 96)
    near_duplicates = [
        original,
        *(f"{original} {make_numbered_text(n, 0, 14)}" for n in range(2_000)),
    ]
    pages = [
        f"{make_numbered_text('menu', 0, 75)} {make_numbered_text(f'own{n}', 0, 21)}"
        for n in range(4_000)
    ]
    components_df = minhash_components(
        documents(spark, near_duplicates + pages), NEAR_DUPLICATE_SIMILARITY
    )
    assert [row["component_id"] for row in collect_records(components_df)] == [
        0
    ] * 2_001 + [*range(2_001, 6_001)]


def test_deduplication_keeps_one_row_per_component(spark):
    texts = [replace_words(prose(0), 3), *map(prose, [0, 1, 1, 2, 3]), "a", "a", "", ""]
    docs = documents(
        spark, texts, ids=[9, -4, 5, 5, 6, 6, None, None, 7, 8], row="x", node="y"
    )
    deduplicated = collect_records(drop_minhash_duplicates(docs))
    assert [row["doc_id"] for row in deduplicated] == [-4, 5, 6, 7, 8, None, None]
    assert deduplicated[0] == {"doc_id": -4, "text": prose(0), "row": "x", "node": "y"}


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert collect_records(minhash_components(documents(spark, []))) == []
    with pytest.raises(ValueError):
        MinHashConfig(bands=0)
