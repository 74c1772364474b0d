"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from formtide.llm import chosen_path, copies, exact_links, homes
from formtide.llm.chosen_path import ChosenPathConfig, candidate_groups
from formtide.llm.jaccard_join import drop_near_duplicates, jaccard_join
from formtide.llm.shingles import (
    TOKEN_DTYPE,
    digest,
    count_digest_matches,
    build_shingle_sets,
    sketch,
)
from formtide.llm.texts import TextBlock
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD,
    documents,
    replace_words,
    prose,
    collect_records,
)


def plain_set(text):
    words = WORD.findall(text or "")
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def reference_similar_pairs(texts):
    sets = enumerate(map(plain_set, texts))
    pairs = (
        ((m, n), len(a & b) / len(a | b)) for (m, a), (n, b) in combinations(sets, 2)
    )
    return {pair: similarity for pair, similarity in pairs if similarity >= 0.8}


def reference_classes(texts):
    edges, labels = reference_similar_pairs(texts), list(range(len(texts)))
    for edge in edges:
        low, high = sorted(labels[n] for n in edge)
        labels = [low if label == high else label for label in labels]
    return [
        {"doc_id": n, "class_id": label, "n_links": sum(n in edge for edge in edges)}
        for n, label in enumerate(labels)
    ]


def make_numbered_text(prefix, start, n_shingles):
    return " ".join(f"{prefix}-{n}" for n in range(start, start + n_shingles + 4))


def test_shingle_set_sizes_match_reference():
    texts = [*EDGE_CASE_TEXTS, "a b c d", "a b c d e", "a a a a a a a", prose(0)]
    sets = build_shingle_sets(TextBlock.of(pa.array(texts)), 5)
    assert [len(shingles) for shingles in sets] == [
        len(plain_set(text)) for text in texts
    ]
    assert len({shingles.tobytes() for shingles in sets}) == len(
        set(map(plain_set, texts))
    )


def test_sketch_match_rate_is_consistent_with_independent_trials():
    texts = [
        make_numbered_text(pair, start, 900)
        for pair in range(200)
        for start in (0, 100)
    ]
    sketches = b"".join(
        map(sketch, build_shingle_sets(TextBlock.of(pa.array(texts)), 5))
    )
    tokens = np.frombuffer(sketches, TOKEN_DTYPE).reshape(200, 2, -1)
    match_rates = (tokens[:, 0] == tokens[:, 1]).mean(axis=1)
    assert (
        match_rates.mean() == pytest.approx(0.8, abs=0.01) and match_rates.std() < 0.042
    )
    digests = np.frombuffer(digest(sketches), np.uint64).reshape(200, 2, -1)
    nibbles = tokens % 16
    match_counts = count_digest_matches(digests[:, 0], digests[:, 1])
    assert (match_counts == (nibbles[:, 0] == nibbles[:, 1]).sum(axis=1)).all()


def test_deeper_trees_and_higher_recall_require_more_runs():
    config = ChosenPathConfig()
    assert (
        ChosenPathConfig(recall=0.9).runs_needed(6)
        < config.runs_needed(6)
        < config.runs_needed(12)
    )
    assert ChosenPathConfig(threshold=1.0).runs_needed(6) == 1


def build_candidate_groups(spark, texts, plan):
    sketches = list(map(sketch, build_shingle_sets(TextBlock.of(pa.array(texts)), 5)))
    columns = {
        "node": range(len(texts)),
        "sketch": sketches,
        "digest": list(map(digest, sketches)),
    }
    return candidate_groups(spark.createDataFrame(pa.table(columns)).coalesce(1), plan)


def count_candidate_pairs(spark, texts, plan):
    """Count the text pairs at indices (2i, 2i + 1) that share a candidate group."""
    groups_df = build_candidate_groups(spark, texts, plan)
    pair_counts_df = groups_df.groupBy(
        "group", floor(col("node") / 2).alias("pair")
    ).count()
    return pair_counts_df.where("count = 2").select("pair").distinct().count()


def test_pairs_at_threshold_meet_target_recall(spark):
    texts = [
        make_numbered_text(pair, start, 9) for pair in range(1_000) for start in (0, 1)
    ]
    assert count_candidate_pairs(spark, texts, ChosenPathConfig(recall=0.95)) >= 950


def test_deeper_splits_from_shared_passage_trigger_more_runs(spark, monkeypatch):
    split = chosen_path._split_until_settled
    batches = []
    monkeypatch.setattr(
        chosen_path,
        "_split_until_settled",
        lambda *args: batches.append(args) or split(*args),
    )
    passage = make_numbered_text("passage", 0, 45)
    texts = [
        f"{passage} {make_numbered_text(pair, 0, n)}"
        for pair in range(200)
        for n in (31, 51)
    ]
    assert (
        count_candidate_pairs(
            spark, texts, ChosenPathConfig(recall=0.95, bucket_limit=8)
        )
        >= 190
    )
    assert len(batches) > 1


def test_large_cluster_excludes_texts_sharing_only_its_footer(spark):
    footer = make_numbered_text("footer", 0, 40)
    near_duplicates = [
        f"{make_numbered_text('body', 0, 40)} {footer} {n}" for n in range(300)
    ]
    unrelated = [f"{make_numbered_text(n, 0, 100)} {footer}" for n in range(60)]
    groups_df = build_candidate_groups(
        spark, near_duplicates + unrelated, ChosenPathConfig(bucket_limit=100)
    )
    assert {row["node"] for row in collect_records(groups_df, "node")} == set(
        range(300)
    )


def test_classes_pairs_and_membership_match_brute_force(spark):
    long_text = prose(0, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(20)),
        prose(1),
        prose(1).replace(" ", "\n"),
        "one",
    ]
    texts += [
        replace_words(prose(1), 30),
        replace_words(prose(2), 9, 40, 80),
        long_text,
        replace_words(long_text, 7),
    ]
    texts += [
        f"{long_text} {prose(1, 30_000)}",
        make_numbered_text("edge", 0, 4),
        make_numbered_text("edge", 0, 5),
    ]
    texts += [
        make_numbered_text("chain", 10 * step, 100) for step in (3, 0, 5, 1, 4, 2)
    ]
    join = jaccard_join(documents(spark, texts, node="a", size="b", text_hash="c"))
    assert collect_records(join.classes()) == reference_classes(texts)
    representatives = [
        row["representative"] for row in collect_records(join.membership())
    ]
    sets = list(map(plain_set, texts))
    assert representatives == [sets.index(shingles) for shingles in sets]
    expected_pairs = [
        (*pair, j)
        for pair, j in reference_similar_pairs(texts).items()
        if set(pair) <= set(representatives)
    ]
    assert [
        tuple(row.values())
        for row in collect_records(join.pairs(), "left_id", "right_id")
    ] == expected_pairs


def test_finds_all_edges_with_large_groups_and_shared_passages(
    spark, monkeypatch, tiny_hot_keys
):
    monkeypatch.setattr(homes, "BLOCK_SETS", 16)
    monkeypatch.setattr(copies, "MAX_BROADCAST_IDS", 0)
    overlapping = [f"{prose(n, 60)} {prose('passage', 40)}" for n in range(60)]
    texts = [
        *overlapping,
        *(replace_words(text, 0) for text in overlapping[:10]),
        *[prose("copy")] * 80,
    ]
    texts += [
        replace_words(prose("near", 100), n, *[n * 7] * (n % 3 == 0)) for n in range(60)
    ]
    join = jaccard_join(documents(spark, texts), ChosenPathConfig(bucket_limit=8))
    assert collect_records(join.classes()) == reference_classes(texts)
    assert join.candidates.members.where("is_core").count() >= 30
    tile_sizes_df = (
        join.candidates.tiles(lit(True)).groupBy("low_block", "high_block").count()
    )
    assert tile_sizes_df.agg(F.max("count")).first()[0] < 50


@given(st.lists(st.sets(st.integers(0, 45), max_size=4), min_size=2, max_size=2))
def test_sets_near_same_centre_meet_similarity_threshold(diffs):
    left, right = (set(range(30)) ^ diff for diff in diffs)
    if all(
        exact_links.is_near_centre(np.array([*s]), np.arange(30), 0.8)
        for s in (left, right)
    ):
        assert len(left & right) / len(left | right) >= 0.8


def test_counts_edges_in_large_cluster_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(exact_links, "_links", None)
    texts = [f"{prose('template')} serial-{n}" for n in range(3_000)]
    classes_df = jaccard_join(
        documents(spark, texts), ChosenPathConfig(bucket_limit=500)
    ).classes()
    assert [tuple(row) for row in classes_df.drop("doc_id").distinct().collect()] == [
        (0, 2_999)
    ]


def test_edges_between_hub_and_peripheral_nodes_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(homes, "BLOCK_SETS", 16)
    texts = [f"{prose('template', 104)} {prose(n, 1 + n % 32)}" for n in range(200)]
    texts += [replace_words(text, n) for n, text in enumerate(texts[:40])] + texts[
        10:20
    ]
    join = jaccard_join(documents(spark, texts))
    assert collect_records(join.classes()) == reference_classes(texts)
    assert join.candidates.members.where("is_rim").count() > 50


def test_templated_pages_are_compared_only_with_their_near_duplicates(spark):
    tile_row_counts = []
    for n_pages in (2_000, 8_000):
        pages = [
            f"{make_numbered_text('menu', 0, 75)} {make_numbered_text(n, 0, 21)}"
            for n in range(n_pages)
        ]
        join = jaccard_join(
            documents(
                spark, [*pages, *(replace_words(page, 9) for page in pages[::50])]
            )
        )
        actual = [
            (row["class_id"], row["n_links"]) for row in collect_records(join.classes())
        ]
        expected_duplicates = [(n, 1) for n in range(0, n_pages, 50)]
        assert (
            actual
            == [(n, int(n % 50 == 0)) for n in range(n_pages)] + expected_duplicates
        )
        tile_row_counts.append(join.candidates.tiles(lit(True)).count())
        assert tile_row_counts[-1] < n_pages / 4
    assert tile_row_counts[1] <= 5 * tile_row_counts[0]


def test_deduplication_keeps_one_row_per_class(spark):
    texts = [
        replace_words(prose(0), 3),
        prose(0),
        prose(1),
        prose(1),
        prose(2),
        prose(3),
        "a",
        "a",
        None,
    ]
    docs = documents(
        spark, texts, ids=[9, -4, 5, 5, 6, 6, None, None, 7], row="x", node="y"
    )
    deduplicated = collect_records(drop_near_duplicates(docs))
    assert [row["doc_id"] for row in deduplicated] == [-4, 5, 6, 7, None, None]
    assert deduplicated[0] == {"doc_id": -4, "text": prose(0), "row": "x", "node": "y"}


def test_empty_input_returns_no_classes(spark):
    assert collect_records(jaccard_join(documents(spark, [])).classes()) == []
