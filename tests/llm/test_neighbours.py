"""Test vantage-point tree k-NN search against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from formtide.llm import neighbours
from formtide.llm.neighbours import build_index, search_index
from formtide.llm.vantage_tree import KnnSearch, VantagePointTree
from formtide.workspace import materialize
from tests.llm.support import get_query_plan, collect_records


def brute_force_knn(points, queries, k):
    results = []
    for query in queries:
        distances = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        nearest = [n for n in np.argsort(distances, kind="stable") if n != query][:k]
        results += [(query, n, distances[n]) for n in nearest]
    return results


def search(points, queries, k, factor, leaf_size):
    tree = VantagePointTree.build(np.arange(len(points)), points, leaf_size)
    return KnnSearch(tree, np.array(queries), points[queries], k, factor)


def make_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    )
    return spark.createDataFrame(table)


def collect_neighbours(df):
    return [
        (r["query_id"], r["vec_id"], r["score"])
        for r in collect_records(df, "query_id", "rank")
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=40),
    st.integers(1, 5),
    st.sampled_from([0.0, 1e9]),
)
def test_approximation_factor_one_is_exact_with_ties(grid, leaf_size, offset):
    points = np.array(grid) + offset
    queries = list(range(len(grid)))
    results = search(points, queries, 3, 1.0, leaf_size).found()
    assert list(zip(*results)) == brute_force_knn(points, queries, 3)


def test_larger_approximation_factor_prunes_more_within_error_bound():
    points = np.random.default_rng(0).normal(size=(4_000, 6))
    queries = list(range(50))
    exact, approximate = (
        search(points, queries, 10, factor, 16) for factor in (1.0, 2.0)
    )
    assert (
        approximate.n_compared
        < 0.7 * exact.n_compared
        < 0.5 * len(points) * len(queries)
    )
    assert (approximate.found()[2] <= 2 * exact.found()[2]).all()
    assert len(set(zip(*approximate.found())) & set(zip(*exact.found()))) >= 0.9 * 500


def test_results_from_earlier_trees_prune_later_trees():
    points = np.random.default_rng(0).normal(size=(4_000, 4))
    queries = list(range(50))
    trees = [
        VantagePointTree.build(ids, points[ids], 16)
        for ids in np.arange(4_000).reshape(4, -1)
    ]
    searches = [
        KnnSearch(tree, np.array(queries), points[queries], 10, 1.0) for tree in trees
    ]
    baseline_comparisons = sum(knn.n_compared for knn in searches)
    combined = searches[0]
    for tree in trees[1:]:
        combined.extend(tree)
    assert list(zip(*combined.found())) == brute_force_knn(points, queries, 10)
    assert combined.n_compared < 0.8 * baseline_comparisons


def test_search_across_shards_and_blocks_is_exact_without_shuffling_trees(
    spark, monkeypatch
):
    points = np.random.default_rng(1).normal(size=(300, 4)).astype(np.float32)
    points[::3] = points[0]
    embeddings_df = make_embeddings_df(spark, list(points))
    index = build_index(embeddings_df, shard_values=200, leaf_size=4)
    plans = []
    monkeypatch.setattr(
        neighbours,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    result_df = search_index(
        index, embeddings_df.where("vec_id % 10 = 0"), block_values=50
    )
    inputs = [plan.partition("MapInArrow")[2] for plan in plans if "radii" in plan]
    assert len(inputs) == 3 and all(
        "Scan" in plan and "Exchange" not in plan for plan in inputs
    )
    assert index.count() == 6
    assert collect_neighbours(result_df) == brute_force_knn(
        points.astype(float), range(0, 300, 10), 10
    )


def test_ignores_invalid_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0, -0.0], [1, None], [nan, 1], [1, -inf]]
    vectors = [[3, 4], [0, 4], [0, 4], *invalid_vectors, [1], [1, 1]]
    df = make_embeddings_df(spark, vectors, ids=[0, 1, 1, *range(3, 10), None])
    df = df.withColumns(
        {name: lit("clash") for name in ("id", "score", "rank", "part")}
    )
    assert collect_neighbours(search_index(build_index(df), df)) == [
        (0, 1, 3.0),
        (1, 0, 3.0),
    ]


def test_handles_empty_input_and_rejects_invalid_factor(spark):
    empty_df = make_embeddings_df(spark, [])
    index = build_index(empty_df)
    assert (
        collect_neighbours(search_index(index, make_embeddings_df(spark, [[1.0]])))
        == []
    )
    assert collect_neighbours(search_index(index, empty_df)) == []
    with pytest.raises(ValueError):
        search_index(index, empty_df, factor=0.5)
