"""Tests for weighted shard assignment and minimal data movement when the shard tree changes."""

import hashlib
import json
import math
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col

from formtide.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.support import documents, get_query_plan, collect_records

TREE = ShardTree.balanced(regions=2, racks_per_region=2, shards_per_rack=2)
N_KEYS = 40_000


def moves(spark, old_tree, new_tree):
    """Return the fraction of keys assigned to each (old shard, new shard) pair."""
    shard_cols = old_tree.shard_of(col("id")).alias("old"), new_tree.shard_of(
        col("id")
    ).alias("new")
    rows = (
        spark.range(N_KEYS).select(*shard_cols).groupBy("old", "new").count().collect()
    )
    return {(old, new): count / N_KEYS for old, new, count in rows}


def assert_contiguous_slots(rows):
    sizes = Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


def test_key_distribution_matches_weights_in_unbalanced_tree(spark):
    weights = {7: 1, 3: 2, 5: 3, 9: 4}
    locations = [("north", "a"), ("north", "a"), ("north", "b"), ("south", "a")]
    shards = [
        Shard(n, *location, weight)
        for (n, weight), location in zip(weights.items(), locations)
    ]
    tree = ShardTree((*shards, Shard(0, "west", "a", weight=0)))
    expected = {(n, n): weight / 10 for n, weight in weights.items()}
    assert moves(spark, tree, tree) == pytest.approx(expected, abs=0.01)


def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only(spark):
    tree = TREE
    for shard_id, location in enumerate(
        [("region-0", "rack-0"), ("region-0", "new"), ("new", "a")], 8
    ):
        expanded_tree = tree.grown([Shard(shard_id, *location)])
        shares = moves(spark, tree, expanded_tree)
        moved = {
            (old, new): share for (old, new), share in shares.items() if old != new
        }
        assert {new for _, new in moved} == {shard_id}
        assert sum(moved.values()) == pytest.approx(1 / (shard_id + 1), abs=0.01)
        tree = expanded_tree


def test_reweighting_moves_rows_only_into_subtrees_with_increased_weight(spark):
    region, rack = {0, 1, 2, 3}, {0, 1}
    for old, new in moves(spark, TREE, TREE.reweighted(0, 3.0)):
        assert old == new or any(
            new in subtree and old not in subtree for subtree in (region, rack, {0})
        )


def test_slots_are_contiguous_and_depend_only_on_keys(spark):
    docs_df = documents(spark, [None] * 2_000)
    int_key_df = docs_df.withColumn("doc_id", col("doc_id").cast("int")).repartition(3)
    first, second = (
        collect_records(assign_shards(df, TREE)) for df in (docs_df, int_key_df)
    )
    assert first == second
    assert_contiguous_slots(first)


def test_handles_hot_keys_null_keys_and_column_collisions(spark):
    ids = [5] * 200 + [None] * 100 + list(range(300))
    docs_df = documents(
        spark, ["x" * 10_000] * 600, ids, shard="a", slot="b", key="c", count="d"
    )
    rows = collect_records(assign_shards(docs_df, TREE, range_rows=20))
    assert_contiguous_slots(rows)
    assert Counter(row["doc_id"] for row in rows) == Counter(ids)
    assert len({(row["doc_id"], row["shard"]) for row in rows}) == 301
    assert {(row["key"], row["count"]) for row in rows} == {("c", "d")}


def test_writes_output_partitioned_by_shard_without_python_udfs(spark, tmp_path):
    assigned_df = assign_shards(documents(spark, ["text"] * 200), TREE)
    write_shards(assigned_df, str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/shard=*"))) == 8
    assert collect_records(
        spark.read.parquet(str(tmp_path / "out"))
    ) == collect_records(assigned_df)
    plan = get_query_plan(assigned_df)
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "SinglePartition")
    )


def test_handles_empty_input_and_rejects_invalid_trees(spark):
    assert collect_records(assign_shards(documents(spark, []), TREE)) == []
    for shards in [
        (),
        (Shard(0, "a", "a", -1.0),),
        (Shard(0, "a", "a"), Shard(0, "b", "a")),
    ]:
        with pytest.raises(ValueError):
            ShardTree(shards)


def reference_shard(shards, key, depth=1):
    """Select a shard by weighted rendezvous hashing per level, using xxhash instead of Spark."""
    key_hash = xxhash.xxh64_intdigest(str(key).encode(), 42).to_bytes(8, "little")
    children = defaultdict(list)
    for shard in shards:
        children[shard.path()[:depth]].append(shard)

    def compute_score(path):
        seed = hashlib.sha256(json.dumps(path).encode()).digest()[7::-1]
        bits = xxhash.xxh64_intdigest(seed, xxhash.xxh64_intdigest(key_hash, 42)) >> 12
        return math.log((bits + 0.5) / 2**52) / sum(
            shard.weight for shard in children[path]
        )

    selected_shards = children[max(children, key=compute_score)]
    return (
        selected_shards[0].number
        if depth == 3
        else reference_shard(selected_shards, key, depth + 1)
    )


def test_shard_assignment_matches_reference(spark):
    tree = TREE.reweighted(2, 2.5).grown([Shard(8, "region-0", "rack-1", weight=0.5)])
    actual = (
        spark.range(-500, 500).select(tree.shard_of(col("id"))).toArrow()[0].to_pylist()
    )
    assert actual == [reference_shard(tree.shards, key) for key in range(-500, 500)]
