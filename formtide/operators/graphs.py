"""Graph algorithms that traverse paths of any length in a logarithmic number of joins.

Node IDs are bigints. Each iteration is materialized to shared storage, so losing an executor costs
at most part of one iteration. Its output is released once the next one is written.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from formtide.operators.skew import SkewProfile, salted_join
from formtide.workspace import (
    leaves_one_stage,
    materialize,
    release_stages,
    replace_stage,
)

_EDGE_COLUMNS = ("node", "peer")
_BATCHES_IN_MEMORY = 200


@leaves_one_stage
def cluster_by_shared_keys(memberships: DataFrame) -> DataFrame:
    """Connect nodes that share a non-null ``key`` and return the ``cluster`` of each ``node``.

    Each node is linked only to the key's minimum node, so a key with n nodes produces n edges
    rather than n squared. Nodes that share no key are omitted.
    """
    memberships = materialize(memberships)
    representatives = (
        memberships.groupBy("key")
        .agg(F.min("node").alias("peer"), F.max("node").alias("greatest"))
        .where(F.col("peer") != F.col("greatest"))
        .drop("greatest")
    )
    return connected_components(
        salted_join(memberships, representatives, "key", identity="node")
    )


@leaves_one_stage
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has a ``peer`` with its component's minimum node as ``cluster``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every
    node into the lowest-ranked node in its neighborhood and drops self-loops, so the graph is
    expected to shrink by a constant factor. The neighborhood covers all nodes reachable through
    one task's edges, which avoids a long tail of iterations over few edges. The node mappings are
    then composed from the last iteration to the first.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        mapping = materialize(_find_best_reachable_nodes(edges, seed=len(mappings)))
        skew = SkewProfile.measure(
            edges.unionByName(_reverse_edges(edges)), ["node"], ["peer"]
        )
        half_mapped = skew.join(edges, mapping).withColumnRenamed(
            "target", "first_target"
        )
        fully_mapped = skew.join(_reverse_edges(half_mapped), mapping)
        contracted = fully_mapped.select(
            F.col("first_target").alias("node"), F.col("target").alias("peer")
        )
        edges = replace_stage(edges, _normalize_edges(contracted))
        mappings.append(mapping)
    if not mappings:
        return edges.withColumnRenamed("peer", "cluster")
    roots = reduce(_compose_mappings, reversed(mappings))
    cluster_ids = roots.groupBy("target").agg(F.min("node").alias("cluster"))
    return salted_join(roots, cluster_ids, "target", identity="node").select(
        "node", "cluster"
    )


@leaves_one_stage
def follow_chains(links: DataFrame) -> DataFrame:
    """Return every ``node`` reachable via ``target`` links from the nodes marked ``reached``.

    Links must be acyclic. Each pointer-jumping iteration doubles the hop length and prunes
    unreached nodes that have no incoming hop of the current length.
    """
    is_active = F.col("reached") & F.col("target").isNotNull()
    is_finished = F.col("reached") & F.col("target").isNull()
    links = materialize(links)
    reachable = links.where(is_finished).select("node")
    while not links.where(is_active).isEmpty():
        links = materialize(_jump_pointers(links.where(~is_finished)))
        reachable = reachable.unionByName(links.where(is_finished).select("node"))
    return reachable


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"node": F.col("peer"), "peer": F.col("node")})


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "peer").alias("node"), least("node", "peer").alias(
        "peer"
    )
    return edges.where(F.col("node") != F.col("peer")).select(*endpoints).distinct()


def _find_best_reachable_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a ``target``: the lowest-ranked node reachable within any single task."""
    ranked = edges.withColumns(
        {f"{col}_rank": xxhash64(lit(seed), col) for col in _EDGE_COLUMNS}
    )
    candidates = ranked.mapInArrow(
        _find_local_components, "node bigint, target bigint, rank bigint"
    )
    return candidates.groupBy("node").agg(min_by("target", "rank").alias("target"))


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find connected components within a partition, a bounded number of Arrow batches at a time."""
    while chunk := list(islice(batches, _BATCHES_IN_MEMORY)):
        endpoints = np.concatenate(
            [batch[col] for col in _EDGE_COLUMNS for batch in chunk]
        )
        endpoint_ranks = np.concatenate(
            [batch[f"{col}_rank"] for col in _EDGE_COLUMNS for batch in chunk]
        )
        nodes, first_indices, node_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        # Reindex nodes by rank, so a component's minimum index is its lowest-ranked node.
        rank_order = np.argsort(endpoint_ranks[first_indices])
        nodes = nodes[rank_order]
        ranks = endpoint_ranks[first_indices][rank_order]
        left, right = np.split(np.argsort(rank_order)[node_indices], 2)
        roots = label_connected_components(left, right, len(nodes))
        yield pa.record_batch(
            {"node": nodes, "target": nodes[roots], "rank": ranks[roots]}
        )


def label_connected_components(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the minimum node in its component."""
    parent = np.arange(n_nodes)
    while (parent[left] != parent[right]).any():
        left_roots = parent[left]
        right_roots = parent[right]
        np.minimum.at(
            parent,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = _with_next_hop(earlier, later)
    composed = materialize(
        joined.select("node", coalesce("onward", "target").alias("target"))
    )
    release_stages(later, earlier)
    return composed


def _jump_pointers(links: DataFrame) -> DataFrame:
    incoming = links.groupBy(F.col("target").alias("node")).agg(
        F.max("reached").alias("hit")
    )
    two_hop_links = _with_next_hop(links, links).join(incoming, "node", "left")
    return two_hop_links.where(F.col("reached") | F.col("hit").isNotNull()).select(
        "node",
        F.col("onward").alias("target"),
        (F.col("reached") | F.col("hit")).alias("reached"),
    )


def _with_next_hop(first_hops: DataFrame, second_hops: DataFrame) -> DataFrame:
    next_hops = second_hops.select(
        F.col("node").alias("target"), F.col("target").alias("onward")
    )
    return salted_join(first_hops, next_hops, "target", identity="node", how="left")
