"""Cluster small buckets of sets into candidate groups by comparing their short digests."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from formtide.llm.arrays import sizes_to_offsets, get_local_indices, mix64
from formtide.llm.texts import TextBlock, iter_block_slices
from formtide.operators.graphs import label_connected_components

_MAX_MEMBERS_PER_BLOCK = 8_192

# Takes two equal-length arrays of digests (rows of uint64) and flags the pairs that may be similar.
MatchPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def agreeing_groups(
    members: DataFrame, digests: DataFrame, agree: MatchPredicate
) -> DataFrame:
    """Split each bounded-size ``bucket`` into connected components of matching digests.

    Each row has a ``group``, a member ``node`` and the group's minimum node as ``leader``. Nodes
    whose ``digest`` matches no other are dropped, and candidate pairs are never shuffled.
    """
    with_digests = members.join(digests.select("node", "digest"), "node")
    member_list = collect_list(struct("node", "digest")).alias("members")
    buckets = with_digests.groupBy("bucket").agg(member_list)
    return buckets.mapInArrow(
        partial(_cluster_buckets, agree=agree), "group long, node long, leader long"
    )


def _cluster_buckets(
    batches: Iterator[pa.RecordBatch], agree: MatchPredicate
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for block in iter_block_slices(sizes, _MAX_MEMBERS_PER_BLOCK):
            nodes, digests = batch["members"][block].flatten().flatten()
            digests = TextBlock.of(digests).data.view(np.uint64).reshape(len(nodes), -1)
            yield _components_to_groups(
                nodes.to_numpy(), _find_components(digests, sizes[block], agree)
            )


def _find_components(
    digests: np.ndarray, sizes: np.ndarray, agree: MatchPredicate
) -> np.ndarray:
    """Label connected components of matching digests, vectorised across buckets.

    Each pass compares bucket members ``lag`` positions apart, skipping pairs already connected.
    """
    positions = get_local_indices(sizes_to_offsets(sizes))
    components = np.arange(len(digests))
    for lag in range(1, sizes.max()):
        left = np.flatnonzero(
            (positions[lag:] >= lag) & (components[lag:] != components[:-lag])
        )
        if len(
            left := left[
                agree(digests.take(left, axis=0), digests.take(left + lag, axis=0))
            ]
        ):
            merged = label_connected_components(
                components[left], components[left + lag], len(digests)
            )
            components = merged[components]
    return components


def _components_to_groups(nodes: np.ndarray, components: np.ndarray) -> pa.RecordBatch:
    """Hash each component's members into a group id, for deduplication across buckets."""
    group_ids = np.zeros(len(nodes), np.uint64)
    leaders = nodes.copy()
    np.add.at(group_ids, components, mix64(~nodes.view(np.uint64)))
    np.minimum.at(leaders, components, nodes)
    columns = [group_ids.view(np.int64)[components], nodes, leaders[components]]
    groups = pa.record_batch(columns, ["group", "node", "leader"])
    return groups.filter(np.bincount(components)[components] > 1)
