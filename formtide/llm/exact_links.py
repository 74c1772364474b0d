"""Verify candidate groups against their full texts without enumerating each group's pairs.

Candidates are assigned to clusters (``home``). Each large cluster gets a centre, and the sets close
enough to it form a core in which every pair is provably similar. This lets large numbers of
near-duplicates be linked and counted in linear time. Clusters are partitioned into cells: core, rim
and remaining members. Cells are split into blocks of bounded size, and when two cells share a
group, their blocks are compared in tiles (block pairs). Each pair of sets belongs to exactly one
tile, so links can be counted per tile without double counting.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from formtide.llm.arrays import dictionary_encode
from formtide.llm.copies import DistinctSets
from formtide.llm.homes import (
    PLAIN,
    RIM,
    CandidateFilter,
    assign_roles,
    count_required_blocks,
    collect_leaders_by_node,
)
from formtide.llm.shingles import SimilarityConfig
from formtide.operators.graphs import label_connected_components
from formtide.operators.skew import SkewProfile, salted_join
from formtide.workspace import (
    leaves_one_stage,
    materialize,
    release_stages,
    replace_stage,
)

_LARGE_CLUSTER_SIZE = 32
_CENTRE_SAMPLE_SIZE = 9
_COLUMNS_PER_MATMUL = 8_192
_TILE_KEY_COLUMNS = ["low_block", "high_block"]


@dataclass(frozen=True)
class Candidates:
    """Group ``members`` with their texts and cells, and cell pairs to compare (``meetings``)."""

    members: DataFrame
    meetings: DataFrame
    similarity: SimilarityConfig

    @classmethod
    def arrange(
        cls,
        corpus: DistinctSets,
        groups: DataFrame,
        similarity: SimilarityConfig,
        candidate_filter: CandidateFilter,
        only_connects: bool = False,
    ) -> Self:
        """Partition the candidate sets into cells and release the materialized ``groups``.

        With ``only_connects``, a core contains every set similar to the cluster's most central
        set. Such a core is larger and still connected, but its links can no longer be counted.
        """
        nodes = collect_leaders_by_node(groups)
        sets = replace_stage(nodes, corpus.with_texts(nodes))
        roles = assign_roles(sets, groups, similarity, candidate_filter)
        members = _assign_cells(sets.drop("leaders"), roles, similarity, only_connects)
        cell_stats = members.groupBy("cell", "is_core").agg(
            count_required_blocks(col("size")).alias("n_blocks"),
            F.sum("copies").alias("total"),
            F.min("node").alias("peer"),
        )
        core_or_large_cells = materialize(
            cell_stats.where("is_core or n_blocks > 1").drop("is_core")
        )
        members = salted_join(
            members, core_or_large_cells, "cell", identity="node", how="left"
        )
        members = members.fillna({"n_blocks": 1})
        cell_pairs = _find_cell_pairs(roles.join(members, ["node", "role"]))
        release_stages(groups, sets, roles)
        return cls(members, cell_pairs, similarity)

    def link_summaries(self) -> DataFrame:
        """Return a few rows of ``node``, ``peer`` and ``n_links`` for each linked node.

        A node's ``n_links`` values sum to the document count of the sets it is similar to. The
        node-to-peer edges have the same connected components as the full similarity graph.
        """
        cores = self.members.where("is_core")
        core_links = cores.select(
            "node", "peer", (col("total") - col("copies")).alias("n_links")
        )
        unverified_tiles = self.tiles(~col("is_core") | (col("cell") != col("partner")))
        verified_links = self._verify(
            unverified_tiles,
            _summarise_tile_links,
            "node long, peer long, n_links long",
        )
        return core_links.unionByName(verified_links)

    def pairs(self) -> DataFrame:
        """Return each similar pair once, as ``left_id``, ``right_id`` and ``jaccard``."""
        schema = "left_id long, right_id long, jaccard double"
        return self._verify(self.tiles(lit(True)), _build_pair_table, schema)

    def tiles(self, condition: Column) -> DataFrame:
        """Replicate each member's text to its tiles, for the cell pairs matching ``condition``."""
        non_rim = self.members.where(~col("is_rim"))
        same_cell = non_rim.selectExpr(
            "*", "cell as partner", "n_blocks as partner_blocks"
        )
        cross_cell = salted_join(self.members, self.meetings, "cell", identity="node")
        assignments = same_cell.unionByName(cross_cell).where(condition)
        partner_block_index = explode(sequence(lit(0), col("partner_blocks") - 1))
        block_id = xxhash64("cell", pmod(xxhash64("node"), "n_blocks"))
        partner_block_id = xxhash64("partner", "partner_block")
        return assignments.withColumn("partner_block", partner_block_index).select(
            least(block_id, partner_block_id).alias("low_block"),
            greatest(block_id, partner_block_id).alias("high_block"),
            block_id.alias("block"),
            *("node", "copies", "text"),
        )

    def _verify(
        self, tiles: DataFrame, build_result: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        similarity = self.similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            return build_result(tile, *_links(tile, similarity))

        return tiles.groupBy(_TILE_KEY_COLUMNS).applyInArrow(verify_tile, schema)


def is_near_centre(shingles: np.ndarray, centre: np.ndarray, threshold: float) -> bool:
    """Return whether a set is close enough to the centre to be similar to every other such set.

    The intersection of two sets is at least the centre minus the shingles missing from either, and
    their union is at most the centre plus the extra shingles in either. Each set may use half of
    the deviation that the threshold allows.
    """
    n_shared = len(np.intersect1d(shingles, centre, assume_unique=True))
    n_missing = len(centre) - n_shared
    n_extra = len(shingles) - n_shared
    return (len(centre) - 2 * n_missing) / (len(centre) + 2 * n_extra) >= threshold


@leaves_one_stage
def _assign_cells(
    sets: DataFrame, roles: DataFrame, similarity: SimilarityConfig, only_connects: bool
) -> DataFrame:
    """Assign a ``cell`` and the ``is_core`` and ``is_rim`` flags to each (set, role) pair."""
    cluster_id = xxhash64(F.min("leader"), col("role") == PLAIN).alias("home")
    clusters = materialize(roles.groupBy("node", "role").agg(cluster_id))
    clustered_sets = sets.join(clusters, "node")
    is_rim = col("role") == RIM
    centres = _compute_majority_centres(sets, clusters, similarity)
    if centres is None:
        members = clustered_sets.withColumn("is_core", lit(False))
    else:
        skew = SkewProfile.measure(clusters, ["home"], ["node"])
        if only_connects:
            centre_similarity = _compare_to_centre(_jaccard, similarity)
            is_core = centre_similarity >= similarity.threshold
            centres = _select_most_central_sets(
                skew.join(clustered_sets, centres), sets, centre_similarity, similarity
            )
        else:
            is_near = partial(is_near_centre, threshold=similarity.threshold)
            is_core = (_compare_to_centre(is_near, similarity) > 0) & ~is_rim
        members = (
            skew.join(clustered_sets, centres, "left")
            .withColumn("is_core", is_core)
            .drop("centre")
        )
    members = members.withColumn("is_rim", is_rim & ~col("is_core"))
    return members.withColumn("cell", xxhash64("home", "is_core", "is_rim"))


@leaves_one_stage
def _find_cell_pairs(members: DataFrame) -> DataFrame:
    """Pair each ``cell`` with every other cell that shares a group, excluding rim-to-rim pairs."""
    group_cells = materialize(
        members.select("group", "cell", "n_blocks", "is_rim").distinct()
    )
    non_rim_cells = group_cells.where(~col("is_rim")).toDF(
        "group", "host", "host_blocks", "is_host_rim"
    )
    pairs = salted_join(group_cells, non_rim_cells, "group", identity="cell").where(
        "cell != host"
    )
    forward = struct(
        "cell", col("host").alias("partner"), col("host_blocks").alias("n_blocks")
    )
    reverse = struct(
        col("host").alias("cell"), col("cell").alias("partner"), "n_blocks"
    )
    symmetric_pairs = pairs.select(inline(array(forward, reverse)))
    return symmetric_pairs.distinct().withColumnRenamed("n_blocks", "partner_blocks")


def _compute_majority_centres(
    sets: DataFrame, clusters: DataFrame, similarity: SimilarityConfig
) -> DataFrame | None:
    """Compute each large cluster's centre as the shingles found in most of a small random sample.

    Sampling prefers non-rim members. Return ``None`` if there are no large clusters.
    """

    @arrow_udf("binary")
    def select_majority_shingles(samples: pa.Array) -> pa.Array:
        pooled_shingles = (
            np.concatenate([*similarity.sets_in(texts.values)]) for texts in samples
        )
        counts = (
            np.unique(shingles, return_counts=True) for shingles in pooled_shingles
        )
        centres = (
            shingles[2 * n > _CENTRE_SAMPLE_SIZE].tobytes() for shingles, n in counts
        )
        return pa.array(centres, pa.binary())

    sort_keys = (xxhash64("node", lit(seed)) for seed in range(_CENTRE_SAMPLE_SIZE))
    sample_ids = array(
        *(min_by("node", struct(col("role") == RIM, key)) for key in sort_keys)
    )
    cluster_stats = clusters.groupBy("home").agg(
        count("*").alias("n_sets"), sample_ids.alias("drawn")
    )
    large_clusters = cluster_stats.where(col("n_sets") > _LARGE_CLUSTER_SIZE)
    sampled_nodes = materialize(
        large_clusters.select("home", explode("drawn").alias("node"))
    )
    if sampled_nodes.isEmpty():
        return None
    sampled_texts = (
        sets.join(sampled_nodes, "node")
        .groupBy("home")
        .agg(collect_list("text").alias("texts"))
    )
    return materialize(
        sampled_texts.select("home", select_majority_shingles("texts").alias("centre"))
    )


def _select_most_central_sets(
    sets_with_centres: DataFrame,
    sets: DataFrame,
    centre_similarity: Column,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Replace each cluster's centre with the shingle set of the member most similar to it."""

    @arrow_udf("binary")
    def encode_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            (shingles.tobytes() for shingles in similarity.sets_in(texts)), pa.binary()
        )

    scored = sets_with_centres.select(
        "home", "node", centre_similarity.alias("likeness")
    )
    nearest_nodes = scored.groupBy("home").agg(
        max_by("node", struct("likeness", "node")).alias("node")
    )
    nearest_sets = sets.join(nearest_nodes, "node")
    return materialize(
        nearest_sets.select("home", encode_shingles("text").alias("centre"))
    )


def _compare_to_centre(
    metric: Callable[[np.ndarray, np.ndarray], float], similarity: SimilarityConfig
) -> Column:
    """Apply ``metric`` to each row's shingle set and ``centre``. Rows without a centre score 0."""

    @arrow_udf("double")
    def compute_scores(texts: pa.Array, centres: pa.Array) -> pa.Array:
        centres = (
            np.frombuffer(centre.as_py() or b"", np.uint64) for centre in centres
        )
        pairs = zip(similarity.sets_in(texts), centres)
        return pa.array(
            [float(len(c) and metric(shingles, c)) for shingles, c in pairs],
            pa.float64(),
        )

    return compute_scores(when(col("centre").isNotNull(), col("text")), "centre")


def _jaccard(one: np.ndarray, other: np.ndarray) -> float:
    n_shared = len(np.intersect1d(one, other, assume_unique=True))
    return n_shared / (len(one) + len(other) - n_shared)


def _links(tile: pa.Table, similarity: SimilarityConfig) -> tuple[np.ndarray, ...]:
    """Return the row indices and Jaccard similarity of each unique similar pair in a tile."""
    sets = [
        shingles
        for texts in tile["text"].chunks
        for shingles in similarity.sets_in(texts)
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in _TILE_KEY_COLUMNS
    )
    n_shared = np.zeros((len(left), len(right)))
    for incidence in _iter_incidence_blocks(sets):
        n_shared += incidence[left] @ incidence[right].T
    jaccard = n_shared / (sizes[left, None] + sizes[right] - n_shared)
    is_link = jaccard >= similarity.threshold
    rows, columns = np.nonzero(
        np.triu(is_link, 1) if np.array_equal(left, right) else is_link
    )
    return left[rows], right[columns], jaccard[rows, columns]


def _iter_incidence_blocks(sets: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield column blocks of the set-by-shingle incidence matrix, for shared shingles only."""
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    codes = dictionary_encode(np.concatenate(sets))
    is_shared = np.bincount(codes)[codes] > 1
    blocks, columns = np.divmod(
        dictionary_encode(codes[is_shared]), _COLUMNS_PER_MATMUL
    )
    set_indices = set_indices[is_shared]
    for block in range(blocks.max(initial=-1) + 1):
        entries = np.flatnonzero(blocks == block)
        incidence = np.zeros((len(sets), columns[entries].max() + 1), np.float32)
        incidence[set_indices[entries], columns[entries]] = 1
        yield incidence


def _summarise_tile_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Reduce a tile's links to a count per node and an edge to its component's minimum node."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(
        n_links, np.concatenate([left, right]), copies[np.concatenate([right, left])]
    )
    peers = nodes[label_connected_components(left, right, len(nodes))]
    return pa.table({"node": nodes, "peer": peers, "n_links": n_links}).filter(
        n_links > 0
    )


def _build_pair_table(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, jaccard: np.ndarray
) -> pa.Table:
    left_ids, right_ids = np.sort(
        tile["node"].to_numpy()[np.stack([left, right])], axis=0
    )
    return pa.table({"left_id": left_ids, "right_id": right_ids, "jaccard": jaccard})
