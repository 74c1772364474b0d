"""Partition candidates into clusters to limit text replication during comparison.

A set's cluster (``home``) is the minimum leader of its groups, and two clusters are compared if
they share a group. Where that would replicate a text to more than a few blocks, the groups are
discarded and their members regrouped by exact prefix filtering on their rarest shingles. Large
groups then remain only where many sets are potentially similar. Every link in such a group has a
hub at one end, so its non-hub (rim) members are never compared with each other.

Links involving a hub are searched for among the ``HUB`` and ``RIM`` rows, and all other links among
the ``PLAIN`` rows. A set can have both the rim and plain roles, but no pair is checked twice.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    lit,
    when,
    xxhash64,
)

from formtide.llm.prefix_filter import rare_shingle_buckets
from formtide.llm.shingles import SimilarityConfig
from formtide.operators.skew import salted_join
from formtide.workspace import leaves_one_stage, materialize

PLAIN, HUB, RIM = "plain", "hub", "rim"
BLOCK_SETS, BLOCK_SHINGLES = 256, 500_000

_MAX_PARTNER_BLOCKS = 6

# Converts (``bucket``, ``node``) rows from size-bounded buckets into candidate groups.
CandidateFilter = Callable[[DataFrame], DataFrame]


def count_required_blocks(size: Column) -> Column:
    """Aggregate set sizes into the number of blocks needed to hold the sets."""
    return ceil(greatest(count(size) / BLOCK_SETS, F.sum(size) / BLOCK_SHINGLES))


def collect_leaders_by_node(groups: DataFrame) -> DataFrame:
    """Collect ``leaders`` per ``node``. The array is bounded: a node has one group per bucket."""
    return materialize(
        groups.groupBy("node").agg(collect_set("leader").alias("leaders"))
    )


@leaves_one_stage
def assign_roles(
    sets: DataFrame,
    groups: DataFrame,
    similarity: SimilarityConfig,
    screen: CandidateFilter,
) -> DataFrame:
    """Return rows of ``group``, ``node``, ``leader`` and ``role`` that cover all similar pairs.

    ``sets`` must provide ``size``, ``text`` and ``leaders`` for every node in ``groups``.
    """
    node_leaders = sets.select(
        "node", "size", "leaders", explode("leaders").alias("leader")
    )
    hot_leaders = materialize(_find_hot_leaders(node_leaders))
    if hot_leaders.isEmpty():
        return groups.withColumn("role", lit(PLAIN))
    # Also discard groups that overlap a hot group, as they would fragment into many tiny clusters.
    affected_leaders = salted_join(
        node_leaders, hot_leaders, "leader", identity="node"
    ).select(explode("leaders"))
    discarded_leaders = materialize(
        affected_leaders.distinct().selectExpr("col as leader", "true as is_dissolved")
    )
    flagged_groups = salted_join(
        groups, discarded_leaders, "leader", identity="node", how="left"
    )
    sets_to_regroup = sets.join(
        flagged_groups.where("is_dissolved"), "node", "left_semi"
    )
    buckets = rare_shingle_buckets(sets_to_regroup, similarity)
    is_small = col("n_sets") <= BLOCK_SETS
    retained_groups = flagged_groups.where(isnull("is_dissolved")).select(
        groups.columns
    )
    small_groups = retained_groups.unionByName(screen(buckets.where(is_small)))
    return _cluster_by_hubs(
        small_groups, buckets.where(~is_small).withColumnRenamed("bucket", "group")
    )


def _find_hot_leaders(node_leaders: DataFrame) -> DataFrame:
    """Return the leaders whose groups span many blocks or overlap many other clusters."""
    leader = col("leader")
    cluster_id = array_min("leaders")
    partners = when(leader == cluster_id, col("leaders")).otherwise(
        array(leader, cluster_id)
    )
    overlaps = node_leaders.select("leader", "size", explode(partners).alias("partner"))
    n_own_blocks = count_required_blocks(when(col("partner") == leader, col("size")))
    is_hot = n_own_blocks + approx_count_distinct("partner") - 1 > _MAX_PARTNER_BLOCKS
    return overlaps.groupBy("leader").agg(is_hot.alias("is_busy")).where("is_busy")


def _cluster_by_hubs(small_groups: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Merge large groups' hubs into a few clusters and assign rim sets to their hubs' cluster."""
    nodes = large_groups.groupBy("node").agg(
        F.min("leader").alias("home"), F.max("is_hub").alias("hub")
    )
    hubs = nodes.where("hub").drop("hub")
    groups = small_groups.withColumn("is_small", lit(True)).unionByName(
        large_groups[small_groups.columns], True
    )
    groups = materialize(groups.join(hubs, "node", "left"))
    is_hub = col("home").isNotNull()

    group_clusters = (
        groups.where(is_hub).groupBy("group").agg(F.min("home").alias("host"))
    )
    hub_and_rim_rows = salted_join(
        groups, group_clusters, "group", identity="node"
    ).select(
        xxhash64("group").alias("group"),
        "node",
        coalesce("home", "host").alias("leader"),
        when(is_hub, HUB).otherwise(RIM).alias("role"),
    )
    plain_rows = groups.where(col("is_small") & ~is_hub).select(small_groups.columns)
    return hub_and_rim_rows.unionByName(plain_rows.withColumn("role", lit(PLAIN)))
