"""Find candidate groups of similar sets with the Chosen Path algorithm.

This follows Christiani, Pagh and Sivertsen (2018). A run starts with all sets in one bucket. Each
bucket samples about 1 / threshold sketch positions and, for each position, partitions its sets into
child buckets by their token there. Small buckets are searched by brute force and oversized ones
are split again, so a passage that many texts share only deepens the tree.
Runs are repeated until a pair exactly at the threshold is found with the target probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    col,
    collect_list,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from formtide.llm.buckets import agreeing_groups
from formtide.llm.shingles import SKETCH_SIZE, TOKEN_DTYPE, count_digest_matches
from formtide.llm.texts import TextBlock
from formtide.operators.skew import salted_join
from formtide.workspace import leaves_one_stage, materialize

# Tree levels per shuffle. Two tokens give 32 bits, so unrelated sets rarely collide even among
# billions. The few remaining sets share a passage and need more levels to separate.
_FIRST_LEVELS, _LATER_LEVELS = 2, 4
_PLANNED_DEPTH = _FIRST_LEVELS + _LATER_LEVELS
_N_PIVOTS = 4
_DENSE_THRESHOLD_RATIO = 0.85


@dataclass(frozen=True)
class ChosenPathConfig:
    """The similarity threshold, target ``recall`` at that threshold and small-bucket size limit."""

    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 4_096

    def __post_init__(self) -> None:
        if not (
            0.1 <= self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_limit > 1
        ):
            raise ValueError(
                "Need a threshold in [0.1, 1], a recall in (0, 1) and a limit over 1."
            )

    def least_agreement(self) -> int:
        """Return the token matches a candidate pair needs. Uses 10% of the false-negative budget."""
        return int(np.searchsorted(self._agreements().cumsum(), (1 - self.recall) / 10))

    def dense_agreement(self) -> float:
        """Return the number of token matches at which sets are too similar to split."""
        return _DENSE_THRESHOLD_RATIO * self.threshold * SKETCH_SIZE

    def runs_needed(self, depth: int) -> int:
        """Return the runs needed to stay within half the false-negative budget at tree ``depth``."""
        similarity = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        p_extra_branch, n_branches = math.modf(1 / self.threshold)
        p_found = (np.arange(SKETCH_SIZE + 1) >= self.least_agreement()).astype(float)
        for _ in range(depth):
            p_per_branch = similarity * p_found
            p_found = 1 - (1 - p_per_branch) ** n_branches * (
                1 - p_extra_branch * p_per_branch
            )
        match_pmf = self._agreements()
        target_recall = (1 + self.recall) / 2
        if match_pmf @ (p_found > 0) <= target_recall:
            raise ValueError(
                "The sketches are too short for this recall at this threshold."
            )
        return next(
            n for n in count(1) if match_pmf @ (1 - (1 - p_found) ** n) >= target_recall
        )

    def _agreements(self) -> np.ndarray:
        """Return the binomial PMF of the token match count for a pair at the threshold."""
        return reduce(
            np.convolve, [(1.0 - self.threshold, self.threshold)] * SKETCH_SIZE
        )


@leaves_one_stage
def candidate_groups(sets: DataFrame, plan: ChosenPathConfig) -> DataFrame:
    """Build candidate groups of similar sets from ``node``, ``sketch`` and ``digest`` columns.

    Each row has a ``group``, a member ``node`` and a ``leader``, the minimum node of the group
    or of its bucket. A group of n sets therefore takes n rows instead of n squared.
    """
    results = _run_repetitions(sets.select("node", "sketch"), plan)
    small_buckets = reduce(DataFrame.unionByName, (result.small for result in results))
    dense_groups = [result.dense for result in results if result.dense is not None]
    matched_groups = search_buckets(
        small_buckets.withColumnRenamed("path", "bucket"), sets, plan
    )
    return reduce(DataFrame.unionByName, dense_groups, matched_groups).distinct()


def search_buckets(
    members: DataFrame, sets: DataFrame, plan: ChosenPathConfig
) -> DataFrame:
    """Compare digests pairwise within each small bucket, and group the matching members."""
    min_matches = plan.least_agreement()
    return agreeing_groups(
        members,
        sets,
        lambda left, right: count_digest_matches(left, right) >= min_matches,
    )


class _DepthResult(NamedTuple):
    """The input sketches, small-bucket members and dense groups at one tree depth."""

    depth: int
    sketches: DataFrame
    small: DataFrame
    dense: DataFrame | None = None


def _run_repetitions(sketches: DataFrame, plan: ChosenPathConfig) -> list[_DepthResult]:
    """Run enough repetitions for the planned depth, with extra runs only for sets that exceed it."""
    results = list(
        _split_until_settled(sketches, range(plan.runs_needed(_PLANNED_DEPTH)), plan)
    )
    deep_sketches = [
        result.sketches for result in results if result.depth > _PLANNED_DEPTH
    ]
    if deep_sketches:
        rerun_sketches = materialize(deep_sketches[0].distinct())
        n_extra = 0
        while n_extra < (
            n_needed := plan.runs_needed(max(result.depth for result in results))
        ):
            results += _split_until_settled(
                rerun_sketches, range(-n_needed, -n_extra), plan
            )
            n_extra = n_needed
    return results


def _split_until_settled(
    sketches: DataFrame, runs: range, plan: ChosenPathConfig
) -> Iterator[_DepthResult]:
    """Split oversized buckets until each is small or dense.

    A dense bucket mostly holds sets so similar that splitting would only replicate them. Sets near
    its pivot stop splitting and form one group with all candidates allowed by the triangle
    inequality. A sketch is shuffled once per step, and only while its bucket is oversized.
    """
    frontier = sketches.withColumn("path", explode(lit(list(runs)).cast("array<long>")))
    for depth in count(_FIRST_LEVELS, _LATER_LEVELS):
        children = _split_buckets(frontier, min(depth, _LATER_LEVELS), plan)
        members = materialize(_drop_singleton_buckets(children.select("node", "path")))
        small_buckets = members.where(col("size") <= plan.bucket_limit)
        result = _DepthResult(depth, frontier.select("node", "sketch"), small_buckets)
        oversized_buckets = members.where(col("size") > plan.bucket_limit)
        if oversized_buckets.isEmpty():
            yield result
            return
        paths = oversized_buckets.groupBy("node").agg(
            collect_list("path").alias("paths")
        )
        sketches = materialize(sketches.select("node", "sketch").join(paths, "node"))
        exploded = sketches.select("node", "sketch", explode("paths").alias("path"))
        with_pivots = salted_join(
            exploded, _find_dense_buckets(exploded, plan), "path", "node", how="left"
        )
        n_matches = _count_sketch_matches("sketch", "pivot")
        max_distance = SKETCH_SIZE - plan.least_agreement()
        dense_groups = with_pivots.where(
            n_matches >= max(0, plan.dense_agreement() - max_distance)
        )
        yield result._replace(dense=dense_groups.select("group", "node", "leader"))
        frontier = with_pivots.where(n_matches < plan.dense_agreement())
        if frontier.isEmpty():
            return


def _split_buckets(
    members: DataFrame, levels: int, plan: ChosenPathConfig
) -> DataFrame:
    for _ in range(levels):
        uniform = pmod(xxhash64("path"), lit(1 << 20)) / (1 << 20)
        n_branches = floor(1 / plan.threshold + uniform)
        position = pmod(xxhash64("path", "branch"), lit(SKETCH_SIZE)).cast("int")
        token = substring(
            "sketch", position * TOKEN_DTYPE.itemsize + 1, TOKEN_DTYPE.itemsize
        )
        branched = members.withColumn("branch", explode(sequence(lit(1), n_branches)))
        members = branched.withColumn("path", xxhash64("path", "branch", token)).drop(
            "branch"
        )
    return members


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Add each member's bucket ``size``, and drop buckets with only one member."""
    sizes = (
        members.groupBy("path").agg(F.count("*").alias("size")).where(col("size") > 1)
    )
    return salted_join(members, materialize(sizes), "path", identity="node")


def _find_dense_buckets(
    oversized_buckets: DataFrame, plan: ChosenPathConfig
) -> DataFrame:
    """Return the buckets with high mean similarity, estimated from a few sampled members."""
    probe_cols = [f"probe_{i}" for i in range(_N_PIVOTS)]
    sampled = oversized_buckets.groupBy("path").agg(
        bit_xor(xxhash64("node")).alias("group"),
        F.min("node").alias("leader"),
        *(
            min_by("sketch", xxhash64("path", "node", lit(p))).alias(p)
            for p in probe_cols
        ),
    )
    match_counts = [
        _count_sketch_matches(*pair) for pair in combinations(probe_cols, 2)
    ]
    dense = sampled.where(
        sum(match_counts) / len(match_counts) >= plan.dense_agreement()
    )
    return materialize(
        dense.select("path", "group", "leader", col(probe_cols[0]).alias("pivot"))
    )


def _count_sketch_matches(sketch: str, pivot: str) -> Column:
    """Count the matching token positions of two sketches, or return -1 if ``pivot`` is null."""

    def to_token_matrix(sketches: pa.Array) -> np.ndarray:
        return TextBlock.of(sketches).data.view(TOKEN_DTYPE).reshape(-1, SKETCH_SIZE)

    @arrow_udf("long")
    def count_matches(sketches: pa.Array, pivots: pa.Array) -> pa.Array:
        has_pivot = pivots.is_valid().to_numpy(zero_copy_only=False)
        counts = np.full(len(sketches), -1)
        counts[has_pivot] = (
            to_token_matrix(sketches)[has_pivot] == to_token_matrix(pivots)
        ).sum(axis=1)
        return pa.array(counts)

    return count_matches(sketch, pivot)
