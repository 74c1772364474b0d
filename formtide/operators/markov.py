"""Exact, distributed solver for absorbing Markov chains.

The fundamental matrix N holds the expected number of visits to one state starting from another.
The long tail of low-degree states is eliminated first, in batches, using joins with a bounded cost
per state. The remaining core is solved by tiled matrix inversion. Back-substitution then recovers
the entries of N for the eliminated states, but only for existing transitions (selected inversion;
see Takahashi, Fagan and Chin, 1973).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from formtide.operators.skew import salted_join
from formtide.operators.tiled_inverse import compute_expected_visits
from formtide.workspace import leaves_one_stage, materialize, replace_stage

# States per tile side. A 512 x 512 tile takes 2 MB.
TILE_STATES = 512

# Higher-degree states stay in the core: eliminating one can add in-degree * out-degree transitions.
_MAX_ELIMINATION_DEGREE = 24
# To limit the number of passes, each must eliminate at least this fraction of the states, and at
# least ``tile_states`` of them.
_MIN_ELIMINATION_FRACTION = 0.1


@leaves_one_stage
def solve_chain(
    transitions: DataFrame, goal: str, tile_states: int = TILE_STATES
) -> DataFrame:
    """Compute ``goal_chance`` and expected ``own_visits`` (including the first) per ``state``.

    ``transitions`` holds the probability (``chance``) of moving from ``source`` to ``target``. If a
    state's probabilities sum to less than 1, the remainder exits the chain. ``goal`` must have no
    outgoing transitions, and every walk must eventually terminate.
    """
    is_self_loop = col("source") == col("target")
    is_goal_entry = col("source") == goal
    elimination_passes = []
    transitions = materialize(
        _merged(
            transitions.unionByName(_add_placeholder_transitions(transitions, goal))
        )
    )
    while True:
        bypass_paths = materialize(_find_bypass_paths(transitions, goal))
        n_eliminated = bypass_paths.select("state").distinct().count()
        if n_eliminated < max(
            tile_states,
            _MIN_ELIMINATION_FRACTION * transitions.where(is_self_loop).count(),
        ):
            break
        transitions = replace_stage(
            transitions, _merged(_eliminate_states(transitions, bypass_paths))
        )
        elimination_passes.append(bypass_paths)
    visits = materialize(compute_expected_visits(transitions, tile_states))
    for bypass_paths in reversed(elimination_passes):
        visits = replace_stage(
            visits, visits.unionByName(_back_substitute(visits, bypass_paths))
        )
    return (
        visits.where(is_self_loop | is_goal_entry)
        .groupBy(col("target").alias("state"))
        .agg(
            F.max(when(is_goal_entry, col("back"))).alias("goal_chance"),
            F.max(when(is_self_loop, col("back"))).alias("own_visits"),
        )
    )


def _add_placeholder_transitions(transitions: DataFrame, goal: str) -> DataFrame:
    """Build zero-probability self-loops and transitions to and from the goal.

    These ensure that the corresponding entries of N are computed.
    """
    states = transitions.select(
        explode(array("source", "target")).alias("state")
    ).distinct()
    state, goal_state = col("state"), lit(goal)
    placeholders = (
        struct(source.alias("source"), target.alias("target"), lit(0.0).alias("chance"))
        for source, target in [
            (state, state),
            (state, goal_state),
            (goal_state, state),
            (goal_state, goal_state),
        ]
    )
    return states.select(inline(array(*placeholders)))


def _merged(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy("source", "target").agg(F.sum("chance").alias("chance"))


def _find_bypass_paths(transitions: DataFrame, goal: str) -> DataFrame:
    """Select states to eliminate and return the ``source`` to ``target`` paths through each.

    A state is selected if its degree is within the limit and is the lowest in its neighbourhood,
    with ties broken by hash. Selected states are therefore never adjacent, and high-degree states
    stay in the core.
    """
    source, target = col("source"), col("target")
    edges = transitions.where(source != target)
    adjacency = edges.unionByName(
        edges.withColumns({"source": target, "target": source})
    )
    adjacency = adjacency.select(source.alias("state"), target.alias("neighbour"))
    rank = struct(count("*").alias("steps"), xxhash64("state").alias("lot"), "state")
    ranks = (
        adjacency.where(col("state") != goal).groupBy("state").agg(rank.alias("rank"))
    )
    min_ranks = (
        salted_join(adjacency, ranks, "state", identity="neighbour")
        .select(explode(array("state", "neighbour")).alias("state"), "rank")
        .groupBy("state")
        .agg(F.min("rank").alias("best"))
    )
    loop_factors = transitions.where(source == target).select(
        source.alias("state"), (1 / (1 - col("chance"))).alias("stay")
    )
    is_low_degree = col("best.steps") <= _MAX_ELIMINATION_DEGREE
    selected = min_ranks.where(is_low_degree & (col("best.state") == col("state")))
    in_edges = edges.select(source, target.alias("state"), col("chance").alias("enter"))
    out_edges = edges.select(
        source.alias("state"), target, col("chance").alias("leave")
    )
    return (
        selected.drop("best")
        .join(loop_factors, "state")
        .join(in_edges, "state")
        .join(out_edges, "state")
    )


def _eliminate_states(transitions: DataFrame, bypass_paths: DataFrame) -> DataFrame:
    eliminated = bypass_paths.select("state").distinct()
    for endpoint in ("source", "target"):
        transitions = transitions.join(
            eliminated.withColumnRenamed("state", endpoint), endpoint, "left_anti"
        )
    path_probability = (col("enter") * col("stay") * col("leave")).alias("chance")
    return transitions.unionByName(
        bypass_paths.select("source", "target", path_probability)
    )


def _back_substitute(visits: DataFrame, bypass_paths: DataFrame) -> DataFrame:
    """Compute ``back`` for the in-edges, out-edges and self-loop of each eliminated state."""
    p_in, loop_factor, p_out, back = (
        col(name) for name in ("enter", "stay", "leave", "back")
    )
    paths_with_visits = bypass_paths.join(visits, ["source", "target"])

    def aggregate_by_edge(source: str, target: str, agg_expr: Column) -> DataFrame:
        endpoints = col(source).alias("source"), col(target).alias("target")
        return paths_with_visits.groupBy(*endpoints).agg(agg_expr.alias("back"))

    self_visits = F.max(loop_factor) + F.sum(
        loop_factor * p_out * back * p_in * loop_factor
    )
    return (
        aggregate_by_edge("source", "state", F.sum(loop_factor * p_out * back))
        .unionByName(
            aggregate_by_edge("state", "target", F.sum(back * p_in * loop_factor))
        )
        .unionByName(aggregate_by_edge("state", "state", self_visits))
    )
