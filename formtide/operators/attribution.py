"""Attribute conversions to acquisition channels."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from formtide.functions.times import to_micros
from formtide.operators.markov import solve_chain
from formtide.operators.skew import salted_join
from formtide.operators.timeline import Timeline, previous, running_total
from formtide.workspace import materialize

NO_CHANNEL = "(none)"

# Tie-break order for equal timestamps, which makes both ends of a lookback window inclusive.
_OPENS, _LOAD, _CLOSES = 0, 1, 2

# Host names can't contain a slash, so this state can't collide with a channel.
_CONVERSION_STATE = "/won"


def compute_touch_attribution(
    loads: DataFrame, requests: DataFrame, lookback: timedelta
) -> DataFrame:
    """Attribute each request to its user's page loads within ``lookback``, per ``channel``.

    Returns each channel's ``first_touch`` and ``last_touch`` request counts, and its
    ``linear_credit``, which weights all touches equally. Duplicates are counted once.

    Requests are never joined to their touches, as a kiosk can have thousands per request. Instead,
    each user's loads are indexed so a request's touches form a range. Its weight is added at the
    start of the range and subtracted at the end, and a running sum gives each load's credit.
    """
    indexed = materialize(_index_loads(loads, requests, lookback))
    is_load = col("step") == _LOAD
    ranges = (
        indexed.where(~is_load)
        .groupBy("user_id", "id")
        .agg((F.min("load_no") + 1).alias("first"), F.max("load_no").alias("last"))
        .withColumn("touches", col("last") - col("first") + 1)
    )
    touches = indexed.where(is_load).select("user_id", "load_no", "channel")
    unattributed = ranges.where(col("touches") == 0).select(
        lit(NO_CHANNEL).alias("channel"),
        lit(1).alias("begun"),
        lit(1).alias("ended"),
        lit(1.0).alias("credit"),
    )
    credited = _credit_loads(touches, ranges.where(col("touches") > 0)).unionByName(
        unattributed
    )
    return credited.groupBy("channel").agg(
        F.sum("begun").alias("first_touch"),
        F.sum("ended").alias("last_touch"),
        F.sum("credit").alias("linear_credit"),
    )


def compute_removal_effects(loads: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the relative drop in conversion probability when each ``channel`` is removed.

    A journey is a user's page loads up to and including the first that has one of ``requests``.
    The transitions of all journeys define a Markov chain.

    This chain reproduces the observed conversion rate and visits per journey. Conversions through
    a channel equal its visits times the probability of converting from it without returning, so
    the chain is solved only once for all channels.
    """
    transition_counts = materialize(_count_journey_transitions(loads, requests))
    channel_totals = transition_counts.groupBy("channel").agg(
        F.sum("steps").alias("visits"), F.sum("wins").alias("wins")
    )
    source_totals = channel_totals.select(
        col("channel").alias("source"), "visits", "wins"
    )
    edges = transition_counts.select("source", col("channel").alias("target"), "steps")
    channel_edges = salted_join(edges, source_totals, "source", identity="target")
    conversion_edges = source_totals.withColumns(
        {"target": lit(_CONVERSION_STATE), "steps": col("wins")}
    )
    transitions = channel_edges.unionByName(conversion_edges).select(
        "source", "target", (col("steps") / col("visits")).alias("chance")
    )
    solution = solve_chain(transitions, goal=_CONVERSION_STATE).withColumnRenamed(
        "state", "channel"
    )

    n_journeys = (
        transition_counts.where(col("source").isNull()).agg(F.sum("steps")).scalar()
    )
    n_conversions = transition_counts.agg(F.sum("wins")).scalar()
    channel_conversions = col("visits") * col("goal_chance") / col("own_visits")
    probabilities = channel_totals.join(solution, "channel").select(
        "channel",
        (n_conversions / n_journeys).alias("base_probability"),
        (greatest(n_conversions - channel_conversions, lit(0.0)) / n_journeys).alias(
            "removed_probability"
        ),
    )
    effect = 1 - try_divide("removed_probability", "base_probability")
    return probabilities.withColumn("removal_effect", effect)


def _index_loads(
    loads: DataFrame, requests: DataFrame, lookback: timedelta
) -> DataFrame:
    """Compute the user's running load count at each load and each lookback window boundary."""
    ts_micros = unix_micros("ts")
    bounds = array(
        struct(
            (ts_micros - to_micros(lookback)).alias("time"), lit(_OPENS).alias("step")
        ),
        struct(ts_micros.alias("time"), lit(_CLOSES).alias("step")),
    )
    boundary_events = requests.select(
        "user_id", col("request_id").alias("id"), inline(bounds)
    )
    visits = loads.where(col("user_id").isNotNull()).select(
        "user_id",
        col("load_id").alias("id"),
        ts_micros.alias("time"),
        lit(_LOAD).alias("step"),
        "channel",
    )
    events = visits.unionByName(boundary_events, allowMissingColumns=True)
    timeline = Timeline.of_log(events, ["user_id"], ["time", "step", "id"])
    indexed = timeline.scan(load_no=running_total((col("step") == _LOAD).cast("int")))
    return indexed.to_frame().drop("time")


def _credit_loads(touches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each covered load's credit and the number of ranges ``begun`` and ``ended`` at it."""
    is_start = col("begins")
    weight = 1 / col("touches")
    endpoints = ranges.withColumn("begins", explode(lit([True, False]))).select(
        "user_id",
        when(is_start, col("first")).otherwise(col("last")).alias("load_no"),
        "begins",
        "touches",
    )

    def sum_weight_if(condition: Column) -> Column:
        return F.sum(when(condition, weight).otherwise(0.0))

    per_load = (
        touches.unionByName(endpoints, allowMissingColumns=True)
        .groupBy("user_id", "load_no")
        .agg(
            F.max("channel").alias("channel"),
            count_if(is_start).alias("begun"),
            count_if(~is_start).alias("ended"),
            sum_weight_if(is_start).alias("weight_begun"),
            sum_weight_if(~is_start).alias("weight_ended"),
        )
    )
    running_totals = Timeline.of(
        per_load, ["user_id"], ["load_no"], measured_on=touches
    ).scan(
        still_open=running_total(col("begun") - col("ended")),
        weight_open=running_total(col("weight_begun") - col("weight_ended")),
    )
    credit = (col("weight_open") + col("weight_ended")).alias("credit")
    covered_loads = running_totals.where(col("still_open") + col("ended") > 0)
    return covered_loads.to_frame().select("channel", "begun", "ended", credit)


def _count_journey_transitions(loads: DataFrame, requests: DataFrame) -> DataFrame:
    """Count transitions and conversions by channel and ``source`` (null at a journey's start)."""
    visits = loads.where(col("user_id").isNotNull())
    converted_loads = requests.select("load_id").distinct().withColumn("win", lit(1))
    flagged_visits = (
        visits.distinct().join(converted_loads, "load_id", "left").fillna({"win": 0})
    )
    conversion_flag = col("win")
    journeys = (
        Timeline.of(flagged_visits, ["user_id"], ["ts", "load_id"], measured_on=visits)
        .scan(source=previous("channel"), wins_so_far=running_total(conversion_flag))
        .where(col("wins_so_far") == conversion_flag)
    )
    return (
        journeys.to_frame()
        .groupBy("source", "channel")
        .agg(count("*").alias("steps"), F.sum(conversion_flag).alias("wins"))
    )
