"""Bot detection: distinguish automated page loads from human ones."""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    lower,
    nullifzero,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from formtide.form import QUOTE_FORM
from formtide.functions.times import seconds_between
from formtide.operators.interactions import is_kind, is_scroll_sample
from formtide.operators.timeline import Timeline, previous
from formtide.plans.inputs import read_distinct_loads
from formtide.sources.tables import FIELD_EVENTS, QUOTE_REQUESTS, UI_EVENTS

ACTIVITIES = ("scrolling", "typing", "requesting")

# Targets whose ``level`` is tracked: the page (scroll position) and each text field (length).
_EVENT_TARGETS = (
    "page",
    *(rule.name for rule in QUOTE_FORM if rule.control != "select"),
)


def automated_visitor_detection(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Flag automated page loads based on event timing and interaction patterns.

    Every load gets a ``score`` from 0 to 1 and the ``reasons`` for it. Signals cover the timing
    of scrolling, typing and requests, scroll step sizes, and characters added per input event.
    None is based on volume alone, so a shared kiosk is not flagged.
    """
    email_counts = (
        QUOTE_REQUESTS.read(spark, data_dir)
        .groupBy("load_id")
        .agg(count_distinct(lower("email")).alias("addresses"))
    )
    loads = (
        read_distinct_loads(spark, data_dir, "user_id", "ts")
        .join(_compute_activity_features(spark, data_dir), "load_id", "left")
        .join(email_counts, "load_id", "left")
        .withColumn("seconds_to_request", seconds_between("ts", "requesting.began"))
    )
    signals = _bot_signals()
    weight_complements = (
        when(condition, 1 - weight).otherwise(1.0)
        for weight, condition in signals.values()
    )
    score = 1 - reduce(mul, weight_complements)
    reasons = concat_ws(
        ",", *(when(condition, name) for name, (_, condition) in signals.items())
    )
    return loads.select(
        "load_id",
        "user_id",
        zeroifnull("scrolling.events").alias("scrolls"),
        zeroifnull("typing.events").alias("field_edits"),
        zeroifnull("requesting.events").alias("requests"),
        "seconds_to_request",
        col("scrolling.step_spread").alias("scroll_step_spread"),
        col("scrolling.turns").alias("scroll_turns"),
        col("typing.mean_step").alias("characters_per_input"),
        score.alias("score"),
        (score >= threshold).alias("is_automated"),
        reasons.alias("reasons"),
    )


def _bot_signals() -> dict[str, tuple[float, Column]]:
    """Map each bot signal to its weight (the score it gives on its own) and its condition.

    Signals weighted below 0.5 also have benign causes, such as autofill or lost events, so at
    least two are needed to flag a load.
    """
    scrolling, typing, requesting = map(col, ACTIVITIES)
    email_count = col("addresses")

    def has_regular_intervals(activity: Column, min_events: int) -> Column:
        return (activity.events >= min_events) & (
            activity.gap_spread < 0.1 * activity.mean_gap
        )

    has_uniform_steps = scrolling.step_spread < 0.05 * scrolling.mean_step
    is_pasted = (typing.continuations == 0) & (typing.mean_step >= 5)
    request_span_seconds = requesting.mean_gap * (requesting.events - 1)
    return {
        "sent_without_typing": (0.4, requesting.isNotNull() & typing.isNull()),
        "sent_within_seconds": (0.35, col("seconds_to_request") < 30),
        "changing_addresses": (
            0.4,
            (email_count >= 3) & (request_span_seconds < 60 * email_count),
        ),
        "request_flood": (0.4, (requesting.events >= 6) & (requesting.mean_gap < 30)),
        "clockwork_requests": (0.6, has_regular_intervals(requesting, min_events=5)),
        "clockwork_scrolling": (0.7, has_regular_intervals(scrolling, min_events=8)),
        "clockwork_typing": (0.7, has_regular_intervals(typing, min_events=10)),
        "instant_typing": (0.45, (typing.events >= 6) & (typing.mean_gap < 0.03)),
        # A mouse wheel also scrolls in uniform steps, but a human eventually scrolls back.
        "even_scroll_steps": (0.4, (scrolling.steps >= 8) & has_uniform_steps),
        "one_way_scrolling": (0.2, (scrolling.steps >= 8) & (scrolling.turns == 0)),
        "fields_filled_at_once": (0.3, (typing.steps >= 3) & is_pasted),
    }


def _compute_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a struct per load and activity: event count, start time, and gap and step statistics.

    A step is the change in scroll position or in the length of the edited field. A turn is a step
    that reverses direction, and a continuation is a step that starts from a non-zero value.
    """
    scrolls = UI_EVENTS.read(spark, data_dir).where(is_scroll_sample())
    edits = FIELD_EVENTS.read(spark, data_dir).where(is_kind("input", "blur"))
    requests = QUOTE_REQUESTS.read(spark, data_dir).withColumnRenamed(
        "request_id", "event_id"
    )
    typed_field = when(is_kind("input"), col("field_name"))
    logs = (
        scrolls.withColumns({"track": lit("page"), "level": col("y")}),
        edits.withColumns(
            {"track": typed_field, "level": length("field_value").cast("double")}
        ),
        requests.withColumns({"track": lit(None), "level": lit(None)}),
    )
    tagged_logs = (
        log.select(
            "load_id",
            lit(activity).alias("activity"),
            "ts",
            "event_id",
            "track",
            "level",
        )
        for activity, log in zip(ACTIVITIES, logs)
    )
    events = reduce(DataFrame.unionByName, tagged_logs)
    levels = {
        target: when(col("track") == target, col("level")) for target in _EVENT_TARGETS
    }
    deltas = (
        level - zeroifnull(f"previous_{target}") for target, level in levels.items()
    )
    gap = seconds_between("previous_ts", "ts")
    step = nullifzero(coalesce(*deltas))
    features = struct(
        count("*").alias("events"),
        F.min("ts").alias("began"),
        avg(gap).alias("mean_gap"),
        stddev_pop(gap).alias("gap_spread"),
        count(step).alias("steps"),
        count_if(step != col("level")).alias("continuations"),
        avg(F.abs(step)).alias("mean_step"),
        stddev_pop(F.abs(step)).alias("step_spread"),
        count_if(step * col("previous_step") < 0).alias("turns"),
    )
    previous_levels = {
        f"previous_{target}": previous(level) for target, level in levels.items()
    }
    pivot_columns = (
        F.max(when(col("activity") == name, col("rhythm"))).alias(name)
        for name in ACTIVITIES
    )
    return (
        Timeline.of_log(events, ["load_id", "activity"], ["ts", "event_id"])
        .scan(previous_ts=previous("ts"), **previous_levels)
        .scan(previous_step=previous(step))
        .to_frame()
        .groupBy("load_id", "activity")
        .agg(features.alias("rhythm"))
        .groupBy("load_id")
        .agg(*pivot_columns)
    )
