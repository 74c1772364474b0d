"""Reconstruct scroll, drag, visibility and submit state from an interaction log.

Page state resets on every page load, so ``load_id`` is the default key. Order-dependent operators
take the output of the matching selector (such as ``select_scroll_samples``) and deduplicate it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, min_by, struct, when

from formtide.functions.times import micros_between, seconds_between
from formtide.operators.aggregates import first_per_key
from formtide.operators.timeline import (
    RunningWindow,
    Timeline,
    following,
    latest,
    previous,
    running_total,
)
from formtide.sources.tables import EVENT_ORDER

LOAD_KEY = ("load_id",)
DRAG_BOUNDARY_KINDS = ("down", "up", "leave")
POINTER_KINDS = (*DRAG_BOUNDARY_KINDS, "move")
SUBMIT_KINDS = ("submit", "settle")

# Scroll offsets in pixels above which the header is shaded and may be hidden, and the ratio of
# slider movement to pointer movement.
SHADE_THRESHOLD = 100
HIDE_THRESHOLD = 200
DRAG_GAIN = 2


def is_kind(*kinds: str) -> Column:
    """Return whether an event has one of the given kinds."""
    return col("kind").isin(*kinds)


def is_scroll_sample() -> Column:
    """Return whether an event is a scroll with a finite offset. Spark sorts NaN above infinity."""
    return is_kind("scroll") & (F.abs("y") < float("inf"))


def is_impression() -> Column:
    """Return whether an event reports a page item as visible."""
    return is_kind("intersect") & col("visible") & col("item").isNotNull()


def select_scroll_samples(events: DataFrame) -> DataFrame:
    """Select the input for ``movement_flags`` from an interaction log."""
    return events.where(is_scroll_sample()).select("event_id", "load_id", "ts", "y")


def select_pointer_events(events: DataFrame) -> DataFrame:
    """Select the input for ``assign_drag_episodes`` and ``summarize_drag_episodes``."""
    pointer_events = events.where(is_kind(*POINTER_KINDS))
    return pointer_events.select("event_id", "load_id", "ts", "kind", "x", "base")


def select_submit_events(events: DataFrame) -> DataFrame:
    """Select the input for ``suppress_in_flight`` and ``compute_submit_locks``."""
    return events.where(is_kind(*SUBMIT_KINDS)).select(
        "event_id", "load_id", "ts", "kind"
    )


def select_visibility_events(events: DataFrame) -> DataFrame:
    """Select the input for ``compute_visibility_intervals``."""
    visibility_events = events.where(is_kind("intersect")).dropna(
        subset=["item", "visible"]
    )
    return visibility_events.select("event_id", "load_id", "ts", "item", "visible")


def get_first_impressions(
    events: DataFrame,
    keys: Sequence[str] = ("user_id", "item"),
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return the first impression for each non-null key.

    In streaming mode, an earlier impression that arrives late updates the result.
    """
    columns = dict.fromkeys([*keys, *order, "load_id"])
    impressions = (
        events.where(is_impression()).dropna(subset=list(keys)).select(*columns)
    )
    return first_per_key(impressions, keys, order)


def movement_flags(
    samples: DataFrame,
    keys: Sequence[str] = LOAD_KEY,
    order: Sequence[str] = EVENT_ORDER,
    threshold: float = SHADE_THRESHOLD,
    floor: float = HIDE_THRESHOLD,
) -> DataFrame:
    """Add ``previous_y`` (initially 0), ``past_threshold`` and ``advancing`` to scroll samples.

    A sample is advancing if its offset exceeds both ``floor`` and the previous offset.
    """
    scanned = (
        Timeline.of_log(samples, keys, order).scan(previous_y=previous("y")).to_frame()
    )
    return scanned.fillna({"previous_y": 0.0}).withColumns(
        {"past_threshold": col("y") > threshold, "advancing": _is_advancing(floor)}
    )


def assign_drag_episodes(
    pointer_events: DataFrame,
    keys: Sequence[str] = LOAD_KEY,
    order: Sequence[str] = EVENT_ORDER,
    gain: int = DRAG_GAIN,
) -> DataFrame:
    """Return the move events within drags, with their ``episode`` and the slider's ``target``.

    An episode starts at a down event and ends at the next down, up or leave. The target is the
    slider's starting offset minus ``gain`` times the pointer's displacement, and is not clamped.
    """
    drag_moves = _with_drag_episodes(
        Timeline.of_log(pointer_events, keys, order), gain
    ).where(_is_drag_move())
    return drag_moves.to_frame().drop("marker")


def summarize_drag_episodes(
    pointer_events: DataFrame,
    keys: Sequence[str] = LOAD_KEY,
    order: Sequence[str] = EVENT_ORDER,
    gain: int = DRAG_GAIN,
) -> DataFrame:
    """Return each drag's start time, move count, final target, end reason and duration."""
    timeline = Timeline.of_log(pointer_events, keys, order)
    scanned = _with_drag_episodes(
        timeline, gain, successor=following(struct("kind", "ts"))
    )
    is_last = ~col("successor.kind").eqNullSafe("move")
    episodes = (
        scanned.where(is_kind("down") | _is_drag_move())
        .to_frame()
        .groupBy(*keys, "episode")
        .agg(
            F.min("ts").alias("started_at"),
            count_if(is_kind("move")).alias("moves"),
            F.max(when(is_last & is_kind("move"), col("target"))).alias("final_target"),
            F.max(when(is_last, col("successor"))).alias("ending"),
        )
    )
    end_columns = {
        "ended_by": coalesce("ending.kind", lit("open")),
        "seconds": seconds_between("started_at", "ending.ts"),
    }
    return episodes.withColumns(end_columns).drop("ending")


def suppress_in_flight(
    sends: DataFrame, keys: Sequence[str] = LOAD_KEY, order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return the submit events, each marked as ``admitted`` or ``blocked_by`` a pending submit.

    An admitted submit stays pending until the next settle event, with no timeout.
    """
    admitted = col("admitted")
    flagged_submits = (
        Timeline.of_log(sends, keys, order)
        .scan(was_pending=_was_pending())
        .where(is_kind("submit"))
        .with_columns(admitted=_is_admitted())
        .scan(pending_id=latest(when(admitted, col("event_id"))))
        .with_columns(blocked_by=when(~admitted, col("pending_id")))
    )
    return flagged_submits.to_frame().drop("was_pending", "pending_id")


def compute_submit_locks(
    sends: DataFrame, keys: Sequence[str] = LOAD_KEY, order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return one row per admitted submit, with its lock duration (null if it never settled)."""
    is_submit = is_kind("submit")
    settle_flag = (~is_submit).cast("int")
    locks = (
        Timeline.of_log(sends, keys, order)
        .scan(settles_so_far=running_total(settle_flag))
        .to_frame()
        .groupBy(*keys, (col("settles_so_far") - settle_flag).alias("lock_no"))
        .agg(
            min_by("event_id", when(is_submit, struct(*order))).alias("event_id"),
            F.min("ts").alias("locked_at"),
            seconds_between(F.min("ts"), F.max(when(~is_submit, col("ts")))).alias(
                "seconds"
            ),
            (count_if(is_submit) - 1).alias("suppressed_submits"),
        )
    )
    return locks.where(col("event_id").isNotNull()).drop("lock_no")


def compute_visibility_intervals(
    visibility_events: DataFrame,
    keys: Sequence[str] = (*LOAD_KEY, "item"),
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return one row per visibility interval, with its ``spell_no`` and duration in ``micros``.

    Items start hidden, and events that do not change visibility are ignored. An interval that is
    still open has a null duration.
    """
    intervals = (
        Timeline.of_log(visibility_events, keys, order)
        .scan(was_visible=previous("visible"))
        .where(col("visible") != col("was_visible").eqNullSafe(True))
        .scan(
            spell_no=running_total(col("visible").cast("int")),
            hidden_at=following("ts"),
        )
        .where(col("visible"))
    )
    duration = micros_between("ts", "hidden_at").alias("micros")
    return intervals.to_frame().select(*keys, "spell_no", duration)


def aggregate_interactions(events: DataFrame) -> DataFrame:
    """Aggregate scroll, drag and submit metrics per page load in a single pass over a raw log."""
    relevant_events = events.where(
        is_scroll_sample() | is_kind(*POINTER_KINDS, *SUBMIT_KINDS)
    )
    y = when(is_kind("scroll"), col("y")).alias("y")
    rows = relevant_events.select("event_id", "load_id", "ts", "kind", y)
    scanned = Timeline.of_log(rows, LOAD_KEY, EVENT_ORDER).scan(
        previous_y=previous("y"),
        marker=_last_drag_boundary(),
        was_pending=_was_pending(),
    )
    return (
        scanned.to_frame()
        .fillna({"previous_y": 0.0})
        .groupBy(*LOAD_KEY)
        .agg(
            F.max("y").alias("max_y"),
            count_if(_is_advancing(HIDE_THRESHOLD)).alias("advancing_samples"),
            count_if(_is_drag_move()).alias("drag_moves"),
            count_if(is_kind("submit") & _is_admitted()).alias("admitted_submits"),
            count_if(is_kind("submit") & ~_is_admitted()).alias("suppressed_submits"),
        )
    )


def _is_advancing(floor: float) -> Column:
    return (col("y") > floor) & (col("y") > col("previous_y"))


def _with_drag_episodes(
    timeline: Timeline, gain: int, **extra_windows: RunningWindow
) -> Timeline:
    scanned = timeline.scan(
        episode=running_total(is_kind("down").cast("int")),
        marker=_last_drag_boundary("x", "base"),
        **extra_windows
    )
    displacement = col("x").cast("bigint") - col("marker.x")
    return scanned.with_columns(target=col("marker.base") - gain * displacement)


def _last_drag_boundary(*extra_columns: str) -> RunningWindow:
    return latest(when(is_kind(*DRAG_BOUNDARY_KINDS), struct("kind", *extra_columns)))


def _is_drag_move() -> Column:
    return is_kind("move") & (col("marker.kind") == "down")


def _was_pending() -> RunningWindow:
    return previous(when(is_kind(*SUBMIT_KINDS), is_kind("submit")))


def _is_admitted() -> Column:
    return ~col("was_pending").eqNullSafe(True)
