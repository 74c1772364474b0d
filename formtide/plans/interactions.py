"""Interaction metrics within a page load: scrolls, impressions, drags, field edits and submits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from formtide.form import FIELDS
from formtide.functions.times import to_utc_date
from formtide.operators.aggregates import (
    with_cumulative_weights,
    last_per_key,
    percentile,
)
from formtide.operators.field_errors import (
    LOAD_FIELD_KEY,
    compute_error_intervals,
    select_field_edits,
    compute_field_error_state,
    compute_final_error_state,
)
from formtide.operators.interactions import (
    assign_drag_episodes,
    summarize_drag_episodes,
    get_first_impressions,
    aggregate_interactions,
    is_impression,
    movement_flags,
    select_pointer_events,
    select_scroll_samples,
    select_submit_events,
    compute_submit_locks,
    suppress_in_flight,
    select_visibility_events,
    compute_visibility_intervals,
)
from formtide.operators.timeline import Timeline
from formtide.plans.inputs import (
    device_or_unknown,
    read_distinct_loads,
    read_validated_requests,
)
from formtide.sources.stores import VersionedTable
from formtide.sources.tables import EVENT_ORDER, FIELD_EVENTS, QUOTE_REQUESTS, UI_EVENTS
from formtide.workspace import materialize, new_workspace_path

SCROLL_DEPTHS_PX = range(0, 10_001, 500)
LOAD_COUNTS = (
    "advancing_samples",
    "items_seen",
    "drag_moves",
    "admitted_submits",
    "suppressed_submits",
    "fields_in_error",
    "requests",
    "accepted_requests",
)
LOAD_SUMMARY_SCHEMA = "load_id bigint, load_day date, max_y double, " + ", ".join(
    f"{name} bigint" for name in LOAD_COUNTS
)


def first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first impression for each user and page item."""
    first_impressions = get_first_impressions(UI_EVENTS.read(spark, data_dir))
    return first_impressions.select(
        "user_id", "item", "event_id", "load_id", col("ts").alias("first_ts")
    )


def scroll_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every scroll sample for depth and direction, as the page does to style its header."""
    return movement_flags(select_scroll_samples(UI_EVENTS.read(spark, data_dir))).drop(
        "ts"
    )


def drag_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pointer events into drag episodes and return each move's target slider position."""
    moves = assign_drag_episodes(select_pointer_events(UI_EVENTS.read(spark, data_dir)))
    return moves.select("event_id", "load_id", "episode", "target")


def drag_episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each slider drag with its duration, final position and end reason."""
    return summarize_drag_episodes(
        select_pointer_events(UI_EVENTS.read(spark, data_dir))
    )


def submit_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each submit event as either admitted or suppressed by an in-flight request."""
    submits = suppress_in_flight(select_submit_events(UI_EVENTS.read(spark, data_dir)))
    return submits.select("event_id", "load_id", "admitted", "blocked_by")


def send_lock_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each submit button lock with its duration and the submits it suppressed."""
    return compute_submit_locks(select_submit_events(UI_EVENTS.read(spark, data_dir)))


def item_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view counts and dwell time for each page item, including the exact median."""
    interval_count = col("spells")
    micros = col("micros")
    counts_by_duration = (
        compute_visibility_intervals(
            select_visibility_events(UI_EVENTS.read(spark, data_dir))
        )
        .groupBy("item", "micros")
        .agg(count("*").alias("spells"), count_if(col("spell_no") == 1).alias("loads"))
    )
    histogram = Timeline.of(materialize(counts_by_duration), ["item"], ["micros"])
    return (
        with_cumulative_weights(histogram, weight="spells")
        .groupBy("item")
        .agg(
            F.sum("loads").alias("loads"),
            F.sum(interval_count).alias("spells"),
            zeroifnull(F.sum(when(micros.isNull(), interval_count))).alias(
                "open_spells"
            ),
            zeroifnull(F.sum(micros.cast("decimal(19)") * interval_count) / 1e6).alias(
                "total_seconds"
            ),
            (percentile("micros", 50) / 1e6).alias("median_seconds"),
        )
    )


def scroll_depth_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of page loads that reach each scroll depth, per device."""
    samples = select_scroll_samples(UI_EVENTS.read(spark, data_dir))
    max_depths = samples.groupBy("load_id").agg(F.max("y").alias("max_y"))
    depth = greatest("max_y", lit(0.0))
    reach_counts = (
        struct(lit(px).alias("depth_px"), count_if(depth >= px).alias("reached"))
        for px in SCROLL_DEPTHS_PX
    )
    return (
        read_distinct_loads(spark, data_dir, device_or_unknown())
        .join(max_depths, "load_id", "left")
        .groupBy("device")
        .agg(count("*").alias("loads"), array(*reach_counts).alias("reach"))
        .select("device", "loads", inline("reach"))
        .select("device", "depth_px", "loads", "reached")
        .withColumn("share", col("reached") / col("loads"))
    )


def field_validation_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay inline validation over input and blur events and return the field state after each."""
    states = compute_field_error_state(
        select_field_edits(FIELD_EVENTS.read(spark, data_dir))
    )
    return states.select(
        "event_id", "load_id", "field_name", "checked", "error_code", "in_error"
    )


def field_error_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate error intervals by field and error code, with fix counts and mean time to fix."""
    error_intervals = compute_error_intervals(
        select_field_edits(FIELD_EVENTS.read(spark, data_dir))
    )
    return error_intervals.groupBy("field_name", "error_code").agg(
        count("*").alias("spells"),
        count("fixed_by").alias("fixed_spells"),
        count_if(col("fixed_by") == "input").alias("fixed_by_typing"),
        (avg("micros") / 1e6).alias("mean_seconds"),
    )


def hidden_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields that were left invalid with no visible error message.

    The page shows one message at a time, and validating any field clears the previous message. At
    the end of a load, an invalid field shows its message only if it was the last field validated.
    """
    states = compute_field_error_state(
        select_field_edits(FIELD_EVENTS.read(spark, data_dir))
    )
    validations = states.where("checked").select(
        *LOAD_FIELD_KEY, *EVENT_ORDER, "error_code"
    )
    # Each window partition has at most one row per form field, regardless of event volume.
    sort_key = struct(*EVENT_ORDER)
    load_window = Window.partitionBy("load_id")
    return (
        last_per_key(validations, LOAD_FIELD_KEY, EVENT_ORDER)
        .withColumn("is_hidden", sort_key < F.max(sort_key).over(load_window))
        .where(col("error_code").isNotNull())
        .groupBy("field_name", "error_code")
        .agg(count("*").alias("loads"), count_if("is_hidden").alias("hidden"))
        .withColumn("hidden_share", col("hidden") / col("loads"))
    )


def form_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the form abandonment rate by last edited field and unresolved errors."""
    invalid_fields = (
        F.max(when(col("in_error") & (col("field_name") == name), name))
        for name in FIELDS
    )
    form_states = (
        compute_final_error_state(
            select_field_edits(FIELD_EVENTS.read(spark, data_dir))
        )
        .groupBy("load_id")
        .agg(
            max_by("field_name", struct("last_ts", "last_event_id")).alias(
                "last_field"
            ),
            concat_ws(",", *invalid_fields).alias("open_errors"),
        )
    )
    attempted = QUOTE_REQUESTS.read(spark, data_dir).select("load_id").distinct()
    return (
        form_states.join(
            attempted.withColumn("attempted", lit(True)), "load_id", "left"
        )
        .groupBy("last_field", "open_errors")
        .agg(
            count("*").alias("loads"), count_if(isnull("attempted")).alias("abandoned")
        )
        .withColumn("abandon_rate", col("abandoned") / col("loads"))
    )


def page_load_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a fact table of page loads and their activity metrics, partitioned by day.

    Each log is pre-aggregated to one row per load, so high-volume loads do not skew the joins.
    """
    events = UI_EVENTS.read(spark, data_dir)
    impressions = events.where(is_impression())
    field_states = compute_final_error_state(
        select_field_edits(FIELD_EVENTS.read(spark, data_dir))
    )
    requests = read_validated_requests(spark, data_dir, "load_id", "accepted")
    load_aggregates = [
        aggregate_interactions(events),
        impressions.groupBy("load_id").agg(count_distinct("item").alias("items_seen")),
        field_states.groupBy("load_id").agg(
            count_if("in_error").alias("fields_in_error")
        ),
        requests.groupBy("load_id").agg(
            count("*").alias("requests"),
            count_if("accepted").alias("accepted_requests"),
        ),
    ]
    facts = read_distinct_loads(spark, data_dir, to_utc_date("ts").alias("load_day"))
    for aggregate in load_aggregates:
        facts = facts.join(aggregate, "load_id", "left")

    out_dir = out_dir or new_workspace_path(spark, "load-summary")
    table = VersionedTable(spark, f"{out_dir}/page_load_summary", LOAD_SUMMARY_SCHEMA)
    table.replace(facts.fillna(0, LOAD_COUNTS), partition_by=("load_day",))
    return table.read()
