"""User journey analytics: funnels, sessions, navigation, retention and conversion attribution."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from formtide.functions.contacts import extract_referrer_channel
from formtide.functions.responses import SUCCESS
from formtide.functions.times import to_utc_week_start
from formtide.operators.aggregates import last_per_key, with_share
from formtide.operators.attribution import (
    compute_removal_effects,
    compute_touch_attribution,
)
from formtide.operators.interactions import is_kind, is_impression
from formtide.operators.services import match_cards_to_services
from formtide.operators.sessions import sessionize
from formtide.operators.skew import SkewProfile
from formtide.operators.timeline import Timeline, previous
from formtide.operators.validation import filter_accepted_records
from formtide.plans.inputs import (
    device_or_unknown,
    read_distinct_loads,
    read_validated_requests,
    read_service_options,
    read_delivery_outcomes,
    display_language,
    with_conversion,
)
from formtide.sources.tables import (
    EVENT_ORDER,
    FIELD_EVENTS,
    PAGE_LOADS,
    QUOTE_REQUESTS,
    SERVICE_CARDS,
    UI_EVENTS,
)

CARD_PREFIX = "service-"


def quote_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page loads at each funnel stage, from service impression to delivered request.

    A stage counts only if it occurs at or after the earliest timestamp of the previous stage.
    """
    events = UI_EVENTS.read(spark, data_dir)
    card_impressions = events.where(
        is_impression() & col("item").startswith(CARD_PREFIX)
    )
    first_impressions = card_impressions.groupBy("load_id").agg(
        F.min("ts").alias("saw_at")
    )
    edits = FIELD_EVENTS.read(spark, data_dir).select("load_id", "ts")
    form_starts = (
        SkewProfile.measure(edits, ["load_id"], ["ts"])
        .join(edits.distinct(), first_impressions)
        .where(col("ts") >= col("saw_at"))
        .groupBy("load_id")
        .agg(F.min("ts").alias("touched_at"))
    )
    attempts = (
        SkewProfile.measure(
            QUOTE_REQUESTS.read(spark, data_dir), ["load_id"], ["request_id"]
        )
        .join(
            read_validated_requests(spark, data_dir, "load_id", "ts", "accepted"),
            form_starts,
        )
        .where(col("ts") >= col("touched_at"))
        .join(read_delivery_outcomes(spark, data_dir), "request_id", "left")
        .groupBy("load_id")
        .agg(
            bool_or("accepted").alias("any_accepted"),
            bool_or(col("accepted") & (col("outcome") == SUCCESS)).alias(
                "any_delivered"
            ),
        )
    )
    loads = read_distinct_loads(
        spark, data_dir, device_or_unknown(), display_language()
    )
    for stage in (first_impressions, form_starts, attempts):
        loads = loads.join(stage, "load_id", "left")
    return loads.groupBy("device", "lang").agg(
        count("*").alias("loads"),
        count("saw_at").alias("saw_service"),
        count("touched_at").alias("touched_form"),
        count("any_accepted").alias("attempted"),
        count_if("any_accepted").alias("accepted"),
        count_if("any_delivered").alias("delivered"),
    )


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's activity across the logs with a 30-minute inactivity timeout."""
    logs = [PAGE_LOADS, UI_EVENTS, FIELD_EVENTS, QUOTE_REQUESTS]
    projected_logs = (
        log.read(spark, data_dir).select(
            "user_id",
            "ts",
            lit(log.name).alias("log"),
            col(*log.identity).alias("row_id"),
        )
        for log in logs
    )
    activity = (
        reduce(DataFrame.unionByName, projected_logs)
        .dropna(subset="user_id")
        .distinct()
    )
    count_conditions = {
        "loads": col("log") == PAGE_LOADS.name,
        "interactions": col("log").isin(UI_EVENTS.name, FIELD_EVENTS.name),
        "requests": col("log") == QUOTE_REQUESTS.name,
    }
    return sessionize(activity, "user_id", count_conditions)


def card_exposure_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion from a card impression to a request for that service in the same load.

    Impressions and requests are aggregated into small per-load maps, with at most one entry per card
    or service, so loads are shuffled only once before being joined to their release's cards.
    """
    item = concat(lit(CARD_PREFIX), col("pos").cast("string")).alias("item")
    cards = match_cards_to_services(
        SERVICE_CARDS.read(spark, data_dir), read_service_options(spark, data_dir)
    )
    cards = cards.select("release_id", item, "service").dropna()
    events = UI_EVENTS.read(spark, data_dir)
    impressions = events.where(is_impression()).join(cards, "item", "left_semi")
    requests = filter_accepted_records(QUOTE_REQUESTS.read(spark, data_dir))

    def build_timestamp_map(
        df: DataFrame, key: str, ts_agg: Column, output_column: str
    ) -> DataFrame:
        entries = df.groupBy("load_id", key).agg(struct(key, ts_agg).alias("entry"))
        return entries.groupBy("load_id").agg(
            map_from_entries(collect_list("entry")).alias(output_column)
        )

    seen_at = try_element_at("first_seen", "item")
    requested_at = try_element_at("last_requested", "service")
    conversion_count = count_if(requested_at >= seen_at)
    return (
        read_distinct_loads(spark, data_dir, "release_id")
        .join(
            build_timestamp_map(impressions, "item", F.min("ts"), "first_seen"),
            "load_id",
            "left",
        )
        .join(
            build_timestamp_map(requests, "service", F.max("ts"), "last_requested"),
            "load_id",
            "left",
        )
        .join(cards, "release_id")
        .groupBy("service")
        .agg(
            count("*").alias("offered"),
            count(seen_at).alias("seen"),
            conversion_count.alias("requested_after"),
            (count(requested_at) - conversion_count).alias("requested_otherwise"),
        )
        .withColumn("conversion", try_divide("requested_after", "seen"))
    )


def navigation_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count link transitions between page sections, including the final step to a request or exit."""
    clicks = (
        UI_EVENTS.read(spark, data_dir)
        .where(is_kind("nav") & col("item").isNotNull())
        .select("load_id", *EVENT_ORDER, "item")
    )
    timeline = Timeline.of_log(clicks, ["load_id"], EVENT_ORDER).scan(
        origin=previous("item")
    )
    click_transitions = timeline.to_frame().select(
        "load_id",
        coalesce("origin", lit("(start)")).alias("from_step"),
        col("item").alias("to_step"),
    )
    terminal_transitions = with_conversion(
        last_per_key(clicks, ["load_id"], EVENT_ORDER), data_dir
    ).select(
        "load_id",
        col("item").alias("from_step"),
        when(col("converted"), "(request)").otherwise("(exit)").alias("to_step"),
    )
    transitions = (
        click_transitions.unionByName(terminal_transitions)
        .groupBy("from_step", "to_step")
        .agg(count("*").alias("transitions"), count_distinct("load_id").alias("loads"))
    )
    return with_share(
        transitions, "transitions", within="from_step", name="probability"
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative converted users for weekly cohorts of new visitors."""
    loads = read_distinct_loads(
        spark, data_dir, "user_id", to_utc_week_start("ts").alias("week")
    ).dropna()
    user_weeks = (
        with_conversion(loads, data_dir)
        .groupBy("user_id", "week")
        .agg(bool_or("converted").alias("converted"))
    )
    # Each window partition has at most one row per week, regardless of the user's event volume.
    week = col("week")
    user_window = Window.partitionBy("user_id")
    first_conversion = F.min(when(col("converted"), week)).over(user_window)
    activity = (
        user_weeks.withColumn("cohort_week", F.min(week).over(user_window))
        .withColumn("converts", week == first_conversion)
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("active_users"), count_if("converts").alias("converts"))
    )
    last_week = loads.agg(F.max(week)).scalar()
    date_spine = (
        activity.where(week == col("cohort_week"))
        .select(
            "cohort_week",
            col("active_users").alias("cohort_users"),
            last_week.alias("last"),
        )
        .select(
            "*",
            posexplode(sequence("cohort_week", "last", expr("INTERVAL 7 DAYS"))).alias(
                "week_offset", "week"
            ),
        )
    )
    cumulative_window = Window.partitionBy("cohort_week").orderBy("week_offset")
    filled = date_spine.join(activity, ["cohort_week", "week"], "left").fillna(0)
    return filled.select(
        "cohort_week",
        "week_offset",
        "cohort_users",
        "active_users",
        (col("active_users") / col("cohort_users")).alias("retention"),
        F.sum("converts").over(cumulative_window).alias("converted_users"),
    )


def referrer_attribution(
    spark: SparkSession, data_dir: str, lookback_days: int = 30
) -> DataFrame:
    """Attribute accepted requests to referrers using first-touch, last-touch and linear models."""
    requests = filter_accepted_records(QUOTE_REQUESTS.read(spark, data_dir))
    return compute_touch_attribution(
        _read_loads_with_channel(spark, data_dir),
        requests,
        timedelta(days=lookback_days),
    )


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of conversions lost by removing each referrer, using a Markov chain."""
    requests = filter_accepted_records(QUOTE_REQUESTS.read(spark, data_dir))
    return compute_removal_effects(_read_loads_with_channel(spark, data_dir), requests)


def _read_loads_with_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    channel = extract_referrer_channel(col("referrer")).alias("channel")
    return PAGE_LOADS.read(spark, data_dir).select("load_id", "user_id", "ts", channel)
