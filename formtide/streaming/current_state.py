"""Streaming jobs that maintain the current row per key.

These run the batch aggregations in update mode. They aggregate map-side, keep one state row per
key, and have no watermark, so a row that arrives days late still corrects the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formtide.operators.field_errors import (
    LOAD_FIELD_KEY,
    select_field_edits,
    compute_final_error_state,
)
from formtide.operators.interactions import get_first_impressions
from formtide.operators.preferences import get_latest_preferences
from formtide.operators.records import assemble_records
from formtide.sources.tables import (
    FIELD_EVENTS,
    FORM_ENTRIES,
    LANGUAGE_CHANGES,
    UI_EVENTS,
)
from formtide.streaming.inbox import Inbox
from formtide.streaming.jobs import Stream, StreamJob, create_upsert_job


def latest_preference_job(changes: Inbox, out_dir: str) -> StreamJob:
    """Upsert each user's latest language preference, ignoring older changes that arrive late."""
    latest = get_latest_preferences(changes.all_rows())
    updates = latest.select(
        "user_id", "event_id", col("ts").alias("changed_at"), "lang"
    )
    return create_upsert_job(updates, ("user_id",), out_dir)


def first_sightings_job(events: Inbox, out_dir: str) -> StreamJob:
    """Upsert the first impression per user and item; an earlier one arriving late replaces it."""
    impressions = get_first_impressions(events.all_rows()).withColumnRenamed(
        "ts", "first_ts"
    )
    updates = impressions.select("user_id", "item", "event_id", "load_id", "first_ts")
    return create_upsert_job(updates, ("user_id", "item"), out_dir)


def field_error_state_job(events: Inbox, out_dir: str) -> StreamJob:
    """Upsert each form field's error state, applying late events in event-time order."""
    states = compute_final_error_state(select_field_edits(events.all_rows())).drop(
        "last_ts"
    )
    return create_upsert_job(states, LOAD_FIELD_KEY, out_dir)


def entry_assembly_job(entries: Inbox, out_dir: str) -> StreamJob:
    """Upsert one record per submission, updating it when a late entry arrives."""
    records = assemble_records(entries.all_rows()).drop("revision")
    return create_upsert_job(records, ("submission_id",), out_dir)


LATEST_PREFERENCE = Stream(latest_preference_job, [LANGUAGE_CHANGES])
FIRST_SIGHTINGS = Stream(first_sightings_job, [UI_EVENTS])
FIELD_ERROR_STATE = Stream(field_error_state_job, [FIELD_EVENTS])
ENTRY_ASSEMBLY = Stream(entry_assembly_job, [FORM_ENTRIES])


def stream_latest_preference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay stored language changes and return each user's latest preference."""
    return LATEST_PREFERENCE.replay(spark, data_dir, out_dir)


def stream_first_sightings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay stored UI events and return the first impression per user and item."""
    return FIRST_SIGHTINGS.replay(spark, data_dir, out_dir)


def stream_field_error_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay stored field edits and return each form field's latest error state."""
    return FIELD_ERROR_STATE.replay(spark, data_dir, out_dir)


def stream_entry_assembly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay stored name/value pairs and return the assembled request records."""
    return ENTRY_ASSEMBLY.replay(spark, data_dir, out_dir)
