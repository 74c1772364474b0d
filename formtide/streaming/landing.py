"""Ingest raw streams into tables exactly once, however late rows or their duplicates arrive.

Tracking every id in streaming state would make it unbounded. Duplicates share a date, so each batch
is instead deduplicated against only the matching date partitions, within its own id range. This
also makes batch replays idempotent. Small files are compacted as they accumulate, so the last batch
of a day reads about as many files as the first.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, when

from formtide.functions.times import to_utc_date
from formtide.operators.interactions import is_kind, is_scroll_sample
from formtide.operators.validation import validate_raw_requests
from formtide.sources.stores import AppendTable
from formtide.sources.tables import QUOTE_REQUESTS, UI_EVENTS
from formtide.streaming.inbox import Inbox
from formtide.streaming.jobs import Stream, StreamJob
from formtide.workspace import cached

MAX_SMALL_FILES = 16

# The known interaction event kinds and the columns that must be non-null for each.
REQUIRED_COLUMNS_BY_KIND = {
    "scroll": ("y",),
    "intersect": ("item", "visible"),
    "nav": ("item",),
    "down": ("x", "base"),
    "move": ("x",),
    "up": (),
    "leave": (),
    "submit": (),
    "settle": (),
}


def request_intake_job(
    requests: Inbox, out_dir: str, max_small_files: int = MAX_SMALL_FILES
) -> StreamJob:
    """Store incoming requests with their payload or violations, partitioned by ``accepted``."""
    table = AppendTable(
        requests.spark,
        f"{out_dir}/requests",
        f"{QUOTE_REQUESTS.schema}, violations string, payload string, "
        "accepted boolean, request_day date",
        QUOTE_REQUESTS.identity,
        partition_by=("accepted", "request_day"),
        max_small_files=max_small_files,
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            table.append(batch_df)

    validated = validate_raw_requests(requests.all_rows()).withColumn(
        "request_day", to_utc_date("ts")
    )
    return StreamJob(
        requests.spark,
        validated.writeStream.foreachBatch(write_batch),
        out_dir,
        table.read,
    )


def event_archive_job(
    events: Inbox, out_dir: str, max_small_files: int = MAX_SMALL_FILES
) -> StreamJob:
    """Archive valid events in full by day, and quarantine invalid ones with a ``reason``."""
    spark = events.spark
    key = UI_EVENTS.identity
    partition_by = ("event_day",)
    schema = f"{UI_EVENTS.schema}, event_day date"
    archive = AppendTable(
        spark,
        f"{out_dir}/archive",
        schema,
        key,
        partition_by,
        max_small_files=max_small_files,
    )
    quarantine = replace(
        archive, path=f"{out_dir}/quarantine", schema=f"{schema}, reason string"
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            archive.append(batch_df.where(batch_df.reason.isNull()))
            quarantine.append(batch_df.where(batch_df.reason.isNotNull()))

    def read_all_events() -> DataFrame:
        return archive.read().unionByName(quarantine.read(), allowMissingColumns=True)

    validated = events.all_rows().withColumns(
        {"event_day": to_utc_date("ts"), "reason": get_event_rejection_reason()}
    )
    return StreamJob(
        spark, validated.writeStream.foreachBatch(write_batch), out_dir, read_all_events
    )


def get_event_rejection_reason() -> Column:
    """Return the reason an interaction event is invalid, or null if it is valid."""
    null_checks = (
        when(is_kind(kind) & col(column).isNull(), f"missing_{column}")
        for kind, columns in REQUIRED_COLUMNS_BY_KIND.items()
        for column in columns
    )
    return coalesce(
        when(~is_kind(*REQUIRED_COLUMNS_BY_KIND), "unknown_kind"),
        *null_checks,
        when(is_kind("scroll") & ~is_scroll_sample(), "y_not_finite"),
    )


REQUEST_INTAKE = Stream(request_intake_job, [QUOTE_REQUESTS])
EVENT_ARCHIVE = Stream(event_archive_job, [UI_EVENTS])


def stream_request_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the quote request log to clean, validate, encode and store each request once."""
    ingested = REQUEST_INTAKE.replay(spark, data_dir, out_dir)
    return ingested.select("request_id", "ts", "accepted", "violations", "payload")


def stream_event_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the interaction log and count archived and quarantined events per day and kind."""
    ingested = EVENT_ARCHIVE.replay(spark, data_dir, out_dir)
    return ingested.groupBy("event_day", "kind").agg(
        count_if(isnull("reason")).alias("archived"),
        count("reason").alias("quarantined"),
    )
