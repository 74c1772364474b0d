"""Event-time joins, windows and sessions. Each row is appended once it is final.

Rows that exceed the allowed lateness are dropped, which bounds the state size.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    session_window,
    window,
)

from formtide.functions.responses import CONNECTION_ERROR, ERROR, decode_responses
from formtide.functions.times import to_micros, seconds_between
from formtide.operators.interactions import is_kind
from formtide.operators.sessions import SESSION_GAP
from formtide.operators.validation import filter_accepted_records
from formtide.sources.tables import DELIVERY_RESPONSES, QUOTE_REQUESTS, UI_EVENTS
from formtide.streaming.inbox import (
    Inbox,
    deduplicate_on_arrival,
    deduplicate_after_watermark,
)
from formtide.streaming.jobs import Stream, StreamJob, create_append_job


def delivery_matching_job(
    requests: Inbox,
    responses: Inbox,
    out_dir: str,
    timeout: timedelta = timedelta(seconds=60),
) -> StreamJob:
    """Join each accepted request to its response, or report a timeout. Either may arrive first."""
    accepted = filter_accepted_records(requests.on_time_rows()).select(
        "request_id", "ts"
    )
    outcomes = _decode_outcomes(responses).withColumnsRenamed(
        {"request_id": "reply_to", "ts": "reply_ts"}
    )
    keys_match = col("reply_to") == col("request_id")
    within_timeout = col("reply_ts").between(col("ts"), col("ts") + timeout)
    joined = deduplicate_on_arrival(accepted).join(
        deduplicate_on_arrival(outcomes), keys_match & within_timeout, "left"
    )
    results = joined.select(
        "request_id",
        coalesce("outcome", lit("timeout")).alias("outcome"),
        seconds_between("ts", "reply_ts").alias("latency_seconds"),
    )
    return create_append_job(results, out_dir)


def outcome_alerts_job(
    responses: Inbox,
    out_dir: str,
    period: str = "6 hours",
    slide: str = "1 hour",
    min_responses: int = 5,
    max_failure_rate: float = 0.5,
) -> StreamJob:
    """Count outcomes over sliding windows and set ``alert`` when the failure rate is too high."""
    outcome = col("outcome")
    window_counts = (
        deduplicate_after_watermark(_decode_outcomes(responses))
        .groupBy(window("ts", period, slide))
        .agg(
            count("*").alias("responses"),
            count_if(outcome == ERROR).alias("errors"),
            count_if(outcome == CONNECTION_ERROR).alias("connection_errors"),
        )
    )
    failure_rate = (col("errors") + col("connection_errors")) / col("responses")
    alert = (col("responses") >= min_responses) & (failure_rate > max_failure_rate)
    window_metrics = window_counts.select(
        col("window.start").alias("period_start"),
        "responses",
        "errors",
        "connection_errors",
        failure_rate.alias("failure_rate"),
        alert.alias("alert"),
    )
    return create_append_job(window_metrics, out_dir)


def visit_sessions_job(
    events: Inbox, out_dir: str, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Sessionize identified users' events, closing a session when inactivity exceeds ``gap``."""
    user_events = events.on_time_rows().where(col("user_id").isNotNull())
    sessions = (
        deduplicate_after_watermark(
            user_events.select(
                "event_id", "user_id", "ts", is_kind("submit").alias("is_submit")
            )
        )
        .groupBy("user_id", session_window("ts", f"{to_micros(gap)} microseconds"))
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("interactions"),
            count_if("is_submit").alias("submits"),
        )
    )
    return create_append_job(sessions.drop("session_window"), out_dir)


DELIVERY_MATCHING = Stream(
    delivery_matching_job, [QUOTE_REQUESTS, DELIVERY_RESPONSES], holds_back=True
)
OUTCOME_ALERTS = Stream(outcome_alerts_job, [DELIVERY_RESPONSES], holds_back=True)
VISIT_SESSIONS = Stream(visit_sessions_job, [UI_EVENTS], holds_back=True)


def stream_delivery_matching(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay and join the request and response logs, reporting requests that time out."""
    return DELIVERY_MATCHING.replay(spark, data_dir, out_dir)


def stream_outcome_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay stored responses and return failure rates and alerts over sliding six-hour windows."""
    return OUTCOME_ALERTS.replay(spark, data_dir, out_dir)


def stream_visit_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay stored UI events and return user sessions, using a 30-minute inactivity gap."""
    return VISIT_SESSIONS.replay(spark, data_dir, out_dir)


def _decode_outcomes(responses: Inbox) -> DataFrame:
    return decode_responses(responses.on_time_rows()).select(
        "request_id", "ts", "outcome"
    )
