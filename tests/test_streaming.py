"""Test streaming output between micro-batches, across restarts and after crashes."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from formtide.session import temporary_settings
from formtide.sources import stores
from formtide.sources.files import mark_committed
from formtide.sources.tables import (
    DELIVERY_RESPONSES,
    LANGUAGE_CHANGES,
    QUOTE_REQUESTS,
    UI_EVENTS,
)
from formtide.streaming.current_state import first_sightings_job, latest_preference_job
from formtide.streaming.event_time import (
    VISIT_SESSIONS,
    delivery_matching_job,
    visit_sessions_job,
)
from formtide.streaming.in_order import scroll_flags_job, submit_admission_job
from formtide.streaming.inbox import Inbox
from formtide.streaming.jobs import ROCKSDB_STATE_CONFIG, Stream, StreamJob
from formtide.streaming.landing import event_archive_job, request_intake_job
from tests.support import (
    at,
    crash,
    make_event,
    make_df,
    make_log_row,
    make_request,
    to_sorted_tuples,
    write_site,
)

HOUR, DAY = 3600, 86_400


class StreamHarness:
    """Delivers rows to a job's inboxes, and then runs the job from its checkpoint."""

    def __init__(self, spark, base_dir, job_factory, *source_tables, **options):
        self.inboxes = Stream(job_factory, source_tables).inboxes(
            spark, str(base_dir), **options
        )
        self.job = lambda: job_factory(*self.inboxes, str(base_dir / "out"))

    def __call__(self, *batches, heartbeat=None):
        for inbox, rows in zip(self.inboxes, batches, strict=True):
            inbox.deliver(make_df(inbox.spark, inbox.table, rows).coalesce(1))
            if heartbeat is not None:
                inbox.heartbeat(at(heartbeat))
        job = self.job()
        job.drain()
        return job.read()


def test_late_change_does_not_overwrite_newer_preference(spark, tmp_path):
    run_batch = StreamHarness(spark, tmp_path, latest_preference_job, LANGUAGE_CHANGES)
    assert to_sorted_tuples(run_batch([make_log_row(DAY, event_id=1, lang="en")])) == [
        (1, 1, at(DAY), "en")
    ]
    assert to_sorted_tuples(run_batch([make_log_row(0, event_id=2, lang="pt")])) == [
        (1, 1, at(DAY), "en")
    ]
    assert to_sorted_tuples(run_batch([make_log_row(DAY, event_id=3, lang=None)])) == [
        (1, 3, at(DAY), None)
    ]


def test_late_event_updates_first_impression_in_rocksdb_state(spark, tmp_path):
    run_batch = StreamHarness(spark, tmp_path, first_sightings_job, UI_EVENTS)
    with temporary_settings(spark, ROCKSDB_STATE_CONFIG):
        for event_id, second, expected_id in [(1, DAY, 1), (2, 0, 2), (3, 5, 2)]:
            impressions = run_batch(
                [
                    make_event(
                        event_id, second, "intersect", item="offer-1", visible=True
                    )
                ]
            )
            assert to_sorted_tuples(impressions.select("event_id")) == [(expected_id,)]


def test_running_job_processes_new_files(spark, tmp_path):
    inbox = Inbox(spark, QUOTE_REQUESTS, str(tmp_path / "inbox"), max_files_per_batch=1)
    valid = make_request(1)
    invalid = make_request(2, 90 * DAY, email="")
    inbox.deliver(make_df(spark, QUOTE_REQUESTS, [valid]).coalesce(1))
    job = request_intake_job(inbox, str(tmp_path))
    query = job.start()
    try:
        query.processAllAvailable()
        inbox.deliver(make_df(spark, QUOTE_REQUESTS, [invalid, valid]).coalesce(1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(job.read().select("request_id", "violations")) == [
        (1, ""),
        (2, "email:required"),
    ]
    partitions = sorted(folder.name for folder in tmp_path.glob("requests/accepted=*"))
    assert partitions == ["accepted=false", "accepted=true"]


def test_invalid_events_are_quarantined_once_with_reason(spark, tmp_path):
    rows = [
        make_event(1, 0, "up"),
        make_event(2, 0, "resize"),
        make_event(3, 0, "down", x=1),
        make_event(4, DAY, "scroll", y=float("nan")),
    ]
    run_batch = StreamHarness(spark, tmp_path, event_archive_job, UI_EVENTS)
    run_batch(rows[:3])
    assert to_sorted_tuples(run_batch(rows).select("event_id", "reason")) == [
        (1, None),
        (2, "unknown_kind"),
        (3, "missing_base"),
        (4, "y_not_finite"),
    ]


def test_samples_are_buffered_until_watermark_passes(spark, tmp_path):
    run_batch = StreamHarness(spark, tmp_path, scroll_flags_job, UI_EVENTS)
    future_event = make_event(9, 9 * DAY, "scroll", y=1, load_id=2, received_at=at(600))
    assert (
        to_sorted_tuples(run_batch([make_event(1, 600, "scroll", y=300), future_event]))
        == []
    )

    at_lateness_limit = make_event(2, 0, "scroll", y=400, received_at=at(600))
    past_lateness_limit = make_event(3, 1, "scroll", y=0, received_at=at(602))
    flags = run_batch([at_lateness_limit, past_lateness_limit], heartbeat=HOUR)
    assert to_sorted_tuples(flags.select("event_id", "previous_y")) == [
        (1, 400.0),
        (2, 0.0),
    ]

    flags = run_batch([make_event(4, 30 * DAY, "scroll", y=301)], heartbeat=31 * DAY)
    assert to_sorted_tuples(flags.select("event_id", "previous_y")) == [
        (1, 400),
        (2, 0),
        (4, 300),
        (9, 0),
    ]


def test_batch_retry_after_state_commit_is_idempotent(spark, tmp_path, monkeypatch):
    def crash_after_state_commit(session, folder):
        mark_committed(session, folder)
        if "/memory/" in folder:
            crash()

    run_batch = StreamHarness(spark, tmp_path, submit_admission_job, UI_EVENTS)
    run_batch([make_event(1, 0, "submit")], heartbeat=HOUR)
    second_batch = [
        make_event(2, DAY, "submit"),
        make_event(3, DAY, "settle"),
        make_event(4, DAY, "submit"),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(stores, "mark_committed", crash_after_state_commit)
        run_batch(second_batch, heartbeat=2 * DAY)
    decisions = run_batch([make_event(5, 3 * DAY, "submit")], heartbeat=4 * DAY)
    assert to_sorted_tuples(decisions.select("event_id", "blocked_by")) == [
        (1, None),
        (2, 1),
        (4, None),
        (5, 4),
    ]


def test_batch_reads_only_state_for_its_load_id_range(spark, tmp_path):
    next_range_id = stores.IDS_PER_RANGE
    run_batch = StreamHarness(spark, tmp_path, scroll_flags_job, UI_EVENTS)
    run_batch(
        [
            make_event(1, 0, "scroll", y=5),
            make_event(2, 0, "scroll", y=7, load_id=next_range_id),
        ],
        heartbeat=HOUR,
    )
    (unrelated_state_file,) = tmp_path.glob("out/memory/*/file=0/part-*")
    # Deliberately corrupt the file so that any attempt to read it fails.
    unrelated_state_file.write_text("not Parquet")
    flags = run_batch(
        [make_event(3, DAY, "scroll", y=9, load_id=next_range_id)], heartbeat=2 * DAY
    )
    assert to_sorted_tuples(flags.select("event_id", "previous_y")) == [
        (1, 0),
        (2, 0),
        (3, 7),
    ]


def test_replay_matches_fresh_run_after_interruption_or_new_data(
    spark, tmp_path, monkeypatch
):
    events = [make_event(day, day * DAY, "nav") for day in range(3)]
    expected = [(1, at(day * DAY), at(day * DAY), 1, 0) for day in range(3)]
    partial_site, full_site = (
        write_site(tmp_path / str(n), ui_events=events[:n]) for n in (2, 3)
    )
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StreamJob, "finish", crash)
        VISIT_SESSIONS.replay(spark, partial_site, output_dir, batches=2)
    assert (
        to_sorted_tuples(
            VISIT_SESSIONS.replay(spark, partial_site, output_dir, batches=1)
        )
        == expected[:2]
    )
    assert (
        to_sorted_tuples(VISIT_SESSIONS.replay(spark, full_site, output_dir, batches=1))
        == expected
    )

    finished_dir = f"{output_dir}/replay-000003"
    job = visit_sessions_job(
        *VISIT_SESSIONS.inboxes(spark, f"{finished_dir}/inbox"), finished_dir
    )
    for resume in (job.drain, job.start):
        with pytest.raises(ValueError, match="logs have ended"):
            resume()


def test_matches_emit_immediately_and_timeouts_emit_after_watermark(spark, tmp_path):
    def make_response(request_id, second):
        return make_log_row(
            second, request_id=request_id, http_status=200, body='{"result":"success"}'
        )

    run_batch = StreamHarness(
        spark, tmp_path, delivery_matching_job, QUOTE_REQUESTS, DELIVERY_RESPONSES
    )
    assert (
        to_sorted_tuples(
            run_batch(
                [make_request(2)], [make_response(1, 60), make_response(2, 60.000001)]
            )
        )
        == []
    )
    assert to_sorted_tuples(run_batch([make_request(1, received_at=at(600))], [])) == [
        (1, "success", 60.0)
    ]
    assert to_sorted_tuples(run_batch([], [], heartbeat=HOUR)) == [
        (1, "success", 60.0),
        (2, "timeout", None),
    ]


def test_session_is_appended_after_window_closes(spark, tmp_path):
    run_batch = StreamHarness(spark, tmp_path, visit_sessions_job, UI_EVENTS)
    assert to_sorted_tuples(run_batch([make_event(1, 0, "nav")], heartbeat=2400)) == []
    boundary_event = make_event(2, 1800, "submit", received_at=at(2400))
    sessions = run_batch([boundary_event, boundary_event, make_event(3, DAY, "nav")])
    assert to_sorted_tuples(sessions) == [(1, at(0), at(1800), 2, 1)]


def test_accepts_out_of_order_files_within_configured_tolerance(spark, tmp_path):
    run_batch = StreamHarness(
        spark, tmp_path, visit_sessions_job, UI_EVENTS, disorder=timedelta(minutes=20)
    )
    run_batch([make_event(2, 1200, "nav")])
    assert to_sorted_tuples(run_batch([make_event(1, 0, "nav")], heartbeat=DAY)) == [
        (1, at(0), at(1200), 2, 0)
    ]


def test_late_rows_are_counted_in_progress_metrics(spark, tmp_path):
    inbox = Inbox(spark, UI_EVENTS, str(tmp_path / "inbox"))
    inbox.deliver(
        make_df(
            spark,
            UI_EVENTS,
            [make_event(1, 0, "nav", received_at=at(601)), make_event(2, 0, "nav")],
        )
    )
    query = visit_sessions_job(inbox, str(tmp_path)).drain()
    assert query.recentProgress[0].observedMetrics["ui_events"].late_rows == 1
