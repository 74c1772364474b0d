"""Daily report of requests, deliveries and verdicts with full revision history.

Late-arriving data and revised verdicts change the counts for past days. Each run incrementally
processes the days since the previous run and applies the resulting deltas to the report lines.
Deltas are computed from a per-request state table, partitioned by ID range.
"""

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from formtide.functions.responses import SUCCESS, decode_responses
from formtide.functions.times import to_period_index, to_utc_date
from formtide.operators.aggregates import last_per_key
from formtide.operators.timeline import Timeline, latest, previous, running_total
from formtide.operators.validation import filter_accepted_records
from formtide.sources.stores import VersionedTable, id_range
from formtide.sources.tables import DELIVERY_RESPONSES, LEAD_REVIEWS, QUOTE_REQUESTS
from formtide.workspace import materialize, new_workspace_path, release_stages

VERDICTS = ("won", "lost", "spam")
COUNTS = ("requests", "delivered", *VERDICTS)

_DAY = timedelta(days=1)
_FIRST_DAY = date(1970, 1, 1)
_REPORT_LINE_KEY = ["request_day", "service"]
_REVISIONS_SCHEMA = (
    "request_day date, service string, known_day date, revision int, "
    + ", ".join(f"{name} bigint" for name in COUNTS)
)
# Per-request state. The review is a struct so that a null verdict overwrites an earlier one.
_REQUEST_STATE_COLUMNS = ("line", "is_delivered", "review")
_REQUEST_STATE_SCHEMA = (
    "request_id bigint, line struct<request_day: date, service: string>, "
    "is_delivered boolean, review struct<verdict: string>"
)


def lead_report_revisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_day: date | None = None,
    backfill_runs: int = 3,
) -> DataFrame:
    """Incrementally update the daily report of requests and verdicts, and return its history.

    Each line (request day and service) gets a revision for every ``known_day`` that changes it.
    Each UTC day is loaded only once, so ``last_day`` must have ended. If it is omitted, the logs
    are assumed complete and are loaded in ``backfill_runs`` successive runs.
    """
    out_dir = out_dir or new_workspace_path(spark, "lead-report")
    logs = [
        QUOTE_REQUESTS.read(spark, data_dir),
        DELIVERY_RESPONSES.read(spark, data_dir),
        LEAD_REVIEWS.read(spark, data_dir).withColumnRenamed(
            "reviewed_at", "received_at"
        ),
    ]
    for cutoff_day in (
        [(last_day - _FIRST_DAY).days]
        if last_day
        else _compute_cutoff_days(logs, backfill_runs)
    ):
        _load_until(logs, out_dir, cutoff_day)
    return read_report_history(spark, out_dir)


def read_report_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all revisions of each report line, flagging the latest with ``is_current``."""
    runs_table, _, revisions_table = _open_tables(spark, out_dir)
    is_current = col("revision") == F.max("revision").over(
        Window.partitionBy(*_REPORT_LINE_KEY)
    )
    return revisions_table.read(before=runs_table.next_version()).select(
        *_REPORT_LINE_KEY,
        "known_day",
        "revision",
        is_current.alias("is_current"),
        *COUNTS,
    )


def _open_tables(spark: SparkSession, out_dir: str) -> tuple[VersionedTable, ...]:
    """Open the runs, request state and revisions tables. Writing the runs table commits a run."""
    id_partition = id_range("request_id")
    return (
        VersionedTable(spark, f"{out_dir}/runs", "last_day bigint"),
        VersionedTable(
            spark,
            f"{out_dir}/standings",
            _REQUEST_STATE_SCHEMA,
            ("request_id",),
            id_partition,
        ),
        VersionedTable(spark, f"{out_dir}/revisions", _REVISIONS_SCHEMA),
    )


def _compute_cutoff_days(logs: list[DataFrame], n_runs: int) -> list[int]:
    """Split the logs' date range evenly across runs and return each run's last epoch day."""
    days = reduce(
        DataFrame.union, (log.select(_day_number().alias("day")) for log in logs)
    )
    min_day, max_day = days.agg(F.min("day"), F.max("day")).first()
    return (
        []
        if max_day is None
        else [min_day + (max_day - min_day) * n // n_runs for n in range(1, n_runs + 1)]
    )


def _load_until(logs: list[DataFrame], out_dir: str, last_day: int) -> None:
    spark = logs[0].sparkSession
    runs_table, state_table, revisions_table = _open_tables(spark, out_dir)
    version = runs_table.next_version()
    last_run = runs_table.read().first()
    if last_run and last_run.last_day >= last_day:
        return
    is_in_batch = col("received_at") < _end_of_day(last_day)
    if last_run:
        is_in_batch &= col("received_at") >= _end_of_day(last_run.last_day)

    updates = materialize(
        _aggregate_daily_updates(*(log.where(is_in_batch) for log in logs))
    )
    previous_state = state_table.read(before=version, near=updates).join(
        updates, "request_id", "left_semi"
    )
    transitions = materialize(
        _compute_state_transitions(
            updates.unionByName(previous_state, allowMissingColumns=True)
        )
    )
    state_table.upsert(
        last_per_key(transitions, ["request_id"], ["known_day"]), version
    )
    revisions_table.upsert(
        _build_revisions(
            revisions_table.read(before=version), _compute_daily_deltas(transitions)
        ),
        version,
    )
    runs_table.replace(
        spark.range(last_day, last_day + 1, numPartitions=1).toDF("last_day")
    )
    release_stages(updates, transitions)


def _day_number() -> Column:
    return to_period_index("received_at", _DAY)


def _end_of_day(epoch_day: int) -> Column:
    return timestamp_seconds(lit((epoch_day + 1) * int(_DAY.total_seconds())))


def _aggregate_daily_updates(
    requests: DataFrame, responses: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate requests, deliveries and reviews into one row per request and arrival day."""
    key_columns = ["request_id", to_utc_date("received_at").alias("known_day")]
    line_key = struct(to_utc_date("ts").alias("request_day"), "service")
    deliveries = decode_responses(responses).where(col("outcome") == SUCCESS)
    review_columns = struct("verdict").alias("review"), struct(
        "received_at", "review_id"
    ).alias("at")
    events = (
        filter_accepted_records(requests)
        .select(*key_columns, line_key.alias("line"))
        .unionByName(
            deliveries.select(*key_columns, lit(True).alias("is_delivered")), True
        )
        .unionByName(reviews.select(*key_columns, *review_columns), True)
    )
    return events.groupBy("request_id", "known_day").agg(
        F.max("line").alias("line"),
        F.max("is_delivered").alias("is_delivered"),
        max_by("review", "at").alias("review"),
    )


def _compute_state_transitions(updates: DataFrame) -> DataFrame:
    """Compute each request's state after each daily update, with its prior counts in ``before``.

    Stored state has a null ``known_day``, so it sorts first. A request has at most one row per day.
    """
    flags = [
        lit(True),
        col("is_delivered"),
        *(col("review.verdict") == v for v in VERDICTS),
    ]
    indicators = (
        when(col("line").isNotNull() & flag, 1).otherwise(0) for flag in flags
    )
    return (
        Timeline.of_bounded(updates, ["request_id"], ["known_day"])
        .scan(**{name: latest(name) for name in _REQUEST_STATE_COLUMNS})
        .with_columns(
            counts=struct(
                *(indicator.alias(name) for name, indicator in zip(COUNTS, indicators))
            )
        )
        .scan(before=previous("counts"))
        .to_frame()
        .where(col("known_day").isNotNull())
    )


def _compute_daily_deltas(transitions: DataFrame) -> DataFrame:
    """Sum count deltas per report line and day, dropping rows where all deltas net to zero."""
    delta_sums = (
        F.sum(col("counts")[n] - zeroifnull(col("before")[n])).alias(n) for n in COUNTS
    )
    line_counts = transitions.where(col("line").isNotNull()).select(
        "line.*", "known_day", "counts", "before"
    )
    deltas = line_counts.groupBy(*_REPORT_LINE_KEY, "known_day").agg(*delta_sums)
    return deltas.where(reduce(or_, (col(name) != 0 for name in COUNTS)))


def _build_revisions(history: DataFrame, deltas: DataFrame) -> DataFrame:
    """Build new revisions by applying deltas to each changed line's latest stored revision."""
    latest_revisions = last_per_key(
        history.join(deltas, _REPORT_LINE_KEY, "left_semi"),
        _REPORT_LINE_KEY,
        ["revision"],
    )
    increments = deltas.withColumns({"revision": lit(1), "is_new": lit(True)})
    timeline = Timeline.of_bounded(
        increments.unionByName(latest_revisions, True), _REPORT_LINE_KEY, ["known_day"]
    )
    totals = timeline.scan(
        **{name: running_total(name) for name in ("revision", *COUNTS)}
    ).to_frame()
    return totals.where("is_new").withColumn("revision", col("revision").cast("int"))
