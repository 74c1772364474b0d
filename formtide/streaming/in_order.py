"""Run order-dependent batch operators on a stream.

Events are buffered in the state store, keyed by event id, until the watermark passes them. Each
micro-batch therefore emits a complete event-time interval. The batch operator runs on it, preceded
by one stored event per page load that represents all prior state. A skewed load is sliced as in any
batch job, whereas a per-key stateful function would send all its events through one task.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from formtide.operators.aggregates import last_per_key
from formtide.operators.interactions import (
    LOAD_KEY,
    is_kind,
    movement_flags,
    select_scroll_samples,
    select_submit_events,
    suppress_in_flight,
)
from formtide.sources.stores import VersionedTable, id_range
from formtide.sources.tables import EVENT_ORDER, UI_EVENTS
from formtide.streaming.inbox import Inbox, deduplicate_after_watermark
from formtide.streaming.jobs import Stream, StreamJob
from formtide.workspace import cached

SCROLL_FLAGS_SCHEMA = (
    "event_id bigint, load_id bigint, y double, previous_y double, "
    "past_threshold boolean, advancing boolean"
)
ADMISSIONS_SCHEMA = (
    "event_id bigint, load_id bigint, admitted boolean, blocked_by bigint"
)


def scroll_flags_job(events: Inbox, out_dir: str) -> StreamJob:
    """Flag scroll depth and direction, keeping each load's last sample as state with no timeout."""
    samples = select_scroll_samples(events.on_time_rows())
    return process_in_event_order(
        samples,
        movement_flags,
        lambda batch_df, _: batch_df,
        SCROLL_FLAGS_SCHEMA,
        out_dir,
    )


def submit_admission_job(events: Inbox, out_dir: str) -> StreamJob:
    """Admit or suppress submits, keeping each load's last admitted submit or settle as state."""

    def select_state_events(batch_df: DataFrame, decisions: DataFrame) -> DataFrame:
        admitted = decisions.where("admitted").select(*batch_df.columns)
        return admitted.unionByName(batch_df.where(is_kind("settle")))

    submit_events = select_submit_events(events.on_time_rows())
    return process_in_event_order(
        submit_events,
        suppress_in_flight,
        select_state_events,
        ADMISSIONS_SCHEMA,
        out_dir,
    )


def process_in_event_order(
    events: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    select_state_events: Callable[[DataFrame, DataFrame], DataFrame],
    schema: str,
    out_dir: str,
) -> StreamJob:
    """Deduplicate watermarked ``events``, apply a per-load ``operator`` and append the results.

    Given a batch's events and results, ``select_state_events`` returns the events that each fully
    determine a load's state; the latest is persisted. Results and state are committed under the
    batch id, and state is read as of the previous batch, so replaying a batch is idempotent.
    State is partitioned by load id range, and a batch reads only the ranges it touches.
    """
    spark = events.sparkSession
    event_schema = events.schema.toDDL()
    output_table = VersionedTable(spark, f"{out_dir}/table", schema)
    state_table = VersionedTable(
        spark, f"{out_dir}/memory", event_schema, LOAD_KEY, id_range("load_id")
    )

    def with_prior_state(batch_df: DataFrame, batch_id: int) -> DataFrame:
        load_keys = batch_df.select(*LOAD_KEY).distinct()
        prior_state = state_table.read(batch_id, near=load_keys).join(
            load_keys, list(LOAD_KEY), "left_semi"
        )
        new_events = batch_df.withColumn("is_new", lit(True))
        return prior_state.unionByName(new_events, allowMissingColumns=True)

    def process_batch(packed_batch: DataFrame, batch_id: int) -> None:
        with cached(packed_batch.select("event.*")) as batch_df:
            # count() consumes every partition, which the state store needs in order to commit.
            if batch_df.count() == 0:
                return
            with cached(with_prior_state(batch_df, batch_id)) as batch_with_state:
                results = operator(batch_with_state).where("is_new")
                output_table.upsert(results, batch_id)
                state_table.upsert(
                    last_per_key(
                        select_state_events(batch_df, results), LOAD_KEY, EVENT_ORDER
                    ),
                    batch_id,
                )

    # Packing events into a struct hides the state store's partitioning from the batch. Otherwise
    # Spark misses the cache when a plan uses the batch twice, and reruns the stateful operator.
    packed = deduplicate_after_watermark(events).select(
        struct(*events.columns).alias("event")
    )
    return StreamJob(
        spark,
        packed.writeStream.foreachBatch(process_batch),
        out_dir,
        output_table.read,
    )


SCROLL_FLAGS = Stream(scroll_flags_job, [UI_EVENTS], holds_back=True)
SUBMIT_ADMISSION = Stream(submit_admission_job, [UI_EVENTS], holds_back=True)


def stream_scroll_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay stored UI events and flag scroll depth and direction in event order across batches."""
    return SCROLL_FLAGS.replay(spark, data_dir, out_dir)


def stream_submit_admission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay UI events and detect suppressed submits, tracking in-flight ones across batches."""
    return SUBMIT_ADMISSION.replay(spark, data_dir, out_dir)
