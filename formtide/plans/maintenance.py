"""Table maintenance jobs that improve read performance."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, pmod

from formtide.functions.times import to_utc_date
from formtide.operators.timeline import Timeline, running_total
from formtide.sources.compaction import (
    TARGET_BYTES,
    compact_table,
    partition_glob,
    list_partitions,
    run_scoped_write_options,
)
from formtide.sources.files import glob_paths, move, make_run_scoped_name
from formtide.sources.stores import AppendTable
from formtide.sources.tables import UI_EVENTS
from formtide.workspace import materialize, new_workspace_path, release_stages

_ROWS_PER_TASK = 4_000_000
_LAYOUT_SCHEMA = (
    "event_day date, files_before bigint, bytes_before bigint, files_after bigint"
)


def event_store_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Compact the event table's small files and report row and file counts per daily partition.

    The table is ``<out_dir>/events``. If missing, it is first backfilled from the interaction log.
    Each partition ends up with no more files than its size requires at ``target_bytes`` per file.
    Row counts are read from the compacted table to show that no rows were lost or duplicated.
    """
    store = open_event_store(
        spark, f"{out_dir or new_workspace_path(spark, 'event-store')}/events"
    )
    if not glob_paths(spark, store.path):
        backfill_event_store(UI_EVENTS.read(spark, data_dir), store.path)
    partitions_before = compact_table(spark, store.path, target_bytes)
    file_counts_after = {
        part.path: len(part.files)
        for part in list_partitions(spark, partition_glob(store.path, 1))
    }
    layout = {
        "event_day": [
            date.fromisoformat(part.labels(1)["event_day"])
            for part in partitions_before
        ],
        "files_before": [len(part.files) for part in partitions_before],
        "bytes_before": [part.size for part in partitions_before],
        "files_after": [
            file_counts_after.get(part.path, 0) for part in partitions_before
        ],
    }

    events = store.read()
    non_null_count = sum(count(name) for name in events.drop("event_day").columns)
    event_counts = events.groupBy("event_day", "event_id").agg(
        count("*").alias("copies"), non_null_count.alias("values")
    )
    daily_counts = event_counts.groupBy("event_day").agg(
        F.sum("copies").alias("stored_rows"),
        count("event_id").alias("distinct_events"),
        F.sum("values").alias("filled_values"),
    )
    arrival_day_count = count_distinct(to_utc_date("received_at")).alias("arrival_days")
    report = daily_counts.join(
        events.groupBy("event_day").agg(arrival_day_count), "event_day"
    ).select(
        "event_day", "stored_rows", "distinct_events", "arrival_days", "filled_values"
    )
    return report.join(
        spark.createDataFrame(pa.table(layout), _LAYOUT_SCHEMA), "event_day"
    )


def open_event_store(spark: SparkSession, path: str) -> AppendTable:
    """Open the raw interaction event table, partitioned by ``event_day`` and not deduplicated."""
    schema = f"{UI_EVENTS.schema}, event_day date"
    return AppendTable(spark, path, schema, partition_by=("event_day",))


def backfill_event_store(events: DataFrame, path: str) -> None:
    """Backfill an event table with the file layout that one append per arrival day would produce.

    A single job writes all days. Each arrival day gets its own tasks, scaled to its row count. The
    table is written to a staging path and renamed only once complete.
    """
    dated_events = events.withColumns(
        {"event_day": to_utc_date("ts"), "arrived": to_utc_date("received_at")}
    )
    daily_tasks = dated_events.groupBy("arrived").agg(
        ceil(count("*") / _ROWS_PER_TASK).alias("n_tasks")
    )
    task_offsets = Timeline.of(daily_tasks, [], ["arrived"]).scan(
        end=running_total("n_tasks")
    )
    daily_tasks = materialize(task_offsets.to_frame())
    partition_id = col("end") - 1 - pmod(F.hash("event_id"), "n_tasks")
    n_tasks = daily_tasks.agg(F.max("end")).first()[0] or 1
    repartitioned = dated_events.join(daily_tasks, "arrived").repartitionById(
        n_tasks, partition_id.cast("int")
    )
    writer = repartitioned.select(*events.columns, "event_day").write.options(
        **run_scoped_write_options()
    )
    staging_path = make_run_scoped_name(path)
    writer.partitionBy("event_day").parquet(staging_path)
    move(events.sparkSession, staging_path, path)
    release_stages(daily_tasks)
