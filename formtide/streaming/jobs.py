"""Streaming jobs, their sinks, and replay of stored logs."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from formtide.session import is_local_mode, temporary_settings
from formtide.sources.arrivals import compute_arrival_ranges
from formtide.sources.files import create_marker, glob_paths
from formtide.sources.stores import VersionedTable
from formtide.sources.tables import Table
from formtide.streaming.inbox import Inbox
from formtide.workspace import new_workspace_path

END_OF_TIME = datetime(9999, 1, 1, tzinfo=UTC)

# Keep state on executor disks so that it can exceed memory, and use changelog checkpointing.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LAUNCH_LOCK = threading.Lock()
_FINISHED_MARKER = "_FINISHED"


@dataclass(frozen=True)
class StreamJob:
    """A stream with its checkpoint and sink. ``read`` returns the sink's current contents."""

    spark: SparkSession
    writer: DataStreamWriter
    out_dir: str
    read: Callable[[], DataFrame]

    def start(self, trigger_interval: str = "0 seconds") -> StreamingQuery:
        """Start or resume the job, polling for new files every ``trigger_interval``."""
        self._refuse_if_finished()
        return self._launch(
            self.writer.trigger(processingTime=trigger_interval), flush=True
        )

    def drain(self, flush: bool = True) -> StreamingQuery:
        """Process all available files, then stop and return the terminated query.

        Without ``flush``, rows finalized by these files are emitted next run, saving a batch.
        """
        self._refuse_if_finished()
        query = self._launch(self.writer.trigger(availableNow=True), flush)
        query.awaitTermination()
        return query

    def finish(self, inboxes: Sequence[Inbox]) -> None:
        """Declare that the logs have ended, and process everything that was held back.

        This moves the watermark past all time, so the job would drop any later event. It is
        therefore marked first, and refuses to run again.
        """
        self._refuse_if_finished()
        create_marker(self.spark, f"{self.out_dir}/{_FINISHED_MARKER}")
        for inbox in inboxes:
            inbox.heartbeat(END_OF_TIME)
        self._launch(
            self.writer.trigger(availableNow=True), flush=True
        ).awaitTermination()

    def _refuse_if_finished(self) -> None:
        if glob_paths(self.spark, f"{self.out_dir}/{_FINISHED_MARKER}"):
            raise ValueError(
                f"The stream in {self.out_dir} was told that its logs have ended, and would drop "
                "every new event. Choose another output folder."
            )

    def _launch(self, writer: DataStreamWriter, flush: bool) -> StreamingQuery:
        """Start the query under temporary session settings, which it copies at startup."""
        with _LAUNCH_LOCK:
            settings = _get_stream_settings(self.spark)
            settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
                flush
            ).lower()
            with temporary_settings(self.spark, settings):
                return writer.option(
                    "checkpointLocation", f"{self.out_dir}/checkpoint"
                ).start()


@dataclass(frozen=True)
class Stream:
    """A job's source logs and a factory that builds it from their inboxes and an output directory.

    A job with ``holds_back`` buffers rows until the watermark passes, so it needs an end-of-input
    signal.
    """

    build: Callable[..., StreamJob]
    logs: Sequence[Table]
    holds_back: bool = False

    @property
    def name(self) -> str:
        """The stream's name on the command line."""
        return self.build.__name__.removesuffix("_job")

    def inboxes(
        self, spark: SparkSession, inbox_dir: str, **options: object
    ) -> list[Inbox]:
        """Return one inbox per log, at ``<inbox_dir>/<log name>``, with the given options."""
        return [
            Inbox(spark, log, f"{inbox_dir}/{log.name}", **options) for log in self.logs
        ]

    def replay(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        batches: int = 3,
    ) -> DataFrame:
        """Replay complete stored logs through the job in arrival order and return its output.

        The job stops after every batch and resumes from its checkpoint. A ``holds_back`` job is
        permanently finished at the end, so each of its replays gets a numbered subdirectory of
        ``out_dir``. Either way, replaying after new data or an interruption matches a fresh run.
        """
        out_dir = out_dir or new_workspace_path(spark, self.name)
        if self.holds_back:
            replay_dirs = glob_paths(spark, f"{out_dir}/replay-" + "[0-9]" * 6)
            out_dir = f"{out_dir}/replay-{int(replay_dirs[0][-6:]) + 1 if replay_dirs else 1:06d}"
        inboxes = self.inboxes(spark, f"{out_dir}/inbox")
        for arrival_range in compute_arrival_ranges(
            self.logs[0].read(spark, data_dir), batches
        ):
            for inbox in inboxes:
                inbox.deliver(arrival_range.select(inbox.table.read(spark, data_dir)))
            job = self.build(*inboxes, out_dir)
            if self.holds_back and arrival_range.end is None:
                job.finish(inboxes)
            else:
                job.drain(flush=False)
        return job.read()


def create_upsert_job(
    updates: DataFrame, key: tuple[str, ...], out_dir: str
) -> StreamJob:
    """Create a job that upserts an aggregate's changed rows into a keyed table every batch."""
    spark = updates.sparkSession
    table = VersionedTable(spark, f"{out_dir}/table", updates.schema.toDDL(), key)
    writer = updates.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamJob(spark, writer, out_dir, table.read)


def create_append_job(df: DataFrame, out_dir: str) -> StreamJob:
    """Create a job that appends finalized rows to Spark's exactly-once file sink."""
    spark, path = df.sparkSession, f"{out_dir}/table"
    writer = df.writeStream.format("parquet").option("path", path)
    reader = spark.read.schema(df.schema.toDDL())
    return StreamJob(spark, writer, out_dir, lambda: reader.parquet(path))


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the streaming defaults, overridden by any values already set on the session."""
    # Merge sessions before the shuffle to limit skew from high-volume users such as kiosks.
    defaults = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    else:
        defaults |= ROCKSDB_STATE_CONFIG
    return {name: spark.conf.get(name, value) for name, value in defaults.items()}
