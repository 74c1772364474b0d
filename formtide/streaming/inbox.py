"""File-based streaming sources for incoming logs."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from formtide.sources.tables import LATENESS_ALLOWANCE, Table, is_late_arrival


@dataclass(frozen=True)
class Inbox:
    """A directory that receives a log as Parquet files, and heartbeats while the log is idle.

    A heartbeat is a row with only ``received_at`` set. It signals that all earlier rows have been
    delivered, which lets jobs close sessions and time out requests.

    ``disorder`` is how far out of ``received_at`` order files may arrive, as happens when several
    collectors write to one directory.
    """

    spark: SparkSession
    table: Table
    path: str
    max_files_per_batch: int | None = None
    disorder: timedelta = timedelta(0)

    def deliver(self, df: DataFrame) -> None:
        """Append log rows to the inbox directory."""
        df.write.mode("append").parquet(self.path)

    def heartbeat(self, complete_until: datetime) -> None:
        """Signal that all rows received before ``complete_until`` have been delivered."""
        heartbeat_df = self.spark.range(1, numPartitions=1)
        self.deliver(heartbeat_df.select(lit(complete_until).alias("received_at")))

    def all_rows(self) -> DataFrame:
        """Stream every log row, regardless of lateness or file arrival order."""
        return self._files().where(col(self.table.identity[0]).isNotNull())

    def on_time_rows(
        self, allowed_lateness: timedelta = LATENESS_ALLOWANCE
    ) -> DataFrame:
        """Stream rows received within ``allowed_lateness`` of their ``ts``, watermarked on ``ts``.

        Files must arrive in ``received_at`` order. The watermark is computed from that server-side
        timestamp and then attached to ``ts``. If it were computed from ``ts``, one browser with a
        fast clock could advance it and cause all other users' events to be dropped.

        The late row count is reported in the query progress as an observed metric under the table's
        name. Observing also stops filter pushdown from removing heartbeats before the watermark.
        """
        # Spark drops rows that are exactly at the watermark, so add one second to the delay.
        delay = f"{(allowed_lateness + self.disorder).total_seconds() + 1:.0f} seconds"
        watermarked = self._files().withWatermark("received_at", delay)
        is_late = is_late_arrival(allowed_lateness)
        return (
            watermarked.observe(self.table.name, count_if(is_late).alias("late_rows"))
            .where(~is_late)
            .withMetadata("ts", watermarked.schema["received_at"].metadata)
            .drop("received_at")
        )

    def _files(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.table.schema)
        if self.max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.path)


def deduplicate_after_watermark(df: DataFrame) -> DataFrame:
    """Deduplicate a watermarked stream, emitting each row once the watermark passes it.

    Unlike streaming ``distinct``, this removes even large bursts of duplicates before the shuffle.
    """
    return df.groupBy(*df.columns).count().drop("count")


def deduplicate_on_arrival(df: DataFrame) -> DataFrame:
    """Deduplicate a watermarked stream, emitting each row as soon as it arrives.

    Duplicates are first dropped per input split, so that a large burst cannot skew a single task.
    """
    return (
        df.withColumn("_split", spark_partition_id())
        .distinct()
        .drop("_split")
        .distinct()
    )
