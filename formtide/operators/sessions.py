"""Sessionize activity using an inactivity timeout."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lag

from formtide.functions.times import to_micros, micros_between, to_period_index

SESSION_GAP = timedelta(minutes=30)


def sessionize(
    activity: DataFrame,
    key: str,
    counts: Mapping[str, Column],
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Return one row per key and session, with a row count for each condition in ``counts``.

    Inactivity longer than ``gap`` starts a new session. Rows are pre-aggregated into time buckets
    of length ``gap``, which cannot contain a session break. The window that merges buckets into
    sessions then sees at most 48 rows per key per day for a 30-minute gap, even for hot keys.
    """
    buckets = activity.groupBy(key, to_period_index("ts", gap).alias("period")).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        *(count_if(condition).alias(name) for name, condition in counts.items()),
    )
    window = Window.partitionBy(key).orderBy("period")
    idle_micros = micros_between(lag("ended_at").over(window), "started_at")
    return (
        buckets.withColumn("after_pause", idle_micros > to_micros(gap))
        .withColumn("session_no", count_if("after_pause").over(window) + 1)
        .groupBy(key, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in counts),
        )
    )
