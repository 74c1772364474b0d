"""Size and age of the backlog of delivered requests awaiting staff review."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    unix_date,
    unix_micros,
    when,
)

from formtide.functions.times import to_micros, to_utc_date
from formtide.operators.timeline import Timeline, running_total
from formtide.plans.inputs import read_accepted_requests, read_delivered_requests
from formtide.sources.tables import LEAD_REVIEWS
from formtide.workspace import materialize

_SERVICE_DAY_KEY = ["service", "backlog_day"]


def lead_review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and age of delivered requests awaiting a verdict, per day and service.

    A request opens when it is received and closes with its first verdict. Ages are measured at the
    end of the day, and the median is exact. It is computed in two steps to avoid exploding each
    request into one row per day open: counts per opening day identify the day containing the
    median, then only the requests opened on that day are sorted.
    """
    intervals = materialize(_read_wait_intervals(spark, data_dir))
    cohorts = materialize(
        intervals.groupBy("service", "opened_day", "closed_day").count()
    )
    first_day, last_day = cohorts.agg(
        F.min("opened_day"), F.max(coalesce("closed_day", "opened_day"))
    ).first()
    days = sequence(lit(first_day).cast("date"), lit(last_day).cast("date"))
    daily = (
        cohorts.select("service").distinct().withColumn("backlog_day", explode(days))
    )
    for status in ("opened", "closed"):
        grouped = cohorts.groupBy("service", col(f"{status}_day").alias("backlog_day"))
        daily = daily.join(
            grouped.agg(F.sum("count").alias(status)), _SERVICE_DAY_KEY, "left"
        )

    cumulative_window = Window.partitionBy("service").orderBy("backlog_day")
    day_end_micros = (unix_date("backlog_day") + 1) * to_micros(timedelta(days=1))
    micros_per_hour = to_micros(timedelta(hours=1))
    opened_at_stats = _compute_median_and_oldest(intervals, lit(last_day).cast("date"))
    return (
        daily.fillna(0, ["opened", "closed"])
        .join(opened_at_stats, _SERVICE_DAY_KEY, "left")
        .select(
            "backlog_day",
            "service",
            "opened",
            "closed",
            F.sum(col("opened") - col("closed"))
            .over(cumulative_window)
            .alias("backlog"),
            ((day_end_micros - unix_micros("middle")) / micros_per_hour).alias(
                "median_age_hours"
            ),
            ((day_end_micros - unix_micros("oldest")) / micros_per_hour).alias(
                "oldest_hours"
            ),
        )
    )


def _read_wait_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    verdicts = LEAD_REVIEWS.read(spark, data_dir).where(col("verdict").isNotNull())
    first_reviews = verdicts.groupBy("request_id").agg(
        F.min("reviewed_at").alias("reviewed_at")
    )
    closed_at = when(isnotnull("reviewed_at"), greatest("reviewed_at", "received_at"))
    return (
        read_accepted_requests(spark, data_dir, "service", "received_at")
        .join(read_delivered_requests(spark, data_dir), "request_id")
        .join(first_reviews, "request_id", "left")
        .select(
            "service",
            col("received_at").alias("opened_at"),
            to_utc_date("received_at").alias("opened_day"),
            to_utc_date(closed_at).alias("closed_day"),
        )
    )


def _compute_median_and_oldest(intervals: DataFrame, last_day: Column) -> DataFrame:
    """Return the median and earliest ``opened_at`` of open requests, per service and day."""
    last_open_day = coalesce(date_sub("closed_day", 1), last_day)
    by_opening_day = (
        intervals.where(col("opened_day") <= last_open_day)
        .groupBy("service", "opened_day", "closed_day")
        .agg(count("*").alias("waiting"), F.min("opened_at").alias("oldest"))
        .withColumn("backlog_day", explode(sequence("opened_day", last_open_day)))
        .groupBy(*_SERVICE_DAY_KEY, "opened_day")
        .agg(F.sum("waiting").alias("waiting"), F.min("oldest").alias("oldest"))
    )
    # Each window partition has one row per opening day, regardless of backlog size.
    window = Window.partitionBy(_SERVICE_DAY_KEY)
    newer_count = F.sum("waiting").over(window.orderBy(desc("opened_day"))) - col(
        "waiting"
    )
    rank = ceil(F.sum("waiting").over(window) / 2) - newer_count
    median_days = materialize(
        by_opening_day.withColumns(
            {"rank": rank, "oldest": F.min("oldest").over(window)}
        ).where(col("rank").between(1, col("waiting")))
    )
    by_timestamp = (
        intervals.join(median_days, ["service", "opened_day"])
        .where(col("backlog_day") <= last_open_day)
        .groupBy(*_SERVICE_DAY_KEY, "rank", "oldest", "opened_at")
        .count()
        .withColumn("seniority", -unix_micros("opened_at"))
    )
    timeline = Timeline.of(materialize(by_timestamp), _SERVICE_DAY_KEY, ["seniority"])
    candidates = (
        timeline.scan(passed=running_total("count")).to_frame().where("passed >= rank")
    )
    return candidates.groupBy(*_SERVICE_DAY_KEY, "oldest").agg(
        F.max("opened_at").alias("middle")
    )
