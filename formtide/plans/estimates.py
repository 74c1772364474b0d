"""Approximate metrics over the interaction log. Mergeable sketches avoid shuffling raw rows."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from formtide.functions.times import seconds_between, to_utc_date, to_utc_week_start
from formtide.operators.interactions import is_impression
from formtide.sources.arrivals import ArrivalRange
from formtide.sources.stores import VersionedTable
from formtide.sources.tables import UI_EVENTS
from formtide.workspace import new_workspace_path

ACTIVE_WINDOW_DAYS = (1, 7, 28)
DELAY_PERCENTS = (50, 95, 99)

# Sketch sizes. HyperLogLog uses 16 KB with 0.8% error; a theta sketch uses up to 128 KB with 1.1%
# error; quantiles have a rank error of 0.0002.
_HLL_BITS = 14
_THETA_BITS = 13
_QUANTILE_ACCURACY = 5000

_MERGE_GROUPS = 256
_ITEM_BLOCKS = 16


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    received_from: datetime | None = None,
    received_until: datetime | None = None,
) -> DataFrame:
    """Estimate daily, 7-day and 28-day active users from one stored sketch per day.

    Only the given arrival range is read (all data by default). Its sketches are merged into the
    stored ones, so ranges may overlap and late events count toward their event day.
    """
    table = _open_daily_sketch_table(
        spark, out_dir or new_workspace_path(spark, "active-users")
    )
    events = ArrivalRange(received_from, received_until).select(
        UI_EVENTS.read(spark, data_dir)
    )
    sketches = (
        events.where(col("user_id").isNotNull())
        .groupBy(to_utc_date("ts").alias("event_day"))
        .agg(hll_sketch_agg("user_id", _HLL_BITS).alias("new_users"))
    )
    merged = coalesce(hll_union("users", "new_users"), "new_users")
    table.upsert(
        sketches.join(table.read(), "event_day", "left").withColumn("users", merged)
    )

    age = col("age")
    estimates = (
        _estimate_distinct_users(when(age < days, col("users"))).alias(f"users_{days}d")
        for days in ACTIVE_WINDOW_DAYS
    )
    return (
        table.read()
        .withColumn("age", explode(sequence(lit(0), lit(max(ACTIVE_WINDOW_DAYS) - 1))))
        .groupBy(date_add("event_day", age).alias("event_day"))
        .agg(*estimates, bool_or(age == 0).alias("has_events"))
        .where("has_events")
        .drop("has_events")
    )


def estimate_active_users(
    spark: SparkSession, out_dir: str, first_day: date, last_day: date
) -> int:
    """Estimate distinct users in a date range from the sketches ``approx_active_users`` stored."""
    sketches = (
        _open_daily_sketch_table(spark, out_dir)
        .read()
        .where(col("event_day").between(first_day, last_day))
    )
    return sketches.agg(_estimate_distinct_users(col("users"))).first()[0]


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per week and event kind, to tune the allowed lateness."""
    delay = seconds_between("ts", "received_at")
    quantiles = percentile_approx(
        delay, [p / 100 for p in DELAY_PERCENTS], _QUANTILE_ACCURACY
    )
    return (
        UI_EVENTS.read(spark, data_dir)
        .groupBy(to_utc_week_start("ts").alias("week_start"), "kind")
        .agg(
            count("*").alias("row_count"),
            *(
                quantiles[i].alias(f"p{p}_seconds")
                for i, p in enumerate(DELAY_PERCENTS)
            ),
        )
    )


def approx_heavy_users(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: users, such as kiosks and bots, that produce a large share of events.

    Every user with at least ``share`` of the rows is reported, and none with under half of that.
    A frequent-items sketch with ``16 / share`` counters has an error below ``share / 4``.
    Per-task sketches are merged in two stages so that no single task reads them all.
    """
    num_counters = round(16 / share)
    top_k = round(2 / share)
    summary = (
        UI_EVENTS.read(spark, data_dir)
        .where(col("user_id").isNotNull())
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(user_id, {num_counters})").alias("sketch"),
            count("*").alias("rows"),
        )
        # Group by a constant so that an empty log yields no rows; a global merge would fail.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
    )
    top_users = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return summary.select(
        top_users.alias("user_id", "estimated_rows"), "total_rows"
    ).where(col("estimated_rows") >= 0.75 * share * col("total_rows"))


def approx_item_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users saw each page item, and the overlap for each pair of items.

    Each item is aggregated to one theta sketch, which avoids a user-level self-join. The report has
    one row per item pair, and joining on a grid of item blocks spreads them evenly across tasks.
    """
    audiences = (
        UI_EVENTS.read(spark, data_dir)
        .where(is_impression() & col("user_id").isNotNull())
        .groupBy("item")
        .agg(theta_sketch_agg("user_id", _THETA_BITS).alias("sketch"))
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return audiences.select(
            col("item").alias(f"item_{suffix}"),
            col("sketch").alias(f"sketch_{suffix}"),
            theta_sketch_estimate("sketch").alias(f"users_{suffix}"),
            pmod(F.hash("item"), _ITEM_BLOCKS).alias(f"block_{suffix}"),
            explode(lit(list(range(_ITEM_BLOCKS)))).alias(f"block_{other_suffix}"),
        )

    overlap = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    users_both = least(overlap, "users_a", "users_b").alias("users_both")
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["block_a", "block_b"])
        .where(col("item_a") < col("item_b"))
        .select("item_a", "item_b", "users_a", "users_b", users_both)
    )


def _open_daily_sketch_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    schema = "event_day date, users binary"
    return VersionedTable(spark, f"{out_dir}/daily_users", schema, key=("event_day",))


def _estimate_distinct_users(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))
