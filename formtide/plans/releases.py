"""Compare conversion rates between consecutive site releases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from formtide.functions.times import to_utc_date
from formtide.plans.inputs import read_delivered_requests, read_distinct_loads
from formtide.sources.tables import FORM_FIELDS, QUOTE_REQUESTS
from formtide.workspace import materialize


def release_conversion_lift(
    spark: SparkSession, data_dir: str, z_score: float = 1.96
) -> DataFrame:
    """Compute each release's conversion lift over the previous release and test its significance.

    A page load converts if it has a delivered request. Loads are stratified by day and device to
    control for seasonality and audience mix. Strata are pooled by the Cochran-Mantel-Haenszel
    method, and a difference is significant if it exceeds ``z_score`` standard errors.
    """
    strata = materialize(_aggregate_by_stratum(spark, data_dir))
    previous_strata = strata.toDF(
        "previous_release", "stratum", "previous_loads", "previous_wins"
    )
    # The unpartitioned window only processes one row per release.
    previous_release = lag("release_id").over(Window.orderBy("release_id"))
    releases = FORM_FIELDS.read(spark, data_dir).select("release_id").distinct()
    release_pairs = releases.withColumn("previous_release", previous_release).dropna()

    total_loads = col("loads") + col("previous_loads")
    weight = col("loads") / total_loads * col("previous_loads")
    pooled_rate = (col("wins") + col("previous_wins")) / total_loads
    variance = (
        weight * pooled_rate * (1 - pooled_rate) * total_loads / (total_loads - 1)
    )
    rates = {
        prefix: col(f"{prefix}wins") / col(f"{prefix}loads")
        for prefix in ("", "previous_")
    }
    release_stats = (
        release_pairs.join(strata, "release_id")
        .join(previous_strata, ["previous_release", "stratum"])
        .groupBy("release_id")
        .agg(
            *(F.sum(f"{prefix}loads").alias(f"{prefix}loads") for prefix in rates),
            *(
                (F.sum(weight * rate) / F.sum(weight)).alias(f"{prefix}conversion")
                for prefix, rate in rates.items()
            ),
            (sqrt(F.sum(variance)) / F.sum(weight)).alias("std_error"),
        )
    )
    abs_diff = F.abs(col("conversion") - col("previous_conversion"))
    std_error = col("std_error")
    return release_pairs.join(release_stats, "release_id", "left").select(
        *release_pairs.columns,
        zeroifnull("loads").alias("loads"),
        zeroifnull("previous_loads").alias("previous_loads"),
        "conversion",
        "previous_conversion",
        try_divide("conversion", "previous_conversion").alias("lift"),
        "std_error",
        ((std_error > 0) & (abs_diff > z_score * std_error))
        .eqNullSafe(True)
        .alias("significant"),
    )


def _aggregate_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = (
        QUOTE_REQUESTS.read(spark, data_dir).select("request_id", "load_id").distinct()
    )
    delivered_requests = requests.join(
        read_delivered_requests(spark, data_dir), "request_id"
    )
    converted_loads = delivered_requests.select(
        "load_id", lit(True).alias("won")
    ).distinct()
    stratum = struct(to_utc_date("ts").alias("day"), "device").alias("stratum")
    return (
        read_distinct_loads(spark, data_dir, "release_id", stratum)
        .join(converted_loads, "load_id", "left")
        .groupBy("release_id", "stratum")
        .agg(count("*").alias("loads"), count("won").alias("wins"))
    )
