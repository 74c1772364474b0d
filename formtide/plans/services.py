"""Service dimension, requested service validation and demand reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    least,
    lit,
    lower,
    rank,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from formtide.form import SERVICES
from formtide.functions.languages import resolve_locale
from formtide.functions.responses import SUCCESS
from formtide.functions.times import to_utc_date, to_utc_week_start
from formtide.operators.services import explode_card_features, split_by_domain
from formtide.plans.inputs import (
    read_accepted_requests,
    read_service_options,
    read_delivery_outcomes,
)
from formtide.sources.tables import QUOTE_REQUESTS, SERVICE_CARDS


def service_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each release's services in page order with their card titles and features."""
    return explode_card_features(
        SERVICE_CARDS.read(spark, data_dir), read_service_options(spark, data_dir)
    )


def service_domain_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's service against its release's options, with a reason if unmatched."""
    requests = QUOTE_REQUESTS.read(spark, data_dir)
    matched, unmatched = split_by_offered_service(
        requests, read_service_options(spark, data_dir)
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def split_by_offered_service(
    requests: DataFrame, options: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate raw requests and split them by whether their release offers the service.

    Returns ``(matched, unmatched)``. Matched rows include ``option_pos``. For unmatched rows,
    ``status`` is ``empty``, ``other_release`` (another release offers the service) or ``unknown``.
    """
    distinct_requests = (
        requests.select("request_id", "release_id", "service").fillna("").distinct()
    )
    service_codes = (
        options.where(col("code") != "")
        .groupBy("release_id", col("code").alias("service"))
        .agg(F.min("pos").alias("option_pos"))
    )
    matched, unmatched = split_by_domain(
        distinct_requests, service_codes, on=["release_id", "service"]
    )
    known_services = service_codes.groupBy("service").agg(
        lit(True).alias("ever_offered")
    )
    reason = (
        when(col("service") == "", "empty")
        .when(col("ever_offered"), "other_release")
        .otherwise("unknown")
    )
    flagged_unmatched = unmatched.join(known_services, "service", "left")
    return (
        matched.select(
            "request_id", "service", lit("offered").alias("status"), "option_pos"
        ),
        flagged_unmatched.select("request_id", "service", reason.alias("status")),
    )


def service_demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted requests, distinct leads and deliveries by week, service and language.

    All subtotals are included; rolled-up dimensions have the value ``all``.
    """
    locale = resolve_locale(col("stored_lang"), col("has_selector"))
    requests = read_accepted_requests(
        spark,
        data_dir,
        to_utc_week_start("ts").cast("string").alias("week_start"),
        "service",
        when(locale["supported"], locale["lang"]).otherwise("other").alias("lang"),
        lower("email").alias("email"),
    )
    dimensions = ["week_start", "service", "lang"]
    return (
        requests.join(read_delivery_outcomes(spark, data_dir), "request_id", "left")
        .cube(*dimensions)
        .agg(
            count("*").alias("requests"),
            count_distinct("email").alias("leads"),
            count_if(col("outcome") == SUCCESS).alias("delivered"),
        )
        .fillna("all", dimensions)
    )


def service_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily demand per service with its rolling 7-day total, growth and rank."""
    service_window = Window.partitionBy("service").orderBy("request_day")
    week_requests = F.sum("requests").over(service_window.rowsBetween(-6, 0))
    prior_week_requests = zeroifnull(
        F.sum("requests").over(service_window.rowsBetween(-13, -7))
    )
    rank_window = Window.partitionBy("request_day").orderBy(desc("week_requests"))
    return (
        compute_daily_demand(spark, data_dir)
        .withColumns(
            {"week_requests": week_requests, "prior_week_requests": prior_week_requests}
        )
        .withColumn("growth_ratio", try_divide("week_requests", "prior_week_requests"))
        .withColumn("week_rank", rank().over(rank_window))
    )


def compute_daily_demand(
    spark: SparkSession, data_dir: str, min_days: int = 1
) -> DataFrame:
    """Count accepted requests per service and day, zero-filling gaps in the observed date range.

    A range shorter than ``min_days`` is padded at the start with zero-count days.
    """
    last_day = F.max("request_day")
    first_day = least(F.min("request_day"), date_sub(last_day, min_days - 1))
    group_keys = ["request_day", "service"]
    requests = read_accepted_requests(
        spark, data_dir, to_utc_date("ts").alias("request_day"), "service"
    )
    counts = requests.groupBy(*group_keys).agg(count("*").alias("requests"))
    date_spine = (
        requests.agg(sequence(first_day, last_day).alias("days"))
        .select(explode("days").alias("request_day"))
        .withColumn("service", explode(lit(list(SERVICES))))
    )
    return date_spine.join(counts, group_keys, "left").fillna({"requests": 0})
