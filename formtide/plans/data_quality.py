"""Data quality reports on raw data: field values, schema drift and log delivery."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    levenshtein,
    lit,
    nullifzero,
    sequence,
    spark_partition_id,
    when,
)

from formtide.form import FIELDS
from formtide.functions.contacts import extract_email_domain
from formtide.functions.text import is_ascii, is_blank, utf16_length
from formtide.functions.times import to_utc_date, to_utc_week_start
from formtide.operators.aggregates import (
    with_cumulative_weights,
    first_per_key,
    percentile,
)
from formtide.operators.skew import SkewProfile, estimate_num_partitions
from formtide.operators.timeline import Timeline
from formtide.plans.inputs import read_accepted_requests
from formtide.sources.tables import (
    DELIVERY_RESPONSES,
    FIELD_EVENTS,
    FORM_ENTRIES,
    LANGUAGE_CHANGES,
    PAGE_LOADS,
    QUOTE_REQUESTS,
    UI_EVENTS,
    Table,
    is_late_arrival,
)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw form fields: missing, distinct and non-ASCII values, and exact lengths."""
    value = col("value")
    request_count = col("requests")
    conditions = {
        "requests": lit(True),
        "null_values": value.isNull(),
        "empty_values": value == "",
        "blank_values": (value != "") & is_blank(value),
        "non_ascii_values": ~is_ascii(value),
    }
    count_columns = [*conditions, "distinct_values"]
    by_length = (
        QUOTE_REQUESTS.read(spark, data_dir)
        .select("request_id", *FIELDS)
        .distinct()
        .unpivot([], list(FIELDS), "field_name", "value")
        .groupBy("field_name", "value")
        .agg(count("*").alias("requests"))
        .groupBy(
            "field_name", nullifzero(utf16_length(value)).cast("bigint").alias("length")
        )
        .agg(
            *(
                F.sum(when(condition, request_count)).alias(name)
                for name, condition in conditions.items()
            ),
            count_if(value != "").alias("distinct_values"),
        )
    )
    # Each field has one row per distinct length, so its maximum length bounds the partition size.
    histogram = Timeline.of_bounded(by_length, ["field_name"], ["length"])
    profile = (
        with_cumulative_weights(histogram, weight="requests")
        .groupBy("field_name")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            percentile("length", 50).alias("median_length"),
            percentile("length", 99).alias("p99_length"),
            F.max("length").alias("max_length"),
        )
    )
    fields = spark.range(1).select(explode(lit(list(FIELDS))).alias("field_name"))
    return fields.join(profile, "field_name", "left").fillna(0, count_columns)


def entry_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field names embedded forms send each week, with duplicate and conflict counts."""
    entries = FORM_ENTRIES.read(spark, data_dir).fillna(
        "", ["field_name", "field_value"]
    )
    submission_fields = entries.groupBy("submission_id", "field_name").agg(
        (F.min("pos") != F.max("pos")).alias("is_repeated"),
        (F.min("field_value") != F.max("field_value")).alias("is_conflicting"),
    )
    week = to_utc_week_start(F.min("received_at")).alias("week_start")
    submissions = entries.groupBy("submission_id").agg(week)
    weekly = (
        SkewProfile.measure(entries, ["submission_id"], ["field_name"])
        .join(submission_fields, submissions)
        .groupBy("week_start", "field_name")
        .agg(
            count("*").alias("submissions"),
            count_if("is_repeated").alias("repeated"),
            count_if("is_conflicting").alias("conflicting"),
        )
    )
    weekly_totals = submissions.groupBy("week_start").agg(count("*").alias("week_size"))
    first_week = F.min("week_start").over(Window.partitionBy("field_name"))
    return weekly.join(weekly_totals, "week_start").select(
        "week_start",
        "field_name",
        col("field_name").isin(*FIELDS).alias("is_expected"),
        (col("week_start") == first_week).alias("is_new"),
        "submissions",
        (col("submissions") / col("week_size")).alias("share"),
        "repeated",
        "conflicting",
    )


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the browser logs per arrival day for duplicate, late, early and orphaned rows.

    A response is orphaned if its request is missing. Other rows are orphaned if their page load
    is missing.
    """
    page_load_logs = [
        PAGE_LOADS,
        UI_EVENTS,
        FIELD_EVENTS,
        LANGUAGE_CHANGES,
        QUOTE_REQUESTS,
    ]
    return _count_by_parent(
        spark, data_dir, page_load_logs, parent=PAGE_LOADS
    ).unionByName(
        _count_by_parent(spark, data_dir, [DELIVERY_RESPONSES], parent=QUOTE_REQUESTS)
    )


def email_domain_typos(
    spark: SparkSession, data_dir: str, common_percent: int = 2, max_edits: int = 2
) -> DataFrame:
    """Find valid email domains that look like typos of a common one, and suggest the correction.

    At most ``100 / common_percent`` domains can be common, so they are broadcast. Each is compared
    only with domains whose length is within ``max_edits`` of its own.
    """
    domain = extract_email_domain(col("email")).alias("domain")
    domains = read_accepted_requests(spark, data_dir, domain).groupBy("domain").count()
    is_common = (
        col("count") * 100 >= domains.agg(F.sum("count")).scalar() * common_percent
    )
    length = F.length("domain")
    common_domains = domains.where(is_common).select(
        col("domain").alias("suggestion"),
        (-col("count")).alias("rarity"),
        explode(sequence(length - max_edits, length + max_edits)).alias("length"),
    )
    candidates = (
        domains.where(~is_common)
        .withColumn("length", length)
        .join(broadcast(common_domains), "length")
        .withColumn("distance", levenshtein("domain", "suggestion", max_edits))
        .where(col("distance") >= 0)
    )
    best_matches = first_per_key(
        candidates, ["domain"], ["distance", "rarity", "suggestion"]
    )
    return best_matches.select(
        "domain", "suggestion", "distance", col("count").alias("requests")
    )


def _count_by_parent(
    spark: SparkSession, data_dir: str, logs: list[Table], parent: Table
) -> DataFrame:
    """Count rows per log and day, co-locating each with its duplicates and parent in one shuffle.

    The partition count scales with the row count, and hot parent keys are salted. Nearly all rows
    are distinct, so aggregating before the shuffle would only waste task memory.
    """
    (parent_id,) = parent.identity
    projected_logs = (
        log.read(spark, data_dir).select(
            lit(log.name).alias("log_name"),
            to_utc_date("received_at").alias("arrival_day"),
            parent_id,
            col(*log.identity).alias("row_id"),
            is_late_arrival().alias("is_late"),
            (col("received_at") < col("ts")).alias("is_early"),
        )
        for log in logs
    )
    log_rows = reduce(DataFrame.unionByName, projected_logs)
    parents = parent.read(spark, data_dir).select(parent_id)
    num_partitions = estimate_num_partitions(log_rows, parents)
    skew = SkewProfile.measure(log_rows, [parent_id], ["row_id"])
    row_counts = log_rows.withColumn("count", lit(1))
    if skew.has_hot_copies:
        # Pre-aggregate per input split so that a row's duplicates don't all go to one task.
        by_split = log_rows.withColumn("split", spark_partition_id())
        row_counts = (
            by_split.repartition(num_partitions, "row_id", "split")
            .groupBy(*by_split.columns)
            .count()
        )
    deduplicated = (
        skew.with_one_salt(row_counts)
        .repartition(num_partitions, *skew.salted_keys)
        .groupBy(
            *skew.salted_keys,
            "log_name",
            "arrival_day",
            "row_id",
            "is_late",
            "is_early",
        )
        .agg(F.sum("count").alias("count"))
    )
    salted_parents = skew.with_every_salt(
        parents.distinct().withColumn("has_parent", lit(True))
    )
    salted_parents = salted_parents.repartition(num_partitions, *skew.salted_keys).hint(
        "shuffle_hash"
    )
    return (
        deduplicated.join(salted_parents, skew.salted_keys, "left")
        .groupBy("log_name", "arrival_day")
        .agg(
            F.sum("count").alias("raw_rows"),
            count("*").alias("distinct_rows"),
            count_if("is_late").alias("late_rows"),
            count_if("is_early").alias("early_rows"),
            count_if(col("has_parent").isNull()).alias("orphan_rows"),
        )
    )
