"""User language preferences: current values, point-in-time lookups and change history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from formtide.functions.languages import get_language_or_default
from formtide.functions.text import null_to_empty
from formtide.operators.aggregates import with_share
from formtide.operators.preferences import (
    get_latest_preferences,
    join_preferences_asof,
    build_preference_periods,
)
from formtide.sources.arrivals import compute_arrival_ranges
from formtide.sources.stores import VersionedTable
from formtide.sources.tables import LANGUAGE_CHANGES, PAGE_LOADS
from formtide.workspace import new_workspace_path


def language_preference_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert batches of language changes into a table of each user's latest preference."""
    table = open_preference_table(
        spark, out_dir or new_workspace_path(spark, "preferences")
    )
    changes = LANGUAGE_CHANGES.read(spark, data_dir)
    for arrival_range in compute_arrival_ranges(changes, batches):
        merge_preferences(table, arrival_range.select(changes))
    return table.read().withColumn(
        "effective_lang", get_language_or_default(col("lang"))
    )


def open_preference_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Open the table of latest preferences under ``out_dir``; the first merge creates it."""
    schema = "user_id bigint, event_id bigint, changed_at timestamp, lang string"
    return VersionedTable(spark, f"{out_dir}/preferences", schema, key=("user_id",))


def merge_preferences(table: VersionedTable, changes: DataFrame) -> None:
    """Insert new users and update those with a newer change, in a single idempotent commit."""
    ordering_key = struct("changed_at", "event_id")
    existing = table.read().select("user_id", ordering_key.alias("stored"))
    candidates = get_latest_preferences(changes).withColumnRenamed("ts", "changed_at")
    is_newer = col("stored").isNull() | (ordering_key > col("stored"))
    table.upsert(candidates.join(existing, "user_id", "left").where(is_newer))


def language_at_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each page load to the user's most recent prior language preference."""
    loads = PAGE_LOADS.read(spark, data_dir).select("load_id", "user_id", "ts")
    return join_preferences_asof(loads, LANGUAGE_CHANGES.read(spark, data_dir)).drop(
        "ts"
    )


def preference_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contiguous, non-overlapping validity periods per user from the language change log."""
    return build_preference_periods(LANGUAGE_CHANGES.read(spark, data_dir))


def stored_language_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the language in browser storage with the logged one, to measure lost preferences."""
    stored_lang = col("stored_lang")
    loads = PAGE_LOADS.read(spark, data_dir).select(
        "load_id", "user_id", "ts", stored_lang
    )
    language_pair_counts = (
        join_preferences_asof(loads, LANGUAGE_CHANGES.read(spark, data_dir))
        .where(col("change_id").isNotNull())
        .withColumns(
            {
                "logged_lang": col("lang"),
                "browser_lang": get_language_or_default(stored_lang),
            }
        )
        .withColumn("agrees", col("logged_lang") == col("browser_lang"))
        .groupBy("logged_lang", "browser_lang", "agrees")
        .agg(
            count("*").alias("loads"),
            count_distinct("user_id").alias("users"),
            count_if(null_to_empty(stored_lang) == "").alias("empty_storage_loads"),
        )
    )
    return with_share(language_pair_counts, "loads", within="logged_lang", name="share")
