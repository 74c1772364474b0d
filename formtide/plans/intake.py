"""Ingest requests from the three channels and quarantine invalid records with the failure reason.

Every job is idempotent: it can be interrupted and rerun on the same outputs without duplicates.
Outputs are partitioned by arrival date or ID range, and an append reads only affected partitions.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from formtide.form import FIELDS
from formtide.functions.strict_json import extract_string_fields
from formtide.functions.times import to_utc_date
from formtide.operators.aggregates import last_per_key
from formtide.operators.records import assemble_records, validate_posts
from formtide.operators.validation import (
    filter_accepted_records,
    sanitize_fields,
    validate_raw_requests,
)
from formtide.sources.arrivals import ArrivalRange, compute_arrival_ranges
from formtide.sources.stores import AppendTable, id_range
from formtide.sources.tables import FORM_ENTRIES, POSTED_PAYLOADS, QUOTE_REQUESTS
from formtide.workspace import cached, new_workspace_path

FIELDS_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)

_ARRIVAL_PARTITION_COLUMNS = ("arrival_day",)
_VERSION_COLUMNS = ("last_received", "revision")


def request_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_format: str = "parquet",
) -> DataFrame:
    """Store accepted quote requests as JSON payloads and quarantine the rest with their violations.

    ``store_format`` is parquet or json (JSON Lines). Returns the union of both output tables.
    """
    out_dir = out_dir or new_workspace_path(spark, "request-intake")
    store, quarantine = append_requests(
        QUOTE_REQUESTS.read(spark, data_dir), out_dir, store_format
    )
    combined = _union_stored_and_quarantined(store.read(), quarantine.read())
    return combined.select("request_id", "accepted", "violations", "payload")


def append_requests(
    requests: DataFrame, out_dir: str, store_format: str = "parquet"
) -> tuple[AppendTable, AppendTable]:
    """Validate raw requests, route them to the store or quarantine in ``out_dir``, and return both."""
    spark = requests.sparkSession
    key = QUOTE_REQUESTS.identity
    base_schema = (
        "request_id bigint, ts timestamp, received_at timestamp, payload string"
    )
    store = AppendTable(
        spark,
        f"{out_dir}/store",
        f"{base_schema}, arrival_day date",
        key,
        _ARRIVAL_PARTITION_COLUMNS,
        store_format,
    )
    quarantine_schema = f"{QUOTE_REQUESTS.schema}, violations string, arrival_day date"
    quarantine = AppendTable(
        spark,
        f"{out_dir}/quarantine",
        quarantine_schema,
        key,
        _ARRIVAL_PARTITION_COLUMNS,
    )

    validated = validate_raw_requests(requests).withColumn(
        "arrival_day", to_utc_date("received_at")
    )
    _store_or_quarantine(store, quarantine, validated, col("accepted"))
    return store, quarantine


def entry_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assemble name/value pairs into requests, store the accepted ones and quarantine the rest.

    When late-arriving entries change a submission, a new version is appended to the appropriate
    output and supersedes earlier versions in both. Returns the latest version of each submission
    across both output tables, with sanitized fields.
    """
    out_dir = out_dir or new_workspace_path(spark, "entry-intake")
    key = ("submission_id", *_VERSION_COLUMNS)
    partition_columns = ("id_range",)
    base_schema = (
        "submission_id bigint, last_received timestamp, revision bigint, id_range int"
    )
    store = AppendTable(
        spark,
        f"{out_dir}/store",
        f"{base_schema}, payload string",
        key,
        partition_columns,
    )
    quarantine_schema = f"{base_schema}, {FIELDS_SCHEMA}, violations string"
    quarantine = AppendTable(
        spark, f"{out_dir}/quarantine", quarantine_schema, key, partition_columns
    )

    records = assemble_records(FORM_ENTRIES.read(spark, data_dir))
    validated = validate_raw_requests(records).withColumn(
        "id_range", id_range("submission_id")
    )
    _store_or_quarantine(store, quarantine, validated, col("accepted"))

    decoded = store.read().withColumn(
        "record", extract_string_fields(col("payload"), FIELDS)
    )
    combined = _union_stored_and_quarantined(
        decoded.select(*key, "record.*"), sanitize_fields(quarantine.read())
    )
    latest_versions = last_per_key(combined, ["submission_id"], _VERSION_COLUMNS)
    return latest_versions.select("submission_id", *FIELDS, "accepted", "violations")


def posted_payload_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate posted JSON against the form, store valid posts as typed rows and quarantine the rest.

    Returns the union of both output tables, with the status of every post.
    """
    out_dir = out_dir or new_workspace_path(spark, "post-intake")
    key = POSTED_PAYLOADS.identity
    base_schema = "post_id bigint, received_at timestamp"
    store_schema = (
        f"{base_schema}, origin_host string, {FIELDS_SCHEMA}, arrival_day date"
    )
    store = AppendTable(
        spark, f"{out_dir}/store", store_schema, key, _ARRIVAL_PARTITION_COLUMNS
    )
    diagnostics_schema = (
        "status string, violations string, email string, service string"
    )
    quarantine_schema = (
        f"{POSTED_PAYLOADS.schema}, {diagnostics_schema}, arrival_day date"
    )
    quarantine = AppendTable(
        spark,
        f"{out_dir}/quarantine",
        quarantine_schema,
        key,
        _ARRIVAL_PARTITION_COLUMNS,
    )

    posts = POSTED_PAYLOADS.read(spark, data_dir).withColumn(
        "arrival_day", to_utc_date("received_at")
    )
    _store_or_quarantine(
        store, quarantine, validate_posts(posts), col("status") == "accepted"
    )

    combined = _union_stored_and_quarantined(
        store.read().withColumn("status", lit("accepted")), quarantine.read()
    )
    return combined.select(*key, "status", "violations", "email", "service")


def request_store_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    received_from: datetime | None = None,
    received_until: datetime | None = None,
    backfill_runs: int = 3,
) -> DataFrame:
    """Incrementally load accepted requests into the daily store and count its rows by day and service.

    If no arrival range is given, the whole log is backfilled in ``backfill_runs`` successive ranges.
    """
    out_dir = out_dir or new_workspace_path(spark, "request-store")
    if received_from or received_until:
        ranges = [ArrivalRange(received_from, received_until)]
    else:
        ranges = compute_arrival_ranges(
            QUOTE_REQUESTS.read(spark, data_dir), backfill_runs
        )
    for arrival_range in ranges:
        ingest_arrivals(spark, data_dir, out_dir, arrival_range)
    stored = _open_daily_store(spark, out_dir).read()
    return stored.groupBy("request_day", "service").agg(
        count("*").alias("stored"),
        count_if(to_utc_date("received_at") > col("request_day")).alias("stored_late"),
        F.max("received_at").alias("last_received"),
    )


def ingest_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str, arrival_range: ArrivalRange
) -> None:
    """Append accepted requests received in a range to the daily store, skipping existing ones.

    The store is partitioned by event date, so a late-arriving request goes to an earlier partition.
    Only the affected partitions are scanned for duplicates. Ranges may overlap.
    """
    accepted = filter_accepted_records(
        arrival_range.select(QUOTE_REQUESTS.read(spark, data_dir))
    )
    with cached(accepted.withColumn("request_day", to_utc_date("ts"))) as batch:
        _open_daily_store(spark, out_dir).append(batch)


def _open_daily_store(spark: SparkSession, out_dir: str) -> AppendTable:
    return AppendTable(
        spark,
        f"{out_dir}/requests_by_day",
        f"{QUOTE_REQUESTS.schema}, request_day date",
        QUOTE_REQUESTS.identity,
        partition_by=("request_day",),
    )


def _store_or_quarantine(
    store: AppendTable,
    quarantine: AppendTable,
    validated: DataFrame,
    is_accepted: Column,
) -> None:
    with cached(validated):
        store.append(validated.where(is_accepted))
        quarantine.append(validated.where(~is_accepted))


def _union_stored_and_quarantined(
    stored: DataFrame, quarantined: DataFrame
) -> DataFrame:
    accepted = stored.withColumns({"accepted": lit(True), "violations": lit("")})
    rejected = quarantined.withColumn("accepted", lit(False))
    return accepted.unionByName(rejected, allowMissingColumns=True)
