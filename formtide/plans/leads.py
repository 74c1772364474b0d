"""Build leads from requests: merging by email, deduplication, rate limiting and entity resolution."""

from collections.abc import Iterator
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    sha2,
    struct,
    unhex,
    when,
)

from formtide.functions.contacts import normalize_phone
from formtide.functions.times import to_micros, micros_between
from formtide.operators.graphs import cluster_by_shared_keys
from formtide.operators.matching import match_people
from formtide.operators.records import assemble_records, validate_posts
from formtide.operators.skew import salted_join
from formtide.operators.throttle import throttle
from formtide.operators.timeline import Timeline, latest, previous, running_total
from formtide.operators.validation import validate_requests, sanitize_fields
from formtide.plans.inputs import read_accepted_requests
from formtide.plans.lead_store import merge_leads, read_leads
from formtide.sources.tables import (
    FORM_ENTRIES,
    POSTED_PAYLOADS,
    QUOTE_REQUESTS,
    REQUEST_ORDER,
)
from formtide.workspace import materialize, new_workspace_path


def lead_table_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the accepted requests of all three channels into one stored lead per email address."""
    out_dir = out_dir or new_workspace_path(spark, "leads")
    for records in read_channel_records(spark, data_dir):
        merge_leads(records, out_dir)
    return read_leads(spark, out_dir)


def read_channel_records(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Yield each intake channel's sanitized records in a common schema, with their ``violations``.

    Only submissions can change, so the ``revision`` of the other records is 0.
    """
    form = validate_requests(sanitize_fields(QUOTE_REQUESTS.read(spark, data_dir)))
    entries = validate_requests(
        sanitize_fields(assemble_records(FORM_ENTRIES.read(spark, data_dir)))
    )
    posts = validate_posts(POSTED_PAYLOADS.read(spark, data_dir))
    for channel, records, record_id, received_at, revision in [
        ("form", form, "request_id", "received_at", lit(0)),
        ("entries", entries, "submission_id", "last_received", col("revision")),
        (
            "post",
            posts.where(posts.violations.isNotNull()),
            "post_id",
            "received_at",
            lit(0),
        ),
    ]:
        yield records.select(
            lit(channel).alias("channel"),
            col(record_id).alias("record_id"),
            col(received_at).alias("received_at"),
            revision.cast("bigint").alias("revision"),
            *("name", "email", "phone", "service", "message", "violations"),
        )


def duplicate_requests(
    spark: SparkSession, data_dir: str, within_hours: int = 24
) -> DataFrame:
    """Flag accepted requests that duplicate a recent one, so that each is answered only once.

    A request is a duplicate if it occurs within ``within_hours`` of the previous one with the same
    email, service and message. The content is shuffled as its SHA-256 digest.
    """
    content_hash = unhex(
        sha2(concat_ws("\n", lower("email"), "service", "message"), 256)
    )
    validated = validate_requests(sanitize_fields(QUOTE_REQUESTS.read(spark, data_dir)))
    requests = validated.withColumn("content", content_hash)
    accepted = requests.where("accepted")
    is_duplicate = micros_between("previous_ts", "ts") <= to_micros(
        timedelta(hours=within_hours)
    )
    timeline = (
        Timeline.of_log(accepted, ["content"], REQUEST_ORDER, measured_on=requests)
        .scan(previous_ts=previous("ts"), place=running_total(lit(1)))
        .scan(
            original=latest(
                when(~is_duplicate.eqNullSafe(True), struct("request_id", "place"))
            )
        )
    )
    duplicate_index = col("place") - col("original.place")
    return timeline.to_frame().select(
        "request_id",
        col("original.request_id").alias("original_id"),
        duplicate_index.alias("copy_no"),
        (duplicate_index > 0).alias("is_duplicate"),
    )


def request_throttle(
    spark: SparkSession, data_dir: str, wait_seconds: int = 60
) -> DataFrame:
    """Rate-limit each user to one request per ``wait_seconds``, flagging bursts the page allows."""
    requests = QUOTE_REQUESTS.read(spark, data_dir).select(
        "request_id", "user_id", "ts"
    )
    return throttle(requests, "user_id", timedelta(seconds=wait_seconds)).drop("ts")


def lead_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accepted requests into customers or spam rings by shared emails and phone numbers.

    Clusters are connected components, each identified by its minimum request ID.
    """
    email = lower("email").alias("email")
    phone = normalize_phone(col("phone")).alias("phone")
    requests = materialize(read_accepted_requests(spark, data_dir, email, phone))
    nodes = requests.withColumnRenamed("request_id", "node")
    memberships = nodes.select(
        "node", explode(array("email", "phone")).alias("key")
    ).dropna()
    members = nodes.join(cluster_by_shared_keys(memberships), "node", "left").select(
        col("node").alias("request_id"), coalesce("cluster", "node").alias("cluster_id")
    )
    members = materialize(members)
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    members_with_size = salted_join(
        members, cluster_sizes, "cluster_id", identity="request_id"
    )
    return members_with_size.select("request_id", "cluster_id", "cluster_size")


def fuzzy_lead_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match requests from the same person across all channels, despite mistyped contact details.

    Returns one row per parseable record, including rejected ones, since a typo is often the cause
    of rejection. Records matched to the same person share a ``person_id``.
    """
    records = reduce(DataFrame.unionByName, read_channel_records(spark, data_dir))
    contacts = records.select(
        "channel", "record_id", "name", "email", "phone"
    ).distinct()
    return match_people(contacts, label=concat_ws(":", "channel", "record_id"))
