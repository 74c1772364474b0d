"""An incrementally maintained lead table whose merge cost scales with the batch size.

A lead is a mergeable aggregate of an email address's records. A merge commits partial aggregates
for its batch without reading stored leads, and these are combined on read or during compaction.
A correction, however, retracts a record from an aggregate. Only then is the lead recomputed from a
ledger of all its records, and the full aggregate supersedes the earlier ones. Ledger commits are
hash-partitioned by email into folders of a target size, so a correction reads one small folder per
commit, and the number of commits grows only logarithmically with the number of merges.

A merge writes three tables under one version, and the lead table commits last. If that commit is
missing, the next merge ignores and overwrites that version of the other two. Merges are therefore
order-independent and idempotent: a repeated or interrupted merge never double-counts a record.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    flatten,
    isnull,
    lit,
    lower,
    max_by,
    pmod,
    sort_array,
    split,
    struct,
    when,
)

from formtide.operators.aggregates import last_per_key
from formtide.sources.stores import VersionedTable, id_range
from formtide.workspace import materialize, release_stages

ADDRESS_BUCKETS = 32
LEDGER_ROWS_PER_FOLDER = 100_000

_RECORD_KEY = ["channel", "record_id"]
_VERSION_COLUMNS = ["received_at", "revision"]
_VERSION_SCHEMA = "channel string, record_id bigint, received_at timestamp, revision bigint, email string"
_LEDGER_SCHEMA = (
    f"{_VERSION_SCHEMA}, name string, phone string, service string, belongs boolean"
)
_POSITION_TYPE = "struct<received_at: timestamp, channel: string, record_id: bigint>"
_LEADS_SCHEMA = (
    "email string, name string, phone string, requests bigint, first_seen timestamp, "
    "last_seen timestamp, services string, channels string, "
    f"name_from {_POSITION_TYPE}, phone_from {_POSITION_TYPE}, is_whole boolean"
)
_RECORD_FOLDERS = 12_288
# A commit that would exceed this limit writes larger folders instead.
_MAX_LEDGER_FOLDERS = 16_384


def read_leads(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the leads under ``out_dir``, one per email address that has an accepted record."""
    leads = _open_lead_table(spark, out_dir).read()
    return leads.where(col("requests") > 0).drop("name_from", "phone_from", "is_whole")


def merge_leads(
    records: DataFrame, out_dir: str, rows_per_folder: int = LEDGER_ROWS_PER_FOLDER
) -> None:
    """Upsert the leads that these records belong to, or belonged to before a late correction.

    ``rows_per_folder`` sets the target size of ledger folders and may differ between merges.
    """
    spark = records.sparkSession
    record_bucket = pmod(F.hash("channel", id_range("record_id")), lit(_RECORD_FOLDERS))
    record_table = VersionedTable(
        spark, f"{out_dir}/records", _VERSION_SCHEMA, tuple(_RECORD_KEY), record_bucket
    )
    ledger = _open_ledger(spark, out_dir, rows_per_folder)
    lead_table = _open_lead_table(spark, out_dir)
    version = lead_table.next_version()

    updates = _filter_new_versions(records, record_table, version)
    record_table.upsert(updates, version)
    entries = _build_ledger_entries(updates)
    ledger.upsert(entries, version)

    stale_emails = updates.select(col("former").alias("email")).dropna().distinct()
    partial_leads = _aggregate_leads(_entries_to_leads(entries, is_whole=False)).join(
        stale_emails, "email", "left_anti"
    )
    history = ledger.read(near=stale_emails).join(stale_emails, "email", "left_semi")
    latest_entries = last_per_key(history, ["email", *_RECORD_KEY], _VERSION_COLUMNS)
    lead_table.upsert(
        partial_leads.unionByName(
            _aggregate_leads(_entries_to_leads(latest_entries, is_whole=True))
        ),
        version,
    )
    release_stages(updates)


def _open_ledger(
    spark: SparkSession, out_dir: str, rows_per_folder: int
) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{out_dir}/ledger",
        _LEDGER_SCHEMA,
        filed_by=_email_bucket(_MAX_LEDGER_FOLDERS),
        rows_per_folder=rows_per_folder,
    )


def _open_lead_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Open the lead table. An email with all records retracted keeps a row with zero ``requests``."""
    path = f"{out_dir}/leads"
    return VersionedTable(
        spark,
        path,
        _LEADS_SCHEMA,
        ("email",),
        _email_bucket(),
        combine=_merge_summaries,
    )


def _merge_summaries(summaries: DataFrame, version: Column) -> DataFrame:
    """Merge each email's summaries (at most one per commit) from its last full recompute onward."""
    last_full_version = F.max(when(col("is_whole"), version)).over(
        Window.partitionBy("email")
    )
    flagged = summaries.withColumn(
        "is_current", version >= coalesce(last_full_version, version)
    )
    return _aggregate_leads(flagged.where("is_current"))


def _email_bucket(n_buckets: int = ADDRESS_BUCKETS) -> Column:
    return pmod(F.hash("email"), lit(n_buckets))


def _filter_new_versions(
    records: DataFrame, record_table: VersionedTable, version: int
) -> DataFrame:
    """Return new records and newer versions of stored ones, with the stored email as ``former``.

    A rejected record gets a null email and is kept only if it may supersede an accepted version.
    """
    normalized = records.withColumn(
        "email", when(col("violations") == "", lower("email"))
    )
    candidates = normalized.where(col("email").isNotNull() | (col("revision") > 0))
    batch = materialize(
        last_per_key(
            candidates.drop("message", "violations"), _RECORD_KEY, _VERSION_COLUMNS
        )
    )
    existing = record_table.read(before=version, near=batch).select(
        *_RECORD_KEY,
        struct(*_VERSION_COLUMNS).alias("known_version"),
        col("email").alias("former"),
    )
    is_newer = isnull("known_version") | (
        struct(*_VERSION_COLUMNS) > col("known_version")
    )
    updates = materialize(
        batch.join(existing, _RECORD_KEY, "left").where(is_newer).drop("known_version")
    )
    release_stages(batch)
    return updates


def _build_ledger_entries(updates: DataFrame) -> DataFrame:
    """Build an entry for each update's current email and, if it changed, a retraction for the old one."""
    additions = updates.where(col("email").isNotNull()).withColumn("belongs", lit(True))
    email_changed = col("former").isNotNull() & ~col("former").eqNullSafe(col("email"))
    retraction_columns = {"email": col("former"), "belongs": lit(False)}
    return additions.unionByName(
        updates.where(email_changed).withColumns(retraction_columns)
    )


def _entries_to_leads(entries: DataFrame, is_whole: bool) -> DataFrame:
    """Convert each ledger entry to a single-record lead, or a zero-request lead for a retraction."""

    def null_if_retracted(value: Column) -> Column:
        return when(col("belongs"), value)

    position = null_if_retracted(struct("received_at", "channel", "record_id"))
    return entries.select(
        "email",
        "name",
        "phone",
        col("belongs").cast("bigint").alias("requests"),
        position["received_at"].alias("first_seen"),
        position["received_at"].alias("last_seen"),
        null_if_retracted(col("service")).alias("services"),
        null_if_retracted(col("channel")).alias("channels"),
        position.alias("name_from"),
        when(col("phone").rlike("[0-9]"), position).alias("phone_from"),
        lit(is_whole).alias("is_whole"),
    )


def _aggregate_leads(leads: DataFrame) -> DataFrame:
    """Aggregate partial leads by email. The inputs must cover disjoint sets of records."""

    def merge_distinct_values(column: str) -> Column:
        values = flatten(collect_set(split(column, ",")))
        return array_join(sort_array(array_distinct(values)), ",").alias(column)

    return leads.groupBy("email").agg(
        max_by("name", "name_from").alias("name"),
        max_by("phone", "phone_from").alias("phone"),
        F.sum("requests").alias("requests"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        merge_distinct_values("services"),
        merge_distinct_values("channels"),
        F.max("name_from").alias("name_from"),
        F.max("phone_from").alias("phone_from"),
        F.max("is_whole").alias("is_whole"),
    )
