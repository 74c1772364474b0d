"""Null out personal data (PII) past its retention period without deleting rows."""

from collections.abc import Iterator
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    sha2,
    unhex,
    unix_micros,
    when,
)

from formtide.form import FIELDS
from formtide.functions.text import ascii_lower
from formtide.functions.times import to_micros, to_utc_date
from formtide.operators.aggregates import last_per_key
from formtide.operators.records import assemble_records, validate_posts
from formtide.operators.skew import salted_join
from formtide.operators.validation import sanitize_fields
from formtide.sources.files import glob_paths
from formtide.sources.stores import VersionedTable
from formtide.sources.tables import (
    FIELD_EVENTS,
    FORM_ENTRIES,
    LEAD_REVIEWS,
    POSTED_PAYLOADS,
    QUOTE_REQUESTS,
    Table,
)
from formtide.workspace import materialize, new_workspace_path, release_stages

PERSONAL_COLUMNS = {
    QUOTE_REQUESTS: FIELDS,
    FORM_ENTRIES: ("field_value",),
    POSTED_PAYLOADS: ("body",),
    FIELD_EVENTS: ("field_value",),
}
AUDIT_SCHEMA = "table_name string, row_id bigint, pos int, arrival_day date"


def personal_data_purge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retention_days: int = 90,
) -> DataFrame:
    """Write copies of the intake tables and the field event log with expired PII set to null.

    A record expires if received over ``retention_days`` before the latest request, submission or
    post. All records for an email address are retained if any is recent or was last reviewed as
    won. Source tables are not modified, and an audit table lists the purged row IDs. The result
    contains counts per table and arrival day, read back from the copies and the audit table.

    Raises ``FileExistsError`` if ``out_dir`` contains earlier copies. Their PII may have expired
    since, and would remain readable despite being reported as purged.
    """
    out_dir = out_dir or new_workspace_path(spark, "purge")
    if any(glob_paths(spark, f"{out_dir}/{table.name}") for table in PERSONAL_COLUMNS):
        raise FileExistsError(
            f"{out_dir} holds the copies of an earlier purge, with personal details. "
            "Purge into a new folder, and then remove this one."
        )
    records = materialize(
        reduce(DataFrame.unionByName, _read_hashed_records(spark, data_dir))
    )
    latest_micros = records.agg(F.max(unix_micros("received_at"))).first()[0]
    age_micros = lit(latest_micros).cast("bigint") - unix_micros("received_at")
    is_past_retention = age_micros > to_micros(timedelta(days=retention_days))
    expired = materialize(_find_expired_records(records, is_past_retention))

    count_dfs, audit_dfs = [], []
    for table, pii_columns in PERSONAL_COLUMNS.items():
        flagged = _with_purge_flag(
            table, table.read(spark, data_dir), expired, is_past_retention
        )
        output_table = VersionedTable(spark, f"{out_dir}/{table.name}", table.schema)
        output_table.replace(
            flagged.withColumns(
                {name: when(~flagged.purge, flagged[name]) for name in pii_columns}
            )
        )
        count_dfs.append(_count_rows_and_values(table, output_table.read()))
        audit_dfs.append(_select_audit_rows(table, flagged.where("purge")))
    audit_table = VersionedTable(spark, f"{out_dir}/audit", AUDIT_SCHEMA)
    audit_table.replace(reduce(DataFrame.unionByName, audit_dfs))
    release_stages(records, expired)

    group_keys = ["table_name", "arrival_day"]
    purged_counts = (
        audit_table.read().groupBy(group_keys).agg(count("*").alias("purged_rows"))
    )
    report = reduce(DataFrame.unionByName, count_dfs).join(
        purged_counts, group_keys, "left"
    )
    return report.fillna({"purged_rows": 0}).select(
        *group_keys, "stored_rows", "purged_rows", "values_left"
    )


def _read_hashed_records(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Yield each channel's records with emails hashed, so they are not persisted in plaintext."""
    reviews = LEAD_REVIEWS.read(spark, data_dir)
    latest_reviews = last_per_key(reviews, ["request_id"], ["reviewed_at", "review_id"])
    won_flags = latest_reviews.selectExpr(
        "request_id as record_id", "verdict = 'won' as is_won"
    )
    requests = sanitize_fields(QUOTE_REQUESTS.read(spark, data_dir))
    submissions = sanitize_fields(assemble_records(FORM_ENTRIES.read(spark, data_dir)))
    email_hash = unhex(sha2(nullif(ascii_lower(col("email")), lit("")), 256))

    def to_common_schema(
        table: Table, df: DataFrame, timestamp_col: str = "received_at"
    ) -> DataFrame:
        return df.select(
            lit(table.name).alias("table_name"),
            col(table.identity[0]).alias("record_id"),
            col(timestamp_col).alias("received_at"),
            email_hash.alias("contact"),
            lit(False).alias("is_won"),
        )

    request_records = (
        to_common_schema(QUOTE_REQUESTS, requests).drop("is_won").distinct()
    )
    yield request_records.join(won_flags, "record_id", "left").fillna({"is_won": False})
    yield to_common_schema(FORM_ENTRIES, submissions, "last_received")
    yield to_common_schema(
        POSTED_PAYLOADS, validate_posts(POSTED_PAYLOADS.read(spark, data_dir))
    )


def _find_expired_records(records: DataFrame, is_past_retention: Column) -> DataFrame:
    should_retain = ~is_past_retention | col("is_won")
    retained_contacts = (
        records.where(should_retain)
        .select("contact", lit(True).alias("is_spared"))
        .distinct()
    )
    candidates = records.where(~should_retain)
    flagged = salted_join(
        candidates,
        retained_contacts.dropna(),
        "contact",
        identity="record_id",
        how="left",
    )
    return flagged.where(isnull("is_spared")).select("table_name", "record_id")


def _with_purge_flag(
    table: Table, df: DataFrame, expired: DataFrame, is_past_retention: Column
) -> DataFrame:
    """Add the ``purge`` flag. Field events have no parent record and expire by their own age."""
    if table is FIELD_EVENTS:
        return df.withColumn("purge", is_past_retention.eqNullSafe(True))
    join_key = table.identity[0]
    expired_in_table = expired.where(col("table_name") == table.name)
    expired_ids = expired_in_table.select(
        col("record_id").alias(join_key), lit(True).alias("purge")
    )
    return df.join(expired_ids, join_key, "left").fillna({"purge": False})


def _select_audit_rows(
    table: Table, df: DataFrame, *extra_columns: Column
) -> DataFrame:
    return df.select(
        lit(table.name).alias("table_name"),
        col(table.identity[0]).alias("row_id"),
        (col("pos") if "pos" in table.identity else lit(None)).cast("int").alias("pos"),
        to_utc_date("received_at").alias("arrival_day"),
        *extra_columns,
    ).distinct()


def _count_rows_and_values(table: Table, df: DataFrame) -> DataFrame:
    non_null_count = sum(
        isnotnull(name).cast("int") for name in PERSONAL_COLUMNS[table]
    )
    audit_rows = _select_audit_rows(table, df, non_null_count.alias("n_values"))
    return audit_rows.groupBy("table_name", "arrival_day").agg(
        count("*").alias("stored_rows"), F.sum("n_values").alias("values_left")
    )
