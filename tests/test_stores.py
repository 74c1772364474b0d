"""Test store consistency under reruns, overlapping batches and failures. Contacts are synthetic."""

import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, raise_error

from formtide.plans import lead_store
from formtide.plans.estimates import approx_active_users
from formtide.plans.intake import (
    append_requests,
    entry_intake,
    posted_payload_intake,
    request_intake,
    ingest_arrivals,
)
from formtide.plans.interactions import page_load_summary
from formtide.plans.lead_store import merge_leads, read_leads
from formtide.plans.leads import read_channel_records, lead_table_merge
from formtide.plans.localization import catalog_publish
from formtide.plans.preferences import merge_preferences, open_preference_table
from formtide.sources import stores
from formtide.sources.arrivals import ArrivalRange
from formtide.sources.files import mark_committed
from formtide.sources.stores import AppendTable, VersionedTable
from formtide.sources.tables import LANGUAGE_CHANGES, LOCALE_BUNDLES, QUOTE_REQUESTS
from tests.support import (
    VALID_FIELDS,
    at,
    crash,
    make_event,
    make_df,
    make_log_row,
    make_request,
    to_sorted_tuples,
    write_site,
)

SECONDS_PER_DAY = 86_400
PAIRS_SCHEMA = "id int, value string"


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), PAIRS_SCHEMA).coalesce(1)


@pytest.mark.parametrize("store_format", ["parquet", "json"])
def test_intake_round_trips_and_deduplicates_requests(spark, tmp_path, store_format):
    valid = make_request(1, 0.000001, message="línea\r\n\x1f😀")
    invalid = make_request(2, name="A\n", phone=None)
    site = write_site(tmp_path / "site", quote_requests=[valid, valid, invalid])
    output_dir = str(tmp_path / "out")
    store, quarantine = append_requests(
        make_df(spark, QUOTE_REQUESTS, [valid]), output_dir, store_format
    )
    result = request_intake(spark, site, output_dir, store_format)

    payload = VALID_FIELDS | {"message": "línea\n\x1f😀"}
    encoded = json.dumps(payload, ensure_ascii=False, separators=(",", ":"))
    assert to_sorted_tuples(result) == [
        (1, True, "", encoded),
        (2, False, "name:too_short", None),
    ]
    assert to_sorted_tuples(store.read().select("ts")) == [(valid["ts"],)]
    assert to_sorted_tuples(quarantine.read().select("name", "phone")) == [
        ("A\n", None)
    ]
    assert list(
        (tmp_path / "out" / "store").glob(f"arrival_day=2025-09-01/*.{store_format}")
    )


def make_form_entries(submission_id, second, *fields, first_pos=0):
    return [
        make_log_row(
            second,
            submission_id=submission_id,
            pos=pos,
            field_name=name,
            field_value=value,
        )
        for pos, (name, value) in enumerate(fields, first_pos)
    ]


@pytest.mark.parametrize("job", [entry_intake, lead_table_merge])
def test_late_entries_update_previously_stored_records(spark, tmp_path, job):
    valid = [*VALID_FIELDS.items()]
    early = make_form_entries(1, 0, *valid[:3]) + make_form_entries(
        2, 0, *valid, ("email", "old@example.com")
    )
    early += make_form_entries(3, 0, *valid)
    late = make_form_entries(
        1, 0, ("service", "nieve"), ("phone", "202 555 0100"), first_pos=3
    )
    late += make_form_entries(
        2, SECONDS_PER_DAY, ("email", "new@example.com"), first_pos=9
    )
    late += make_form_entries(3, SECONDS_PER_DAY, ("name", None), first_pos=9)
    partial_site = write_site(tmp_path / "early", form_entries=early)
    full_site = write_site(tmp_path / "whole", form_entries=early + late)
    for site in (partial_site, full_site, partial_site):
        result = job(spark, site, str(tmp_path / "out"))
    assert to_sorted_tuples(result) == to_sorted_tuples(job(spark, full_site))
    accepted = result.where("accepted") if job is entry_intake else result
    expected = [("ana@example.com", "202 555 0100"), ("new@example.com", "")]
    assert to_sorted_tuples(accepted.select("email", "phone").fillna("")) == expected


@pytest.mark.parametrize(
    "job", [request_intake, entry_intake, posted_payload_intake, lead_table_merge]
)
def test_new_batch_does_not_read_files_from_earlier_batches(spark, tmp_path, job):
    def write_batch(batch_id):
        first_id = batch_id * stores.IDS_PER_RANGE
        second = batch_id * SECONDS_PER_DAY
        valid = VALID_FIELDS | {"email": f"person{batch_id}@example.com"}
        records = dict(enumerate([valid, valid | {"name": ""}], first_id)).items()
        return write_site(
            tmp_path / str(batch_id),
            quote_requests=[
                make_request(id_, second, **fields) for id_, fields in records
            ],
            form_entries=[
                entry
                for i, f in records
                for entry in make_form_entries(i, second, *f.items())
            ],
            posted_payloads=[
                make_log_row(second, post_id=i, body=json.dumps(f)) for i, f in records
            ],
        )

    output_dir = tmp_path / "out"
    job(spark, write_batch(0), str(output_dir))
    existing_files = list(output_dir.rglob("part-*"))
    for file in existing_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_text("not Parquet")
    job(spark, write_batch(1), str(output_dir))
    assert len(list(output_dir.rglob("part-*"))) == 2 * len(existing_files)


def test_daily_sketches_merge_with_stored_sketches(spark, tmp_path):
    late = make_event(3, 5, "nav", user_id=3, received_at=at(SECONDS_PER_DAY))
    rows = [
        make_event(1, 0, "nav"),
        make_event(2, SECONDS_PER_DAY, "nav", user_id=2),
        late,
    ]
    site = write_site(tmp_path / "site", ui_events=rows)
    output_dir = str(tmp_path / "out")
    initial = approx_active_users(
        spark, site, output_dir, received_until=at(SECONDS_PER_DAY)
    )
    assert to_sorted_tuples(initial) == [(date(2025, 9, 1), 1, 1, 1)]
    for _ in range(2):
        merged = approx_active_users(
            spark, site, output_dir, received_from=at(SECONDS_PER_DAY)
        )
        assert to_sorted_tuples(merged) == [
            (date(2025, 9, 1), 2, 2, 2),
            (date(2025, 9, 2), 1, 3, 3),
        ]


def test_ingestion_handles_late_requests_and_overlapping_ranges(spark, tmp_path):
    rows = [
        make_request(1),
        make_request(2, SECONDS_PER_DAY),
        make_request(3, 5, received_at=at(2 * SECONDS_PER_DAY)),
        make_request(4, name=""),
    ]
    site = write_site(tmp_path / "site", quote_requests=rows * 2)
    output_dir = tmp_path / "out"
    for start, end in [
        (None, at(SECONDS_PER_DAY + 1)),
        (at(SECONDS_PER_DAY), None),
        (at(SECONDS_PER_DAY), None),
    ]:
        ingest_arrivals(spark, site, str(output_dir), ArrivalRange(start, end))
    stored = spark.read.parquet(str(output_dir / "requests_by_day")).select(
        "request_id", "request_day"
    )
    assert to_sorted_tuples(stored) == [
        (1, date(2025, 9, 1)),
        (2, date(2025, 9, 2)),
        (3, date(2025, 9, 1)),
    ]


def test_append_reads_only_affected_partitions(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id int, day date", ("id",), ("day",))
    # Add a corrupt file so that any attempt to read this partition fails.
    (tmp_path / "day=2025-01-01").mkdir()
    (tmp_path / "day=2025-01-01" / "part.parquet").write_text("not Parquet")
    df = spark.createDataFrame([(1, date(2025, 1, 2))], table.schema)
    table.append(df)
    table.append(df)
    assert to_sorted_tuples(
        table.read().where("day = '2025-01-02'")
    ) == to_sorted_tuples(df)


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    df = pairs(spark, (1, "x"))
    df.write.parquet(str(tmp_path / "_temporary" / "0" / "task_1_0001_m_000000"))
    table = AppendTable(spark, str(tmp_path), PAIRS_SCHEMA, ("id",))
    table.append(df)
    assert to_sorted_tuples(table.read()) == [(1, "x")]


def test_rejects_unsupported_file_format(spark):
    with pytest.raises(ValueError, match="json"):
        AppendTable(spark, "unused", PAIRS_SCHEMA, ("id",), file_format="csv")


def test_versions_are_merged_and_compacted_into_snapshots(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), PAIRS_SCHEMA, ("id",), commits_per_level=2
    )
    assert to_sorted_tuples(table.read()) == []
    for version in range(4):
        table.upsert(pairs(spark, (0, f"v{version}"), (version + 1, None)))
    assert to_sorted_tuples(table.read()) == [
        (0, "v3"),
        (1, None),
        (2, None),
        (3, None),
        (4, None),
    ]
    assert to_sorted_tuples(table.read(before=2)) == [(0, "v1"), (1, None), (2, None)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_compaction_reduces_directories_read(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA, commits_per_level=2)
    for version in range(0, 20, 2):
        table.upsert(pairs(spark, (version, "x")), version)
    assert to_sorted_tuples(table.read()) == [
        (version, "x") for version in range(0, 20, 2)
    ]
    assert to_sorted_tuples(table.read(before=9)) == [
        (version, "x") for version in range(0, 9, 2)
    ]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def make_partitioned_table(spark, tmp_path):
    partition_expr = pmod(F.hash("id"), lit(4_096))
    return VersionedTable(
        spark, str(tmp_path), PAIRS_SCHEMA, filed_by=partition_expr, rows_per_folder=100
    )


def make_pairs_df(spark, start, stop):
    return spark.range(start, stop, numPartitions=1).selectExpr(
        "int(id) as id", "'a' as value"
    )


@pytest.mark.parametrize(("n_rows", "n_folders"), [(50, 1), (700, 8), (12_000, 128)])
def test_lookup_scan_is_bounded_regardless_of_commit_size(
    spark, tmp_path, n_rows, n_folders
):
    table = make_partitioned_table(spark, tmp_path)
    table.upsert(make_pairs_df(spark, 0, n_rows))
    assert len(list(tmp_path.glob("*/file=*"))) == n_folders
    scanned_rows = to_sorted_tuples(table.read(near=make_pairs_df(spark, 7, 8)))
    assert (7, "a") in scanned_rows and len(scanned_rows) < 150


def test_compaction_splits_partitions_and_preserves_key_lookups(spark, tmp_path):
    table = replace(make_partitioned_table(spark, tmp_path), commits_per_level=2)
    for start, stop in [(0, 90), (90, 180), (180, 700), (700, 700), (700, 850)]:
        table.upsert(make_pairs_df(spark, start, stop))
    assert table.read().count() == 850
    assert table.read(near=make_pairs_df(spark, 0, 0)).isEmpty()
    for key in (0, 179, 699, 849):
        scanned_rows = to_sorted_tuples(
            table.read(near=make_pairs_df(spark, key, key + 1))
        )
        assert scanned_rows.count((key, "a")) == 1 and len(scanned_rows) < 250


def test_replaying_version_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA)
    for version in (0, 1, 1):
        table.upsert(pairs(spark, (version, "x")), version)
    assert to_sorted_tuples(table.read()) == [(0, "x"), (1, "x")]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), PAIRS_SCHEMA, ("id",))
    table.replace(pairs(spark, (1, "old")))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            table.read().withColumn("value", raise_error("lost").cast("string"))
        )
    assert to_sorted_tuples(table.read()) == [(1, "old")]


def test_interrupted_preference_merge_can_be_retried(spark, tmp_path, monkeypatch):
    def make_changes_df(*rows):
        rows = [
            make_log_row(s, event_id=s, user_id=user, lang=lang)
            for s, user, lang in rows
        ]
        return make_df(spark, LANGUAGE_CHANGES, rows)

    table = open_preference_table(spark, str(tmp_path))
    merge_preferences(table, make_changes_df((5, 1, "en"), (6, 2, "en")))
    second_batch = make_changes_df((4, 1, "pt"), (7, 2, None), (8, 3, "es"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stores, "mark_committed", crash)
        merge_preferences(table, second_batch)
    assert to_sorted_tuples(table.read().select("user_id", "lang")) == [
        (1, "en"),
        (2, "en"),
    ]
    merge_preferences(table, second_batch)
    merge_preferences(table, second_batch)
    assert to_sorted_tuples(table.read().select("user_id", "lang")) == [
        (1, "en"),
        (2, None),
        (3, "es"),
    ]


def test_retried_lead_merge_does_not_double_count(spark, tmp_path, monkeypatch):
    body = json.dumps(
        VALID_FIELDS
        | {"name": "Ana R.", "email": "ANA@example.com", "service": "nieve"}
    )
    site = write_site(
        tmp_path / "site",
        quote_requests=[make_request(1, phone="202 555 0100")] * 2,
        posted_payloads=[{"post_id": 1, "received_at": at(9), "body": body}],
    )
    form_records, _, post_records = read_channel_records(spark, site)
    output_dir = str(tmp_path / "out")
    merge_leads(post_records, output_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stores, "mark_committed", crash)
        merge_leads(form_records, output_dir)
    merge_leads(form_records, output_dir)
    assert to_sorted_tuples(read_leads(spark, output_dir)) == [
        (
            "ana@example.com",
            "Ana R.",
            "202 555 0100",
            2,
            at(0),
            at(9),
            "nieve,pisos",
            "form,post",
        )
    ]


def make_submissions_df(
    spark, ids, email_prefix_expr="concat('person', id)", revision=1
):
    return spark.range(ids.start, ids.stop, numPartitions=1).selectExpr(
        "'entries' as channel",
        "id as record_id",
        "timestamp_seconds(id) as received_at",
        f"{revision}L as revision",
        "concat('Name ', id) as name",
        f"concat({email_prefix_expr}, '@example.com') as email",
        "'' as phone",
        "'pisos' as service",
        "'' as violations",
    )


def test_ledger_reads_are_limited_to_partitions_with_corrections(spark, tmp_path):
    merge_leads(
        make_submissions_df(spark, range(1_000)), str(tmp_path), rows_per_folder=32
    )
    assert len(list(tmp_path.glob("ledger/*/file=*"))) == 32
    ledger = spark.read.parquet(*map(str, tmp_path.glob("ledger/*")))
    (target_partition,) = ledger.where("record_id = 7").select("file").first()
    for file in tmp_path.glob("ledger/*/*/part-*"):
        if file.parent.name != f"file={target_partition}":
            # Deliberately corrupt the file so that any attempt to read it fails.
            file.write_text("not Parquet")
    returning_and_new = make_submissions_df(
        spark, range(1_000, 3_000), "concat('person', id - 1000)"
    )
    merge_leads(returning_and_new, str(tmp_path))
    merge_leads(
        make_submissions_df(spark, range(7, 8), "'person8'", revision=2), str(tmp_path)
    )
    request_counts = {n: 1 + (n < 1_000) for n in range(2_000)} | {7: 1, 8: 3}
    expected = [
        (f"person{n}@example.com", f"Name {n + 1_000}", count)
        for n, count in request_counts.items()
    ]
    leads = read_leads(spark, str(tmp_path))
    assert to_sorted_tuples(leads.select("email", "name", "requests")) == sorted(
        expected
    )


def test_lead_merge_does_not_read_stored_leads(spark, tmp_path):
    merge_leads(make_submissions_df(spark, range(3), "'ana'"), str(tmp_path))
    (leads_file,) = tmp_path.glob("leads/*/*/part-*")
    original_bytes = leads_file.read_bytes()
    # Deliberately corrupt the file so that any attempt to read it fails.
    leads_file.write_text("not Parquet")
    merge_leads(make_submissions_df(spark, range(3, 5), "'ana'"), str(tmp_path))
    leads_file.write_bytes(original_bytes)
    assert to_sorted_tuples(
        read_leads(spark, str(tmp_path)).select("name", "requests")
    ) == [("Name 4", 5)]


def test_compaction_preserves_lead_corrections(spark, tmp_path):
    table = replace(
        lead_store._open_lead_table(spark, str(tmp_path)), commits_per_level=2
    )
    for version in range(7):
        ledger_entry = make_submissions_df(spark, range(version, version + 1), "'ana'")
        ledger_entry = ledger_entry.withColumn("belongs", lit(True))
        table.upsert(lead_store._entries_to_leads(ledger_entry, is_whole=version == 4))
    assert to_sorted_tuples(table.read(before=4).select("name", "requests")) == [
        ("Name 3", 4)
    ]
    assert to_sorted_tuples(table.read().select("name", "requests")) == [("Name 6", 3)]
    assert len(set(table.read().inputFiles())) == 3


def test_interrupted_lead_merge_does_not_affect_other_batches(
    spark, tmp_path, monkeypatch
):
    def crash_before_leads_commit(session, folder):
        return crash() if "/leads/" in folder else mark_committed(session, folder)

    interrupted_batch, other_batch = (
        make_submissions_df(spark, range(n, n + 2), "'ana'") for n in (0, 5)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stores, "mark_committed", crash_before_leads_commit)
        merge_leads(interrupted_batch, str(tmp_path))
    for records, expected in [
        (other_batch, 2),
        (interrupted_batch, 4),
        (other_batch, 4),
    ]:
        merge_leads(records, str(tmp_path))
        assert to_sorted_tuples(
            read_leads(spark, str(tmp_path)).select("requests")
        ) == [(expected,)]


def test_publish_replaces_catalog_and_quarantines_malformed_bundles(spark, tmp_path):
    def write_bundles(name, **bundles):
        rows = [
            {"bundle_id": bundle_id, "release_id": 1, "lang": lang, "bundle": text}
            for bundle_id, (lang, text) in enumerate(bundles.items())
        ]
        return write_site(tmp_path / name, locale_bundles=rows)

    output_dir = str(tmp_path / "out")
    catalog_publish(spark, write_bundles("old", es='{"gone": "x"}'), output_dir)
    catalog = catalog_publish(
        spark,
        write_bundles("new", es='{"title": "Hola"}', fr='{"title": "Cu'),
        output_dir,
    )
    assert to_sorted_tuples(catalog) == [(1, "es", "title", "Hola", 0)]
    quarantine = VersionedTable(
        spark, f"{output_dir}/unreadable_bundles", LOCALE_BUNDLES.schema
    )
    assert to_sorted_tuples(quarantine.read()) == [(1, 1, "fr", '{"title": "Cu')]


def test_malformed_bundles_are_quarantined_without_overriding_valid_bundles(
    spark, tmp_path
):
    bundles = ['{"title": "Cu', '{"title": "Vieja"}', '{"title": "Hola"}', "[]"]
    rows = [
        dict(bundle_id=n, release_id=1, lang="es", bundle=text)
        for n, text in enumerate(bundles)
    ]
    output_dir = str(tmp_path / "out")
    catalog = catalog_publish(
        spark, write_site(tmp_path / "site", locale_bundles=rows), output_dir
    )
    assert to_sorted_tuples(catalog) == [(1, "es", "title", "Hola", 0)]
    quarantine = VersionedTable(
        spark, f"{output_dir}/unreadable_bundles", LOCALE_BUNDLES.schema
    )
    assert to_sorted_tuples(quarantine.read().select("bundle_id")) == [(0,), (3,)]


def test_fact_table_is_partitioned_by_day(spark, tmp_path):
    site = write_site(
        tmp_path / "site",
        page_loads=[
            make_log_row(SECONDS_PER_DAY - 1),
            make_log_row(SECONDS_PER_DAY, load_id=2),
        ],
    )
    page_load_summary(spark, site, str(tmp_path / "out"))
    partitions = sorted(
        folder.name for folder in (tmp_path / "out").glob("*/*/load_day=*")
    )
    assert partitions == ["load_day=2025-09-01", "load_day=2025-09-02"]
