"""Test that compaction preserves rows across crashes and restarts and deletes only its run's files."""

import math
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from formtide.cli import main
from formtide.plans.maintenance import open_event_store, event_store_compaction
from formtide.sources import compaction, files
from formtide.sources.compaction import (
    compact_table,
    partition_glob,
    list_partitions,
    list_replaced_files,
)
from formtide.sources.stores import AppendTable
from formtide.sources.tables import QUOTE_REQUESTS, UI_EVENTS
from formtide.streaming.inbox import Inbox
from formtide.streaming.landing import request_intake_job
from tests.support import (
    assert_matches_definition,
    at,
    crash,
    make_event,
    make_df,
    make_request,
    to_sorted_tuples,
    write_site,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def table(spark, tmp_path):
    return AppendTable(
        spark, str(tmp_path / "a table"), "id bigint, day int", ("id",), ("day",)
    )


@pytest.fixture
def restart(monkeypatch):
    """Return a function that simulates a process restart by assigning a new run tag."""
    run_ids = count()
    return lambda: monkeypatch.setattr(files, "_RUN_TAG", f"run{next(run_ids):09d}")


def rows(spark, start, stop, days=1):
    return spark.range(start, stop, 1, 1).withColumn(
        "day", (col("id") % days).cast("int")
    )


def populate_table(table, n_batches, size=4, days=2):
    for batch in range(n_batches):
        table.append(rows(table.spark, batch * size, (batch + 1) * size, days))
    return [(n, n % days) for n in range(n_batches * size)]


def read_raw_parquet(table):
    return to_sorted_tuples(table.spark.read.parquet(table.path))


def list_data_files(table):
    return set(Path(table.path).rglob("part-*"))


def test_auto_compaction_bounds_file_count_and_write_amplification(
    spark, table, monkeypatch
):
    original_rewrite = compaction._rewrite
    rewritten_counts = []

    def rewrite_spy(*args):
        source_paths = [
            file.path for _, selected_files in args[2] for file in selected_files
        ]
        rewritten_counts.append(spark.read.parquet(*source_paths).count())
        original_rewrite(*args)

    monkeypatch.setattr(compaction, "_rewrite", rewrite_spy)
    table = replace(table, max_small_files=8)
    for batch in range(100):
        table.append(rows(spark, batch * 2_000, batch * 2_000 + 2_500))
        assert len(list_data_files(table)) <= 8
    assert read_raw_parquet(table) == [(n, 0) for n in range(200_500)]
    assert sum(rewritten_counts) < 4 * 200_500


def test_key_lookup_pushes_down_batch_key_range(spark, table, capsys):
    populate_table(table, 2)
    in_range_df = table.read_near(rows(spark, 2, 6, days=2))
    in_range_df.explain("formatted")
    assert "GreaterThanOrEqual(id,2), LessThanOrEqual(id,5)" in capsys.readouterr().out
    assert to_sorted_tuples(in_range_df) == [(2, 0), (3, 1), (4, 0), (5, 1)]


@pytest.mark.parametrize("is_same_run", [True, False])
def test_crash_at_any_step_causes_no_data_loss_or_duplicates(
    spark, table, monkeypatch, restart, is_same_run
):
    def inject_crash(operation, step_counter, crash_step):
        return lambda *args: (
            crash() if next(step_counter) == crash_step else operation(*args)
        )

    for crash_step in count():
        trial_table, step_counter = (
            replace(table, path=f"{table.path}-{crash_step}"),
            count(),
        )
        expected = populate_table(trial_table, 2, days=1)
        with monkeypatch.context() as patch:
            for name in ("move", "publish_text", "remove_own"):
                patch.setattr(
                    compaction,
                    name,
                    inject_crash(getattr(files, name), step_counter, crash_step),
                )
            try:
                compact_table(spark, trial_table.path)
                break
            except InterruptedError:
                assert to_sorted_tuples(trial_table.read()) == expected
        if not is_same_run:
            restart()
        trial_table.append(rows(spark, 0, 9))
        compact_table(spark, trial_table.path)
        assert to_sorted_tuples(trial_table.read()) == [*expected, (8, 0)]
        assert len(trial_table.read().inputFiles()) == 1
        assert not is_same_run or read_raw_parquet(trial_table) == [*expected, (8, 0)]
    assert crash_step > 6


def test_previous_run_files_are_retained_until_manually_deleted(
    spark, table, restart, capsys
):
    expected = populate_table(table, 3)
    previous_files = list_data_files(table)
    restart()
    main(["compact", table.path])
    reported_files = {
        Path(line.removeprefix("file:"))
        for line in capsys.readouterr().out.splitlines()
    }
    assert reported_files == previous_files <= list_data_files(table)
    assert to_sorted_tuples(table.read()) == read_raw_parquet(table) == expected
    assert len(table.read().inputFiles()) == 2

    for file in reported_files:
        file.unlink()
    restart()
    compact_table(spark, table.path)
    assert to_sorted_tuples(table.read()) == read_raw_parquet(table) == expected
    assert (
        len(list_data_files(table)) == 2
        and list_replaced_files(spark, table.path) == []
    )


def test_remove_own_rejects_path_not_owned_by_current_run(spark, tmp_path):
    with pytest.raises(PermissionError):
        files.remove_own(spark, str(tmp_path))
    assert tmp_path.exists()


def test_large_partitions_are_split_by_target_file_size(spark, table):
    expected = populate_table(table, 6, size=2_000)
    table.append(rows(spark, 12_000, 40_000))
    before = compact_table(spark, table.path, target_bytes=10_000)
    after = list_partitions(spark, partition_glob(table.path, 1))
    for old, new in zip(before, after, strict=True):
        assert 1 < len(new.files) <= math.ceil(old.size / 10_000)
    assert before[0] == after[0] and len(after[1].files) < len(before[1].files)
    assert compact_table(spark, table.path, target_bytes=10_000) == after
    assert list_partitions(spark, partition_glob(table.path, 1)) == after
    assert read_raw_parquet(table) == [
        *expected,
        *((n, 0) for n in range(12_000, 40_000)),
    ]


def test_compaction_handles_special_partition_values_and_schema_evolution(
    spark, tmp_path
):
    path = str(tmp_path)
    labels = [None, "007", "a b/c=d:%"]
    labelled_df = spark.createDataFrame(
        [(1, label) for label in labels], "n int, label string"
    )
    for batch_df in (
        labelled_df,
        labelled_df,
        labelled_df.withColumn("extra", lit("x")),
    ):
        writer = batch_df.write.options(**compaction.run_scoped_write_options()).mode(
            "append"
        )
        writer.partitionBy("label").parquet(path)
    expected = to_sorted_tuples(spark.read.parquet(path, mergeSchema=True))
    compact_table(spark, path)
    assert to_sorted_tuples(spark.read.parquet(path)) == expected
    assert len(list(tmp_path.rglob("part-*"))) == len(labels)


def test_streaming_job_compacts_store_across_restart(spark, tmp_path, restart):
    inbox = Inbox(spark, QUOTE_REQUESTS, str(tmp_path / "inbox"), max_files_per_batch=1)
    for start_id in (0, 4):
        for request_id in range(start_id, start_id + 4):
            inbox.deliver(
                make_df(
                    spark, QUOTE_REQUESTS, [make_request(0), make_request(request_id)]
                ).coalesce(1)
            )
        job = request_intake_job(inbox, str(tmp_path), max_small_files=2)
        job.drain()
        assert len(job.read().inputFiles()) <= 2
        restart()
    assert to_sorted_tuples(job.read().select("request_id")) == [(n,) for n in range(8)]
    assert spark.read.parquet(str(tmp_path / "requests")).count() == 8


def test_compacted_event_store_preserves_duplicates_and_accepts_appends(
    spark, tmp_path
):
    late_event = make_event(2, 5, "scroll", y=1.5, received_at=at(2 * SECONDS_PER_DAY))
    events = [
        make_event(1, 0, "up"),
        make_event(1, 0, "up"),
        late_event,
        make_event(3, SECONDS_PER_DAY, "up", user_id=None),
    ]
    site = write_site(tmp_path / "site", ui_events=events)
    out_dir = str(tmp_path / "out")
    first_day = date(2025, 9, 1)
    second_day_row = (date(2025, 9, 2), 1, 1, 1, 5, 1, 1)
    report_df = event_store_compaction(spark, site, out_dir).drop("bytes_before")
    assert to_sorted_tuples(report_df) == [
        (first_day, 3, 2, 2, 19, 2, 1),
        second_day_row,
    ]

    duplicate_df = make_df(spark, UI_EVENTS, [late_event]).withColumn(
        "event_day", lit(first_day)
    )
    open_event_store(spark, f"{out_dir}/events").append(duplicate_df)
    report_df = event_store_compaction(spark, site, out_dir).drop("bytes_before")
    assert to_sorted_tuples(report_df) == [
        (first_day, 4, 2, 2, 26, 2, 1),
        second_day_row,
    ]


def test_compacted_sample_matches_source_log(spark, sample_data):
    site = str(sample_data / "sf0.01")
    report = event_store_compaction(spark, site).toArrow()
    assert_matches_definition(report.select(range(5)), "stored_event_counts", site)
    for row in report.to_pylist():
        assert row["files_after"] == 1 and row["files_before"] >= row["arrival_days"]
