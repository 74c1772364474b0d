"""Tests for the CLI and for job output and checkpoint directories."""

from types import SimpleNamespace

import pytest

from formtide.cli import build_parser, main
from formtide.registry import JOBS
from formtide.sources.tables import QUOTE_REQUESTS
from formtide.workspace import materialize, shared_folder
from tests.support import make_df, make_request, to_sorted_tuples, write_site


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_job_accepts_job_specific_options(spark, tmp_path):
    site = write_site(
        tmp_path / "site", quote_requests=[make_request(1), make_request(2, name="")]
    )
    out_dir = tmp_path / "out"
    result_path = str(tmp_path / "result")
    main(
        [
            "request_intake",
            site,
            f"--out-dir={out_dir}",
            "--store-format=json",
            f"--result={result_path}",
        ]
    )
    assert to_sorted_tuples(
        spark.read.parquet(result_path).select("request_id", "accepted")
    ) == [(1, True), (2, False)]
    assert list(out_dir.glob("store/arrival_day=*/*.json"))


def test_arrival_time_range_is_parsed_as_utc(spark, tmp_path, capsys):
    rows = [make_request(1, 86_399, service="nieve"), make_request(2, 86_400)]
    site = write_site(tmp_path, quote_requests=rows)
    main(["request_store_incremental", site, "--received-until=2025-09-02"])
    stdout = capsys.readouterr().out
    assert "nieve" in stdout and "pisos" not in stdout


def test_follow_processes_available_files_and_exits(spark, tmp_path):
    make_df(spark, QUOTE_REQUESTS, [make_request(1)]).write.parquet(
        str(tmp_path / "quote_requests")
    )
    main(["follow", "request_intake", str(tmp_path), str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out" / "requests")).count() == 1


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
