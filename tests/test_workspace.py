"""Test that jobs clean up only the staging data they no longer need."""

from pathlib import Path

import pytest

from formtide import workspace
from formtide.operators.graphs import connected_components
from formtide.operators.tiled_inverse import compute_expected_visits
from formtide.workspace import leaves_one_stage, materialize, release_stages
from tests.support import crash, to_sorted_tuples


@pytest.fixture
def stage_counts(monkeypatch, tmp_path):
    """Use an isolated staging directory and record its stage count before each new stage."""
    counts = []

    def fake_shared_folder(_):
        counts.append(len(list(tmp_path.iterdir())))
        return str(tmp_path)

    monkeypatch.setattr(workspace, "shared_folder", fake_shared_folder)
    return counts


def test_release_deletes_only_materialized_stages(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    staged_df = materialize(source_df)
    stage_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
    release_stages(source_df, staged_df.select("id"))
    assert source_df.count() == staged_df.count() == 3
    release_stages(staged_df, staged_df)
    assert not stage_dir.exists()


def test_job_retains_only_input_and_result_stages(spark, tmp_path, stage_counts):
    edges = materialize(
        spark.range(0, 200, 1, 2).selectExpr("id as node", "id + 1 as peer")
    )
    assert to_sorted_tuples(connected_components(edges)) == [
        (node, 0) for node in range(201)
    ]
    assert edges.count() == 200 and len(list(tmp_path.iterdir())) == 2 < len(
        stage_counts
    )


def test_failed_job_cleans_up_its_stages(spark, tmp_path, stage_counts):
    with pytest.raises(InterruptedError):
        leaves_one_stage(lambda: crash(materialize(spark.range(3))))()
    assert stage_counts and not list(tmp_path.iterdir())


def test_matrix_inversion_retains_at_most_one_previous_iteration(spark, stage_counts):
    self_loops = spark.range(6).selectExpr(
        "id as source", "id as target", "0.5D as chance"
    )
    assert to_sorted_tuples(compute_expected_visits(self_loops, tile_states=1)) == [
        (n, n, 2.0) for n in range(6)
    ]
    assert len(stage_counts) == 9 and max(stage_counts) == 3
