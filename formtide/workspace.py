"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from formtide.session import is_local_mode
from formtide.sources.files import make_run_scoped_name, remove_own

_Arguments = ParamSpec("_Arguments")

_STAGE_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TEMPORARY_STAGES: ContextVar[list[DataFrame]] = ContextVar("temporary_stages")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that all machines can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting is given a temporary folder instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="formtide-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{make_run_scoped_name(label)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back to truncate their lineage.

    Unlike an RDD checkpoint, Parquet allows downstream column pruning and gives the planner
    accurate size statistics for choosing broadcast joins. The result is called a *stage*.
    """
    spark = rows.sparkSession
    path = new_workspace_path(spark, "stage")
    rows.write.parquet(path)
    stage = spark.read.schema(rows.schema).parquet(path)
    _STAGE_FOLDERS[stage] = path
    _TEMPORARY_STAGES.get([]).append(stage)
    return stage


def release_stages(*stages: DataFrame) -> None:
    """Delete the files backing ``stages``. Call only after all downstream results are written.

    DataFrames that are not stages, or that have already been released, are ignored.
    """
    for stage in stages:
        if path := _STAGE_FOLDERS.pop(stage, None):
            remove_own(stage.sparkSession, path)


def replace_stage(stage: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next iteration's ``rows``, then release the previous ``stage``."""
    next_stage = materialize(rows)
    release_stages(stage)
    return next_stage


def leaves_one_stage(
    job: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a job to materialize its result and release its intermediate stages."""

    @wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        stages: list[DataFrame] = []
        token = _TEMPORARY_STAGES.set(stages)
        try:
            df = job(*args, **kwargs)
            result = df if df in stages else materialize(df)
            stages.remove(result)
        finally:
            _TEMPORARY_STAGES.reset(token)
            release_stages(*stages)
        _TEMPORARY_STAGES.get([]).append(result)
        return result

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in the block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
