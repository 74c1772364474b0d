"""Output tables that stay consistent when a job is interrupted or rerun.

Both table types assume a single writer at a time.
"""

import secrets
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, takewhile
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    floor,
    lit,
    max_by,
    pmod,
    struct,
)
from pyspark.sql.types import IntegralType, StructType

from formtide.sources.compaction import (
    partition_glob,
    list_active_paths,
    merge_small_files,
    run_scoped_write_options,
)
from formtide.sources.files import (
    iter_committed_folders,
    mark_committed,
    glob_paths,
    name_of,
)

# JSON Lines would otherwise reduce timestamps to millisecond precision.
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
}

IDS_PER_RANGE = 1 << 20
_N_RANGES = 4_096
_SNAPSHOT_LEVEL = 99
# A batch that touches more partitions than this falls back to a full table scan.
_MAX_NAMED_FOLDERS = 10_000


def id_range(column: str) -> Column:
    """Bucket ids into consecutive ranges. Bucket ids wrap around to bound the partition count."""
    return pmod(floor(col(column) / IDS_PER_RANGE), lit(_N_RANGES)).cast("int")


class _ScanScope(NamedTuple):
    """The partition glob and key predicate that cover all possible duplicates of a batch."""

    folders: str
    keys: Column


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet or JSON Lines table, deduplicated on ``key`` if one is set.

    Rows with the same key must be exact duplicates, so that they share a partition. Partition
    values must be non-null dates, booleans, numbers or simple strings. With ``max_small_files``,
    an append compacts each affected Parquet partition whose small file count exceeds that limit.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    max_small_files: int | None = None

    def __post_init__(self) -> None:
        if self.file_format not in _FORMAT_OPTIONS:
            raise ValueError(f"Choose a format from {sorted(_FORMAT_OPTIONS)}.")
        if self.max_small_files and self.file_format != "parquet":
            raise ValueError("Only Parquet files can be compacted.")

    def read(self) -> DataFrame:
        """Read the table, which is empty before the first append."""
        return self._load(partition_glob(self.path, len(self.partition_by)))

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` fall into.

        Integer key columns present in ``rows`` are also filtered to their min/max range, which
        lets the scan skip the older row groups of a partition.
        """
        return self._within(self._reach_of(rows))

    def append(self, rows: DataFrame) -> None:
        """Append the rows whose key is not yet in the table.

        The data files are the only record of what was written, so a retry after a failure, even
        one in the middle of a commit, adds exactly the missing rows.
        """
        new_df = rows.select(*_get_column_names(self.schema))
        scope = self._reach_of(rows)
        if key := list(self.key):
            new_df = new_df.dropDuplicates(key).join(
                self._within(scope).select(key), key, "left_anti"
            )
        options = _FORMAT_OPTIONS[self.file_format] | run_scoped_write_options()
        # With the default attempt id, Hadoop would also commit files orphaned by a killed job.
        options["mapreduce.job.application.attempt.id"] = secrets.randbits(31)
        _partitioned_writer(new_df, self.partition_by).save(
            self.path, self.file_format, "append", **options
        )
        if self.max_small_files and scope:
            merge_small_files(
                self.spark, self.path, scope.folders, self.max_small_files
            )

    def _reach_of(self, rows: DataFrame) -> _ScanScope | None:
        """Compute the scan scope for duplicates of ``rows`` without listing the whole table."""
        if not glob_paths(self.spark, self.path):
            return None
        id_cols = [f.name for f in rows.schema if isinstance(f.dataType, IntegralType)]
        id_cols = [name for name in id_cols if name in self.key]
        path_segments = (
            concat_ws("=", lit(name), col(name)) for name in self.partition_by
        )
        grouped = rows.groupBy(concat_ws("/", *path_segments).alias("_folder"))
        stats = grouped.agg(
            count("*"), *(array(F.min(c), F.max(c)).alias(c) for c in id_cols)
        )
        partitions = stats.limit(_MAX_NAMED_FOLDERS + 1).collect()
        if not partitions:
            return None
        path_glob = partition_glob(self.path, len(self.partition_by))
        key_filter = lit(True)
        if len(partitions) <= _MAX_NAMED_FOLDERS:
            if self.partition_by:
                path_glob = (
                    f"{self.path}/{{{','.join(row['_folder'] for row in partitions)}}}"
                )
            for name in id_cols:
                if bounds := [
                    b for row in partitions for b in row[name] if b is not None
                ]:
                    key_filter &= col(name).between(min(bounds), max(bounds))
        return _ScanScope(path_glob, key_filter)

    def _within(self, scope: _ScanScope | None) -> DataFrame:
        if scope is None:
            return _create_empty_df(self.spark, self.schema)
        return self._load(scope.folders).where(scope.keys)

    def _load(self, path_glob: str) -> DataFrame:
        paths = list_active_paths(self.spark, path_glob)
        if not paths:
            return _create_empty_df(self.spark, self.schema)
        reader = self.spark.read.options(
            basePath=self.path, **_FORMAT_OPTIONS[self.file_format]
        )
        return reader.load(paths, self.file_format, self.schema).select(
            *_get_column_names(self.schema)
        )


class _Commit(NamedTuple):
    """A commit directory holding the changes from version ``first`` through ``version``.

    With ``fan_out``, bucket ids that are equal modulo ``fan_out`` share a partition.
    """

    folder: str
    version: int
    level: int
    first: int
    fan_out: int | None = None

    @classmethod
    def at(cls, commit_dir: str) -> Self:
        version, level, first_version, _attempt, *fan_out = name_of(commit_dir).split(
            "-"
        )
        return cls(commit_dir, *map(int, [version, level, first_version, *fan_out]))

    def subfolders(self, bucket_ids: list[int] | None) -> str:
        """Return a glob for the partitions holding ``bucket_ids``, or all partitions if None."""
        if bucket_ids is None:
            return f"{self.folder}/file=*"
        partition_ids = (
            {b % self.fan_out for b in bucket_ids} if self.fan_out else bucket_ids
        )
        return f"{self.folder}/file={{{','.join(map(str, partition_ids))}}}"


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table updated through atomic commits, each in its own directory.

    A commit is visible only once its marker file exists, so readers never see a partial write.
    With a ``key``, a later row replaces an earlier one; otherwise batches are appended.
    ``filed_by`` maps keys to a bounded set of bucket ids that partition each commit. Superseded
    commits are left for the owner's retention policy.

    With ``rows_per_folder``, a commit's partition count scales with its size, up to the number of
    ``filed_by`` buckets. A small commit is then one file, and a key lookup in a large one scans
    about ``rows_per_folder`` rows. This costs a row count before each commit.

    With ``combine``, rows with the same key are aggregated, so a writer need not read what it
    updates. It takes the rows of consecutive commits and their version column, and returns one row
    per key. It must be associative, because both reads and compaction apply it.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()
    filed_by: Column | None = None
    commits_per_level: int = 16
    combine: Callable[[DataFrame, Column], DataFrame] | None = None
    rows_per_folder: int | None = None

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding version ``before``.

        With ``near``, the scan is pruned to the partitions that its keys map to.
        """
        return self._merged(self._live_commits(before), near)

    def next_version(self) -> int:
        """Return the default version for the next commit."""
        return _next_version(list(islice(self._commits(), 1)))

    def replace(self, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        """Overwrite the table with ``rows``. A table with partition columns is overwrite-only."""
        self._commit(rows, self.next_version(), _SNAPSHOT_LEVEL, 0, partition_by)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Commit new and changed rows, at most one per key.

        A stream passes its batch id as ``version``, so that a replayed batch supersedes its first
        attempt. When a level has too many commits, they are compacted into one at the next level.
        Read and write amplification therefore grow only logarithmically with the number of
        commits.
        """
        active = self._live_commits(before=version)
        version = _next_version(active) if version is None else version
        active.append(self._commit(rows, version, 0, _next_version(active)))
        while (
            len(tier := _latest_commits_at_same_level(active)) > self.commits_per_level
        ):
            compacted = self._commit(
                self._merged(tier), version, tier[0].level + 1, tier[0].first
            )
            active[-len(tier) :] = [compacted]

    def _merged(
        self, commits: list[_Commit], near: DataFrame | None = None
    ) -> DataFrame:
        bucket_ids = None
        if commits and near is not None:
            bucket_ids = [
                bucket for (bucket,) in near.select(self.filed_by).distinct().collect()
            ]
        key = list(self.key)
        columns = _get_column_names(self.schema)
        if not key or len(commits) < 2:
            return self._scan(commits, bucket_ids).select(columns)
        # The oldest commit holds most of the table. It is not shuffled as long as the later
        # commits are small enough to broadcast.
        base = self._scan(commits[:1], bucket_ids)
        deltas = self._scan(commits[1:], bucket_ids)
        if self.combine:
            matched = base.join(deltas, key, "left_semi")
            changed = self.combine(matched.unionByName(deltas), col("_version"))
        else:
            values = struct(*(name for name in deltas.columns if name not in key))
            latest = deltas.groupBy(key).agg(
                max_by(values, "_version").alias("_newest")
            )
            changed = latest.select(*key, "_newest.*")
        return (
            base.join(deltas, key, "left_anti")
            .select(columns)
            .union(changed.select(columns))
        )

    def _commit(
        self,
        rows: DataFrame,
        version: int,
        level: int,
        first_version: int,
        partition_by: tuple[str, ...] = (),
    ) -> _Commit:
        # Number the attempts at a commit so that the latest sorts last and takes precedence.
        prefix = f"{self.path}/{version:012d}-{level:02d}-{first_version}"
        attempt = len(glob_paths(self.spark, f"{prefix}-*"))
        commit_dir = f"{prefix}-{attempt:06d}{uuid.uuid4().hex}"
        rows = rows.select(
            *_get_column_names(self.schema),
            lit(version).cast("bigint").alias("_version"),
        )
        if self.filed_by is not None:
            bucket_col = self.filed_by
            if self.rows_per_folder:
                fan_out = 1 << (rows.count() // self.rows_per_folder).bit_length()
                commit_dir = f"{commit_dir}-{fan_out}"
                bucket_col = pmod(bucket_col, fan_out)
            rows = rows.withColumn("file", bucket_col)
            partition_by = ("file",)
        _partitioned_writer(rows, partition_by).parquet(commit_dir)
        mark_committed(self.spark, commit_dir)
        return _Commit.at(commit_dir)

    def _live_commits(self, before: int | None = None) -> list[_Commit]:
        """List commits that cover each version once, oldest first, preferring compacted ones."""
        active = list(
            islice(
                (c for c in self._commits() if before is None or c.version < before), 1
            )
        )
        while active and active[-1].first:
            active.append(next(self._commits(prefix=f"{active[-1].first - 1:012d}")))
        return active[::-1]

    def _commits(self, prefix: str = "") -> Iterator[_Commit]:
        return map(_Commit.at, iter_committed_folders(self.spark, self.path, prefix))

    def _scan(self, commits: list[_Commit], bucket_ids: list[int] | None) -> DataFrame:
        paths = [commit.folder for commit in commits]
        if self.filed_by is not None:
            patterns = (commit.subfolders(bucket_ids) for commit in commits)
            paths = [
                path for pattern in patterns for path in glob_paths(self.spark, pattern)
            ]
        schema = f"{self.schema}, _version bigint"
        if not paths:
            return _create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)


def _next_version(commits: list[_Commit]) -> int:
    return commits[-1].version + 1 if commits else 0


def _latest_commits_at_same_level(commits: list[_Commit]) -> list[_Commit]:
    return list(takewhile(lambda c: c.level == commits[-1].level, reversed(commits)))[
        ::-1
    ]


def _get_column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).fieldNames()


def _create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema).fields
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(1).select(*null_cols).where(lit(False))


def _partitioned_writer(
    rows: DataFrame, partition_by: tuple[str, ...]
) -> DataFrameWriter:
    """Return a writer that rebalances to avoid small files but still splits skewed partitions."""
    if not partition_by:
        return rows.write
    return rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
