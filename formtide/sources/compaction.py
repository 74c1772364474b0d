"""Compact the small files that appends create in the partitions of a Parquet table.

A partition's merged files are written to a hidden subdirectory and committed atomically through a
small manifest that lists them and the files they replace. An interrupted run therefore never loses
or duplicates rows.

If the current run wrote the replaced files, it deletes them and moves the merged files into place.
Files from earlier runs are never deleted. Their partition keeps its manifest, so this library reads
the merged files, while any other Parquet reader still finds the same rows in the original files.
The table owner may delete the files returned by ``list_replaced_files``, after which the next
compaction completes the move.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    struct,
)

from formtide.sources.files import (
    StoredFile,
    is_own,
    glob_files,
    glob_paths,
    move,
    name_of,
    make_run_scoped_name,
    parent_of,
    publish_text,
    read_text,
    remove_own,
)

TARGET_BYTES = 128 << 20

_MANIFEST, _MERGED = "_manifest", "_merged"
_PARTITIONS_PER_JOB = 256
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partition:
    """A partition's active data ``files``, oldest first, and ``replaced`` files not yet deleted."""

    path: str
    files: tuple[StoredFile, ...]
    replaced: tuple[str, ...] = ()
    manifests: tuple[str, ...] = ()

    @property
    def size(self) -> int:
        """Total size of the active data files, in bytes."""
        return sum(file.size for file in self.files)

    def labels(self, depth: int) -> dict[str, str]:
        """Parse the partition columns and their values from the last ``depth`` path segments."""
        segments = self.path.split("/")[-depth:] if depth else []
        return dict(map(unquote, segment.split("=", 1)) for segment in segments)


_MergeGroup = tuple[Partition, list[StoredFile]]


def compact_table(
    spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES
) -> list[Partition]:
    """Compact a table and return its partitions as they were before compaction.

    Each partition ends up with at most ``ceil(size / target_bytes)`` files. Partitions already
    within that limit are skipped, as are files at or above the target size. Row values, partition
    assignments and duplicate rows are all preserved.
    """

    def select_files_to_compact(folder: Partition) -> list[StoredFile]:
        needs_compaction = len(folder.files) > math.ceil(folder.size / target_bytes)
        return [
            file
            for file in folder.files
            if needs_compaction and file.size < target_bytes
        ]

    if target_bytes < 1:
        raise ValueError("The target size of a file must be at least one byte.")
    pattern = partition_glob(path, _get_partition_depth(spark, path))
    original_partitions = partitions = list_partitions(spark, pattern)
    # Merging reduces a partition's total size, which can lower its file limit, so repeat as needed.
    while _merge_partition_files(
        spark, path, partitions, select_files_to_compact, target_bytes
    ):
        partitions = list_partitions(spark, pattern)
    return original_partitions


def merge_small_files(
    spark: SparkSession,
    path: str,
    pattern: str,
    at_most: int,
    target_bytes: int = TARGET_BYTES,
) -> None:
    """Incrementally compact matching partitions that have more than ``at_most`` small files.

    Intended for partitions that still receive appends. A file larger than all smaller files
    combined is skipped. Rows thus only move into a file about twice as large, which keeps write
    amplification logarithmic.
    """

    def select_smallest_files(folder: Partition) -> list[StoredFile]:
        sizes = sorted(
            file.size for file in folder.files if 2 * file.size < target_bytes
        )
        if len(sizes) <= at_most:
            return []
        while len(sizes) > 2 and 2 * sizes[-1] > sum(sizes):
            sizes.pop()
        return [file for file in folder.files if file.size <= sizes[-1]]

    _merge_partition_files(
        spark,
        path,
        list_partitions(spark, pattern),
        select_smallest_files,
        target_bytes,
    )


def list_replaced_files(spark: SparkSession, path: str) -> list[str]:
    """List the files superseded by compaction, which the table owner may delete."""
    pattern = partition_glob(path, _get_partition_depth(spark, path))
    partitions = list_partitions(spark, pattern)
    active_paths = {file.path for partition in partitions for file in partition.files}
    orphaned_paths = (
        set(glob_paths(spark, f"{pattern}/{_MERGED}-*/part-*")) - active_paths
    )
    return sorted(
        orphaned_paths.union(*(partition.replaced for partition in partitions))
    )


def partition_glob(path: str, depth: int) -> str:
    """Return the glob pattern for all partitions of a table with ``depth`` partition columns."""
    return path + "/*=*" * depth


def list_active_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List paths to read: the matching directories, or their active files if any has a manifest."""
    manifests = glob_paths(spark, f"{pattern}/{_MANIFEST}-*")
    if not manifests:
        return glob_paths(spark, pattern)
    return [
        file.path
        for partition in list_partitions(spark, pattern)
        for file in partition.files
    ]


def run_scoped_write_options() -> dict[str, str]:
    """Return the writer option that adds the current run's tag to data file names."""
    return {"mapreduce.output.basename": make_run_scoped_name("part")}


def list_partitions(spark: SparkSession, pattern: str) -> list[Partition]:
    """List the partitions that match a glob pattern and contain data files."""
    entries_by_dir = defaultdict(list)
    for entry in glob_files(spark, f"{pattern}/*"):
        if entry.size:
            entries_by_dir[parent_of(entry.path)].append(entry)
    partitions = (
        _folder(spark, path, entries)
        for path, entries in sorted(entries_by_dir.items())
    )
    return [partition for partition in partitions if partition.files]


def _folder(spark: SparkSession, path: str, entries: list[StoredFile]) -> Partition:
    by_name = {name_of(entry.path): entry for entry in entries}
    files = {
        name: entry
        for name, entry in by_name.items()
        if not name.startswith(("_", "."))
    }
    manifests = sorted(
        entry.path for name, entry in by_name.items() if name.startswith(_MANIFEST)
    )
    replaced = []
    if manifests:
        latest_manifest = json.loads(read_text(spark, manifests[-1]))
        replaced = [
            files.pop(name).path
            for name in latest_manifest["replaced"]
            if name in files
        ]
        for relative_path, *stats in latest_manifest["merged"]:
            files.setdefault(
                name_of(relative_path), StoredFile(f"{path}/{relative_path}", *stats)
            )
    sorted_files = sorted(files.values(), key=lambda file: (file.modified, file.path))
    return Partition(path, tuple(sorted_files), tuple(replaced), tuple(manifests))


def _get_partition_depth(spark: SparkSession, path: str) -> int:
    return next(
        n for n in count() if not glob_paths(spark, partition_glob(path, n + 1))
    )


def _merge_partition_files(
    spark: SparkSession,
    path: str,
    folders: Sequence[Partition],
    choose: Callable[[Partition], list[StoredFile]],
    target_bytes: int,
) -> bool:
    """Merge the selected files and return whether any merged partition still has multiple files."""
    folders = [_finalize_merge(spark, partition) for partition in folders]
    merges = [
        (partition, files)
        for partition in folders
        if len(files := choose(partition)) > 1
    ]
    has_multiple_files = False
    for start in range(0, len(merges), _PARTITIONS_PER_JOB):
        batch = merges[start : start + _PARTITIONS_PER_JOB]
        staging = f"{path}/{make_run_scoped_name('_staging')}"
        _rewrite(spark, path, batch, target_bytes, staging)
        for index, (partition, files) in enumerate(batch):
            merged = _commit_staged_files(
                spark, partition, files, f"{staging}/_folder={index}"
            )
            has_multiple_files |= len(_finalize_merge(spark, merged).files) > 1
        remove_own(spark, staging)
    return has_multiple_files


def _rewrite(
    spark: SparkSession,
    path: str,
    merges: list[_MergeGroup],
    target_bytes: int,
    staging: str,
) -> None:
    """Stage merged files for a batch of partitions, with one shuffle and one task per output file.

    Append order is preserved, which keeps the min/max ranges of IDs and timestamps narrow.
    """
    (base_path,) = glob_paths(spark, path)
    depth = merges[0][0].path.count("/") - base_path.count("/")
    source_paths = [file.path for _, files in merges for file in files]
    schema = spark.read.parquet(
        *source_paths, mergeSchema=True, recursiveFileLookup=True
    ).schema
    data_columns = schema.fieldNames()
    partition_columns = list(merges[0][0].labels(depth))
    for name in partition_columns:
        schema.add(name, "string")
    source_df = (
        spark.read.schema(schema).option("basePath", base_path).parquet(*source_paths)
    )
    partition_values = (
        coalesce(struct("*")[name], lit(_HIVE_DEFAULT_PARTITION))
        for name in partition_columns
    )
    source_key = concat_ws(
        "/", *partition_values, source_df.metadataColumn("_metadata")["file_name"]
    )
    source_df = source_df.select(struct("*").alias("row"), source_key.alias("source"))

    assignments = list(_assign_target_files(merges, depth, target_bytes))
    assigned_df = source_df.join(
        spark.createDataFrame(pa.Table.from_pylist(assignments)), "source", "left"
    )
    target_id = coalesce("target", raise_error(concat(lit("No route for "), "source")))
    sorted_df = assigned_df.repartitionById(
        assignments[-1]["target"] + 1, target_id.cast("int")
    )
    sorted_df = sorted_df.sortWithinPartitions("_folder", "turn")
    merged_df = sorted_df.select(
        "_folder", *(col("row")[name].alias(name) for name in data_columns)
    )
    writer = merged_df.write.options(maxRecordsPerFile=0, **run_scoped_write_options())
    writer.partitionBy("_folder").parquet(staging)


def _assign_target_files(
    merges: list[_MergeGroup], depth: int, target_bytes: int
) -> Iterator[dict]:
    """Assign each source file to exactly one ``target`` file, roughly balancing target sizes."""
    target_offset = 0
    for partition_index, (partition, files) in enumerate(merges):
        total_bytes = sum(file.size for file in files)
        assigned_bytes = 0
        n_targets = math.ceil(total_bytes / target_bytes)
        for file_index, file in enumerate(files):
            source_key = "/".join(
                [*partition.labels(depth).values(), name_of(file.path)]
            )
            target_id = target_offset + assigned_bytes * n_targets // total_bytes
            yield {
                "source": source_key,
                "_folder": partition_index,
                "turn": file_index,
                "target": target_id,
            }
            assigned_bytes += file.size
        target_offset += n_targets


def _commit_staged_files(
    spark: SparkSession, folder: Partition, chosen: list[StoredFile], staged: str
) -> Partition:
    """Commit the staged files in place of ``chosen``. Inputs with no rows produce no output."""
    hidden_dir = f"{folder.path}/{make_run_scoped_name(_MERGED)}"
    staged_files = glob_files(spark, f"{staged}/part-*")
    if staged_files:
        move(spark, staged, hidden_dir)
    files = sorted(set(folder.files) - set(chosen))
    files += [
        file._replace(path=f"{hidden_dir}/{name_of(file.path)}")
        for file in staged_files
    ]
    replaced = [
        *folder.replaced,
        *(file.path for file in chosen if not _is_hidden(file)),
    ]
    manifest = {
        "merged": [
            file._replace(path=file.path.removeprefix(f"{folder.path}/"))
            for file in filter(_is_hidden, files)
        ],
        "replaced": [name_of(path) for path in replaced],
    }
    version = (
        int(name_of(folder.manifests[-1]).split("-")[1]) + 1 if folder.manifests else 0
    )
    manifest_path = (
        f"{folder.path}/{make_run_scoped_name(f'{_MANIFEST}-{version:09d}')}"
    )
    publish_text(spark, manifest_path, json.dumps(manifest))
    obsolete_paths = [
        *folder.manifests,
        *(file.path for file in filter(_is_hidden, chosen)),
    ]
    for path in filter(is_own, obsolete_paths):
        remove_own(spark, path)
    manifests = [
        *(path for path in folder.manifests if not is_own(path)),
        manifest_path,
    ]
    return Partition(folder.path, tuple(files), tuple(replaced), tuple(manifests))


def _finalize_merge(spark: SparkSession, folder: Partition) -> Partition:
    """If this run owns all replaced files, delete them and move the merged files into place."""
    if not folder.manifests or not all(map(is_own, folder.replaced)):
        return folder
    for path in folder.replaced:
        remove_own(spark, path)
    files = [
        file._replace(path=f"{folder.path}/{name_of(file.path)}")
        for file in folder.files
    ]
    for source, target in zip(folder.files, files):
        if _is_hidden(source):
            move(spark, source.path, target.path)
    for hidden_dir in filter(
        is_own, {parent_of(f.path) for f in filter(_is_hidden, folder.files)}
    ):
        remove_own(spark, hidden_dir)
    # Keep the latest manifest while an earlier run's exists, or the stale one would apply again.
    if not all(map(is_own, folder.manifests)):
        return Partition(folder.path, tuple(files), (), folder.manifests)
    for path in folder.manifests:
        remove_own(spark, path)
    return Partition(folder.path, tuple(files))


def _is_hidden(file: StoredFile) -> bool:
    return name_of(parent_of(file.path)).startswith(_MERGED)
