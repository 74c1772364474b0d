"""Mitigate data skew by detecting hot keys and distributing their rows across tasks.

A single kiosk, bot or placeholder address can account for a third of a log, sometimes within one
second. Hot keys are detected from a small sample, and the sampled rows serve as range boundaries
(``marks``) that split each hot key into slices of similar size. Sampling only affects
partitioning: every row is processed, and results do not depend on which rows were sampled.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from formtide.workspace import cached

HOT_KEY_ROWS_SETTING = "spark.formtide.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

TASK_ROWS_SETTING = "spark.formtide.taskRows"
DEFAULT_TASK_ROWS = 400_000

# Maximum sample size, which also bounds everything collected or broadcast from the sample.
MAX_MARKS = 100_000

IS_HOT = "_is_hot"
SLICE = "_slice"

_MIN_HOT_KEY_SAMPLES = 8
_SALT = "_salt"


@dataclass(frozen=True)
class SkewProfile:
    """A table's hot keys and their sorted range boundaries.

    ``marks`` is None if there are no hot keys. ``has_hot_copies`` is true if a single row has
    enough duplicates to reach the hot key threshold on its own.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    marks: DataFrame | None = None
    most_marks: int = 0
    has_hot_copies: bool = False

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Detect hot keys in one pass. The ``order`` columns identify rows within a key."""
        keys, order = tuple(keys), tuple(order)
        sample = _bounded_sample(rows.select(*keys, *order))
        max_samples_per_key = _max_group_size(sample, keys)
        if max_samples_per_key < _MIN_HOT_KEY_SAMPLES:
            return cls(keys, order)
        boundaries = (
            rows.sparkSession.createDataFrame(sample)
            .groupBy(*keys)
            .agg(sort_array(collect_list(struct(*order))).alias("_marks"))
            .where(size("_marks") >= _MIN_HOT_KEY_SAMPLES)
        )
        has_hot_duplicates = (
            _max_group_size(sample, keys + order) >= _MIN_HOT_KEY_SAMPLES
        )
        return cls(keys, order, boundaries, max_samples_per_key, has_hot_duplicates)

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``IS_HOT`` and ``SLICE``, the number of its key's boundaries at or before a row."""
        rows = broadcast_left_join(rows, self.marks, self.keys)
        rows = rows.withColumns({IS_HOT: col("_marks").isNotNull(), SLICE: lit(0)})
        # Binary search over the boundaries, unrolled to stay within whole-stage codegen.
        for bit in reversed(range(self.most_marks.bit_length())):
            step = 1 << bit
            reached_boundary = get("_marks", col(SLICE) + (step - 1)) <= struct(
                *self.order
            )
            rows = rows.withColumn(
                SLICE, col(SLICE) + when(reached_boundary, step).otherwise(0)
            )
        return rows.drop("_marks")

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner- or left-join ``rows`` to a lookup with one row per key, salting the hot keys."""
        if self.marks is None:
            return rows.join(lookup, list(self.keys), how)
        left = self.with_one_salt(rows)
        right = self.with_every_salt(lookup)
        return left.join(right, self.salted_keys, how).drop(_SALT)

    @property
    def salted_keys(self) -> list[str]:
        """The key columns, plus the salt column if there are hot keys."""
        return [*self.keys] if self.marks is None else [*self.keys, _SALT]

    def with_one_salt(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a salt bucket of its key. Equal ``order`` values share a bucket."""
        return self._with_salt(rows, lambda n_salts: pmod(F.hash(*self.order), n_salts))

    def with_every_salt(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row across all salt buckets of its key."""
        return self._with_salt(
            lookup, lambda n_salts: explode(sequence(lit(0), n_salts - 1))
        )

    def _with_salt(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self.marks is None:
            return rows
        hot_keys = self.marks.select(*self.keys, size("_marks").alias("_salts"))
        salt = salt_fn(coalesce("_salts", lit(1)))
        return (
            broadcast_left_join(rows, hot_keys, self.keys)
            .withColumn(_SALT, salt)
            .drop("_salts")
        )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, identity: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup with one row per key, salting hot keys by a hash of ``identity``."""
    return SkewProfile.measure(rows, [key], [identity]).join(rows, lookup, how)


def estimate_num_partitions(*tables: DataFrame) -> int:
    """Estimate how many partitions these tables need to meet the target row count per task.

    Spark sizes tasks by compressed bytes, which can put millions of narrow rows in one hash table.
    This runs a count on each table, so the inputs should be plain file scans.
    """
    spark = tables[0].sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    n_partitions = math.ceil(sum(table.count() for table in tables) / rows_per_task)
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def broadcast_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a broadcast lookup, bounded in size by ``MAX_MARKS``, using null-safe equality."""
    renames = {key: f"_bounded_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(renamed)) for key, renamed in renames.items()
    ]
    broadcast_lookup = broadcast(lookup.withColumnsRenamed(renames))
    return rows.join(broadcast_lookup, join_conditions, "left").drop(*renames.values())


def _bounded_sample(rows: DataFrame) -> pa.Table:
    """Sample rows uniformly without a shuffle, downsampling if the result reaches ``MAX_MARKS``."""
    hot_key_rows = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    with cached(
        rows.sample(min(1.0, _MIN_HOT_KEY_SAMPLES / hot_key_rows), seed=0)
    ) as sampled_rows:
        sample = sampled_rows.limit(MAX_MARKS).toArrow()
        if sample.num_rows == MAX_MARKS:
            downsampled = sampled_rows.sample(
                0.9 * MAX_MARKS / sampled_rows.count(), seed=1
            )
            sample = downsampled.limit(MAX_MARKS).toArrow()
    return sample


def _max_group_size(sample: pa.Table, columns: Sequence[str]) -> int:
    counts = sample.group_by(list(columns)).aggregate([([], "count_all")])["count_all"]
    return max(counts.to_pylist(), default=0)
