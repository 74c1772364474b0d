"""Ordered, per-key state that stays parallel when one key holds much of the table.

A plain window sends all rows of a key to one task. A ``Timeline`` cuts each hot key into slices
along its order and runs the window per slice. Every slice is also reduced to one summary row, and
a second, small window over those rows gives each slice the state that it inherits. Where no key is
hot, the plan is the plain window and nothing else.

    timeline = Timeline.of_log(samples, ["load_id"], ["ts", "event_id"])
    timeline.scan(previous_y=previous("y")).to_frame()
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from formtide.operators.skew import IS_HOT, SLICE, SkewProfile, broadcast_left_join

_GLOBAL_KEY = "_only_key"

_Value = Column | str
_WindowFunction = Callable[[_Value, WindowSpec], Column]


@dataclass(frozen=True)
class RunningWindow:
    """A window function together with the way to continue it from one slice to the next."""

    value: _Value
    within_slice: _WindowFunction
    summarize_slice: Callable[[_Value, Column], Column]
    across_slices: _WindowFunction
    combine: Callable[[Column, Column], Column]


def previous(value: _Value) -> RunningWindow:
    """The last non-null value before this row."""
    return RunningWindow(
        value, _last_until(-1), _last_of_slice, _last_until(-1), coalesce
    )


def latest(value: _Value) -> RunningWindow:
    """The last non-null value up to and including this row."""
    return RunningWindow(
        value, _last_until(0), _last_of_slice, _last_until(-1), coalesce
    )


def following(value: _Value) -> RunningWindow:
    """The next row's value, which must not be null; null on a key's last row."""
    return RunningWindow(value, _lead, min_by, _lead, coalesce)


def running_total(value: _Value) -> RunningWindow:
    """The sum of the values up to and including this row; nulls count as 0."""
    return RunningWindow(
        value, _sum_until(0), _sum_of_slice, _sum_until(-1), _add_carry
    )


def grand_total(value: _Value) -> RunningWindow:
    """The sum of the values over all rows of this row's key; nulls count as 0."""
    whole = _sum_until(Window.unboundedFollowing)
    return RunningWindow(
        value, whole, _sum_of_slice, whole, lambda own, total: coalesce(total, own)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows in order within their keys. Successive scans share one shuffle and one sort."""

    rows: DataFrame
    skew: SkewProfile

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        measured_on: DataFrame | None = None,
    ) -> Self:
        """Arrange rows that are unique in ``keys`` and ``order``. No keys make one sequence.

        This runs a sampling pass. If ``rows`` are costly to compute, ``measured_on`` can name
        cheaper ones whose keys and order are distributed alike.
        """
        skew = _measure_skew(rows if measured_on is None else measured_on, keys, order)
        return cls._arranged(rows, skew)

    @classmethod
    def of_log(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        measured_on: DataFrame | None = None,
    ) -> Self:
        """Like ``of``, for rows that may come again as exact copies; each counts once.

        Sorting puts copies side by side, so dropping them takes no shuffle of its own. Only if
        the copies of one row would swamp a task are they first collapsed on the map side.
        """
        skew = _measure_skew(rows if measured_on is None else measured_on, keys, order)
        if skew.has_hot_copies:
            return cls._arranged(rows.distinct(), skew)
        timeline = cls._arranged(rows, skew)
        position = struct(*order)
        is_copy = lag(position).over(timeline._window()).eqNullSafe(position)
        marked = timeline.rows.withColumn("_is_copy", is_copy)
        return cls(marked.where(~col("_is_copy")).drop("_is_copy"), skew)

    @classmethod
    def of_bounded(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Arrange rows of which no key can have many, without the sampling pass."""
        return cls(rows, SkewProfile(tuple(keys), tuple(order)))

    def scan(self, **columns: RunningWindow) -> Self:
        """Add the named running columns."""
        window = self._window()
        own = {
            name: run.within_slice(run.value, window) for name, run in columns.items()
        }
        rows = self.rows.withColumns(own)
        if self.skew.marks is not None:
            rows = broadcast_left_join(
                rows, self._inherited(columns), [*self.skew.keys, SLICE]
            )
            combined = {
                name: run.combine(col(name), col("_inherited")[name])
                for name, run in columns.items()
            }
            rows = rows.withColumns(combined).drop("_inherited")
        return replace(self, rows=rows)

    def with_columns(self, **columns: Column) -> Self:
        """Add or replace ordinary columns, other than the keys and the order."""
        return replace(self, rows=self.rows.withColumns(columns))

    def where(self, condition: Column) -> Self:
        """Keep the rows that meet a condition; later scans see only those."""
        return replace(self, rows=self.rows.where(condition))

    def to_frame(self) -> DataFrame:
        """Return the rows with everything that was added to them."""
        return self.rows.drop(IS_HOT, SLICE, _GLOBAL_KEY)

    @classmethod
    def _arranged(cls, rows: DataFrame, skew: SkewProfile) -> Self:
        if skew.keys == (_GLOBAL_KEY,):
            rows = _with_global_key(rows, skew.order)
        return cls(rows if skew.marks is None else skew.sliced(rows), skew)

    def _window(self) -> WindowSpec:
        # Partitioning by the flag lets the summaries' filter on it move below earlier windows.
        slices = [] if self.skew.marks is None else [IS_HOT, SLICE]
        return Window.partitionBy(*self.skew.keys, *slices).orderBy(*self.skew.order)

    def _inherited(self, columns: dict[str, RunningWindow]) -> DataFrame:
        """Give each slice of a hot key its starting state: one row per mark, plus one per key."""
        keys = self.skew.keys
        position = struct(*self.skew.order)
        summaries = (
            run.summarize_slice(run.value, position).alias(name)
            for name, run in columns.items()
        )
        slices = self.rows.where(IS_HOT).groupBy(*keys, IS_HOT, SLICE).agg(*summaries)
        window = Window.partitionBy(*keys).orderBy(SLICE)
        states = (
            run.across_slices(name, window).alias(name) for name, run in columns.items()
        )
        return slices.select(*keys, SLICE, struct(*states).alias("_inherited"))


def _measure_skew(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> SkewProfile:
    if keys:
        return SkewProfile.measure(rows, keys, order)
    return SkewProfile.measure(_with_global_key(rows, order), [_GLOBAL_KEY], order)


def _with_global_key(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Give all rows one key, which in a large table is hot and gets sliced like any other.

    The key is always 0. A literal would be folded away, leaving the joins without a key.
    """
    return rows.withColumn(_GLOBAL_KEY, F.hash(*order).bitwiseAND(0))


def _last_until(end: int) -> _WindowFunction:
    def last(value: _Value, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, end)
        return F.last(value, ignorenulls=True).over(frame)

    return last


def _sum_until(end: int) -> _WindowFunction:
    def total(value: _Value, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, end)
        return coalesce(F.sum(value).over(frame), lit(0))

    return total


def _lead(value: _Value, window: WindowSpec) -> Column:
    return lead(value).over(window)


def _last_of_slice(value: _Value, position: Column) -> Column:
    return max_by(value, when(isnotnull(value), position))


def _sum_of_slice(value: _Value, _position: Column) -> Column:
    return F.sum(value)


def _add_carry(own: Column, inherited: Column) -> Column:
    return own + coalesce(inherited, lit(0))
