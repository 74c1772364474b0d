"""Per-key reductions, shares, ranks and percentiles that never load a whole group into one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from formtide.operators.timeline import Timeline, grand_total, running_total


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Supports map-side aggregation and streaming."""
    return _select_row_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key. Supports map-side aggregation and streaming."""
    return _select_row_per_key(df, keys, order_by, max_by)


def with_share(counts: DataFrame, count_col: str, within: str, name: str) -> DataFrame:
    """Add column ``name``: each row's share of the ``count_col`` total in its ``within`` group."""
    totals = counts.groupBy(within).agg(F.sum(count_col).alias("_total"))
    share = (col(count_col) / col("_total")).alias(name)
    return counts.join(totals, within).select(*counts.columns, share)


def with_count_rank(counts: DataFrame, count_col: str, name: str) -> DataFrame:
    """Add column ``name``: the 1-based rank by descending ``count_col``, with gaps after ties.

    Only distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    preceding_rows = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("_ties").over(preceding_rows), lit(0)) + 1
    ranks = (
        counts.groupBy(count_col)
        .agg(count("*").alias("_ties"))
        .select(count_col, rank.alias(name))
    )
    return counts.join(ranks, count_col).select(*counts.columns, name)


def with_cumulative_weights(histogram: Timeline, weight: str) -> DataFrame:
    """Add cumulative weights for ``percentile`` to a value-ordered histogram, ignoring nulls."""
    (value_col,) = histogram.skew.order
    valid_weight = when(col(value_col).isNotNull(), col(weight))
    return histogram.scan(
        _reached=running_total(valid_weight), _weight=grand_total(valid_weight)
    ).to_frame()


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram of n values to the one at rank ceil(n * percent / 100)."""
    return F.min(
        when(col("_reached") * 100 >= col("_weight") * percent, col(value_col))
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    selected = df.groupBy(*keys).agg(
        agg_fn(payload, struct(*order_by)).alias("_chosen")
    )
    return selected.select(*keys, "_chosen.*")
