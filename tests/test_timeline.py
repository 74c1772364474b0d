"""Test that slicing and salting distribute hot keys without changing results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from formtide.operators import skew
from formtide.operators.skew import HOT_KEY_ROWS_SETTING, SLICE, salted_join
from formtide.operators.timeline import (
    Timeline,
    following,
    grand_total,
    latest,
    previous,
    running_total,
)
from formtide.session import temporary_settings
from tests.support import assert_same_rows, to_sorted_tuples

ORDER_COLUMNS = ["time", "id"]


def make_random_rows():
    rng = random.Random(0)
    return [
        (
            rng.choice([1, None, rng.randrange(50)]),
            rng.randrange(5),
            id_,
            rng.choice([None] * 9 + [id_]),
        )
        for id_ in range(600)
    ]


def reference_scan(rows, key_fn):
    for _, group in groupby(
        sorted(rows, key=lambda row: (key_fn(row), row[1:3])), key_fn
    ):
        group = list(group)
        last_value, total = None, 0
        for row, next_id in zip(group, [*(row[2] for row in group[1:]), None]):
            previous_value = last_value
            last_value = last_value if row[3] is None else row[3]
            total += row[3] or 0
            yield *row, previous_value, last_value, next_id, total, sum(
                row[3] or 0 for row in group
            )


@pytest.mark.parametrize("hot_key_rows", ["8", "100", "100000"])
@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("flood", [0, 300])
def test_scans_match_sequential_reference(spark, hot_key_rows, keys, flood):
    rows = make_random_rows()
    log_df = spark.createDataFrame(
        rows + rows[::3] + rows[:1] * flood, "key int, time int, id int, v int"
    )
    with temporary_settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        timeline = Timeline.of_log(log_df, keys, ORDER_COLUMNS)
    assert (timeline.skew.marks is None) == (hot_key_rows == "100000")
    assert timeline.skew.has_hot_copies == (flood > int(hot_key_rows))
    scanned = timeline.scan(
        before=previous("v"), last=latest("v"), successor=following("id")
    ).scan(so_far=running_total("v"), total=grand_total("v"))
    expected = reference_scan(rows, lambda row: str(row[0]) if keys else "")
    assert_same_rows(to_sorted_tuples(scanned.to_frame()), list(expected))


def make_skewed_log(spark, n_rows):
    """Build a log in which one key has a third of the rows, all with the same timestamp."""
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    return spark.range(n_rows).select(key.alias("key"), lit(0).alias("time"), "id")


def get_max_slice_size(timeline):
    return timeline.rows.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]


def test_hot_key_with_identical_timestamps_is_split_into_small_slices(spark):
    assert (
        get_max_slice_size(
            Timeline.of(make_skewed_log(spark, 3_000_000), ["key"], ORDER_COLUMNS)
        )
        < 100_000
    )


def test_slice_boundary_count_is_capped_for_large_tables(
    spark, tiny_hot_keys, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_MARKS", 300)
    timeline = Timeline.of(make_skewed_log(spark, 90_000), ["key"], ORDER_COLUMNS)
    assert 50 < timeline.skew.most_marks <= 300
    assert get_max_slice_size(timeline) < 3000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, tiny_hot_keys, how):
    df = spark.createDataFrame(make_random_rows(), "key int, time int, id int, v int")
    lookup = spark.createDataFrame(
        [(key, f"#{key}") for key in [None, *range(30)]], "key int, n string"
    )
    assert to_sorted_tuples(
        salted_join(df, lookup, "key", "id", how)
    ) == to_sorted_tuples(df.join(lookup, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, tiny_hot_keys):
    df = make_skewed_log(spark, 30_000)
    lookup = spark.range(-1, 30_000).toDF("key")
    shuffle_join_config = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
    }
    with temporary_settings(spark, shuffle_join_config):
        joined = salted_join(df, lookup, "key", "id")
        partition_sizes = [
            size
            for _, size in to_sorted_tuples(
                joined.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2 * 30_000 / 20
