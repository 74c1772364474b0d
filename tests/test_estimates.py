"""Test sketch error bounds on an event log large enough to trigger estimation mode."""

import math
from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from formtide.plans.estimates import (
    estimate_active_users,
    approx_active_users,
    approx_arrival_delay_quantiles,
    approx_heavy_users,
    approx_item_audience_overlap,
)
from tests.support import START_TIME, to_sorted_tuples, write_site


@pytest.fixture(scope="module")
def events():
    """Generate a skewed event log with nulls, date gaps and duplicates.

    Most users have few events, some are near the heavy-hitter threshold, and one is a hot key.
    """
    rng, size = np.random.default_rng(0), 200_000
    candidate_ids = [
        rng.integers(100, 150_000, size),
        rng.zipf(1.3, size),
        np.full(size, -7),
    ]
    user_ids = np.choose(rng.choice(3, size, p=[0.6, 0.1, 0.3]), candidate_ids)
    seconds = rng.choice([0, 1, 2, 6, 7, 8, 27, 28, 40], size) * 86_400 + rng.integers(
        0, 86_400, size
    )
    ts = START_TIME + pd.to_timedelta(seconds, unit="s")
    events_pdf = pd.DataFrame(
        {
            "event_id": np.arange(size),
            "user_id": np.where(rng.random(size) < 0.02, None, user_ids),
            "load_id": 1,
            "ts": ts,
            "received_at": ts
            + pd.to_timedelta(rng.lognormal(8, 2, size).round() - 500, unit="ms"),
            "kind": rng.choice(
                ["intersect", "scroll", "rare"], size, p=[0.9, 0.09995, 0.00005]
            ),
            "item": rng.choice(
                ["b", "a", "Z", "ñ", None], size, p=[0.6, 0.3, 0.0499, 0.0001, 0.05]
            ),
            "visible": rng.choice([True, True, True, False, None], size),
        }
    )
    return pd.concat([events_pdf, events_pdf[::20]], ignore_index=True)


@pytest.fixture(scope="module")
def site(spark, events, tmp_path_factory):
    return write_site(
        tmp_path_factory.mktemp("site"), ui_events=events.to_dict("records")
    )


def test_active_users(spark, events, site, tmp_path):
    days = events.ts.dt.date

    def count_distinct_users(end_date, window_days):
        return events.user_id[
            days.between(end_date - timedelta(window_days - 1), end_date)
        ].nunique()

    rows = to_sorted_tuples(approx_active_users(spark, site, str(tmp_path)))
    assert [row[0] for row in rows] == sorted(set(days))
    for day, *estimates in rows:
        assert estimates == pytest.approx(
            [count_distinct_users(day, window_days) for window_days in (1, 7, 28)],
            rel=0.05,
        )
    total_estimate = estimate_active_users(spark, str(tmp_path), min(days), max(days))
    assert total_estimate == pytest.approx(events.user_id.nunique(), rel=0.05)


def test_delay_quantiles(spark, events, site):
    weeks = (events.ts - pd.to_timedelta(events.ts.dt.weekday, unit="D")).dt.date
    groups = (
        (events.received_at - events.ts)
        .dt.total_seconds()
        .round(6)
        .groupby([weeks, events.kind])
    )
    rows = to_sorted_tuples(approx_arrival_delay_quantiles(spark, site))
    assert {row[:2]: row[2] for row in rows} == groups.size().to_dict()
    for week, kind, count, *estimates in rows:
        delays = sorted(groups.get_group((week, kind)))
        for quantile, estimate in zip([0.5, 0.95, 0.99], estimates):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count) + 1, count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_heavy_users(spark, events, site):
    counts = events.user_id.value_counts()
    total = counts.sum()
    rows = to_sorted_tuples(approx_heavy_users(spark, site))
    assert {row[0] for row in rows} >= set(counts[counts >= 0.002 * total].index)
    for user_id, estimate, total_rows in rows:
        assert total_rows == total
        assert counts[user_id] >= 0.001 * total >= abs(estimate - counts[user_id])


def test_audience_overlap(spark, events, site):
    impressions = events[
        (events.kind == "intersect") & events.visible.eq(True)
    ].dropna()
    audiences = impressions.groupby("item").user_id.agg(set)
    rows = to_sorted_tuples(approx_item_audience_overlap(spark, site))
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences.index), 2))
    for item_a, item_b, users_a, users_b, users_both in rows:
        audience_a = audiences[item_a]
        audience_b = audiences[item_b]
        assert [users_a, users_b] == pytest.approx(
            [len(audience_a), len(audience_b)], rel=0.06
        )
        assert abs(users_both - len(audience_a & audience_b)) <= 0.08 * len(
            audience_a | audience_b
        )
        assert 0 <= users_both <= min(users_a, users_b)
