"""Test the iterative operators against sequential reference implementations."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from formtide.operators import markov, tiled_inverse
from formtide.operators.graphs import cluster_by_shared_keys, connected_components
from formtide.operators.markov import solve_chain
from formtide.operators.throttle import throttle
from formtide.plans.journeys import channel_removal_effect
from formtide.session import temporary_settings
from formtide.sources.tables import QUOTE_REQUESTS
from formtide.workspace import materialize
from tests.support import (
    assert_same_rows,
    make_df,
    make_log_row,
    make_request,
    to_sorted_tuples,
    write_site,
)


def reference_components(edges):
    components = {}
    for edge in edges:
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )


@pytest.mark.parametrize("edges_per_batch", ["1", "10000"])
def test_connected_components_on_path_star_and_random_edges(
    spark, tiny_hot_keys, edges_per_batch
):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(1000)] + [(2500, n) for n in range(2000, 3000)]
    edges += [
        (rng.randrange(4000, 5500), rng.randrange(4000, 5500)) for _ in range(700)
    ]
    edges_df = spark.createDataFrame(
        rng.sample(edges, len(edges)), "node bigint, peer bigint"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        assert to_sorted_tuples(connected_components(edges_df)) == reference_components(
            edges
        )


def test_clustering_handles_hot_key_without_pairwise_explosion(spark):
    node_keys_df = spark.range(5, 500_005).select(
        col("id").alias("node"), lit("shared").alias("key")
    )
    assert to_sorted_tuples(
        cluster_by_shared_keys(node_keys_df).groupBy("cluster").count()
    ) == [(5, 500_000)]


def test_throttle_matches_reference_under_sustained_traffic(spark):
    rng = random.Random(0)
    users = [7] * 1500 + [None] * 30 + [rng.randrange(20) for _ in range(500)]
    rows = [
        make_request(n, rng.randrange(0, 4200, 5), user_id=user)
        for n, user in enumerate(users)
    ]
    last_admitted, expected = {}, []
    for row in sorted(rows, key=lambda row: (row["ts"], row["request_id"])):
        previous = last_admitted.get(row["user_id"])
        if (
            previous
            and row["user_id"] is not None
            and (row["ts"] - previous["ts"]).seconds < 60
        ):
            expected.append((row["request_id"], False, previous["request_id"]))
        else:
            expected.append((row["request_id"], True, None))
            last_admitted[row["user_id"]] = row
    throttled_df = throttle(
        make_df(spark, QUOTE_REQUESTS, rows + rows[::5]),
        "user_id",
        timedelta(minutes=1),
    )
    assert to_sorted_tuples(
        throttled_df.select("request_id", "admitted", "blocked_by")
    ) == sorted(expected)


@pytest.mark.parametrize("tile_states", [6, 1000])
def test_solve_chain_matches_numpy_with_and_without_state_reduction(spark, tile_states):
    rng = np.random.default_rng(0)
    num_states = 40
    probs = rng.random((num_states, num_states)) * (
        rng.random((num_states, num_states)) < 0.04
    )
    probs[1, :] = probs[:, 1] = 0.5
    probs[0, :] = 0
    probs /= probs.sum(axis=1, keepdims=True) + 0.1
    rows = [
        (str(src), str(dst), float(probs[src, dst]))
        for src, dst in zip(*probs.nonzero())
    ]
    transitions_df = spark.createDataFrame(
        rows, "source string, target string, chance double"
    )
    visits = np.linalg.inv(np.eye(num_states) - probs).tolist()
    assert_same_rows(
        to_sorted_tuples(
            solve_chain(transitions_df, goal="0", tile_states=tile_states)
        ),
        [
            (str(state), visits[state][0], visits[state][state])
            for state in range(num_states)
        ],
    )


def test_dense_chain_takes_one_pass_per_block(spark, monkeypatch):
    num_states, materialized_dfs = 150, []
    probs = np.random.default_rng(0).random((num_states, num_states)) / num_states
    probs[0, :] = 0
    rows = [
        (str(src), str(dst), float(probs[src, dst]))
        for src, dst in zip(*probs.nonzero())
    ]
    transitions_df = spark.createDataFrame(
        rows, "source string, target string, chance double"
    )
    for module in (markov, tiled_inverse):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_dfs.append(df) or materialize(df),
        )
    visits = np.linalg.inv(np.eye(num_states) - probs).tolist()
    assert_same_rows(
        to_sorted_tuples(solve_chain(transitions_df, goal="0", tile_states=50)),
        [
            (str(state), visits[state][0], visits[state][state])
            for state in range(num_states)
        ],
    )
    assert len(materialized_dfs) < 10


@pytest.mark.parametrize("conversion_rate", [0.2, 0])
def test_removal_effects_match_solving_chain_without_each_channel(
    spark, tmp_path, conversion_rate
):
    rng = random.Random(0)
    hosts = [f"site{i}.example" for i in range(5)]
    start, won, lost = range(len(hosts), len(hosts) + 3)
    transition_counts = np.zeros((lost + 1, lost + 1))
    loads = []
    requests = []
    for user in range(80):
        state = start
        for _ in range(rng.randrange(1, 8)):
            host, load_id = rng.randrange(len(hosts)), len(loads)
            referrer = f"https://{hosts[host].upper()}:443/"
            loads.append(
                make_log_row(
                    load_id // 3, user_id=user, load_id=load_id, referrer=referrer
                )
            )
            converts = rng.random() < conversion_rate
            requests.append(
                make_request(
                    load_id, load_id=load_id, service="pisos" if converts else ""
                )
            )
            if state != won:
                transition_counts[state, host] += 1
                transition_counts[host, won] += converts
                state = won if converts else host
        transition_counts[state, lost] += state != won

    def compute_conversion_prob(*removed_states):
        probs = transition_counts / np.maximum(
            transition_counts.sum(axis=1, keepdims=True), 1
        )
        probs[list(removed_states)] = 0
        return float(np.linalg.inv(np.eye(len(transition_counts)) - probs)[start, won])

    anonymous_load = make_log_row(
        0, user_id=None, load_id=-1, referrer="https://ignored.example"
    )
    site = write_site(
        tmp_path,
        page_loads=[*loads, *loads[::4], anonymous_load],
        quote_requests=requests * 2,
    )
    baseline = compute_conversion_prob()
    expected = [
        (
            host,
            baseline,
            compute_conversion_prob(i),
            1 - compute_conversion_prob(i) / baseline if baseline else None,
        )
        for i, host in enumerate(hosts)
    ]
    assert_same_rows(to_sorted_tuples(channel_removal_effect(spark, site)), expected)
