"""Test physical plan properties that affect performance at scale."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from formtide.operators.skew import HOT_KEY_ROWS_SETTING
from formtide.operators.validation import (
    sanitize_fields,
    validate_raw_requests,
    validate_fields,
)
from formtide.plans import delivery
from formtide.registry import JOBS
from formtide.session import temporary_settings
from formtide.sources.tables import QUOTE_REQUESTS
from formtide.workspace import materialize
from tests.support import (
    assert_matches_definition,
    at,
    make_event,
    make_log_row,
    write_site,
)

REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if "out_dir" not in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def site(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def reports(spark, site):
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(JOBS[name], spark, site) for name in REPORT_JOBS}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(reports, plan_of, name):
    plan = plan_of(reports[name].result())
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_validation_needs_no_shuffle_or_python_udf(spark, site, plan_of):
    requests_df = QUOTE_REQUESTS.read(spark, site)
    for validated_df in (
        validate_raw_requests(requests_df),
        validate_fields(sanitize_fields(requests_df)),
    ):
        assert not re.search("Exchange|Python", plan_of(validated_df))


@pytest.mark.parametrize("name", ["response_outcomes", "server_error_ranking"])
def test_responses_are_scanned_and_parsed_once(spark, site, plan_of, monkeypatch, name):
    captured_dfs = []
    monkeypatch.setattr(
        delivery, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    captured_dfs.append(JOBS[name](spark, site))
    plans = "".join(map(plan_of, captured_dfs))
    for fragment in ("delivery_responses.parquet", "parseJson(", "read_exactly("):
        assert plans.count(fragment) == 1


def test_submit_admission_uses_one_pruned_scan_and_one_shuffle(spark, site, plan_of):
    plan = plan_of(JOBS["submit_admission"](spark, site))
    assert "PushedFilters: [In(kind, [settle,submit])]" in plan
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<event_id:bigint,load_id:bigint,ts:timestamp,kind:string>"
    ]
    assert re.findall(r"^\(\d+\) (Exchange|Sort)$", plan, re.MULTILINE) == [
        "Exchange",
        "Sort",
    ]


@pytest.mark.parametrize(
    "name", ["page_localization", "release_rule_gate", "service_domain_split"]
)
def test_lookup_joins_respect_broadcast_threshold(spark, site, plan_of, name):
    assert "SortMergeJoin" not in plan_of(JOBS[name](spark, site))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = JOBS[name](spark, site)
        assert "Broadcast" not in plan_of(result_df)
        assert_matches_definition(result_df.toArrow(), name, site)


@pytest.mark.parametrize(
    ("events", "loads", "copies"),
    [(4000, 4000, 1), (8000, 8000, 1), (4000, 3, 1), (4000, 4000, 2000)],
    ids=["even", "twice_the_rows", "busy_loads", "flood_of_copies"],
)
def test_audit_partition_count_scales_with_row_count(
    spark, tmp_path, plan_of, events, loads, copies
):
    ui_events = [
        make_event(
            n,
            60 * n,
            "nav",
            load_id=n % loads,
            received_at=at(60 * n + 400 * (n % 4 - 1)),
        )
        for n in [*range(events), *[0, 7] * copies]
    ]
    page_loads = [make_log_row(0, load_id=n) for n in range(loads) if n % 10]
    site_dir = write_site(tmp_path, ui_events=ui_events, page_loads=page_loads)
    with temporary_settings(
        spark, {"spark.formtide.taskRows": "100", HOT_KEY_ROWS_SETTING: "200"}
    ):
        audit_df = JOBS["log_delivery_audit"](spark, site_dir)
    shuffles = re.findall(r"hashpartitioning\((.*), (\d+)\), (\w+)", plan_of(audit_df))
    explicit_partition_counts = [
        int(num_partitions)
        for _, num_partitions, origin in shuffles
        if origin == "REPARTITION_BY_NUM"
    ]
    auto_sized_shuffle_keys = [
        keys for keys, _, origin in shuffles if origin != "REPARTITION_BY_NUM"
    ]
    assert max(explicit_partition_counts, default=0) * 100 >= len(ui_events) + len(
        page_loads
    )
    assert not any(
        "row_id" in keys or "_salt" in keys for keys in auto_sized_shuffle_keys
    )
    assert_matches_definition(audit_df.toArrow(), "log_delivery_audit", site_dir)
