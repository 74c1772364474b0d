"""Tests for URL filtering: explicit rules override template verdicts learned from page labels."""

import random
import uuid
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import array, lit

from formtide.llm import url_templates
from formtide.llm.page_labels import visible_text
from formtide.llm.queries import URL_RULES, url_verdicts
from formtide.llm.url_rules import (
    UrlRule,
    extract_host,
    match_longest_rule,
    extract_path,
)
from formtide.llm.url_templates import TemplateSettings, judge_urls, with_wildcards
from tests.llm.support import junk, prose, collect_records
from tests.support import evaluate_column_function


def make_pages_df(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "page_id long, url string, is_good boolean"
    ).coalesce(2)


def match_url_rule(url, rules=URL_RULES):
    return match_longest_rule(extract_host(url), extract_path(url), rules)


def test_extracts_host_and_path(spark):
    cases = {
        "HTTP://WWW.Éx.COM/En/a?x=/y#z": ["www.Éx.com", "/En/a"],
        "http://u@h:80?a=http://b/c": ["u@h:80", ""],
        "://#/a": ["", ""],
        "a:///b://c/\nd": ["", "/b://c/\nd"],
        "example.com/en/": ["", ""],
        None: ["", ""],
    }
    parts = evaluate_column_function(
        spark, lambda url: array(extract_host(url), extract_path(url)), list(cases)
    )
    assert parts == list(cases.values())


def test_selects_longest_matching_rule(spark):
    cases = {
        "http://a.com/x": "com/",
        "http://com/": "com/",
        "http://a.com": None,
        "http://telecom/": None,
        "http://m.example.com/en/1": "example.com/en/",
        "http://myexample.com/en/1": "com/",
        "http://example.com/EN/1": "com/",
        "http://a.www.example.com/en/": "www.example.com/en/",
        "http://a.net/es": None,
        "http://a.net/fr/": "net/fr/",
    }
    assert evaluate_column_function(
        spark, lambda url: match_url_rule(url)["rule"], list(cases)
    ) == list(cases.values())
    tied_rules = [UrlRule("allow", "a.b"), UrlRule("block", "b", "/xy")]
    assert evaluate_column_function(
        spark, lambda url: match_url_rule(url, tied_rules)["verdict"], ["x://a.b/xy"]
    ) == ["block"]


def test_replaces_numbers_and_identifiers_with_wildcards(spark):
    paths = [
        "/2024/p12.html",
        f"/u/{uuid.UUID(int=7**45)}/edit",
        "/added-a-faded-facade",
    ]
    expected = ["/{n}/p{n}.html", "/u/{id}/edit", "/added-a-faded-facade"]
    assert evaluate_column_function(spark, with_wildcards, paths) == expected


def test_extracts_only_visible_text_from_html(spark):
    cases = {
        '<title>A</title><SCRIPT>"</p>"</script ><!-- <p> --><p class=x>b<b>c</b>': "\nA\n\nbc",
        "1 < 2 &amp;lt; 3&nbsp;<nav><a>menu</a></nav><navy>x<style>never closed": "1 < 2 &lt; 3 x",
        "<!--" * 200_000: "",
        "<a" * 200_000: "<a" * 200_000,
        None: None,
    }
    assert evaluate_column_function(spark, visible_text, list(cases)) == list(
        cases.values()
    )


def test_low_quality_content_blocks_branch_but_not_sibling(spark, tmp_path):
    texts = [("news", prose(n)) for n in range(60)] + [
        ("deals", junk(n)) for n in range(20)
    ]
    rows = [
        (f"x://a.org/{s}/{len(text)}", f"<title>Hi</title><p>{text}")
        for s, text in texts
    ]
    empty_pages = [
        ("x://a.org/deals/1", None),
        ("x://a.org/news/1", "<p>"),
        (None, None),
    ]
    pages = [(n, *row, "clash") for n, row in enumerate(empty_pages + rows)]
    schema = "page_id long, url string, html string, is_good string"
    spark.createDataFrame(pages, schema).write.parquet(str(tmp_path / "pages.parquet"))
    actual = collect_records(url_verdicts(spark, str(tmp_path)), "page_id")
    assert [row["verdict"] for row in actual] == [
        "block",
        *["allow"] * 62,
        *["block"] * 20,
    ]


def reference_tree_leaves(paths, template=""):
    """Build a template tree top-down from ``(page_id, segments, label)`` and yield its leaves."""
    yield template, [path for path in paths if not path[1]]
    remaining_paths = [path for path in paths if path[1]]
    children = defaultdict(list)
    labelled = [
        (segments[0], label)
        for _, segments, label in remaining_paths
        if label is not None
    ]
    for page_id, (first, *rest), label in remaining_paths:
        contingency = Counter(
            (segment == first, is_good) for segment, is_good in labelled
        )
        a, b, c, d = (contingency[cell] for cell in product((True, False), repeat=2))
        margin_product = (a + b) * (c + d) * (a + c) * (b + d)
        is_significant = (
            margin_product
            and len(labelled) * (a * d - b * c) ** 2 / margin_product >= 10.83
        )
        children[first if a + b >= 5 and is_significant else "*"].append(
            (page_id, rest, label)
        )
    for name, child_paths in children.items():
        yield from reference_tree_leaves(child_paths, f"{template}/{name}")


def reference_purity(paths, prior):
    labels = [label for *_, label in paths if label is not None]
    return (sum(labels) + 5 * prior) / (len(labels) + 5)


def test_templates_and_purities_match_reference_tree(spark, tiny_hot_keys):
    rng = random.Random(0)
    paths_by_host = defaultdict(list)
    rows = []
    for page_id in range(1_200):
        host = rng.choice("pq")
        segments = rng.choices("wxyz", (4, 3, 2, 1), k=rng.randrange(10))
        is_bad = (
            segments[:1] == ["y"]
            or segments[1:3] == ["w", "x"]
            or segments[7:8] == ["w"]
        )
        label = rng.choices([not is_bad, is_bad, None], (16, 1, 3))[0]
        paths_by_host[host].append((page_id, segments, label))
        rows.append(("/".join([f"x://{host}", *segments]), label))
    expected = {
        page_id: (
            template,
            pytest.approx(reference_purity(leaf, reference_purity(paths, 0.8))),
        )
        for paths in paths_by_host.values()
        for template, leaf in reference_tree_leaves(paths)
        for page_id, *_ in leaf
    }
    actual = collect_records(judge_urls(make_pages_df(spark, rows)), "page_id")
    assert {
        row["page_id"]: (row["template"], row["purity"]) for row in actual
    } == expected


def test_detects_bad_branch_in_constant_passes_regardless_of_depth(spark, monkeypatch):
    original_fn = url_templates._distinctive_branches
    passes_by_depth = Counter()
    for depth in (7, 50):
        monkeypatch.setattr(
            url_templates,
            "_distinctive_branches",
            lambda *args, depth=depth: passes_by_depth.update([depth])
            or original_fn(*args),
        )
        base_url = "x://a.org" + "/deep" * (depth - 1)
        rows = [
            (f"{base_url}/{'junk' if n < 30 else 'text'}/{n}", n >= 30)
            for n in range(100)
        ]
        actual = collect_records(judge_urls(make_pages_df(spark, rows)), "page_id")
        assert [row["verdict"] for row in actual] == ["block"] * 30 + ["allow"] * 70
    assert passes_by_depth == {7: 2, 50: 2}


def test_blocks_bad_branch_and_merges_similar_branches(spark, tiny_hot_keys):
    sections = {
        "news": True,
        "blog": True,
        "docs": True,
        "help": True,
        "wiki": True,
        "ads": False,
    }
    labelled = [
        (f"x://a.org/{s}/{n}", is_good)
        for s, is_good in sections.items()
        for n in range(20)
    ]
    unseen_urls = [
        "x://a.org/ads/999",
        "x://a.org/news/999",
        "x://a.org/new/1",
        "x://b.org/ads/1",
    ]
    unlabelled = [(url, None) for url in unseen_urls]
    rows = collect_records(
        judge_urls(make_pages_df(spark, unlabelled + labelled)), "page_id"
    )[:4]
    host_purity = (100 + 5 * 0.8) / 125
    assert [(row["template"], row["verdict"], row["purity"]) for row in rows] == [
        ("/ads/*", "block", pytest.approx(5 * host_purity / 25)),
        ("/*/*", "allow", pytest.approx((100 + 5 * host_purity) / 105)),
        ("/*/*", "allow", pytest.approx((100 + 5 * host_purity) / 105)),
        ("/*/*", "allow", pytest.approx(0.8)),
    ]


def test_merged_branches_aggregate_labels_for_child_segments(spark):
    users = [a + b for a in "abcde" for b in "vwxyz"]
    leaves = {"posts": True, "tag": False}
    labelled = [
        (f"x://a.org/{u}/{leaf}", is_good)
        for u in users
        for leaf, is_good in leaves.items()
    ]
    rules = [UrlRule("allow", "a.org", "/av/")]
    rows = collect_records(judge_urls(make_pages_df(spark, labelled), rules), "page_id")
    assert {(row["template"], row["rule"], row["verdict"]) for row in rows} == {
        ("/*/posts", None, "allow"),
        ("/*/tag", None, "block"),
        ("/*/posts", "a.org/av/", "allow"),
        ("/*/tag", "a.org/av/", "allow"),
    }


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    pages_df = make_pages_df(
        spark, [(None, None), *[("x://a", False)] * 2, ("x://b" + "/c" * 9_999, True)]
    )
    pages_df = pages_df.withColumns(
        {name: lit(None).cast("long") for name in ("page_id", "host", "shape")}
    )
    settings = TemplateSettings(prior_purity=0.5)
    rows = collect_records(judge_urls(pages_df, settings=settings), "host")
    assert [(row["host"], row["template"], row["verdict"]) for row in rows] == [
        ("", "", "allow"),
        ("a", "", "block"),
        ("a", "", "block"),
        ("b", "/*" * 9_999, "allow"),
    ]
    assert collect_records(judge_urls(make_pages_df(spark, [])), "host") == []
