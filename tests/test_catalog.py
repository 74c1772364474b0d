"""Tests for flattening locale bundles and looking up labels by key and by position."""

import pytest
from pyspark.sql.functions import lit

from formtide.functions.bundles import string_leaves
from formtide.operators.catalog import (
    label_options,
    load_catalog,
    localize,
    parse_bundles,
    translate,
)
from formtide.plans.services import split_by_offered_service
from formtide.sources.tables import LOCALE_BUNDLES, QUOTE_REQUESTS
from tests.support import make_df, make_request, to_sorted_tuples

BUNDLE = """{
    "title": "First", "year": 2025, "title": "Last",
    "formPlaceholders": {"selectService": "Choose"},
    "serviceOptions": {"pisos": "Floors", "flags": ["x"], "nieve": "Snow", "deep": {"er": ""}},
    "serviceOptions.deep.er": "Later"
}"""


@pytest.fixture
def bundles(spark):
    row = {"bundle_id": 1, "release_id": 1, "lang": "en", "bundle": BUNDLE}
    return parse_bundles(make_df(spark, LOCALE_BUNDLES, [row]))


def options(spark, release_id, *codes):
    rows = [
        (release_id, pos, code, f"own {code}") for pos, code in enumerate(["", *codes])
    ]
    return spark.createDataFrame(
        rows, "release_id bigint, pos int, code string, label string"
    )


def test_catalog_keeps_source_order_and_last_value_per_key(bundles):
    assert to_sorted_tuples(
        load_catalog(bundles).select("label_key", "label_text", "pos")
    ) == [
        ("formPlaceholders.selectService", "Choose", 0),
        ("serviceOptions.deep.er", "Later", 1),
        ("serviceOptions.nieve", "Snow", 1),
        ("serviceOptions.pisos", "Floors", 0),
        ("title", "Last", 0),
    ]


@pytest.mark.parametrize(
    "text",
    ["", "[]", '"text"', '{"a":"b",}', '{"a":NaN}', '{"a":"b"} x', '{"a":' * 100_000],
    ids=lambda text: text[:12],
)
def test_string_leaves_returns_none_for_invalid_bundles(text):
    assert string_leaves(text) is None


def test_options_are_labelled_by_position_not_code(spark, bundles):
    labelled_df = label_options(options(spark, 1, "nieve", "pisos", "jardin"), bundles)
    assert to_sorted_tuples(
        labelled_df.select("pos", "code", "label", "label_key")
    ) == [
        (0, "", "Choose", "formPlaceholders.selectService"),
        (1, "nieve", "Floors", "serviceOptions.pisos"),
        (2, "pisos", "Snow", "serviceOptions.nieve"),
        (3, "jardin", "own jardin", None),
    ]


def test_catalog_lookups_preserve_unmatched_rows(spark, bundles):
    catalog_df = load_catalog(bundles)
    pages_df = spark.createDataFrame(
        [(1, "en"), (1, "EN"), (None, "en")], "release_id long, lang string"
    )
    assert to_sorted_tuples(
        localize(pages_df, catalog_df, {"heading": "title", "footer": "absent"})
    ) == [
        (None, "en", False, None, None),
        (1, "EN", False, None, None),
        (1, "en", True, "Last", None),
    ]
    assert to_sorted_tuples(translate(pages_df, catalog_df, lit("title"), "text")) == [
        (None, "en", None),
        (1, "EN", None),
        (1, "en", "Last"),
    ]


def test_split_by_offered_service_outputs_each_request_once(spark):
    choices = [(1, "pisos"), (1, "nieve"), (None, "pisos"), (1, "Pisos"), (1, None)]
    rows = [
        make_request(n, release_id=release, service=code)
        for n, (release, code) in enumerate(choices)
    ]
    options_df = options(spark, 1, "pisos", "pisos").union(options(spark, 2, "nieve"))
    matched_df, unmatched_df = split_by_offered_service(
        make_df(spark, QUOTE_REQUESTS, rows * 2), options_df
    )
    assert to_sorted_tuples(matched_df) == [(0, "pisos", "offered", 1)]
    assert to_sorted_tuples(unmatched_df) == [
        (1, "nieve", "other_release"),
        (2, "pisos", "other_release"),
        (3, "Pisos", "unknown"),
        (4, "", "empty"),
    ]
