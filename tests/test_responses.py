"""Test browser-strict JSON parsing of responses and posts. Malformed bodies are synthetic."""

import json
import random

import pyarrow as pa

from formtide.functions import strict_json
from formtide.functions.exact_json import parse_json
from formtide.functions.responses import decode_responses
from formtide.operators.records import validate_posts
from formtide.sources.tables import POSTED_PAYLOADS
from tests.support import VALID_FIELDS, make_df, to_sorted_tuples

SUCCESS_BODY = '{"result":"success"}'
OVERSIZED_MEMBERS = (
    '"deep":' + "[" * 100_000 + "]" * 100_000,
    '"long":' + "7" * 5001,
    '"' + "k" * 60_000 + '":"x"',
)


def reference_decode(body):
    try:
        document = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return {"parsed": False, "is_null": False, "result": None, "error": None}
    members = document if isinstance(document, dict) else {}
    string_members = {
        name: value for name, value in members.items() if isinstance(value, str)
    }
    response_fields = {name: string_members.get(name) for name in ("result", "error")}
    return {"parsed": True, "is_null": document is None, **response_fields}


def decode_with_spark(spark, bodies, column="reply"):
    responses = pa.table(
        {"http_status": [200] * len(bodies), "body": pa.array(bodies, pa.string())}
    )
    return (
        decode_responses(spark.createDataFrame(responses)).toArrow()[column].to_pylist()
    )


def test_classifies_response_outcomes(spark):
    cases = [
        (200, SUCCESS_BODY, "success"),
        (299, ' {"result":"success","row":7}\n', "success"),
        (200, '{"result":"error","result":"success"}', "success"),
        (200, '{"result":"SUCCESS"}', "error"),
        (200, '{"result":["success"]}', "error"),
        (200, f"[{SUCCESS_BODY}]", "error"),
        (200, "42", "error"),
        (200, "null", "connectionError"),
        (204, "", "connectionError"),
        (200, None, "connectionError"),
        (200, "{'result':'success'}", "connectionError"),
        (200, SUCCESS_BODY + "}", "connectionError"),
        (200, SUCCESS_BODY + ',"complete":true}', "connectionError"),
        (200, SUCCESS_BODY + ',"x"],[1', "connectionError"),
        (300, SUCCESS_BODY, "connectionError"),
        (None, SUCCESS_BODY, "connectionError"),
    ]
    responses_df = spark.createDataFrame(
        [case[:2] for case in cases], "status int, body string"
    )
    classified_df = decode_responses(responses_df, status_col="status").drop("reply")
    assert set(to_sorted_tuples(classified_df)) == set(cases)


def test_decoding_matches_strict_parser_on_fuzzed_bodies(spark):
    rng = random.Random(0)
    valid_bodies = [
        '{"result":"error","error":"row 1\\n\\u00f1","n":[1.5e3,-0,{}]}',
        '{"error":"1","result":"true","result":{"a":1,"a":2}}',
        '{"result":12,"error":"[]"}',
        "null",
        '[true,"x"]',
        "10",
    ]
    fragments = [
        *"{}[],:\"\\' 0-+.eE/\t\n\f\0\ufeff",
        "",
        "",
        "NaN",
        "null",
        ',"x":1',
        "/**/",
    ]
    bodies = [None]
    for _ in range(20_000):
        body = rng.choice(valid_bodies)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(body) + 1)
            body = body[:pos] + rng.choice(fragments) + body[pos + rng.randrange(2) :]
        bodies.append(body)
    bodies += [body + " " * 1000 for body in bodies[1:]]
    for body, response in zip(bodies, decode_with_spark(spark, bodies), strict=True):
        assert response == reference_decode(body), body


def test_decodes_valid_bodies_of_any_size(spark):
    bodies = [SUCCESS_BODY[:-1] + f",{member}}}" for member in OVERSIZED_MEMBERS]
    outcomes = decode_with_spark(spark, bodies, "outcome")
    assert outcomes == ["success"] * len(bodies)
    decoded = decode_with_spark(spark, [*bodies, bodies[0].replace("]", "", 1)])
    assert [response["result"] for response in decoded] == [*outcomes, None]


def test_typical_bodies_of_any_size_skip_python_fallback(spark, monkeypatch):
    monkeypatch.setattr(
        strict_json, "_parse_at_any_depth", lambda _: {"result": "in Python"}
    )
    rows = [{"row": n, "cells": ["😀", "a\\ud800", 1.5, None]} for n in range(100)]
    typical_bodies = [json.dumps({"rows": rows * n, "result": "😀"}) for n in (1, 200)]
    edge_cases = [
        "<html>{}</html>" * 500,
        '{"result":"succ',
        '{"a":1,"a":2}',
        r'["\\\ud800"]',
    ]
    results = [
        response["result"]
        for response in decode_with_spark(spark, typical_bodies + edge_cases)
    ]
    assert len(typical_bodies[0]) > 5_000
    assert results == ["😀", "😀", None, None, "in Python", "in Python"]


def test_replaces_lone_surrogates_and_preserves_pairs(spark):
    bodies = [
        rf'{{"error":"{text}"}}'
        for text in (r"\ud83d\ude00", r"\\ud83d\ude00", r"\uD83Dx")
    ]
    assert [response["error"] for response in decode_with_spark(spark, bodies)] == [
        "😀",
        "\\ud83d\ufffd",
        "\ufffdx",
    ]


def test_parse_json_preserves_key_order_and_replaces_lone_surrogates():
    parsed = parse_json(r'{"b": [], "a": {"\ud83d\ude00": [1, {}]}, "b": "\udc00"}')
    assert list(parsed.items()) == [("b", "\ufffd"), ("a", {"😀": [1.0, {}]})]


def test_validate_posts_reports_status_and_violations(spark):
    valid_body = json.dumps(VALID_FIELDS)
    compact_body = json.dumps(VALID_FIELDS, separators=(",", ":"))
    cases = [
        (valid_body, "accepted", ""),
        ('{"name":7,"other":[1],' + valid_body[1:], "accepted", ""),
        (valid_body[:-1] + ',"phone":null}', "accepted", ""),
        (valid_body.replace('"name"', '"Name"'), "rejected", "name:required"),
        (valid_body[:-1] + ',"phone":2025550100}', "wrong_type", None),
        (valid_body[:-1] + ',"phone":{"a":1,"a":2}}', "wrong_type", None),
        (f"[{valid_body}]", "not_object", None),
        ("null", "not_object", None),
        (valid_body + valid_body, "malformed", None),
        (None, "malformed", None),
        (valid_body.replace("ana@", r"\ud800@"), "rejected", "email:type_mismatch"),
        *(
            (f"{compact_body[:-1]},{member}}}", "accepted", "")
            for member in OVERSIZED_MEMBERS
        ),
    ]
    posts_df = make_df(spark, POSTED_PAYLOADS, [{"body": case[0]} for case in cases])
    assert set(
        to_sorted_tuples(
            validate_posts(posts_df).select("body", "status", "violations")
        )
    ) == set(cases)
