"""Boundary tests for sanitization and blocking and advisory validation. Contacts are synthetic."""

import itertools
import json
import re

import pytest
from pyspark.sql.functions import col

from formtide.form import FIELDS, FieldRule
from formtide.functions.checks import (
    check_email_shape,
    check_email_standard,
    check_length,
    check_phone_shape,
    check_required,
)
from formtide.functions.languages import resolve_locale
from formtide.functions.text import WHITESPACE, is_blank, trim_value
from formtide.operators.validation import (
    validate_requests,
    sanitize_fields,
    validate_raw_requests,
    validate_fields,
)
from formtide.sources.tables import QUOTE_REQUESTS
from tests.support import (
    VALID_FIELDS,
    evaluate_column_function,
    make_df,
    make_request,
    to_sorted_tuples,
)

ALL_REQUIRED = "name:required,email:required,service:required"

# Each case is (overrides to a valid request, expected violations, expected warnings).
VALIDATION_CASES = [
    ({"phone": "+1 202-555-0100", "message": "hola"}, "", ""),
    (dict.fromkeys(FIELDS, ""), ALL_REQUIRED, ALL_REQUIRED),
    (dict.fromkeys(FIELDS), ALL_REQUIRED, ALL_REQUIRED),
    ({"name": "Al"}, "", ""),
    ({"name": "A"}, "name:too_short", ""),
    ({"name": "  "}, "", "name:required"),
    ({"name": "\xa0\ufeff"}, "", "name:required"),
    ({"name": "\x85\u200b"}, "", ""),
    ({"name": "😀"}, "", ""),
    ({"name": "😀" * 50}, "", ""),
    ({"name": "😀" * 51}, "name:too_long", ""),
    ({"name": "ñ" * 100, "message": "m" * 500}, "", ""),
    ({"name": "n" * 101, "message": "m" * 501}, "name:too_long,message:too_long", ""),
    ({"name": "A\n", "message": "\r\n" * 500}, "name:too_short", ""),
    ({"email": "user@host"}, "", "email:email"),
    ({"email": "ñ@example.com"}, "email:type_mismatch", ""),
    ({"email": "a@example..com"}, "email:type_mismatch", ""),
    ({"email": "a@@example.com"}, "email:type_mismatch", "email:email"),
    ({"email": "a\xa0b@example.com"}, "email:type_mismatch", "email:email"),
    ({"email": " a@example.com\n"}, "", ""),
    ({"email": "a@example.com\u2028"}, "email:type_mismatch", ""),
    ({"email": f"a@{'k' * 63}.com"}, "", ""),
    ({"email": f"a@{'k' * 64}.com"}, "email:type_mismatch", ""),
    ({"phone": "(202) 555-0100"}, "phone:pattern", ""),
    ({"phone": "123"}, "", "phone:phone"),
    ({"phone": "----------"}, "", ""),
    ({"phone": "+123456789"}, "", "phone:phone"),
    ({"phone": " 123456789 "}, "", "phone:phone"),
    ({"phone": "202+555+0100"}, "", "phone:phone"),
    ({"phone": "call me"}, "phone:pattern", "phone:phone"),
    ({"phone": "   "}, "", ""),
    ({"service": "jardin"}, "service:domain", ""),
    ({"service": " "}, "service:domain", "service:required"),
]


def make_requests_df(spark, overrides):
    return make_df(
        spark,
        QUOTE_REQUESTS,
        [make_request(n, **fields) for n, fields in enumerate(overrides)],
    )


def generate_all_strings(alphabet, max_length):
    lengths = range(1, max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def test_blocking_rules(spark):
    validated_df = validate_requests(
        sanitize_fields(make_requests_df(spark, [case[0] for case in VALIDATION_CASES]))
    )
    assert to_sorted_tuples(
        validated_df.select("request_id", "violations", "accepted")
    ) == [
        (request_id, violations, not violations)
        for request_id, (_, violations, _) in enumerate(VALIDATION_CASES)
    ]


def test_advisory_rules(spark):
    results_df = validate_fields(
        sanitize_fields(make_requests_df(spark, [case[0] for case in VALIDATION_CASES]))
    )
    assert results_df.count() == len(VALIDATION_CASES) * len(FIELDS)
    warnings_df = results_df.where(~results_df.is_valid).select(
        "request_id", "field_name", "code"
    )
    assert to_sorted_tuples(warnings_df) == sorted(
        (request_id, *warning.split(":"))
        for request_id, (_, _, warnings) in enumerate(VALIDATION_CASES)
        for warning in filter(None, warnings.split(","))
    )


def test_sanitization_depends_on_control_type_and_is_idempotent(spark):
    raw_df = make_requests_df(
        spark, [dict.fromkeys(FIELDS, "\t \xa0a\r\nb\rc\r\r\n \f")]
    )
    sanitized_df = sanitize_fields(raw_df).select(*FIELDS)
    assert sanitized_df.first().asDict() == {
        "name": "\t \xa0abc \f",
        "email": "\xa0abc",
        "phone": "\t \xa0abc \f",
        "service": "\t \xa0a\r\nb\rc\r\r\n \f",
        "message": "\t \xa0a\nb\nc\n\n \f",
    }
    assert to_sorted_tuples(sanitize_fields(sanitized_df)) == to_sorted_tuples(
        sanitized_df
    )


def test_payload_matches_browser_json_serialization(spark):
    control_chars = "".join(chr(code) for code in range(0x20) if chr(code) != "\r")
    messages = ["", control_chars, '"\\/\x7f\u2028ñ😀', "\\u001F", "\\\x1f\\\\u000B\\"]
    validated_df = validate_raw_requests(
        make_requests_df(spark, [{"message": text} for text in messages])
    )
    assert [
        row[1] for row in to_sorted_tuples(validated_df.select("request_id", "payload"))
    ] == [
        json.dumps(
            VALID_FIELDS | {"message": text}, ensure_ascii=False, separators=(",", ":")
        )
        for text in messages
    ]


def test_validation_supports_custom_forms(spark):
    form = (
        FieldRule("zip", "text", required=True, pattern=r"\d{5}"),
        FieldRule("size", "select", choices=("S", "M")),
    )
    raw_df = spark.createDataFrame(
        [("01234\n", None), ("1234", "XL")], "zip string, size string"
    )
    assert to_sorted_tuples(validate_raw_requests(raw_df, form)) == [
        ("01234\n", None, "", True, '{"zip":"01234","size":""}'),
        ("1234", "XL", "zip:pattern,size:domain", False, None),
    ]


def test_trim_and_is_blank_use_same_25_whitespace_characters(spark):
    characters = [chr(code) for code in [*range(0x3100), 0xFEFF]]
    expected = [character in WHITESPACE for character in characters]
    assert sum(expected) == 25
    assert evaluate_column_function(spark, is_blank, characters) == expected
    assert (
        evaluate_column_function(
            spark, lambda value: trim_value(value) == "", characters
        )
        == expected
    )


@pytest.mark.parametrize(
    ("check", "plain_pattern", "texts"),
    [
        (
            check_email_shape,
            r" *([^ @]+@[^ @]+\.[^ @]+ *)?",
            generate_all_strings("añ@. ", 7),
        ),
        (
            check_email_standard,
            r"[a.-]+@a([a-]*a)?(\.a([a-]*a)?)*",
            generate_all_strings("a@.-", 8),
        ),
        (
            check_phone_shape,
            r" *((\+[1 ]{9,}1|1[1 ]{8,}1) *)?",
            generate_all_strings("1+ ", 11),
        ),
    ],
    ids=["email shape", "email standard", "phone shape"],
)
def test_linear_time_patterns_match_reference_regex_on_all_short_strings(
    spark, check, plain_pattern, texts
):
    assert evaluate_column_function(spark, check, texts) == [
        bool(re.fullmatch(plain_pattern, t)) for t in texts
    ]


def test_long_emails_avoid_stack_overflow_and_backtracking(spark):
    emails = ["a@" + "k." * 500_000 + "com", "a@" + "." * 1_000_000 + "@"]
    assert evaluate_column_function(spark, check_email_standard, emails) == [
        True,
        False,
    ]
    assert evaluate_column_function(spark, check_email_shape, emails) == [True, False]


def test_only_required_check_rejects_empty_values(spark):
    texts = ["", " ", "ab", "😀a", "😀😀"]
    assert evaluate_column_function(spark, check_required, texts) == [
        False,
        True,
        True,
        True,
        True,
    ]
    assert evaluate_column_function(
        spark, lambda v: check_required(v, trim=True), texts[:3]
    ) == [False, False, True]
    assert evaluate_column_function(spark, lambda v: check_length(v, 2, 3), texts) == [
        True,
        False,
        True,
        True,
        False,
    ]


def test_locale_resolution(spark):
    cases = [
        (None, True, "es", True),
        ("", None, "es", True),
        ("en", True, "en", True),
        ("es", False, "en", True),
        ("fr", True, "fr", False),
        ("EN", None, "EN", False),
    ]
    pages_df = spark.createDataFrame(
        [case[:2] for case in cases], "stored string, selector boolean"
    )
    resolved_df = pages_df.withColumn(
        "locale", resolve_locale(col("stored"), col("selector"))
    )
    assert set(
        to_sorted_tuples(resolved_df.select("stored", "selector", "locale.*"))
    ) == set(cases)
