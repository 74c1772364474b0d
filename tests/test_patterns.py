"""Test that regex patterns keep their JavaScript semantics when evaluated in Spark."""

import pytest
import regex

from formtide.functions.checks import check_pattern
from formtide.plans.validation import release_rule_gate, rule_backtest
from tests.support import (
    evaluate_column_function,
    make_request,
    to_sorted_tuples,
    write_site,
)


@pytest.mark.parametrize(
    ("pattern", "passing", "failing"),
    [
        ("a|bc", ["", "a", "bc"], ["ac", "abc", "a\n"]),
        (r"\s+", ["\xa0\ufeff\v"], ["\x85", "\u200b"]),
        (r"[^\s]\S", ["a\x85"], ["a\xa0", "\u3000a"]),
        (r"[^\S ]", ["\xa0"], [" ", "a"]),
        (".", ["\x85", "😀"], ["\u2028", "\n"]),
        ("^a$\n?", ["a"], ["a\n"]),
        ("[a&&b[]+", ["a&b["], ["c"]),
        ("a{,2}}", ["a{,2}}"], ["aa"]),
        ("[^]x[]?", ["\nx"], ["x"]),
        (r"[\d-x]{2,3}?", ["1-x"], ["ab", "1"]),
        (r"\v\0\cJ\x41ñ\u{1F600}[\b]", ["\v\0\nAñ😀\b"], ["\n\0\nAñ😀\b"]),
        (r"\Q\h\z", ["Qhz"], [" "]),
        (r"(?<pair>[ab])\1(?!c).", ["aad"], ["abd", "aac"]),
        (r"a\bñ", ["añ"], ["an"]),
        (r"[\p{L} ]+", ["Ñandú gris"], ["R2"]),
        (r"[\D\s][\W]", ["a😀", " ñ"], ["1-", "a_"]),
        (r"(?:(a)|b)+\1", ["ab", "baa"], ["aba"]),
        (r"\1(a\1)\2\8\k<x>", ["a\x028k<x>"], ["aa"]),
        (r".*(?<=\1(a|b))", ["xaa"], ["xab"]),
        (r"\ud83d\ude00+\101", ["😀😀A"], ["A"]),
        (r"(?i:a(?-i:b))(?s:.)(?m:$)\n", ["Ab\n\n"], ["AB\n\n"]),
        (".{0,20000}", ["a😀" * 9000], ["a😀" * 10_001]),
    ],
)
def test_check_pattern_follows_javascript_semantics(spark, pattern, passing, failing):
    results = evaluate_column_function(
        spark, lambda value: check_pattern(value, pattern), passing + failing
    )
    assert results == [True] * len(passing) + [False] * len(failing)


def test_field_patterns_match_browser_validation_for_any_value_length(spark, tmp_path):
    # Synthetic cases of the form (field name, pattern, passing value, failing value).
    long_email_prefix = "a@" + "k." * 5500
    cases = [
        (
            "message",
            r"(\w|\s|[.,])*",
            "Hola, que tal. " * 330,
            "Hola, que tal. " * 330 + "!",
        ),
        (
            "email",
            r"\w+@(\w+\.)+com",
            long_email_prefix + "com",
            long_email_prefix + "org",
        ),
        ("email", r".*(?<!\.ru|\.info)", long_email_prefix + "com", "a@b.ru"),
        ("name", r"(?<c>[a-z])\k<c>", "aa", "ab"),
        ("name", r"[\p{L}\p{Pd} ]+", "Ana-Sofía", "123"),
        ("name", r"\p{Script=Latin}+", "Peña", "123"),
        ("name", r'(")?[a-z]+\1', "ana", '"ana'),
    ]
    base_rule = {"pos": 0, "control_type": "text", "is_required": False}
    rules, requests, expected = [], [], []
    for n, (name, pattern, passing, failing) in enumerate(cases):
        rules.append(
            base_rule
            | dict(field_id=n, release_id=n, field_name=name, value_pattern=pattern)
        )
        for value, violations in [(passing, ""), (failing, f"{name}:pattern")]:
            expected.append((len(requests), n, not violations, violations))
            fields = {"name": "", "email": "", name: value}
            requests.append(make_request(len(requests), release_id=n, **fields))
    site = write_site(tmp_path, form_fields=rules, quote_requests=requests * 2)
    assert to_sorted_tuples(release_rule_gate(spark, site)) == expected
    rejected_counts_df = rule_backtest(spark, site).selectExpr(
        "release_id", "requests - accepted"
    )
    assert to_sorted_tuples(rejected_counts_df) == list(
        enumerate([1, 2, 1, 7, 3, 4, 5])
    )


REGEX_FRAGMENTS = [
    *"a1-^$.|*+?()[]{},\\&sSbduk",
    "(?:",
    "(?<=",
    "(?!",
    "(?<n>",
    "{2}",
    r"\1",
    r"\p{L}",
]
