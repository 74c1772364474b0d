"""Tests for secret scanning, checked against Python's re module. All credentials are fake."""

import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formtide.llm.automata import compile_matcher, compile_start_finder
from formtide.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, collect_records

PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[bc]", "[^a]", ".", r"\x63", ""]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("(?:{}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["*", "+", "?", "{2}", "{0,2}", "{2,}"]),
        ),
    ),
    max_leaves=5,
)
KEYWORDS = "password|passwd|secret|token|api_?key"
REFERENCE_RULES = (
    ("assign", rf"""(?ai)(?:{KEYWORDS})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
)
FILLER = "Zq8xW3vR7tY1uI5oP9aS2dF6gH0jK4lMnB"


def reference_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def collect_secret_spans(spark, texts, *rules):
    rows = collect_records(find_secrets(documents(spark, texts), *rules))
    return [[(s["kind"], s["start"], s["end"]) for s in row["secrets"]] for row in rows]


@settings(deadline=None, max_examples=150)
@given(st.lists(PATTERNS, min_size=1, max_size=3), st.text("abc\n", max_size=7))
def test_automata_match_python_regex(patterns, text):
    reverse_offsets, masks = compile_start_finder([[p] for p in patterns]).scan(
        text[::-1].encode()
    )
    mask_by_start = dict(zip(len(text) - 1 - reverse_offsets, masks))
    for pattern_index, pattern in enumerate(patterns):
        matcher = compile_matcher(pattern)
        for start in range(len(text)):
            ends = [
                e
                for e in range(start, len(text) + 1)
                if re.fullmatch(pattern, text[start:e])
            ]
            assert matcher.longest_match(text.encode(), start) == max(
                ends, default=None
            )
            assert bool(mask_by_start.get(start, 0) >> pattern_index & 1) == bool(ends)


def test_automata_are_minimal():
    assert len(compile_matcher("(a|b)*abb").moves) == 5
    assert (
        compile_matcher("(a*)*|aa*").moves.tolist()
        == compile_matcher("a*").moves.tolist()
    )


@pytest.mark.parametrize("pattern", ["^a", r"a\b", "(?=a)a", "a+?", r"(a)\1", "é"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_matcher(pattern)


def test_base_rules_match_reference_regex_search(spark):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "A1" * 4,
    ]
    fragments += ["é😀", "\n", "0f" * 6, "abc", "x"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        "a" * 23,
        "a",
        "a" * 24,
        "token",
        "=abcdefg",
    ]
    texts += [
        "secret" + " " * 5_000 + "= abcdef",
        prose(0, 400_000) + " AKIA" + "X" * 16,
    ]
    assert collect_secret_spans(spark, texts, BASE_RULES) == [
        reference_spans(text) for text in texts
    ]


def test_detects_known_formats_without_false_positives(spark):
    examples = {
        "github": f"ghp_{FILLER}xy",
        "slack": f"xoxb-{FILLER}",
        "stripe": f"sk_live_{FILLER}",
        "google": f"AIza{FILLER}x",
        "jwt": f"eyJ{FILLER}.eyJ{FILLER}.{FILLER}",
        "bearer": f"Bearer {FILLER}",
        "url_login": "://ana:made-up@",
        "private_key": f"-----BEGIN PRIVATE KEY-----\n{FILLER}\n-----END PRIVATE KEY-----",
    }
    non_secrets = [prose(0), "ghp_" + "x" * 36]
    actual = collect_secret_spans(
        spark, [*(f"é {text} x" for text in examples.values()), *non_secrets]
    )
    assert actual == [
        *([(kind, 2, 2 + len(text))] for kind, text in examples.items()),
        [],
        [],
    ]


def test_fully_redacts_keys_with_headers_truncated_keys_and_passwords_with_symbols(
    spark,
):
    body = f"{FILLER}\n{FILLER}=\n"
    headers = {
        "RSA PRIVATE KEY": "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n",
        "PGP PRIVATE KEY BLOCK": "Comment: made up - https://example.com (é)\n\n",
    }
    keys = [
        f"-----BEGIN {k}-----\n{lines}{body}-----END {k}-----"
        for k, lines in headers.items()
    ]
    keys.append(f"-----BEGIN EC PRIVATE KEY-----\n{body.strip()}")
    texts = [
        *(f"a {key} z" for key in keys),
        "password=hunter22!x$Zq9 z",
        "password: ********",
    ]
    expected = [*["a [REDACTED] z"] * 3, "password=[REDACTED] z", None]
    assert [
        row["redacted"]
        for row in collect_records(redact_secrets(documents(spark, texts)))
    ] == expected


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=300), max_size=6))
def test_scan_with_restarts_matches_separate_scans(texts):
    finder = compile_start_finder([["ab+a"], ["(aa)*"]])
    starts = [sum(map(len, texts[:n])) for n in range(len(texts))]
    scans = (zip(*finder.scan(text.encode())) for text in texts)
    expected = [
        (start + offset, mask)
        for start, matches in zip(starts, scans)
        for offset, mask in matches
    ]
    assert list(zip(*finder.scan("".join(texts).encode(), starts))) == expected


def test_scans_adversarial_input_in_linear_time(spark):
    start_time = time.monotonic()
    assert (
        collect_secret_spans(spark, ["eyJ" * 333_333, ".eyJa.b", *[""] * 6]) == [[]] * 8
    )
    (spans,) = collect_secret_spans(
        spark, ["a" * 100_000], [SecretRule("overrun", "a|a+b")]
    )
    assert len(spans) == 100_000 and time.monotonic() - start_time < 120


def test_breaks_ties_by_rule_order(spark):
    rules = [SecretRule("z", "ab"), SecretRule("a", "abc")]
    assert collect_secret_spans(spark, ["abc"], rules) == [[("z", 0, 2), ("a", 0, 3)]]


def test_redaction_preserves_context_and_removes_all_secrets(spark):
    texts = [f'é token = "{"ab" * 20}" and AKIA{"Z" * 16}.', "clean", None]
    rows = collect_records(redact_secrets(documents(spark, texts)))
    redacted_text = 'é token = "[REDACTED]" and [REDACTED].'
    actual = [(row["n_secrets"], row["redacted"]) for row in rows]
    assert actual == [(3, redacted_text), (0, None), (0, None)]
    assert collect_secret_spans(spark, [redacted_text]) == [[]]


def test_handles_column_collisions_duplicate_rows_and_empty_input(spark):
    rows = collect_records(
        find_secrets(documents(spark, ["f" * 30] * 2, ids=[None, None], secrets=1))
    )
    assert [len(row["secrets"]) for row in rows] == [1, 1]
    assert collect_secret_spans(spark, []) == [] and collect_secret_spans(
        spark, [None]
    ) == [[]]
