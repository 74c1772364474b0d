"""Find and redact credentials, with all rules compiled into one deterministic automaton (DFA).

A single reverse scan over the bytes finds the start offset of every match, at a cost independent
of the number of rules. A forward scan then runs only from those few offsets to find where each
match ends.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from formtide.llm.arrays import sizes_to_offsets
from formtide.llm.automata import compile_matcher, compile_start_finder
from formtide.llm.tasks import with_text_columns
from formtide.llm.texts import TextBlock, is_utf8_start_byte


@dataclass(frozen=True)
class SecretRule:
    """A ``secret`` pattern that follows an optional ``context`` pattern.

    Matches are leftmost-longest and do not overlap within a rule. A match whose secret has fewer
    than ``min_length`` bytes or ``min_entropy`` bits per byte is dropped, but still consumes input.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1
    min_entropy: float = 0.0


BASE_RULES = (
    SecretRule(
        "assign",
        context=r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        secret=r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

_KEY_LABEL_PATTERN = "[A-Z0-9 ]*PRIVATE KEY( BLOCK)?-----"
_SYMBOLS = "!#$%&*?@^~"

# Publicly documented formats of common credentials. Private keys may have header lines or be
# truncated, and passwords may contain symbols that the base rule does not match.
FORMAT_RULES = (
    SecretRule("github", r"(gh[oprsu]|github_pat)_\w+", min_length=40, min_entropy=3.0),
    SecretRule("slack", r"xox[abprs]-[\w-]+", min_length=24, min_entropy=3.0),
    SecretRule("stripe", r"[rs]k_live_\w+", min_length=24, min_entropy=3.0),
    SecretRule("google", r"AIza[\w-]+", min_length=39, min_entropy=3.0),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=40),
    SecretRule(
        "bearer", r"[\w+/.=-]+", context="Bearer +", min_length=20, min_entropy=3.5
    ),
    SecretRule("url_login", r"[\w.%-]+:[^\s/@]+@", context="://"),
    SecretRule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL_PATTERN}((-{{0,4}}[^-])+-----END {_KEY_LABEL_PATTERN}|(\r?\n[\w+/=]+)+)",
        min_length=64,
    ),
    SecretRule(
        "password",
        context=r"""(?i)(password|passwd|secret)["']? *[:=] *["']?""",
        secret=rf"[\w+/.=-]*[{_SYMBOLS}][{_SYMBOLS}\w+/.=-]*",
        min_length=8,
        min_entropy=2.5,
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_SECRETS_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long, secret_start: long>>"
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, text_col: str = "text"
) -> DataFrame:
    """Add ``secrets``, an array of each text's matches sorted by start offset, then rule order.

    A match has its rule's ``kind``, a ``start``, an exclusive ``end`` and the ``secret_start``
    where its context ends, as zero-based code point offsets. Different rules' matches may overlap.

    Null and empty texts get an empty array. Every text is scanned in full, including duplicates,
    without a shuffle. An existing ``secrets`` column is overwritten.
    """
    return with_text_columns(
        docs,
        text_col,
        _SECRETS_SCHEMA,
        partial(_find_secret_spans, scanner=_Scanner(rules)),
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text_col: str = "text",
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Add ``n_secrets`` and ``redacted``, the text with each secret replaced by a placeholder.

    Match context is preserved, and overlapping secrets share one placeholder. To avoid copying
    clean texts, ``redacted`` is null when no secrets are found, including for null and empty texts.
    Other edge cases are handled as in ``find_secrets``.
    """
    redact = partial(
        _redact_texts, scanner=_Scanner(rules), placeholder=placeholder.encode()
    )
    return with_text_columns(docs, text_col, "n_secrets long, redacted string", redact)


class _Match(NamedTuple):
    """A match, with byte offsets relative to the start of its text."""

    start: int
    rule: int
    secret_start: int
    end: int


class _Scanner:
    """Finds match starts with one combined DFA, and match ends with a small DFA per rule."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self.rules = tuple(rules)
        self.finder = compile_start_finder(
            [(rule.context, rule.secret) for rule in rules]
        )
        self.contexts = [compile_matcher(rule.context) for rule in rules]
        self.matchers = [compile_matcher(rule.context, rule.secret) for rule in rules]

    def matches(self, texts: TextBlock) -> Iterator[tuple[bytes, list[_Match]]]:
        """Yield each text with its sorted matches.

        The finder resets at text boundaries, so every reported start has a match within its text.
        """
        reset_offsets = len(texts.data) - texts.offsets[::-1]
        reverse_offsets, rule_bits = self.finder.scan(
            texts.data[::-1].tobytes(), reset_offsets
        )
        starts = len(texts.data) - 1 - reverse_offsets[::-1]
        rule_bits = rule_bits[::-1]
        bounds = np.searchsorted(starts, texts.offsets).tolist()
        for text, offset, low, high in zip(texts, texts.offsets, bounds, bounds[1:]):
            text_matches = []
            for rule_index in range(len(self.rules)) if low < high else ():
                rule_starts = starts[low:high][
                    rule_bits[low:high] & (1 << rule_index) != 0
                ]
                text_matches += self._leftmost(
                    text, rule_index, (rule_starts - offset).tolist()
                )
            yield text, sorted(text_matches)

    def _leftmost(
        self, text: bytes, rule_index: int, starts: list[int]
    ) -> Iterator[_Match]:
        rule = self.rules[rule_index]
        last_end = 0
        failure_cache = set()
        for start in starts:
            if start < last_end:
                continue
            last_end = end = self.matchers[rule_index].longest_match(
                text, start, failure_cache
            )
            secret_start = start + self.contexts[rule_index].longest_match(
                text[start:end], 0
            )
            secret = text[secret_start:end]
            if (
                len(secret) >= rule.min_length
                and _shannon_entropy(secret) >= rule.min_entropy
            ):
                yield _Match(start, rule_index, secret_start, end)


def _shannon_entropy(secret: bytes) -> float:
    return sum(
        n / len(secret) * math.log2(len(secret) / n) for n in Counter(secret).values()
    )


def _find_secret_spans(texts: TextBlock, scanner: _Scanner) -> dict:
    secrets = []
    for text, matches in scanner.matches(texts):
        char_offsets = (
            sizes_to_offsets(is_utf8_start_byte(np.frombuffer(text, np.uint8)))
            if matches
            else ()
        )
        secrets.append(
            [
                (
                    scanner.rules[rule].kind,
                    char_offsets[start],
                    char_offsets[end],
                    char_offsets[secret_start],
                )
                for start, rule, secret_start, end in matches
            ]
        )
    return {"secrets": secrets}


def _redact_texts(texts: TextBlock, scanner: _Scanner, placeholder: bytes) -> dict:
    results = list(scanner.matches(texts))
    return {
        "n_secrets": [len(matches) for _, matches in results],
        "redacted": [
            _redact(*result, placeholder) if result[1] else None for result in results
        ],
    }


def _redact(text: bytes, matches: list[_Match], placeholder: bytes) -> str:
    clean_parts, position = [], 0
    for start, end in sorted((match.secret_start, match.end) for match in matches):
        if start >= position:
            clean_parts.append(text[position:start])
        position = max(position, end)
    return placeholder.join([*clean_parts, text[position:]]).decode(errors="replace")
