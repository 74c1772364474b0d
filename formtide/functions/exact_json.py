"""Strict JSON parser with no limits on nesting depth or the length of numbers, keys and strings."""

import json
import re
from collections.abc import Iterator

_TOKEN_RE = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\w.+-]++|[^ \t\r\n]', re.DOTALL)
_LONE_SURROGATE_RE = re.compile(r"[\ud800-\udfff]")
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_CLOSING_BRACKETS = {dict: "}", list: "]"}


def parse_json(text: str) -> object:
    """Parse ``text`` as exactly one JSON value, or raise ValueError.

    Numbers become floats and lone surrogates become U+FFFD. A duplicate key keeps its first
    position and its last value.
    """
    tokens = (match[0] for match in _TOKEN_RE.finditer(text))
    root: list = []
    stack: list[dict | list] = [root]
    token = next(tokens, "")
    while True:
        value = _read_member(stack[-1], token, tokens)
        token = next(tokens, "")
        if type(value) in _CLOSING_BRACKETS:
            stack.append(value)
            if token != _CLOSING_BRACKETS[type(value)]:
                continue
        while len(stack) > 1 and token == _CLOSING_BRACKETS[type(stack[-1])]:
            stack.pop()
            token = next(tokens, "")
        if token != ("," if len(stack) > 1 else ""):
            raise ValueError(f"Unexpected {token!r} in JSON")
        if not token:
            return root[0]
        token = next(tokens, "")


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with U+FFFD; JSON escapes allow them but UTF-8 cannot encode them."""
    return _LONE_SURROGATE_RE.sub(_REPLACEMENT_CHAR, text)


def _read_member(parent: dict | list, token: str, tokens: Iterator[str]) -> object:
    """Add the member starting at ``token`` to ``parent``. Nested containers are initially empty."""
    if isinstance(parent, list):
        parent.append(_parse_value(token))
        return parent[-1]
    key = _parse_value(token)
    if not isinstance(key, str) or next(tokens, "") != ":":
        raise ValueError("A JSON object's member needs a name and a colon")
    parent[key] = _parse_value(next(tokens, ""))
    return parent[key]


def _parse_value(token: str) -> object:
    if token in ("{", "["):
        return {} if token == "{" else []
    # NaN and Infinity are not valid JSON; ``parse_constant=int`` rejects them.
    value = json.loads(token, parse_int=float, parse_constant=int)
    return replace_lone_surrogates(value) if isinstance(value, str) else value
