"""Translate JavaScript regex literals, character classes and anchors into portable syntax."""

import re
from collections.abc import Set

import regex

from formtide.functions.text import WHITESPACE_CLASS

_SURROGATE_PAIR_PATTERN = r"u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
ESCAPE_PATTERN = (
    rf"\\(?:u\{{[0-9a-fA-F]+\}}|{_SURROGATE_PAIR_PATTERN}|u[0-9a-fA-F]{{4}}|x[0-9a-fA-F]{{2}}"
    r"|[0-3][0-7]{0,2}|[4-7][0-7]?|c[A-Za-z]|[pP]\{[^}]*\}|.)"
)
_CLASS_ITEM_RE = re.compile(
    rf"({ESCAPE_PATTERN}|.)(?:-({ESCAPE_PATTERN}|.))?", re.DOTALL
)
_UNICODE_PROPERTY_RE = re.compile(
    r"\\[pP]\{((?:General_Category|gc|Script|sc|Script_Extensions|scx)=)?(\w+)\}"
)

# JavaScript semantics for shorthand classes, wildcards and control escapes.
_WORD_CHAR = "[0-9A-Z_a-z]"
_NON_NEWLINE_CHAR = r"[^\n\r\u2028\u2029]"
_ANY_CHAR = r"[\s\S]"
_SHORTHAND_CLASSES = {r"\d": "0-9", r"\w": _WORD_CHAR[1:-1], r"\s": WHITESPACE_CLASS}
_CONTROL_ESCAPES = {"b": 8, "t": 9, "n": 10, "v": 11, "f": 12, "r": 13}
_MAX_CODE_POINT = 0x10FFFF


def translate_anchor(token: str, flags: Set[str]) -> str:
    """Translate ``^``, ``$`` or a word boundary into lookarounds."""
    non_boundary_char = _NON_NEWLINE_CHAR if "m" in flags else _ANY_CHAR
    return {
        "^": f"(?<!{non_boundary_char})",
        "$": f"(?!{non_boundary_char})",
        r"\b": f"(?:(?<={_WORD_CHAR})(?!{_WORD_CHAR})|(?<!{_WORD_CHAR})(?={_WORD_CHAR}))",
        r"\B": f"(?:(?<={_WORD_CHAR})(?={_WORD_CHAR})|(?<!{_WORD_CHAR})(?!{_WORD_CHAR}))",
    }[token]


def translate_character_set(token: str, flags: Set[str]) -> str:
    """Translate a token that matches one character. Raise ValueError if it is invalid."""
    wildcards = {
        ".": _ANY_CHAR if "s" in flags else _NON_NEWLINE_CHAR,
        "[^]": _ANY_CHAR,
        "[]": "(?:(?!))",
    }
    if token in wildcards:
        return wildcards[token]
    if token in ("[", "\\"):
        raise ValueError("unfinished bracket or escape")
    if not token.startswith("["):
        return f"[{_translate_class_atom(token)}]"
    opening = "[^" if token.startswith("[^") else "["
    items = _CLASS_ITEM_RE.findall(token[len(opening) : -1])
    return opening + "".join(_translate_class_item(*item) for item in items) + "]"


def _translate_class_item(first: str, last: str) -> str:
    if not last:
        return _translate_class_atom(first)
    if _is_class_escape(first) or _is_class_escape(last):
        return (
            _translate_class_atom(first)
            + _translate_class_atom("-")
            + _translate_class_atom(last)
        )
    return _format_range(_parse_code_point(first), _parse_code_point(last))


def _is_class_escape(token: str) -> bool:
    return token.lower() in _SHORTHAND_CLASSES or token.lower().startswith(r"\p{")


def _translate_class_atom(token: str) -> str:
    """Translate a character or shorthand class for use inside a character class."""
    if not _is_class_escape(token):
        return _format_literal(_parse_code_point(token))
    if token.lower() not in _SHORTHAND_CLASSES:
        return _validate_unicode_property(token)
    if token in _SHORTHAND_CLASSES:
        return _SHORTHAND_CLASSES[token]
    excluded_ranges = _CLASS_ITEM_RE.findall(_SHORTHAND_CLASSES[token.lower()])
    starts = [
        0,
        *(_parse_code_point(last or first) + 1 for first, last in excluded_ranges),
    ]
    ends = [
        *(_parse_code_point(first) - 1 for first, _ in excluded_ranges),
        _MAX_CODE_POINT,
    ]
    return "".join(
        _format_range(start, end) for start, end in zip(starts, ends) if start <= end
    )


def _validate_unicode_property(token: str) -> str:
    """Validate a Unicode property. JavaScript requires scripts in the form ``Script=Latin``."""
    match = _UNICODE_PROPERTY_RE.fullmatch(token)
    if (
        not match
        or not _is_valid_regex(token)
        or (not match[1] and _is_valid_regex(rf"\p{{sc={match[2]}}}"))
    ):
        raise ValueError("unknown Unicode property")
    return token


def _is_valid_regex(pattern: str) -> bool:
    try:
        return bool(regex.compile(pattern))
    except regex.error:
        return False


def _format_range(first: int, last: int) -> str:
    if first > last:
        raise ValueError("range out of order")
    return f"{_format_literal(first)}-{_format_literal(last)}"


def _format_literal(code_point: int) -> str:
    if code_point > _MAX_CODE_POINT:
        raise ValueError("no such character")
    return rf"\u{code_point:04x}" if code_point <= 0xFFFF else chr(code_point)


def _parse_code_point(token: str) -> int:
    if len(token) == 1:
        return ord(token)
    if token[1] in "01234567":
        return int(token[1:], 8)
    if len(token) == 2:
        return _CONTROL_ESCAPES.get(token[1], ord(token[1]))
    if token[1] == "c":
        return ord(token[2]) & 0x1F
    if token.count("\\") == 2:
        return ord(bytes.fromhex(token.replace(r"\u", "")).decode("utf-16-be"))
    return int(token[2:].strip("{}"), 16)
