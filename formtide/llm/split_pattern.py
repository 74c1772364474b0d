"""BPE pre-tokenization pattern with letter and number classes pinned to match tiktoken.

Character classes depend on the regex engine's Unicode version, but token ids must not. Every
character is tested once against tiktoken's engine, and the ``regex`` classes are patched to match.
"""

import sys
from functools import cache
from itertools import groupby

import regex
import tiktoken

from formtide.llm.token_cache import SPLIT_PATTERN

_SURROGATES = range(0xD800, 0xE000)


@cache
def pinned_split_pattern() -> str:
    """Return ``SPLIT_PATTERN`` adapted so that the ``regex`` module splits as tiktoken does."""
    characters = "".join(
        chr(n) for n in range(sys.maxunicode + 1) if n not in _SURROGATES
    )
    pattern = SPLIT_PATTERN
    for char_class in (r"\p{L}", r"\p{N}"):
        regex_chars, tiktoken_chars = set(
            regex.findall(char_class, characters)
        ), _find_matching_chars(char_class, characters)
        # List ASCII first so that the most common characters skip the exception list.
        explicit_ranges = _format_char_ranges(
            {char for char in tiktoken_chars if char.isascii()}
            | (tiktoken_chars - regex_chars)
        )
        shared_class = (
            f"[{char_class}--[{_format_char_ranges(regex_chars - tiktoken_chars)}]]"
            if regex_chars - tiktoken_chars
            else char_class
        )
        pattern = pattern.replace(char_class, f"[{explicit_ranges}{shared_class}]")
    return f"(?V1){pattern}"


def _find_matching_chars(char_class: str, characters: str) -> set[str]:
    """Return the characters that match ``char_class`` in tiktoken's regex engine.

    With one token per byte, the encoded ids are exactly the bytes of the matched text.
    """
    ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=char_class, mergeable_ranks=ranks, special_tokens={}
    )
    return set(bytes(probe.encode_ordinary(characters)).decode())


def _format_char_ranges(characters: set[str]) -> str:
    indexed_codes = enumerate(sorted(map(ord, characters)))
    runs = (
        [n for _, n in run]
        for _, run in groupby(indexed_codes, lambda pair: pair[1] - pair[0])
    )
    return "".join(rf"\U{run[0]:08X}-\U{run[-1]:08X}" for run in runs)
