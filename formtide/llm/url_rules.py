"""Parse URLs and match them against manual allow and block rules on host and path."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, struct, when

from formtide.functions.text import ascii_lower, null_to_empty

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return ascii_lower(null_to_empty(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)))


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return null_to_empty(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2))


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null if none matches.

    Ties are broken in favour of block rules, then by input order.
    """
    dotted_host = concat(lit("."), host)
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block")
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
