"""Reference DuckDB SQL that defines each job's expected output from the raw tables.

The files are in the ``sql`` directory next to the jobs. They are written for readability on small
data, without the jobs' optimizations, and tests compare the two outputs. A file declares its
dependencies with a line such as ``-- uses: gated_requests, response_outcomes``. The ``{WS}``
placeholder expands to ECMAScript whitespace for use inside a regex character class.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_RE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_WHITESPACE_CLASS = r"\t-\r \xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"


def get_definition_names() -> set[str]:
    """Return the names of all definitions, including shared CTEs."""
    return set(_load_definitions())


def build_definition_sql(name: str) -> str:
    """Build a single SQL statement for a definition, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_definitions()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}".replace("{WS}", _WHITESPACE_CLASS)


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_DIRECTIVE_RE.findall(_load_definitions()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
        )
    )
