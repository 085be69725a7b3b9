"""DuckDB reference queries for validating the results of the Spark plans.

Each statement is stored in a ``sql`` folder next to the code it validates, and reads tables through
views of the same name. A ``${name}`` placeholder expands to the statement with that name.
"""

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def expand_placeholders(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the named statement."""
    return _PLACEHOLDER.sub(lambda match: load_statement(match.group(1)), sql)


def load_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    return expand_placeholders(_find_sql_files()[name].read_text(encoding="utf-8"))
