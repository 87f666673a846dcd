"""DuckDB reference queries that the tests compare each job's output against.

Each ``.sql`` file is stored next to the code it describes. The queries assume default settings,
favor simplicity over scalability, and read from views named after the raw tables. In a query,
``@name`` includes ``name.sql``, and ``@name(x)`` also substitutes ``x`` for ``$cell``.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"@(\w+)(?:\((\w+)\))?")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a job has a reference query; estimates and trained models have none."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively expanding its includes."""

    def expand_include(match: re.Match[str]) -> str:
        return f"({load_statement(match[1]).replace('$cell', match[2] or '')})"

    lines = _find_sql_files()[name].read_text(encoding="utf-8").splitlines()
    return _INCLUDE_PATTERN.sub(
        expand_include, "\n".join(line for line in lines if not line.startswith("--"))
    )
