"""Reference SQL for validating query results against an independent engine.

Each statement is a DuckDB ``.sql`` file stored next to the code it validates, and reads the input
tables by name. A ``${name}`` placeholder expands to the statement in ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def has_statement(name: str) -> bool:
    """Return whether ``name`` has reference SQL. Random sampling and trained models have none."""
    return name in _find_sql_files()


def expand_references(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])}\n)", sql
    )


def load_statement(name: str) -> str:
    """Load the named SQL statement with all placeholders expanded."""
    return expand_references(
        _find_sql_files()[name].read_text(encoding="utf-8").strip()
    )
