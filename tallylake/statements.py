"""Reference DuckDB SQL for validating the results of Spark queries.

Each package keeps its statements in its `sql` directory. They favour clarity over scalability.
A `{{name}}` placeholder expands to another statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether reference SQL exists for the named query."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a statement and expand its subqueries. The SQL expects views named after the tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
