"""Load the ``.sql`` files stored alongside the jobs, which express the same results as plain DuckDB queries.

The queries read the input tables as views. ``{{name}}`` includes another file's statement as a subquery.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def expand_includes(sql: str) -> str:
    """Replace every ``{{name}}`` in ``sql`` with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match.group(1))})", sql
    )


def load_statement(name: str) -> str:
    """Load the named SQL file with all includes expanded."""
    return expand_includes(SQL_FILES[name].read_text())
