"""Reference implementations of each query in plain DuckDB SQL over the raw tables.

The statements live in a ``sql`` directory next to the code they describe. They are written for
clarity rather than speed, and the tests compare the Spark jobs against them. A ``{{name}}``
placeholder expands to the named statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load a SQL statement, recursively inlining its placeholders as subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_definition(match[1])})", sql
    )
