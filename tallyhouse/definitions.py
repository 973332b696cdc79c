"""Load the DuckDB SQL reference implementation of each query, used for testing and documentation.

Each definition is stored as ``sql/<name>.sql`` in its query's package and reads the input tables as
views with the same names. A ``${other}`` placeholder expands to another definition as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Return the SQL statement for ``name`` with all placeholders expanded recursively."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
