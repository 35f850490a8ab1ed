"""Load the reference SQL for each query, which the tests run in DuckDB.

Each package stores its statements in its ``sql`` directory. A ``${name}`` placeholder expands to
the contents of ``name.sql``, so shared steps such as staging are defined once.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Load the statement in ``name.sql`` and expand its placeholders."""
    paths = list(_SQL_DIR.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"expected one file named {name}.sql, found {len(paths)}")
    return expand_placeholders(paths[0].read_text(encoding="utf-8"))


def expand_placeholders(statement: str) -> str:
    """Expand the ``${name}`` placeholders in a statement."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"\n{load_sql(match[1])}", statement)
