"""Reference queries in plain DuckDB SQL that the tests compare job output against.

The queries are stored in ``sql`` directories next to the jobs. They reference input tables by name,
favor clarity over scalability, and can include one another with ``${name}``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_spec(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _find_sql_files()


def load_spec_sql(name: str) -> str:
    """Load the named reference query, recursively expanding its includes."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"\n{load_spec_sql(match[1])}", sql)
