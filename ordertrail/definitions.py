"""Reference SQL definitions of each job's expected output.

Every job with an exact result has a `sql/<job>.sql` file next to its code, written in DuckDB SQL
against views named after the input tables. The queries are not optimized for scale. They serve as
documentation and as test oracles. A `{{name}}` placeholder includes the query from another file.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether `name` has a SQL definition. Approximate jobs and models have none."""
    return name in _FILES


def sql_definition(name: str) -> str:
    """Return the fully expanded SQL for the definition `name`."""
    return expand_sql(_FILES[name].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Replace each `{{name}}` placeholder with the named definition as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{sql_definition(match[1])})", sql
    )
