"""Load the DuckDB reference SQL that defines each query's expected result.

Each package stores these statements in its `sql` directory. They favor simplicity and correctness over scalability,
and the tests validate the Spark code against them. A statement includes another with `{{ package/name }}`, or with
`{{ package/name(column) }}` when the included SQL is an expression over `$text`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+/\w+)(?:\((\w+)\))? \}\}")


def load_sql_definition(name: str) -> str:
    """Load the SQL for 'package/name' with all includes expanded."""
    package, statement = name.split("/")
    return expand_includes(
        files(f"starcart.{package}")
        .joinpath("sql", f"{statement}.sql")
        .read_text(encoding="utf-8")
    )


def expand_includes(sql: str) -> str:
    """Recursively expand the include directives in `sql`."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1]).replace('$text', match[2] or '')})",
        sql,
    )
