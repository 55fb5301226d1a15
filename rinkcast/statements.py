"""Reference implementations of the jobs in DuckDB SQL, to independently verify the Spark code.

The statements live in ``sql/`` next to the jobs and assume the default settings. A statement can
reference another by name by declaring the dependency in a ``-- reads: a, b`` line, or inline it
with ``{a}`` to run it on different input.
"""

import re
from functools import cache
from importlib.resources import files

_SQL_DIRS = ("plans/sql", "streaming/sql")


@cache
def _load_sql_sources() -> dict[str, str]:
    paths = (
        file
        for subdir in _SQL_DIRS
        for file in files("rinkcast").joinpath(subdir).iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in paths
    }


def _resolve_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- reads: (.+)$", _load_sql_sources()[name], re.MULTILINE)
    direct_deps = match.group(1).split(", ") if match else []
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)
        )
    )


def statement_names() -> list[str]:
    """Return all statement names in sorted order."""
    return sorted(_load_sql_sources())


def build_statement(name: str) -> str:
    """Build the named statement with its dependencies as CTEs, ready to run on the input tables."""
    body = re.sub(
        r"\{([a-z_]+)\}",
        lambda match: build_statement(match[1]),
        _load_sql_sources()[name],
    )
    ctes = [
        f"{dep} AS MATERIALIZED (\n{_load_sql_sources()[dep]})"
        for dep in _resolve_dependencies(name)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})" if ctes else body
