"""Helpers for building large expressions in a single call.

Each ``Column`` operation makes several round trips to the JVM. That adds up to seconds over
hundreds of columns, so repeated per-column expressions are SQL strings throughout the package.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def collection_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build an array or map literal of any size, which Catalyst constant-folds once."""
    return from_json(lit(json.dumps(value)), data_type)


def case_when(cases: Iterable[tuple[str, str]]) -> Column:
    """Return the label of the first matching (SQL condition, label) pair, or null if none match."""
    branches = "".join(
        f" WHEN {condition} THEN '{label}'" for condition, label in cases
    )
    return expr(f"CASE{branches} END" if branches else "string(NULL)")
