"""Strict CSV line parsing.

Spark's CSV reader requires one schema for all files and silently repairs malformed quoting.
Provider schemas vary between files, and malformed lines should be reported rather than repaired.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def is_well_quoted(line: Column) -> Column:
    """Check that quotes only enclose whole fields and that embedded quotes are doubled."""
    return ~line.contains('"') | line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape embedded ones. Unquoted fields are unchanged."""
    length = F.length(field)
    is_quoted = field.startswith('"') & field.endswith('"') & (length >= 2)
    unescaped = replace(field.substr(lit(2), length - 2), lit('""'), lit('"'))
    return when(is_quoted, unescaped).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_quoted(line), transform(raw_fields, unquote)
    )


def header_position(header: Column, name: str, occurrence: int = 0) -> Column:
    """Return the header index of an ``occurrence`` of ``name`` (both zero-based), or null."""
    matches = transform(header, lambda field, position: when(field == name, position))
    return get(array_compact(matches), occurrence)


def line_parse_error(line: Column, fields: Column, n_header_fields: Column) -> Column:
    """Return an error code if a line can't be parsed against its header, otherwise null."""
    return (
        when(line.isNull() | (line == ""), "empty_line")
        .when(fields.isNull(), "bad_quoting")
        .when(size(fields) != n_header_fields, "field_count")
    )
