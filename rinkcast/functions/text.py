"""Expressions over names, team codes and numeric strings."""

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    expr,
    lit,
    regexp_replace,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

from rinkcast.functions.sql_text import collection_literal, quoted

# Matches a blank field or an optionally signed integer of at most nine digits.
COUNT_OR_BLANK = r"\A *+(?:[+-]?[0-9]{1,9})? *\z"

_NOT_ASCII = r"[^\x00-\x7F]"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def remap(value: Column, aliases: Mapping[str, str]) -> Column:
    """Replace exact matches using ``aliases``. Unmapped values and nulls are unchanged."""
    lookup = collection_literal(dict(aliases), "map<string, string>")
    return coalesce(try_element_at(lookup, value), value)


def name_key(name: Column, team: Column) -> Column:
    """Build the ``name-team`` key for a player without an id; null if either part is null."""
    return concat(name, lit("-"), team)


def join_as_label(*columns: str) -> Column:
    """Concatenate the columns with underscores, rendering nulls as ``nan``."""
    parts = ", ".join(
        f"coalesce(string({quoted(column)}), 'nan')" for column in columns
    )
    return expr(f"concat_ws('_', {parts})")


def upper_case(text: Column) -> Column:
    """Convert to uppercase, calling ``upper`` only for non-ASCII text.

    ``upper`` loads Spark's Unicode case tables, which takes seconds per JVM.
    """
    return when(text.rlike(_NOT_ASCII), upper(text)).otherwise(
        translate(text, _ALPHABET, _ALPHABET.upper())
    )


def normalize_name(name: Column) -> Column:
    """Lowercase a name and strip accents and extra spaces so spellings can be compared.

    Spark has no Unicode decomposition, so this uses Arrow's string kernels.
    """

    @arrow_udf("string")
    def strip_accents_and_lower(names: pa.Array) -> pa.Array:
        decomposed = pc.utf8_normalize(names, "NFD")
        return pc.utf8_lower(pc.replace_substring_regex(decomposed, r"\pM", ""))

    return regexp_replace(trim(strip_accents_and_lower(name)), " {2,}", " ")
