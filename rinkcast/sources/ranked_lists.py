"""Read, write and parse the single-column CSV files that hold draft rankings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    left,
    length,
    regexp_extract,
    substring_index,
    trim,
    when,
)

from rinkcast.functions.csv_fields import unquote
from rinkcast.functions.text import empty_to_null, is_blank, upper_case
from rinkcast.operators.ranking import with_row_number
from rinkcast.operators.rows import with_computed
from rinkcast.sources.lines import read_lines, write_lines

# rank. name, team (position and rank at that position), as in "7. Aldur Tolkemanik, Krv (C3)"
_PUBLIC_ENTRY_PATTERN = (
    r"(?s)\A([0-9]{1,9})\. *+(.+?), *+([A-Za-z]{2,}+) *+\((?:([A-Z]*+)([0-9]{0,9})\))?"
)

_LIST_FILE_PATTERN = r"(-?[0-9]+)[/_](public|own)\.csv\z"


def read_list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """The lines of the lists below ``folder``, named like ``17/public.csv`` or ``17_own.csv``."""
    lines = read_lines(spark, input_dir).select(
        regexp_extract("file_name", _LIST_FILE_PATTERN, 1)
        .try_cast("long")
        .alias("draft_id"),
        regexp_extract("file_name", _LIST_FILE_PATTERN, 2).alias("list_kind"),
        "line_no",
        "raw_line",
    )
    return lines.dropna(subset="draft_id")


def write_list_files(lines: DataFrame, output_dir: str) -> None:
    """Write ranked-list lines in the file layout expected by ``read_list_files``."""
    file_name = format_string("%d_%s.csv", "draft_id", "list_kind").alias("file_name")
    write_lines(lines.select(file_name, "line_no", "raw_line"), output_dir)


def _extract_entries(lines: DataFrame, list_kind: str) -> DataFrame:
    non_blank_lines = lines.filter(
        (col("list_kind") == list_kind) & ~is_blank(col("raw_line"))
    )
    entries = with_computed(non_blank_lines, entry=unquote(trim("raw_line")))
    return entries.select("draft_id", "line_no", "entry")


def public_entries(lines: DataFrame) -> DataFrame:
    """Parse rank, name, team and position from public list entries. Malformed lines yield nulls.

    ``strict_name`` is set only when the source team code is uppercase.
    """

    def extract_group(group: int) -> Column:
        return empty_to_null(regexp_extract("entry", _PUBLIC_ENTRY_PATTERN, group))

    name = trim(extract_group(2))
    team = extract_group(3)
    return _extract_entries(lines, "public").select(
        "draft_id",
        "line_no",
        extract_group(1).cast("long").alias("list_rank"),
        name.alias("player_name"),
        upper_case(team).alias("team"),
        extract_group(4).alias("pos"),
        extract_group(5).cast("long").alias("pos_rank"),
        when(~team.rlike("[a-z]"), name).alias("strict_name"),
    )


def own_entries(lines: DataFrame) -> DataFrame:
    """Parse ``name-team`` entries and rank them in line order, skipping blank lines.

    Names may contain hyphens, so entries are split on the last hyphen.
    """
    entry = col("entry")
    team = when(entry.contains("-"), substring_index(entry, "-", -1))
    name = coalesce(left(entry, length(entry) - length(team) - 1), entry)
    ranked = with_row_number(
        _extract_entries(lines, "own"), ["line_no"], ["draft_id"], "list_rank", start=1
    )
    return ranked.select(
        "draft_id",
        "line_no",
        "list_rank",
        empty_to_null(trim(name)).alias("player_name"),
        upper_case(empty_to_null(trim(team))).alias("team"),
    )
