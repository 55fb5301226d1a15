"""Parse box-score files, which have a banner line, a header and no ids, into typed rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, size, when

from rinkcast.functions.csv_fields import (
    header_position,
    line_parse_error,
    split_fields,
)
from rinkcast.functions.metrics import in_seasons
from rinkcast.functions.paths import file_season
from rinkcast.functions.sql_text import case_when
from rinkcast.functions.text import COUNT_OR_BLANK
from rinkcast.operators.joins import broadcast_if_small
from rinkcast.operators.rows import Checked, with_computed
from rinkcast.schemas import BOX_COUNTS, BOX_LABELS, LINE_KEY

HEADER_LINE = 2

Headings = Mapping[str, tuple[str, int]]

# (header text, occurrence index) for each column required for fingerprint linking. The provider
# uses the same header text for overall, power-play and short-handed goals and assists.
LINK_HEADINGS = {
    "player_name": ("Player Name", 0),
    "games": ("Games", 0),
    "sog": ("SOG", 0),
    "hits": ("Hits", 0),
    "assists": ("A", 0),
    "plus_minus": ("+/-", 0),
    "pp_goals": ("G", 1),
    "pp_assists": ("A", 1),
    "sh_goals": ("G", 2),
    "sh_assists": ("A", 2),
}

# The name-keyed jobs also require the remaining seven columns.
ALL_HEADINGS = LINK_HEADINGS | {
    "team": ("Team", 0),
    "pos": ("Pos", 0),
    "goals": ("G", 0),
    "pts": ("Pts", 0),
    "pim": ("PIM", 0),
    "gwg": ("GWG", 0),
    "blocked_shots": ("Blk", 0),
}


def is_data_line() -> Column:
    """Return a predicate that matches lines after the banner and header."""
    return col("line_no") > HEADER_LINE


def _count_reject_reason(count_columns: Sequence[str]) -> Column:
    return case_when(
        (f"{name} NOT RLIKE r'{COUNT_OR_BLANK}'", f"not_integer:{name}")
        for name in count_columns
    )


def _cast_to_integers(count_columns: Sequence[str]) -> list[str]:
    return [f"try_cast({name} AS int) AS {name}" for name in count_columns]


def _extract_fields(lines: DataFrame, positions: Mapping[str, object]) -> DataFrame:
    """Split each line into ``fields`` and add one column per position. Empty fields become null."""
    field_exprs = [
        f"nullif(get(fields, {index}), '') AS {name}"
        for name, index in positions.items()
    ]
    return with_computed(lines, fields=split_fields(col("raw_line"))).selectExpr(
        "*", *field_exprs
    )


def cast_box_cells(raw_df: DataFrame, seasons: range) -> Checked:
    """Cast count columns to integers for files whose name contains one of ``seasons``.

    Blank counts become null. Rows with any other non-integer count are rejected.
    """
    df = (
        raw_df.withColumn("season", file_season(col("file_name")))
        .filter(is_data_line() & in_seasons(seasons))
        .withColumn("reason", _count_reject_reason(BOX_COUNTS))
    )
    base_columns = [*LINE_KEY, "season", *BOX_LABELS]
    return Checked(
        df,
        [*base_columns, *_cast_to_integers(BOX_COUNTS)],
        [*base_columns, *BOX_COUNTS],
    )


def _parse_header_layouts(lines: DataFrame, headings: Headings) -> DataFrame:
    """Return the field count and required column positions for each parseable header."""
    headers = with_computed(
        lines.filter(col("line_no") == HEADER_LINE),
        header=split_fields(col("raw_line")),
    )
    positions = [
        header_position(col("header"), *heading) for heading in headings.values()
    ]
    return headers.filter(col("header").isNotNull()).select(
        "file_name",
        size("header").alias("n_fields"),
        array(*positions).alias("positions"),
    )


def _file_reject_reason(headings: Headings) -> Column:
    missing_column_checks = [
        (f"positions[{index}] IS NULL", f"missing_column:{name}")
        for index, name in enumerate(headings)
    ]
    return coalesce(
        when(file_season(col("file_name")).isNull(), "no_season_in_name"),
        case_when([("n_fields IS NULL", "no_header"), *missing_column_checks]),
    )


def rejected_box_files(
    lines: DataFrame, headings: Headings = LINK_HEADINGS
) -> DataFrame:
    """Return files missing a season in the name, a header or a required column, with the reason."""
    files = lines.select("file_name").distinct()
    files = files.join(_parse_header_layouts(lines, headings), "file_name", "left")
    return files.select(
        "file_name", _file_reject_reason(headings).alias("reason")
    ).dropna(subset="reason")


def _parse(
    lines: DataFrame,
    headings: Headings,
    positions: Mapping[str, object],
    *extra_checks: Column,
) -> Checked:
    layouts = broadcast_if_small(_parse_header_layouts(lines, headings))
    lines_with_layout = lines.filter(is_data_line()).join(layouts, "file_name", "left")
    label_columns = [name for name in positions if name in BOX_LABELS]
    count_columns = [name for name in positions if name in BOX_COUNTS]
    reject_reason = coalesce(
        _file_reject_reason(headings),
        *extra_checks,
        line_parse_error(col("raw_line"), col("fields"), col("n_fields")),
        _count_reject_reason(count_columns),
    )
    df = _extract_fields(lines_with_layout, positions).withColumns(
        {"season": file_season(col("file_name")), "reason": reject_reason}
    )
    output_exprs = [
        *LINE_KEY,
        "season",
        *label_columns,
        *_cast_to_integers(count_columns),
    ]
    return Checked(df, output_exprs, [*LINE_KEY, "raw_line"])


def parse_box_lines(lines: DataFrame, headings: Headings = LINK_HEADINGS) -> Checked:
    """Parse the columns in ``headings``, resolving their positions from each file's header."""
    return _parse(
        lines,
        headings,
        {name: f"positions[{index}]" for index, name in enumerate(headings)},
    )


def parse_box_lines_by_position(lines: DataFrame) -> Checked:
    """Parse all 17 columns by position, rejecting files whose header has a different order."""
    positions = {name: index for index, name in enumerate(BOX_LABELS + BOX_COUNTS)}
    is_reordered = col("positions") != lit([positions[name] for name in LINK_HEADINGS])
    return _parse(lines, LINK_HEADINGS, positions, when(is_reordered, "moved_columns"))
