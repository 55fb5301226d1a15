"""Parse the statistics provider's CSV files, whose schema varies by season, into typed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    size,
    transform,
    when,
)

from rinkcast.functions.csv_fields import line_parse_error, split_fields
from rinkcast.functions.metrics import metric_name
from rinkcast.functions.sql_text import collection_literal, case_when
from rinkcast.functions.text import empty_to_null, remap
from rinkcast.operators.joins import broadcast_if_small
from rinkcast.operators.rows import Checked, first_null_reason, with_computed
from rinkcast.schemas import LINE_KEY, METRICS, SITUATION_ROW_TYPES

HEADER_LINE = 1

_REQUIRED_COLUMNS = ("player_id", "season", "situation")
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"

# Maps lowercase header aliases to the canonical names of the identifying columns.
_HEADING_ALIASES = {"playerid": "player_id", "name": "player_name", "position": "pos"}


def _declared_columns(metrics: Sequence[str]) -> Column:
    return collection_literal([*SITUATION_ROW_TYPES, *metrics], "array<string>")


def _parse_headers(lines: DataFrame, loose_headers: bool) -> DataFrame:
    header = split_fields(col("raw_line"))
    if loose_headers:
        header = transform(header, lambda name: remap(lower(name), _HEADING_ALIASES))
    headers = with_computed(lines.filter(col("line_no") == HEADER_LINE), header=header)
    return headers.filter(col("header").isNotNull()).select("file_name", "header")


def check_situation_headers(
    lines: DataFrame, loose_headers: bool = False, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compare each file's header to the declared schema and return missing and unknown columns."""
    files = lines.select("file_name").distinct()
    header = coalesce("header", array())
    return files.join(_parse_headers(lines, loose_headers), "file_name", "left").select(
        "file_name",
        array_except(_declared_columns(metrics), header).alias("missing_columns"),
        array_except(header, _declared_columns(metrics)).alias("unknown_columns"),
    )


def _value_reject_reason(metrics: Sequence[str]) -> Column:
    """Return the reject reason for the first invalid numeric value or null required column."""
    integer_checks = [
        (
            f"{name} IS NOT NULL"
            f" AND ({name} NOT RLIKE r'{_INTEGER_PATTERN}' OR try_cast({name} AS {dtype}) IS NULL)",
            f"not_integer:{name}",
        )
        for name, dtype in SITUATION_ROW_TYPES.items()
        if dtype != "string"
    ]
    invalid_position = array_position(
        transform("metrics", lambda value: value.rlike(_DECIMAL_PATTERN)), False
    )
    return coalesce(
        case_when(integer_checks),
        concat(
            lit("not_number:"), metric_name(invalid_position.cast("int") - 1, metrics)
        ),
        first_null_reason(_REQUIRED_COLUMNS),
    )


def parse_situation_lines(
    lines: DataFrame, loose_headers: bool = False, metrics: Sequence[str] = METRICS
) -> Checked:
    """Parse each data line using its file's header, packing the metrics into a ``metrics`` array.

    Missing columns and empty fields become null, and unknown columns are ignored. Header names
    must match exactly unless ``loose_headers`` is set, which ignores case and accepts aliases.
    """
    layouts = _parse_headers(lines, loose_headers).select(
        "file_name",
        size("header").alias("n_fields"),
        transform(
            _declared_columns(metrics),
            lambda name: array_position("header", name).cast("int") - 1,
        ).alias("positions"),
    )
    df = lines.filter(col("line_no") > HEADER_LINE)
    df = df.join(broadcast_if_small(layouts), "file_name", "left")
    df = with_computed(df, fields=split_fields(col("raw_line")))
    df = with_computed(
        df,
        cells=transform("positions", lambda index: empty_to_null(get("fields", index))),
    )
    df = df.selectExpr(
        "*",
        *(
            f"cells[{index}] AS {name}"
            for index, name in enumerate(SITUATION_ROW_TYPES)
        ),
        f"slice(cells, {len(SITUATION_ROW_TYPES) + 1}, {len(metrics)}) AS metrics",
    )
    reject_reason = coalesce(
        when(col("n_fields").isNull(), "no_header"),
        line_parse_error(col("raw_line"), col("fields"), col("n_fields")),
        _value_reject_reason(metrics),
    )
    column_types = SITUATION_ROW_TYPES | {"metrics": "array<double>"}
    cast_exprs = [
        f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in column_types.items()
    ]
    return Checked(
        df.withColumn("reason", reject_reason),
        [*LINE_KEY, *cast_exprs],
        [*LINE_KEY, "raw_line"],
    )
