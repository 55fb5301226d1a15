"""Convert between array columns, which are cheap to shuffle, and stored tables' named columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode_outer

from rinkcast.functions.sql_text import listed, quoted

ArrayLayout = Mapping[str, Sequence[str]]


def arrays_to_columns(df: DataFrame, layout: ArrayLayout) -> DataFrame:
    """Replace each array column in ``layout`` with one named column per element."""
    other_cols = [quoted(name) for name in df.columns if name not in layout]
    element_exprs = [
        f"{quoted(array_col)}[{position}] AS {quoted(name)}"
        for array_col, names in layout.items()
        for position, name in enumerate(names)
    ]
    return df.selectExpr(*other_cols, *element_exprs)


def explode_with_position(
    df: DataFrame, array: Column, position_col: str, value_col: str, *keep_cols: str
) -> DataFrame:
    """Explode a non-empty array into one row per element, with its zero-based position.

    Building the array in a separate projection keeps the per-element work in whole-stage codegen,
    which Spark disables for plans with hundreds of columns. The outer explode avoids an inferred
    filter that would evaluate the array again.
    """
    array_df = df.select(*keep_cols, array.alias("cells"))
    return array_df.select(
        *keep_cols, posexplode_outer("cells").alias(position_col, value_col)
    )


def columns_to_arrays(df: DataFrame, layout: ArrayLayout) -> DataFrame:
    """Pack the columns in ``layout`` into array columns; the inverse of ``arrays_to_columns``."""
    element_cols = {name for names in layout.values() for name in names}
    other_cols = [quoted(name) for name in df.columns if name not in element_cols]
    array_exprs = [
        f"array({listed(names)}) AS {quoted(array)}" for array, names in layout.items()
    ]
    return df.selectExpr(*other_cols, *array_exprs)
