"""One-hot encode team and position with a shared vocabulary, so features match across seasons."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    concat,
    explode,
    expr,
    lit,
    when,
)

from rinkcast.functions.sql_text import collection_literal
from rinkcast.sources.store import read_stored_table, replace_table
from rinkcast.sources.tables import small_table

ONE_HOT_COLUMNS = ("team", "pos")

# Every row stores one element per flag. A higher cardinality means the columns hold free text.
MAX_FLAGS = 100_000


def _flag_name(column: str, suffix: str = "") -> Column:
    return expr(f"concat('{column}_', {column}{suffix})")


def _flag_position(names: Sequence[str], flag: Column) -> Column:
    """Return the 1-based position of ``flag`` in ``names``, or 0 if it is not found."""
    position = array_position(collection_literal(names, "array<string>"), flag)
    return coalesce(position, lit(0)).cast("int")


@dataclass(frozen=True)
class Vocabulary:
    """One-hot flag names, such as ``pos_D``, sorted by code point."""

    names: tuple[str, ...]

    @classmethod
    def fit(cls, df: DataFrame) -> "Vocabulary":
        """Build a vocabulary from the distinct non-null teams and positions in ``df``."""
        names = explode(array(*map(_flag_name, ONE_HOT_COLUMNS))).alias("name")
        return cls._collect(df.select(names).dropna().distinct())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a vocabulary written by ``save``."""
        return cls._collect(
            read_stored_table(spark, f"{path}/vocabulary", "name string")
        )

    @classmethod
    def _collect(cls, names_df: DataFrame) -> "Vocabulary":
        rows = names_df.take(MAX_FLAGS + 1)
        if len(rows) > MAX_FLAGS:
            raise ValueError(
                f"more than {MAX_FLAGS} teams and positions can't become flags"
            )
        return cls(tuple(sorted(row.name for row in rows)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary to ``<path>/vocabulary``."""
        names_df = small_table(spark, [(name,) for name in self.names], "name string")
        replace_table(names_df, f"{path}/vocabulary")

    def set_flag(self, column: str) -> Column:
        """Return the name of the active flag for ``column``, or null for a null or unseen value."""
        return when(
            _flag_position(self.names, _flag_name(column)) > 0, _flag_name(column)
        )

    def flags(self, suffix: str = "") -> Column:
        """One-hot encode the team and position columns ending in ``suffix`` as a 0/1 array."""
        segments = []
        for column in sorted(ONE_HOT_COLUMNS):
            column_flags = [
                name for name in self.names if name.startswith(f"{column}_")
            ]
            position = _flag_position(column_flags, _flag_name(column, suffix))
            lengths = (
                position - 1,
                (position > 0).cast("int"),
                len(column_flags) - position,
            )
            segments += [
                array_repeat(lit(flag), count)
                for flag, count in zip((0, 1, 0), lengths)
            ]
        return concat(*segments)
