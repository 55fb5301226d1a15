"""DataFrame helpers for validation, unions, computed columns and deduplication."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct

from rinkcast.functions.sql_text import case_when, listed, quoted
from rinkcast.session import materialize


@dataclass(frozen=True)
class Checked:
    """The result of a validation step, where ``reason`` is null for valid rows.

    ``kept`` and ``reported`` are SQL expressions for the columns of accepted and rejected rows.
    """

    rows: DataFrame
    kept: Sequence[str]
    reported: Sequence[str]

    @cached_property
    def accepted(self) -> DataFrame:
        """The rows that passed validation."""
        return self.rows.filter("reason IS NULL").selectExpr(*self.kept)

    @cached_property
    def rejected(self) -> DataFrame:
        """The rows that failed validation, with their rejection ``reason``."""
        return self.rows.filter("reason IS NOT NULL").selectExpr(
            *self.reported, "reason"
        )

    def materialized(self) -> "Checked":
        """Return a materialized copy, so accepted and rejected rows share one computation."""
        packed = self.rows.selectExpr(
            "reason",
            f"IF(reason IS NULL, struct({', '.join(self.kept)}), NULL) AS kept",
            f"IF(reason IS NULL, NULL, struct({', '.join(self.reported)})) AS reported",
        )
        return Checked(materialize(packed), ["kept.*"], ["reported.*"])


def first_null_reason(columns: Iterable[str]) -> Column:
    """Return a rejection ``reason`` naming the first null column, or null if there is none."""
    return case_when(
        (f"{quoted(name)} IS NULL", f"missing_value:{name}") for name in columns
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a plain alias into the filters and lambdas that use it, re-evaluating it for
    every reference or array element. Generator output is not inlined.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate to the row with the highest ``order_by`` per key, adding per-key ``aggregates``.

    Using a plain aggregate allows partial aggregation before the shuffle and supports streaming.
    """
    value_columns = listed(column for column in df.columns if column not in keys)
    latest = df.groupBy(*keys).agg(
        expr(f"max_by(struct({value_columns}), struct({listed(order_by)})) AS latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest.select(*keys, "latest.*", *aggregates)
