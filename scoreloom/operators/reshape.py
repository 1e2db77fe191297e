"""Reshape between long format and wide tables with hundreds of columns.

Wide rows slow down planning, shuffles and code generation, so jobs use a *packed* format: the
identity columns plus a single ``cells`` array. It is expanded into columns only on write.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_insert,
    array_max,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from scoreloom.functions.names import VOTE_PREFIX
from scoreloom.runtime import MAX_COLUMNS, collect_bounded, constant, create_local_df

IDENTITY_COLUMNS = ["foreign_key", "profile_id", "created", "last_update"]


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def collect_sparse_cells() -> Column:
    """Aggregate a group's ``position`` and ``value`` into a list, skipping null positions.

    Positions must be unique within a group, which limits the list size to the table width.
    """
    return collect_list(when(col("position").isNotNull(), struct("position", "value")))


def to_dense_array(sparse_cells: Column, width: int) -> Column:
    """Convert sparse cells to a dense array of ``width`` values, with null at missing positions."""
    sentinel = struct(lit(width).alias("position"), lit(0.0).alias("value"))

    def densify(cells: Column) -> Column:
        def pad_with_nulls(cell: Column, index: Column) -> Column:
            step = cell.position - coalesce(get(cells, index - 1).position, lit(-1))
            return array_insert(array().cast("array<double>"), step, cell.value)

        return F.slice(flatten(transform(cells, pad_with_nulls)), 1, width)

    # Bind the list to a lambda argument so it is sorted once rather than once per cell.
    return transform(array(sort_array(array_append(sparse_cells, sentinel))), densify)[
        0
    ]


@dataclass(frozen=True)
class WideLayout:
    """The fixed, ordered column list of the wide extract: four identity columns, then the cells."""

    names: tuple[str, ...]
    numbers: tuple[int, ...]

    @classmethod
    def from_table(cls, extract_columns: DataFrame) -> "WideLayout":
        columns_df = extract_columns.select("column_no", "column_name")
        numbers, names = zip(
            *sorted(collect_bounded(columns_df, MAX_COLUMNS, "extract columns"))
        )
        return cls(names, numbers)

    @classmethod
    def from_names(cls, names: Sequence[str]) -> "WideLayout":
        return cls(tuple(names), tuple(range(1, len(names) + 1)))

    @property
    def cell_names(self) -> Sequence[str]:
        return self.names[len(IDENTITY_COLUMNS) :]

    @property
    def width(self) -> int:
        """The number of cells in a row."""
        return len(self.cell_names)

    def cell_columns(self, spark: SparkSession) -> DataFrame:
        """Return each cell's ``column_no``, ``column_name`` and zero-based array ``position``."""
        rows = list(
            zip(
                self.numbers[len(IDENTITY_COLUMNS) :],
                self.cell_names,
                range(self.width),
            )
        )
        return create_local_df(
            spark, rows, "column_no bigint, column_name string, position int"
        )

    def positions(self, spark: SparkSession, votes: bool) -> DataFrame:
        """Filter ``cell_columns`` to vote columns if ``votes`` is true, else to score columns."""
        return self.cell_columns(spark).filter(
            col("column_name").startswith(VOTE_PREFIX) == votes
        )

    def filled(self, votes: bool) -> Column:
        """Return a packed row's non-null cells: votes if ``votes`` is true, else scores."""
        mask = [name.startswith(VOTE_PREFIX) == votes for name in self.cell_names]
        mask_literal = constant(mask, "array<boolean>")
        return F.filter(
            "cells", lambda cell, index: cell.isNotNull() & get(mask_literal, index)
        )

    def conform(
        self, packed_df: DataFrame, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Expand packed rows into exactly the layout's columns, in order, including empty ones."""
        source_exprs = [
            *IDENTITY_COLUMNS,
            *(f"cells[{position}]" for position in range(self.width)),
        ]
        aliased_exprs = [
            f"{expr} AS {quote_identifier(name)}"
            for expr, name in zip(source_exprs, self.names)
        ]
        return packed_df.selectExpr(*aliased_exprs, *extra_cols)

    def pack(self, wide_df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Pack wide rows into the identity columns and ``cells``; the inverse of ``conform``."""
        identity_exprs = [
            f"{quote_identifier(name)} AS {alias}"
            for name, alias in zip(self.names, IDENTITY_COLUMNS)
        ]
        cells = ", ".join(quote_identifier(name) for name in self.cell_names)
        return wide_df.selectExpr(
            *identity_exprs,
            f"CAST(array({cells}) AS array<double>) AS cells",
            *extra_cols,
        )

    def unpivot(self, packed_df: DataFrame) -> DataFrame:
        """Unpivot non-null cells to ``column_no`` and ``value``; both are null if a row has none."""
        column_numbers = constant(
            self.numbers[len(IDENTITY_COLUMNS) :], "array<bigint>"
        )
        cells_or_null = when(array_max("cells").isNotNull(), col("cells"))
        return (
            packed_df.select(
                *IDENTITY_COLUMNS,
                posexplode_outer(cells_or_null).alias("position", "value"),
            )
            .filter(col("value").isNotNull() | col("position").isNull())
            .select(
                *IDENTITY_COLUMNS,
                get(column_numbers, "position").alias("column_no"),
                "value",
            )
        )
