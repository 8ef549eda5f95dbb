"""A collection of text tables, each with its own columns, stored in two DataFrames.

Uploaded files, request payloads and pasted sheets all use this representation. Its operators are
joins and aggregations keyed by table, so one job can process millions of tables and no table has
to fit into a single task. The only arrays collected per table have one entry per column.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    expr,
    lit,
    nullif,
    sequence,
)

from tallyloom.functions.aggregates import row_count
from tallyloom.functions.columns import typed_literal, quoted
from tallyloom.operators.joins import lookup_join, salted_join
from tallyloom.operators.rows import data_columns

# Consecutive rows of a table are partitioned together in blocks of this size; blocks are distributed across tasks.
BLOCK_ROWS = 4096

# Table statuses: read successfully, or no data to report on.
OK = "ok"
NO_DATA = "no_data"


@dataclass(frozen=True)
class TableSet:
    """``tables`` has ``table_id``, ``headings`` and ``n_rows``; ``rows`` has ``table_id``, ``row_no`` and ``cells``.

    ``row_no`` orders a table's rows. ``cells`` match headings by position: missing cells are null and
    extra cells belong to no column. A table that could not be read has null headings and no rows.
    """

    tables: DataFrame
    rows: DataFrame

    @classmethod
    def of(cls, df: DataFrame, order_col: str) -> "TableSet":
        """Create a single-table set from a DataFrame."""
        metadata = to_table_metadata(df, order_col).withColumn(
            "n_rows", df.agg(row_count()).scalar()
        )
        return cls(metadata, to_table_rows(df, order_col))

    def columns(self, *keep_cols: str) -> DataFrame:
        """Return one row per table and heading, with ``table_id``, ``keep_cols``, ``col_pos`` and ``column_name``."""
        return explode_headings(self.tables, *keep_cols)

    def with_header_rows(self) -> DataFrame:
        """Return the rows, plus each readable table's headings as its row 0."""
        headers = self.tables.filter("headings IS NOT NULL").selectExpr(
            "table_id", "0L AS row_no", "headings AS cells"
        )
        return headers.unionByName(self.rows)

    def rows_with(self, table_attrs: DataFrame) -> DataFrame:
        """Join the rows to per-table attributes, salting by block so that a large table does not skew one task."""
        return lookup_join(
            self.rows, table_attrs, ["table_id"], salt=block_index("row_no")
        )


def alias_table_id(name: str, df: DataFrame, *columns: str) -> DataFrame:
    """Rename ``table_id`` to the user-facing ``name``. If ``columns`` are given, select only the ID and those."""
    return (df.selectExpr("table_id", *columns) if columns else df).withColumnRenamed(
        "table_id", name
    )


def join_table_rows(owners: DataFrame, owner_col: str, rows: DataFrame) -> DataFrame:
    """Join each row of ``owners`` to all ``rows`` with its ``table_id``, which must be numbered 1 to its ``n_rows``.

    Skew is handled on both sides: the block is added to the join key for tables with many rows, and
    the join is salted by ``owner_col`` for tables shared by many owners.
    """
    owner_blocks = owners.withColumn(
        "_block", explode(sequence(lit(0), block_index("n_rows")))
    )
    row_blocks = rows.withColumn("_block", block_index("row_no"))
    return salted_join(
        owner_blocks, row_blocks, ["table_id", "_block"], salt=col(owner_col)
    ).drop("_block")


def to_table_metadata(df: DataFrame, order_col: str) -> DataFrame:
    """Return the ``table_id`` and ``headings`` that correspond to the output of `to_table_rows`."""
    headings = typed_literal(data_columns(df, order_col), "array<string>")
    return df.sparkSession.range(1).select(
        col("id").alias("table_id"), headings.alias("headings")
    )


def to_table_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Convert a batch or streaming DataFrame to the ``rows`` schema, with ``table_id`` 0."""
    cells = ", ".join(f"string({quoted(name)})" for name in data_columns(df, order_col))
    return df.selectExpr(
        "0L AS table_id", f"{quoted(order_col)} AS row_no", f"array({cells}) AS cells"
    )


def explode_headings(tables: DataFrame, *keep_cols: str) -> DataFrame:
    exploded = tables.selectExpr(
        "table_id", *keep_cols, "posexplode(headings) AS (col_no, column_name)"
    )
    return exploded.selectExpr(
        "table_id", *keep_cols, "col_no + 1 AS col_pos", "column_name"
    )


def explode_cells(rows: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per non-empty cell, with ``table_id``, ``row_no``, ``keep_cols``, ``col_pos`` and ``cell``."""
    exploded = rows.selectExpr(
        "table_id", "row_no", *keep_cols, "posexplode_outer(cells) AS (col_no, cell)"
    )
    return exploded.filter("cell != ''").selectExpr(
        "table_id", "row_no", *keep_cols, "col_no + 1 AS col_pos", "cell"
    )


def block_index(row_no: str) -> Column:
    return expr(f"{row_no} div {BLOCK_ROWS}")


def cell_at(col_pos: str) -> Column:
    """Return the cell at the 1-based position in column ``col_pos``, or null if the position or cell is missing."""
    return expr(f"get(cells, {col_pos} - 1)")


def resize_cells(width: str) -> Column:
    """Truncate or null-pad the row's cells to the table's width."""
    padded = f"concat(cells, array_repeat(string(NULL), {width} - size(cells)))"
    return expr(f"if(size(cells) = {width}, cells, slice({padded}, 1, {width}))")


def heading_pos(name: Column) -> Column:
    """Return the 1-based position of the first heading that exactly matches ``name``, or null if none does."""
    return nullif(array_position("headings", name), lit(0)).cast("int")
