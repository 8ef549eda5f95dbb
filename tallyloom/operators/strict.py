"""Type inference and column statistics for text tables, using strict cell parsing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyloom.functions.aggregates import collect_sorted_structs
from tallyloom.functions.cells import (
    boolean_value,
    decimal_value,
    integer_value,
    present,
)
from tallyloom.functions.columns import column, parse_expressions
from tallyloom.operators.profile import STATISTICS, with_summary_line
from tallyloom.operators.table_sets import TableSet, explode_cells


def profile(table_set: TableSet) -> DataFrame:
    """Profile all cells in a single pass, returning one row per table and column.

    ``inferred_type`` is long, double, boolean or string, and ``is_numeric`` is true for the first
    two. ``n_values``, ``n_missing`` and ``n_not_number`` count cells. ``total``, ``mean``,
    ``maximum`` and ``minimum`` cover the numeric cells. ``n_unique`` and ``first_not_number`` are
    expensive and are computed only if the caller selects them.
    """
    cell = col("cell")
    values = (
        explode_cells(table_set.rows)
        .filter(present(cell).isNotNull())
        .withColumn("number", decimal_value(cell))
    )
    is_number = col("number").isNotNull()
    parsed = values.withColumns(
        {
            "integer": when(is_number, integer_value(cell)),
            "truth": when(~is_number, boolean_value(cell)),
        }
    )
    stats = parsed.groupBy("table_id", "col_pos").agg(
        *parse_expressions(
            "count(*) AS n_values",
            "count(number) AS n_numbers",
            "count(integer) AS n_integers",
            "count(truth) AS n_booleans",
            "count_if(truth) AS n_true",
            "count(DISTINCT cell) AS n_unique",
            "sum(number) AS total",
            "max(number) AS maximum",
            "min(number) AS minimum",
            "min_by(cell, row_no) FILTER (WHERE number IS NULL) AS first_not_number",
        )
    )
    count_cols = [
        "n_values",
        "n_numbers",
        "n_integers",
        "n_booleans",
        "n_true",
        "n_unique",
    ]
    column_stats = (
        table_set.columns("n_rows")
        .join(stats, ["table_id", "col_pos"], "left")
        .fillna(0, count_cols)
    )
    return column_stats.selectExpr(
        "* EXCEPT (total, n_integers, n_booleans)",
        """CASE WHEN n_rows = 0 THEN 'string'
                WHEN n_values = 0 THEN 'double'
                WHEN n_integers = n_values THEN 'long'
                WHEN n_numbers = n_values THEN 'double'
                WHEN n_booleans = n_values THEN 'boolean'
                ELSE 'string' END AS inferred_type""",
        "n_rows > 0 AND n_numbers = n_values AS is_numeric",
        "n_rows - n_values AS n_missing",
        "n_values - n_numbers AS n_not_number",
        "coalesce(total, 0) AS total",
        "try_divide(total, n_numbers) AS mean",
    )


def summarize_columns(table_set: TableSet) -> DataFrame:
    """Build each table's Summary sheet. A boolean column is aggregated as ones and zeros only if no value is missing."""
    classified = profile(table_set).selectExpr(
        "*",
        """CASE WHEN is_numeric THEN 'numeric'
                WHEN inferred_type = 'boolean' AND n_missing = 0 THEN 'boolean'
                ELSE 'other' END AS kind""",
    )
    return with_summary_line(
        classified.selectExpr(
            "table_id",
            "col_pos",
            "column_name",
            "kind",
            "inferred_type",
            "is_numeric",
            "n_values",
            "CASE kind WHEN 'numeric' THEN total WHEN 'boolean' THEN n_true END AS total",
            "CASE kind WHEN 'numeric' THEN mean WHEN 'boolean' THEN n_true / n_values END AS mean",
            "CASE kind WHEN 'numeric' THEN maximum WHEN 'boolean' THEN sign(n_true) END AS maximum",
            "if(kind = 'numeric', minimum, NULL) AS minimum",
            "if(kind = 'other', n_unique, NULL) AS n_unique",
        )
    )


def describe_tables(table_set: TableSet) -> DataFrame:
    """Return ``table_set.tables`` with a ``columns`` array of each column's type and statistics, in heading order."""
    column_profiles = collect_columns(
        profile(table_set), "inferred_type", "is_numeric", *STATISTICS
    )
    return table_set.tables.join(column_profiles, "table_id", "left")


def collect_columns(column_profiles: DataFrame, *fields: str) -> DataFrame:
    """Collect per-column rows into one row per table, with the given fields in a ``columns`` array of structs."""
    return column_profiles.groupBy("table_id").agg(
        collect_sorted_structs("col_pos", *fields).alias("columns")
    )


def infer_column_types(df: DataFrame, order_col: str) -> dict[str, str]:
    """Infer the type of each data column of a text table. Columns with no values default to double."""
    column_types = profile(TableSet.of(df, order_col)).selectExpr(
        "column_name", "if(n_values = 0, 'double', inferred_type)"
    )
    return dict(column_types.collect())


def typed(df: DataFrame, order_col: str) -> DataFrame:
    """Cast each data column of a text table to its inferred type, converting missing cells to null."""
    column_types = infer_column_types(df, order_col)
    return df.withColumns(
        {
            name: present(column(name)).cast(data_type)
            for name, data_type in column_types.items()
        }
    )
