"""Zero-config reports: column classification, roles, totals and trends using lenient cell parsing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, transform, when

from tallyloom.functions.aggregates import mean, row_count
from tallyloom.functions.cells import (
    filled,
    first_non_blank_pos,
    is_numeric_text,
    parse_number_lenient,
    lenient_value,
    starts_like_number,
)
from tallyloom.functions.columns import column, parse_expressions
from tallyloom.functions.labels import key_text, sequence_label
from tallyloom.functions.numbers import format_grouped, in_spanish, round_half_up
from tallyloom.operators.rows import AUTO_PREVIEW_ROWS, drop_blank_rows
from tallyloom.operators.table_sets import (
    TableSet,
    cell_at,
    explode_cells,
    resize_cells,
)
from tallyloom.operators.windows import first_rows, with_group_windows, position
from tallyloom.staging import stage

STATISTICS = ("total", "average", "minimum", "maximum")
CHART_INPUT_COLUMNS = ("table_id", "row_no", "category", "time", "has_time", "amount")

# A column whose header contains one of these keywords is used as the time axis.
TIME_KEYWORDS = ("date", "month", "week", "day", "year", "period")


def aggregate_cells(rows_df: DataFrame) -> DataFrame:
    """Compute the aggregates for `profile` per table and column position. Supports streaming DataFrames.

    Only non-blank cells are aggregated, and rows are not joined to their headers: each row is counted
    once, in ``n_leading`` of its first non-blank cell, and `finalize_profile` derives the rest.
    """
    cell = col("cell")
    cells_df = explode_cells(
        rows_df.withColumn("leading_pos", first_non_blank_pos(col("cells"))),
        "leading_pos",
    )
    parsed_df = cells_df.withColumns(
        {
            "value": lenient_value(cell),
            "passes": starts_like_number(cell),
            "is_number": is_numeric_text(cell),
        }
    )
    return parsed_df.groupBy("table_id", "col_pos").agg(
        *parse_expressions(
            "count(*) AS n_filled",
            "count_if(col_pos = leading_pos) AS n_leading",
            "count_if(passes) AS n_passing",
            "count_if(is_number) AS n_numbers",
            "count_if(value IS NULL) AS n_skipped",
            "min(row_no) FILTER (WHERE NOT passes) AS first_bad_row",
            "sum(value) AS total",
            "min(value) AS minimum",
            "max(value) AS maximum",
        )
    )


def finalize_profile(columns_df: DataFrame, cell_stats_df: DataFrame) -> DataFrame:
    """Join `aggregate_cells` output to the column metadata, treating blank cells in non-blank rows as zeros."""
    count_cols = ["n_filled", "n_leading", "n_passing", "n_numbers", "n_skipped"]
    joined_df = columns_df.join(cell_stats_df, ["table_id", "col_pos"], "left").fillna(
        0, count_cols
    )
    with_row_count_df = joined_df.withColumn(
        "n_rows", F.sum("n_leading").over(Window.partitionBy("table_id"))
    )
    return with_row_count_df.selectExpr(
        *columns_df.columns,
        "n_rows",
        "n_filled",
        "if(n_filled > 0 AND n_passing = n_filled, 'numeric', 'categorical') AS kind",
        "if(n_filled > 0 AND n_numbers = n_filled, 'numeric', 'categorical') AS strict_kind",
        "first_bad_row",
        "n_rows - n_skipped AS n_values",
        "n_skipped",
        "coalesce(total, 0) AS total",
        "least(minimum, if(n_filled < n_rows, 0D, NULL)) AS minimum",
        "greatest(if(n_filled < n_rows, 0D, NULL), maximum) AS maximum",
    ).withColumn("average", mean())


def profile(table_set: TableSet, *extra_cols: str) -> DataFrame:
    """Return one row per table and column with its ``kind``, `STATISTICS` and the table's non-blank ``n_rows``.

    ``kind`` is numeric if every non-blank cell starts like a number, ``strict_kind`` if every one is a valid number.
    """
    return finalize_profile(
        table_set.columns(*extra_cols), aggregate_cells(table_set.rows)
    )


def statistics(profile_df: DataFrame) -> DataFrame:
    """Return the Summary statistics for the numeric columns of a `profile`, plus the average rounded to two decimals."""
    numeric_df = profile_df.filter("kind = 'numeric'")
    return numeric_df.select(
        "table_id", "col_pos", "column_name", "n_values", "n_skipped", *STATISTICS
    ).withColumn("average_2dp", round_half_up(col("average")))


def format_statistics(profile_df: DataFrame, language_col: str) -> DataFrame:
    """Return the numeric columns of a `profile` with each statistic formatted as text, such as ``total_text``.

    Uses Spanish number formatting where ``language_col`` is ``es``, and English otherwise.
    """
    english_texts = transform(array(*STATISTICS), lambda stat: format_grouped(stat))
    formatted_df = profile_df.filter("kind = 'numeric'").withColumn(
        "texts", english_texts
    )
    localized_texts = when(
        col(language_col) == "es", transform("texts", in_spanish)
    ).otherwise(col("texts"))
    return formatted_df.withColumns(
        {f"{name}_text": localized_texts[i] for i, name in enumerate(STATISTICS)}
    ).drop("texts")


def default_roles(profile_df: DataFrame) -> DataFrame:
    """Infer the size and the category, value and time columns of each non-empty table from a `profile`."""
    is_time = f"column_name RLIKE '(?i){'|'.join(TIME_KEYWORDS)}'"
    return (
        profile_df.filter("n_rows > 0")
        .groupBy("table_id")
        .agg(
            *parse_expressions(
                "max(n_rows) AS n_rows",
                "max(col_pos) AS n_columns",
                "int(count_if(kind = 'numeric')) AS n_number_like",
                "coalesce(min(col_pos) FILTER (WHERE kind != 'numeric'), 1) AS category_pos",
                "coalesce(min(col_pos) FILTER (WHERE kind = 'numeric'), max(col_pos)) AS value_pos",
                f"min(col_pos) FILTER (WHERE {is_time}) AS time_pos",
            )
        )
    )


def filter_non_blank_rows(table_set: TableSet, table_info_df: DataFrame) -> DataFrame:
    """Return rows with a non-blank cell under a header, joined to ``table_info_df``, which must have ``n_columns``."""
    return table_set.rows_with(table_info_df).filter(
        first_non_blank_pos(col("cells")).between(1, col("n_columns"))
    )


def previews(table_set: TableSet, n: int = AUTO_PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` non-blank rows of each table, one output row per cell, with blanks as empty strings."""
    headers_df = table_set.tables.selectExpr(
        "table_id", "headings", "size(headings) AS n_columns"
    )
    first_rows_df = first_rows(
        filter_non_blank_rows(table_set, headers_df), ["table_id"], ["row_no"], n
    )
    return first_rows_df.selectExpr(
        "table_id", "pos", "cells", "posexplode(headings) AS (col_no, column_name)"
    ).selectExpr(
        "table_id",
        "pos",
        "col_no + 1 AS col_pos",
        "column_name",
        "coalesce(get(cells, col_no), '') AS cell",
    )


def number_and_align_rows(non_blank_df: DataFrame) -> DataFrame:
    """Give each staged `filter_non_blank_rows` row its ``pos`` in the table and exactly one cell per header."""
    aligned_df = non_blank_df.select(
        "table_id", "row_no", resize_cells("n_columns").alias("cells")
    )
    return with_group_windows(
        aligned_df, ["table_id"], ["row_no"], pos=position()
    ).select("table_id", "pos", "cells")


def extract_chart_inputs(non_blank_df: DataFrame) -> DataFrame:
    """Extract each row's ``category``, ``time`` and ``amount`` from `filter_non_blank_rows` output joined to roles."""
    return non_blank_df.withColumn("amount", cell_at("value_pos")).withColumns(
        {
            "category": cell_at("category_pos"),
            "time": cell_at("time_pos"),
            "has_time": col("time_pos").isNotNull(),
            "amount": parse_number_lenient(col("amount")),
        }
    )


def extract_table_chart_inputs(
    df: DataFrame, order: str, category: str, value: str, time: str | None = None
) -> DataFrame:
    """Extract chart inputs, as in `extract_chart_inputs`, from a single DataFrame with roles given by column name."""
    return drop_blank_rows(df, order).select(
        expr("0L AS table_id"),
        column(order).alias("row_no"),
        column(category).cast("string").alias("category"),
        (column(time) if time is not None else lit(None)).cast("string").alias("time"),
        lit(time is not None).alias("has_time"),
        parse_number_lenient(column(value).cast("string")).alias("amount"),
    )


def totals(inputs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Sum `extract_chart_inputs` amounts by category for bar and pie charts, in order of first appearance."""
    sums_df = inputs_df.groupBy(
        "table_id", *extra_cols, key_text(col("category")).alias("label")
    ).agg(
        F.min("row_no").alias("first_row"), row_count(), F.sum("amount").alias("value")
    )
    return with_group_windows(
        stage(sums_df), ["table_id"], ["first_row"], pos=position()
    ).drop("first_row")


def trend(
    inputs_df: DataFrame,
    within: Sequence[str] = ("table_id",),
    n_rows: int | None = None,
) -> DataFrame:
    """Return one line chart point per `extract_chart_inputs` row, labelled by time, else by category or position."""
    numbered_df = with_group_windows(
        inputs_df, within, ["row_no"], n_rows, pos=position()
    )
    label = when(col("has_time"), filled(col("time"))).otherwise(
        sequence_label(col("category"), col("pos"))
    )
    return (
        numbered_df.withColumn("label", label)
        .withColumnRenamed("amount", "value")
        .drop("category", "time", "has_time")
    )
