"""Column profiling for a single typed table. All input columns are profiled, so drop the order column first."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, inline, lit, when
from pyspark.sql.types import AtomicType, BooleanType

from tallyloom.functions.aggregates import mean, row_count
from tallyloom.functions.columns import (
    columns_of_type,
    typed_literal,
    numeric_columns,
    quoted,
)
from tallyloom.functions.labels import truncate_heading, format_summary_line
from tallyloom.functions.numbers import figure_text, round_scaled

# Maps each statistic's name in analysis output to its column name.
STAT_NAMES = {"sum": "total", "mean": "mean", "max": "maximum", "min": "minimum"}
STATISTICS = tuple(STAT_NAMES.values())

# Maps each row label of the printed statistics table to its source column.
MATRIX_ROWS = {"Sum": "total", "Mean": "mean", "Max": "maximum"}

# Spark disables whole-stage codegen for an aggregate of over 100 fields, which makes it several times slower.
# Wide tables are therefore aggregated in batches of columns.
COLUMNS_PER_AGGREGATE = 20

# Long-format schema that lets a whole report be stored in one table.
SECTIONS_TYPE = "array<struct<section: string, name: string, pos: bigint, label: string, value: double>>"


def shape(df: DataFrame) -> DataFrame:
    """Return one row per column with ``col_pos``, ``column_name``, and the table's ``n_columns`` and ``n_rows``."""
    return _aggregate_per_column(
        df, df.columns, lambda _: f"{len(df.columns)} AS n_columns", n_rows=row_count()
    )


def numeric_stats(
    df: DataFrame,
    names: Sequence[str] | None = None,
    within: Sequence[str] = (),
    **table_aggs: Column,
) -> DataFrame:
    """Return one row per numeric (or named) column with ``n_rows``, ``n_values`` and the `STATISTICS`.

    Each column is read once and the aggregation state is one row (per ``within`` group), so streaming
    input is supported. ``table_aggs`` adds table-level aggregates that are repeated in every row.
    """

    def build_stats_sql(name: str) -> str:
        value = f"nanvl(double({name}), NULL)"
        return f"""count({value}) AS n_values, coalesce(sum({value}), 0) AS total,
                   max({value}) AS maximum, min({value}) AS minimum"""

    names = numeric_columns(df) if names is None else names
    batches = (
        [names]
        if df.isStreaming or not names
        else batched(names, COLUMNS_PER_AGGREGATE)
    )
    stats = (
        _aggregate_per_column(
            df, batch, build_stats_sql, within, n_rows=row_count(), **table_aggs
        )
        for batch in batches
    )
    return reduce(DataFrame.union, stats).withColumn("mean", mean())


def with_rounded_statistics(stats: DataFrame) -> DataFrame:
    """Add each of the `STATISTICS` rounded for analysis output, as ``total_2dp`` and so on."""
    return stats.withColumns(
        {f"{name}_2dp": round_scaled(col(name)) for name in STATISTICS}
    )


def unpivot_statistics(
    stats: DataFrame, *keep_cols: str, names: Mapping[str, str] = STAT_NAMES
) -> DataFrame:
    """Unpivot to one row per column and statistic, with ``keep_cols`` and the fields of `SECTIONS_TYPE`."""
    stack_args = ", ".join(f"'{name}', {stat_col}" for name, stat_col in names.items())
    stacked = stats.selectExpr(
        *keep_cols,
        "column_name",
        f"stack({len(names)}, {stack_args}) AS (section, value)",
    )
    return stacked.selectExpr(
        *keep_cols,
        "section",
        "column_name AS name",
        "1L AS pos",
        "string(NULL) AS label",
        "value",
    )


def distinct_counts(df: DataFrame, **table_aggs: Column) -> DataFrame:
    """Return one row per text or time column with ``n_unique``, its exact count of distinct non-null values.

    Values are deduplicated before the shuffle and partitioned by value, so a frequent value causes no skew.
    """
    summable_cols = _summable_columns(df)
    names = [
        name for name in columns_of_type(df, AtomicType) if name not in summable_cols
    ]
    return _aggregate_per_column(
        df, names, lambda name: f"count(DISTINCT {name}) AS n_unique", **table_aggs
    )


def profile_column_contents(df: DataFrame) -> DataFrame:
    """Return each column's ``data_type``, ``n_missing`` and ``n_distinct``, plus ``total`` if numeric or boolean."""
    types = {quoted(field.name): field.dataType.typeName() for field in df.schema}
    summable_cols = set(map(quoted, _summable_columns(df)))

    def build_profile_sql(name: str) -> str:
        total_sql = (
            f"coalesce(sum(double({name})), 0)"
            if name in summable_cols
            else "double(NULL)"
        )
        return f"""'{types[name]}' AS data_type, count(*) - count({name}) AS n_missing,
                   count(DISTINCT {name}) AS n_distinct, {total_sql} AS total"""

    return _aggregate_per_column(df, df.columns, build_profile_sql)


def column_summary(df: DataFrame, with_size: bool = False) -> DataFrame:
    """Build a report's Summary sheet: statistics for numeric columns, ``n_unique`` for others, and a ``summary`` line.

    A boolean column is aggregated as ones and zeros only if it has no nulls. Nested columns are excluded.
    ``with_size`` adds the table's ``n_rows``, computed in the same pass.
    """
    size_aggs = {"n_rows": row_count()} if with_size else {}
    kind = (
        when(~col("column_name").isin(columns_of_type(df, BooleanType)), "numeric")
        .when(col("n_values") == col("n_rows"), "boolean")
        .otherwise("other")
    )
    stats_df = (
        numeric_stats(df, _summable_columns(df))
        .withColumn("kind", kind)
        .selectExpr(
            "col_pos",
            "column_name",
            "kind",
            *(
                f"if(kind = 'other', NULL, {name}) AS {name}"
                for name in MATRIX_ROWS.values()
            ),
            "if(kind = 'other', coalesce(bigint(maximum - minimum) + 1, 0), NULL) AS n_unique",
            *size_aggs,
        )
    )
    counts_df = distinct_counts(df, **size_aggs).withColumn("kind", lit("other"))
    return with_summary_line(stats_df.unionByName(counts_df, allowMissingColumns=True))


def with_summary_line(summary: DataFrame) -> DataFrame:
    return summary.withColumn(
        "summary",
        format_summary_line(*map(col, ("total", "mean", "maximum", "n_unique"))),
    )


def build_matrix_cells(stats: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot per-column statistics into one row per cell of the printed Sum, Mean and Max table."""
    stack_args = ", ".join(
        f"{pos}, '{label}', {name}"
        for pos, (label, name) in enumerate(MATRIX_ROWS.items(), 1)
    )
    cells = stats.selectExpr(
        "*", f"stack({len(MATRIX_ROWS)}, {stack_args}) AS (stat_pos, statistic, value)"
    )
    return cells.select(
        *keep_cols,
        "stat_pos",
        "col_pos",
        "statistic",
        "column_name",
        truncate_heading(col("column_name")).alias("heading"),
        "value",
        figure_text(col("value")).alias("shown"),
    )


def pivot_matrix_cells(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot `build_matrix_cells` output into three rows, with one text column per numeric column in ``names``."""
    sorted_texts = expr(
        "sort_array(collect_list(struct(col_pos, shown))).shown AS texts"
    )
    text_exprs = (f"texts[{i}] AS {quoted(name)}" for i, name in enumerate(names))
    return (
        cells.groupBy("stat_pos", "statistic")
        .agg(sorted_texts)
        .selectExpr("stat_pos", "statistic", *text_exprs)
    )


def _summable_columns(df: DataFrame) -> list[str]:
    return numeric_columns(df) + columns_of_type(df, BooleanType)


def _aggregate_per_column(
    df: DataFrame,
    names: Sequence[str],
    build_agg_sql: Callable[[str], str],
    within: Sequence[str] = (),
    **table_aggs: Column,
) -> DataFrame:
    """Evaluate the SQL from ``build_agg_sql`` for all named columns in one pass, returning one row per column."""
    positions = {name: pos for pos, name in enumerate(df.columns, 1)}
    labels = [{"col_pos": positions[name], "column_name": name} for name in names]
    # With no columns, aggregate a NULL placeholder so that the empty result still has the right schema.
    structs = ", ".join(
        f"struct({build_agg_sql(name)})"
        for name in list(map(quoted, names)) or ["NULL"]
    )
    wide_df = df.groupBy(*within).agg(
        typed_literal(labels, "array<struct<col_pos: int, column_name: string>>").alias(
            "labels"
        ),
        expr(f"slice(array({structs}), 1, {len(names)}) AS results"),
        *(agg_expr.alias(name) for name, agg_expr in table_aggs.items()),
    )
    long_df = wide_df.select(
        inline(arrays_zip("labels", "results")), *within, *table_aggs
    )
    return long_df.select("labels.*", "results.*", *within, *table_aggs)
