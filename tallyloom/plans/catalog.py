"""Jobs that load, summarize, consolidate and compare all stored source files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from tallyloom.functions.aggregates import mean, row_count, total
from tallyloom.functions.cells import decimal_value, present
from tallyloom.operators import strict
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.table_sets import (
    OK,
    TableSet,
    cell_at,
    explode_cells,
    heading_pos,
    alias_table_id,
)
from tallyloom.operators.windows import with_group_windows, position
from tallyloom.sinks.store import Store
from tallyloom.sources.uploads import load_latest_files, load_files, load_sources
from tallyloom.staging import stage_all, staging_scope


@staging_scope()
def load_configured_sources(
    definitions: DataFrame, files: DataFrame, folder: str
) -> Store:
    """Publish the ``rows`` of every configured source, with the header as row 0, and a ``catalog`` of load results."""
    catalog_df, table_set = load_sources(definitions, files)
    present_counts_df = (
        explode_cells(table_set.rows)
        .groupBy("table_id")
        .agg(count(present(col("cell"))).alias("n_present"))
    )
    catalog_with_counts_df = catalog_df.join(
        alias_table_id("file_id", present_counts_df), "file_id", "left"
    ).selectExpr(
        *catalog_df.columns, "n_rows * n_columns - coalesce(n_present, 0) AS n_missing"
    )
    rows_df = alias_table_id("file_id", table_set.with_header_rows())
    return (
        Store(files.sparkSession, folder)
        .write({"rows": rows_df, "catalog": catalog_with_counts_df})
        .commit()
    )


@staging_scope()
def summarize_files(files: DataFrame, folder: str) -> Store:
    """Publish column ``summaries`` for the latest version of each path, and list failed files in ``left_out``."""
    table_set = load_latest_files(files)
    summaries_df = alias_table_id("file_id", strict.summarize_columns(table_set))
    failed_df = _find_failed_files(table_set.tables, files)
    return (
        Store(files.sparkSession, folder)
        .write({"summaries": summaries_df, "left_out": failed_df})
        .commit()
    )


@staging_scope()
def consolidate(files: DataFrame, key: str, measure: str, folder: str) -> Store:
    """Combine the latest files that have both the ``key`` and ``measure`` columns into ``rows``, and publish ``totals`` by key.

    ``left_out`` lists the remaining latest files with the reason each was excluded.
    """
    table_set = load_latest_files(files)
    position_cols = {
        "key_pos": heading_pos(lit(key)),
        "measure_pos": heading_pos(lit(measure)),
    }
    status = expr(
        f"if(status = '{OK}' AND (key_pos IS NULL OR measure_pos IS NULL), 'missing_column', status)"
    )
    tables_df = table_set.tables.withColumns(position_cols).withColumn("status", status)
    rows_df = table_set.rows_with(
        tables_df.filter(col("status") == OK).select("table_id", *position_cols)
    ).select(
        col("table_id").alias("file_id"),
        "row_no",
        present(cell_at("key_pos")).alias("label"),
        present(cell_at("measure_pos")).alias("cell"),
        decimal_value(cell_at("measure_pos")).alias("value"),
    )
    store = Store(files.sparkSession, folder).write(
        {"rows": rows_df, "left_out": _find_failed_files(tables_df, files)}
    )
    totals_df = (
        store.read("rows")
        .filter("label IS NOT NULL")
        .groupBy("label")
        .agg(
            count_distinct("file_id").alias("n_files"),
            row_count(),
            count("value").alias("n_values"),
            (count("cell") - count("value")).alias("n_bad"),
            total("value").alias("total"),
        )
    )
    return store.write({"totals": totals_df.withColumn("mean", mean())}).commit()


def detect_schema_drift(definitions: DataFrame, files: DataFrame) -> DataFrame:
    """Return the columns added, removed or changed in type between consecutive loadable versions of each path.

    ``n_reports`` is the number of reports on that path whose charts reference the column.
    """
    table_set = load_files(files)
    loadable_df = alias_table_id(
        "file_id", table_set.tables.filter(col("status") == OK)
    )
    versions_df, kinds_df, report_counts_df = stage_all(
        files.select("file_id", "file_path", "modified_at").join(
            loadable_df, "file_id", "left_semi"
        ),
        _column_kinds(table_set),
        _count_reports_per_column(definitions),
    )
    numbered_df = with_group_windows(
        versions_df, ["file_path"], ["modified_at", "file_id"], version_no=position()
    )
    current_df = numbered_df.join(kinds_df, "file_id", "left").withColumn(
        "kinds", expr("coalesce(kinds, map())")
    )
    previous_df = current_df.selectExpr(
        "file_path",
        "version_no + 1 AS version_no",
        "file_id AS old_id",
        "kinds AS old_kinds",
    )
    changes_df = (
        current_df.join(previous_df, ["file_path", "version_no"])
        .selectExpr(
            "*",
            "explode(array_union(map_keys(kinds), map_keys(old_kinds))) AS column_name",
        )
        .selectExpr(
            "*", "old_kinds[column_name] AS old_kind", "kinds[column_name] AS new_kind"
        )
        .filter("old_kind IS DISTINCT FROM new_kind")
    )
    return lookup_join(
        changes_df,
        report_counts_df,
        ["file_path", "column_name"],
        col("file_id"),
        "left",
    ).selectExpr(
        "file_id",
        "column_name",
        "file_path",
        "old_id AS previous_file_id",
        "CASE WHEN old_kind IS NULL THEN 'added' WHEN new_kind IS NULL THEN 'removed' ELSE 'retyped' END AS change",
        "old_kind",
        "new_kind",
        "coalesce(n_reports, 0) AS n_reports",
    )


def _find_failed_files(tables_df: DataFrame, files: DataFrame) -> DataFrame:
    failed_df = alias_table_id(
        "file_id", tables_df.filter(col("status") != OK), "status AS reason"
    )
    return files.select("file_id", "file_path").join(failed_df, "file_id")


def _column_kinds(table_set: TableSet) -> DataFrame:
    """Return a map of column name to kind (numeric or other) per file. Duplicate names use the first column."""
    return (
        alias_table_id(
            "file_id", strict.profile(table_set).filter("column_name IS NOT NULL")
        )
        .groupBy("file_id", "column_name")
        .agg(expr("if(min_by(is_numeric, col_pos), 'numeric', 'other') AS kind"))
        .groupBy("file_id")
        .agg(expr("map_from_entries(collect_list(struct(column_name, kind))) AS kinds"))
    )


def _count_reports_per_column(definitions: DataFrame) -> DataFrame:
    spec_cols_expr = "array(spec.x_col, spec.y_col, spec.label_col, spec.value_col) || coalesce(spec.y_cols, array())"
    report_cols_expr = (
        f"array_distinct(flatten(transform(charts, spec -> {spec_cols_expr})))"
    )
    column_refs_df = definitions.selectExpr(
        "data_source AS file_path", f"explode({report_cols_expr}) AS column_name"
    )
    return column_refs_df.groupBy("file_path", "column_name").agg(
        row_count("n_reports")
    )
