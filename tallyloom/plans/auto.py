"""Zero-configuration reports for a single large table, pasted sheets and uploaded files."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyloom.functions.aggregates import row_count
from tallyloom.operators import lenient
from tallyloom.operators.picks import (
    NO_TIME_COLUMN,
    SELECTORS,
    resolve_selections,
    apply_selections,
)
from tallyloom.operators.rows import (
    AUTO_PREVIEW_ROWS,
    data_columns,
    drop_blank_rows,
    preview,
)
from tallyloom.operators.table_sets import (
    NO_DATA,
    OK,
    TableSet,
    resize_cells,
    alias_table_id,
)
from tallyloom.operators.windows import first_rows
from tallyloom.session import run_in_parallel
from tallyloom.sinks.store import Store
from tallyloom.sources.uploads import load_formatted_workbooks, load_files
from tallyloom.staging import stage, staging_scope

SUMMARY, CHART_DATA, RAW_DATA = TABS = ("Summary", "Chart Data", "Raw Data")


@staging_scope()
def report_table(
    frame: DataFrame,
    order: str,
    folder: str,
    category: str | None = None,
    value: str | None = None,
    time: str | None = None,
) -> Store:
    """Publish the three `TABS`, a ``Trend`` and a ``Preview`` for one table, parsing its cells leniently.

    The three column roles are inferred unless specified; ``time="(none)"`` disables the time column. The store's
    ``facts`` metadata records the roles, ``n_rows`` and the ``status``, which is ``no_data`` if every row is blank.
    """
    column_names = data_columns(frame, order)
    selections = {
        "category": category,
        "value": value,
        "time": None if time == NO_TIME_COLUMN else time,
    }
    if unknown_cols := set(selections.values()) - {None, *column_names}:
        raise ValueError(f"No such column: {', '.join(sorted(unknown_cols))}")
    store = Store(frame.sparkSession, folder).cleared()
    profile_df = stage(lenient.profile(TableSet.of(frame, order)))
    inferred_roles = lenient.default_roles(profile_df).first()
    if inferred_roles is None:
        return store.commit(status=NO_DATA, n_rows=0)

    name_by_pos = dict(enumerate(column_names, 1))
    roles = {
        role: (
            name_by_pos.get(inferred_roles[f"{role}_pos"])
            if selected is None
            else selected
        )
        for role, selected in selections.items()
    }
    if time == NO_TIME_COLUMN:
        roles["time"] = None

    def write_charts() -> None:
        chart_inputs_df = stage(
            lenient.extract_table_chart_inputs(frame, order, **roles)
        )
        point_cols = ["pos", "label", "value"]
        store.write(
            {
                CHART_DATA: lambda: lenient.totals(chart_inputs_df).select(point_cols),
                "Trend": lambda: lenient.trend(
                    chart_inputs_df, within=[], n_rows=inferred_roles.n_rows
                ).select(point_cols),
            }
        )

    non_blank_df = drop_blank_rows(frame, order)
    datasets = {
        SUMMARY: lenient.statistics(profile_df).drop("table_id"),
        RAW_DATA: non_blank_df.orderBy(order),
        "Preview": preview(non_blank_df, order, AUTO_PREVIEW_ROWS, pos="preview_row"),
    }
    run_in_parallel(store.spark, [write_charts, lambda: store.write(datasets)])
    return store.commit(status=OK, n_rows=inferred_roles.n_rows, **roles)


@staging_scope()
def chart_sheets(sheets: TableSet, changes: DataFrame, folder: str) -> Store:
    """Publish each sheet's total and trend ``charts``, using the user's selections and falling back to inferred roles.

    ``empty_sheets`` lists the sheets without data, and ``surplus_rows`` lists the rows with more cells
    than their sheet has headers.
    """
    store = Store(sheets.rows.sparkSession, folder)
    roles_df = stage(_resolve_sheet_roles(lenient.profile(sheets), sheets, changes))
    store.write(
        {
            "charts": lambda: store.by_key(
                _build_sheet_charts(sheets, roles_df), "sheet_id", "chart", "pos"
            ),
            "empty_sheets": sheets.tables.join(
                roles_df, "table_id", "left_anti"
            ).selectExpr("table_id AS sheet_id"),
            "surplus_rows": lambda: _find_overlong_rows(sheets),
        }
    )
    return store.commit()


@staging_scope()
def export_sheets(sheets: TableSet, changes: DataFrame, folder: str) -> Store:
    """Publish the three `TABS` for every non-empty sheet, then a ``Manifest`` of their row counts.

    Use ``store.read_key(tab, "sheet_id", id)`` to read a tab for a single sheet. Row 0 of Raw Data is the header.
    """
    store = Store(sheets.rows.sparkSession, folder)
    profile_df = stage(lenient.profile(sheets))
    roles_df = stage(_resolve_sheet_roles(profile_df, sheets, changes))
    non_blank_df = stage(lenient.filter_non_blank_rows(sheets, roles_df))
    headers_df = sheets.tables.join(roles_df, "table_id", "left_semi").selectExpr(
        "table_id", "0L", "headings"
    )

    def bucket_by_sheet(tab_df: DataFrame, order: str) -> DataFrame:
        return store.by_key(alias_table_id("sheet_id", tab_df), "sheet_id", order)

    store.write(
        {
            SUMMARY: bucket_by_sheet(lenient.statistics(profile_df), "col_pos"),
            CHART_DATA: lambda: bucket_by_sheet(
                lenient.totals(
                    lenient.extract_chart_inputs(non_blank_df),
                    "category_pos",
                    "value_pos",
                ),
                "pos",
            ),
            RAW_DATA: lambda: bucket_by_sheet(
                lenient.number_and_align_rows(non_blank_df).union(headers_df), "pos"
            ),
        }
    )
    tab_rows_df = reduce(
        DataFrame.union,
        (store.read(tab).select("sheet_id", lit(tab).alias("tab")) for tab in TABS),
    )
    return store.write(
        {"Manifest": tab_rows_df.groupBy("sheet_id", "tab").agg(row_count("n_lines"))}
    ).commit()


@staging_scope()
def report_uploads(
    files: DataFrame, folder: str, detect_delimiters: bool = False
) -> Store:
    """Append ``statistics``, ``previews``, ``totals`` and ``trends`` for every upload not yet in the store.

    ``uploads`` logs each file with its column roles and metrics, or with its rejection reason in ``status``.
    """
    store = Store(files.sparkSession, folder)
    reports, log_df = _build_upload_reports(
        load_files(store.unseen("uploads", files, "file_id"), detect_delimiters)
    )
    return store.write(append=reports | {"uploads": log_df.drop("headings")}).commit()


@staging_scope()
def report_displayed(files: DataFrame, folder: str) -> Store:
    """Like `report_uploads`, but using workbooks' formatted cell text, so ``12%`` looks numeric but has no parsed value.

    Use ``store.read_key(name, "file_id", id)`` to read a dataset for a single report.
    """
    store = Store(files.sparkSession, folder)
    reports, log_df = _build_upload_reports(
        load_formatted_workbooks(store.unseen("uploads", files, "file_id"))
    )
    bucketed_reports = {
        name: store.by_key(report_df, *report_df.columns[:2])
        for name, report_df in reports.items()
    }
    return store.write(append=bucketed_reports | {"uploads": log_df}).commit()


def read_report_sections(store: Store) -> DataFrame:
    """Read the output of `report_displayed` in long format, with ``section``, ``pos``, ``label`` and ``value`` per file."""

    def select_section(
        df: DataFrame,
        name: str,
        pos: str = "1",
        label: str = "NULL",
        value: str = "NULL",
    ) -> DataFrame:
        exprs = (
            f"bigint({pos}) AS pos",
            f"nullif(string({label}), '') AS label",
            f"double({value}) AS value",
        )
        return df.selectExpr("file_id", f"{name} AS section", *exprs).filter(
            "pos IS NOT NULL"
        )

    log_df = store.read("uploads")
    is_ok = col("status") == OK
    role_stack_args = ", ".join(f"'{role}', {role}_pos" for role in SELECTORS)
    roles_df = log_df.selectExpr(
        "*", f"stack({len(SELECTORS)}, {role_stack_args}) AS (role, col_pos)"
    )
    unpivot_stats_expr = "stack(4, 'sum', total, 'average', average, 'min', minimum, 'max', maximum) AS (statistic, figure)"
    return reduce(
        DataFrame.union,
        [
            select_section(log_df.filter(~is_ok), "status"),
            select_section(log_df.filter(is_ok), "'rows'", value="n_rows"),
            select_section(roles_df, "role", "col_pos", "get(headings, col_pos - 1)"),
            select_section(
                store.read("statistics").selectExpr("*", unpivot_stats_expr),
                "statistic",
                "col_pos",
                "column_name",
                "figure",
            ),
            select_section(store.read("totals"), "'total'", "pos", "label", "value"),
            select_section(store.read("trends"), "'trend'", "pos", "label", "value"),
        ],
    )


def _build_upload_reports(
    table_set: TableSet,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the report datasets and the upload log. Each dataset starts with ``file_id`` and its sort column."""
    profile_df = stage(lenient.profile(table_set))
    roles_df = stage(lenient.default_roles(profile_df))
    chart_inputs_df = stage(
        lenient.extract_chart_inputs(lenient.filter_non_blank_rows(table_set, roles_df))
    )
    preview_df = first_rows(
        chart_inputs_df, ["table_id"], ["row_no"], AUTO_PREVIEW_ROWS
    )
    totals_df = lenient.totals(chart_inputs_df)
    reports = {
        "statistics": alias_table_id("file_id", lenient.statistics(profile_df)),
        "previews": alias_table_id(
            "file_id",
            preview_df.withColumn("cells", resize_cells("n_columns")),
            "pos",
            "cells",
        ),
        "totals": alias_table_id(
            "file_id", totals_df, "pos", "label", "n_rows", "value"
        ),
        "trends": alias_table_id(
            "file_id", lenient.trend(chart_inputs_df), "pos", "label", "value"
        ),
    }
    return reports, alias_table_id(
        "file_id", _build_upload_log(table_set.tables, roles_df, totals_df)
    )


def _resolve_sheet_roles(
    profile_df: DataFrame, sheets: TableSet, changes: DataFrame
) -> DataFrame:
    return apply_selections(
        lenient.default_roles(profile_df), resolve_selections(changes, sheets.tables)
    )


def _build_sheet_charts(sheets: TableSet, roles_df: DataFrame) -> DataFrame:
    position_cols = ["category_pos", "value_pos", "time_pos"]
    chart_inputs_df = stage(
        lenient.extract_chart_inputs(
            lenient.filter_non_blank_rows(sheets, roles_df)
        ).select(*lenient.CHART_INPUT_COLUMNS, *position_cols)
    )

    def select_chart(name: str, points_df: DataFrame, label_pos: str) -> DataFrame:
        exprs = (
            f"'{name}' AS chart",
            "pos",
            "label",
            "value",
            f"{label_pos} AS label_pos",
            "value_pos",
        )
        return alias_table_id("sheet_id", points_df, *exprs)

    totals_df = select_chart(
        "total", lenient.totals(chart_inputs_df, *position_cols), "category_pos"
    )
    return totals_df.union(
        select_chart(
            "trend", lenient.trend(chart_inputs_df), "coalesce(time_pos, category_pos)"
        )
    )


def _find_overlong_rows(sheets: TableSet) -> DataFrame:
    column_counts_df = sheets.tables.selectExpr(
        "table_id", "size(headings) AS n_columns"
    )
    cell_counts = TableSet(
        column_counts_df,
        sheets.rows.selectExpr("table_id", "row_no", "size(cells) AS n_cells"),
    )
    overlong_df = cell_counts.rows_with(column_counts_df).filter("n_cells > n_columns")
    return alias_table_id(
        "sheet_id", overlong_df, "row_no AS line_id", "n_cells", "n_columns"
    )


def _build_upload_log(
    tables_df: DataFrame, roles_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    metrics_df = totals_df.groupBy("table_id").agg(
        row_count("n_groups"), F.sum("value").alias("total")
    )
    log_df = tables_df.select("table_id", "status", "headings").join(
        roles_df.join(metrics_df, "table_id"), "table_id", "left"
    )
    return log_df.withColumn(
        "status", expr(f"if(status = '{OK}' AND n_rows IS NULL, '{NO_DATA}', status)")
    )
