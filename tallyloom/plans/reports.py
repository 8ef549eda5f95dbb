"""Publish a single-table report as a bundle of datasets in a run folder."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tallyloom.functions.aggregates import row_count, total
from tallyloom.functions.columns import column, replace_nan_with_null, numeric_columns
from tallyloom.functions.labels import resolve_output_name
from tallyloom.operators.charts import ChartList
from tallyloom.operators.profile import column_summary, build_matrix_cells
from tallyloom.session import run_in_parallel
from tallyloom.sinks.store import Store
from tallyloom.sources.extracts import (
    get_valid_records,
    get_rejected_records,
    scan_extracts,
)
from tallyloom.sources.paths import SOURCE_ROW_COL, load_table
from tallyloom.specs import ChartSpec, ReportSpec
from tallyloom.staging import stage, staging_scope


@staging_scope()
def run_report(
    spark: SparkSession,
    spec: ReportSpec,
    run_time: datetime,
    output: str,
    max_record_bytes: int | None = None,
) -> Store:
    """Load a report's source and call `publish_report` with ungrouped charts.

    Without a declared schema, the source is read with `load_table`. With one, files and records
    that fail validation go to the bundle's ``Quarantine`` with a reason and their full text, as in
    `scan_extracts`. Raises `FileNotFoundError` if the source does not exist.
    """
    if spec.schema is None:
        return publish_report(
            load_table(spark, spec.source),
            SOURCE_ROW_COL,
            spec.name,
            spec.charts,
            run_time,
            output,
        )
    records_df = stage(scan_extracts(spark, spec.source, spec.schema, max_record_bytes))
    valid_df = get_valid_records(records_df).select(
        struct("file_name", "record_no").alias(SOURCE_ROW_COL),
        *map(column, spec.schema),
    )
    quarantine_df = get_rejected_records(records_df, ["file_name"])
    return publish_report(
        valid_df,
        SOURCE_ROW_COL,
        spec.name,
        spec.charts,
        run_time,
        output,
        Quarantine=quarantine_df,
    )


@staging_scope()
def publish_report(
    table: DataFrame,
    order: str,
    name: str,
    specs: Sequence[ChartSpec],
    run_time: datetime,
    output: str,
    grouped: bool = False,
    **attachments: DataFrame,
) -> Store:
    """Write a table's report to ``<output>/<name>_<run time>/``.

    Its sheets are ``Summary``, ``Data`` in source order and, if any chart succeeded, ``Charts``.
    ``Statistics`` is the printed Sum, Mean and Max table, and ``ChartLog`` records each chart's outcome.
    ``Manifest`` is written last, with each sheet's row count and control total read back from storage.
    A rerun replaces the previous output of the same run and does not affect other run folders.
    """
    spark = table.sparkSession
    data_df = table.drop(order)
    output_name = resolve_output_name(name, run_time)
    store = Store(spark, f"{output}/{quote(output_name, safe='')}").cleared()

    def write_charts() -> int:
        charts = ChartList(table, specs)
        outcomes_df, points_df = (
            charts.grouped() if grouped else charts.ungrouped(order)
        )
        store.write({"ChartLog": outcomes_df, "Charts": points_df})
        return store.read("ChartLog").filter("error IS NULL").count()

    def compute_summary() -> tuple[DataFrame, int]:
        summary_df = stage(column_summary(data_df, with_size=True))
        count_row = summary_df.select("n_rows").first()
        return summary_df.drop("n_rows"), (
            count_row.n_rows if count_row else table.count()
        )

    (summary_df, n_rows), n_successful_charts, _ = run_in_parallel(
        spark,
        [
            compute_summary,
            write_charts,
            lambda: store.write({"Data": table.orderBy(column(order)), **attachments}),
        ],
    )
    if not n_successful_charts:
        store.withdraw("Charts")
    metadata_cols = {
        "n_rows": lit(n_rows).cast("long"),
        "charts_ok": lit(n_successful_charts),
        "output_name": lit(output_name),
    }
    statistics_df = build_matrix_cells(summary_df.filter("kind = 'numeric'"))
    store.write(
        {
            "Summary": summary_df.orderBy("col_pos").withColumns(metadata_cols),
            "Statistics": statistics_df,
        }
    )

    manifest_df = _manifest(store, control=next(iter(numeric_columns(data_df)), None))
    store.write({"Manifest": manifest_df.withColumn("output_name", lit(output_name))})
    generated_at = f"{run_time:%Y-%m-%d %H:%M}"
    return store.commit(
        report_name=name,
        output_name=output_name,
        generated_at=generated_at,
        order=order,
    )


def _manifest(store: Store, control: str | None) -> DataFrame:
    """Return each sheet's row count and control total. Summary and Data must reconcile on ``control``, the first numeric column."""
    amount_by_sheet = {
        "Summary": when(col("column_name") == control, col("total")),
        "Data": lit(None) if control is None else column(control),
        "Charts": col("value"),
    }
    return reduce(
        DataFrame.union,
        (
            replace_nan_with_null(store.read(sheet)).agg(
                lit(pos).alias("sheet_pos"),
                lit(sheet).alias("sheet"),
                row_count(),
                total(amount.cast("double")).alias("control_total"),
            )
            for pos, (sheet, amount) in enumerate(amount_by_sheet.items(), 1)
            if sheet in store
        ),
    )
