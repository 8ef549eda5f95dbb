"""Report and export jobs on the full ledger."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.rows import data_columns
from tallyloom.plans.analysis import analyze_table
from tallyloom.plans.branches import publish_branch_reports
from tallyloom.plans.reports import publish_report
from tallyloom.queries.common import (
    LEDGER_CHARTS,
    MEASURES,
    REPORT_NAME,
    ROW_ID,
    RUN_TIME,
    ledger,
)
from tallyloom.session import fresh_folder
from tallyloom.sinks.shards import export_table, read_export


def write_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger report with grouped charts, and return its manifest."""
    ledger_df = ledger(spark, data_dir)
    folder = fresh_folder(spark, "reports")
    return publish_report(
        ledger_df, ROW_ID, REPORT_NAME, LEDGER_CHARTS, RUN_TIME, folder, grouped=True
    ).read("Manifest")


def analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the JSON analysis of the ledger's sales columns, and return its content by section."""
    sales_df = ledger(spark, data_dir).select(
        ROW_ID, "month_name", "region_name", "category", *MEASURES
    )
    return analyze_table(
        sales_df, ROW_ID, fresh_folder(spark, "analysis"), LEDGER_CHARTS
    ).sections()


def branch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one report per branch, and return their statistics and chart points."""
    ledger_df = ledger(spark, data_dir)
    folder = fresh_folder(spark, "branch_reports")
    return publish_branch_reports(
        ledger_df, ROW_ID, "branch", MEASURES, LEDGER_CHARTS, folder
    ).read("Figures")


def export_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as ordered CSV shards, and return the rows read back from them."""
    return _export_and_read_back(spark, data_dir, "csv", "pos")


def export_workbook_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as workbook shards, and return the rows read back from them."""
    return _export_and_read_back(spark, data_dir, "xlsx", "shard_no", "sheet_row")


def _export_and_read_back(
    spark: SparkSession, data_dir: str, file_format: str, *position_cols: str
) -> DataFrame:
    ledger_df = ledger(spark, data_dir)
    store = export_table(ledger_df, ROW_ID, fresh_folder(spark, "export"), file_format)
    return read_export(spark, store.folder).select(
        ROW_ID, *position_cols, *data_columns(ledger_df, ROW_ID)
    )
