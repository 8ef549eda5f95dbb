"""Jobs on users' stored data files and the reports defined on them."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.table_sets import alias_table_id
from tallyloom.plans import auto, catalog
from tallyloom.queries.common import RUN_TIME
from tallyloom.session import fresh_folder
from tallyloom.sources import uploads, workbooks
from tallyloom.sources.csv_documents import detect_separators
from tallyloom.sources.tables import read_table
from tallyloom.staging import stage

CATCH_UP_CUTOFF = datetime(2024, 5, 1)
UPLOAD_TABLES = ("source_files", "formatted_workbooks")


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each configured source, distinguishing between missing, unsupported and unreadable files."""
    folder = fresh_folder(spark, "sources")
    return catalog.load_configured_sources(
        *_read_definitions_and_files(spark, data_dir), folder
    ).read("catalog")


def detect_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the field delimiter of each CSV file."""
    return alias_table_id(
        "file_id", detect_separators(uploads.select_csv_texts(_files(spark, data_dir)))
    )


def workbook_display_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each workbook's first worksheet as CSV lines, with cells formatted as a spreadsheet displays them."""
    return alias_table_id(
        "file_id",
        workbooks.render_csv_lines(uploads.select_workbooks(_files(spark, data_dir))),
    )


def file_column_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the Summary sheet of every current file."""
    store = catalog.summarize_files(
        _files(spark, data_dir), fresh_folder(spark, "file_summaries")
    )
    return store.read("summaries").drop(
        "inferred_type", "is_numeric", "minimum", "summary"
    )


def consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by region across all current files that have both columns."""
    folder = fresh_folder(spark, "consolidated")
    return catalog.consolidate(
        _files(spark, data_dir), "Region", "Revenue", folder
    ).read("totals")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that changed between file versions, and the number of reports that chart them."""
    return catalog.detect_schema_drift(*_read_definitions_and_files(spark, data_dir))


def auto_report_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an auto-configured report for every uploaded file, and return the upload log."""
    return auto.report_uploads(
        _files(spark, data_dir), fresh_folder(spark, "upload_reports")
    ).read("uploads")


def auto_report_delimited_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `auto_report_uploads` with per-file CSV delimiter detection (comma, tab, pipe or semicolon)."""
    folder = fresh_folder(spark, "upload_reports")
    return auto.report_uploads(
        _files(spark, data_dir), folder, detect_delimiters=True
    ).read("uploads")


def displayed_workbook_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an auto-configured report from each uploaded workbook's display text, and return the report sections."""
    uploaded_files = reduce(
        DataFrame.union,
        (
            read_table(spark, data_dir, name).selectExpr(
                f"'{name}/' || file_id AS file_id", "file_path", "file_bytes"
            )
            for name in UPLOAD_TABLES
        ),
    )
    sections = auto.read_report_sections(
        auto.report_displayed(uploaded_files, fresh_folder(spark, "displayed_reports"))
    )
    source_key_exprs = (
        "split_part(file_id, '/', 1) AS table_name",
        "bigint(split_part(file_id, '/', 2)) AS file_id",
    )
    return sections.selectExpr(*source_key_exprs, "section", "pos", "label", "value")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_files")


def _read_definitions_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "report_configs"), _files(spark, data_dir)
