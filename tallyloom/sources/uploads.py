"""Load uploaded files, stored as versions with ``file_id``, ``file_path``, ``modified_at`` and ``file_bytes``."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    is_valid_utf8,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)

from tallyloom.functions.aggregates import row_count
from tallyloom.operators.table_sets import TableSet
from tallyloom.session import get_parallelism
from tallyloom.sources.csv_documents import (
    detect_separators,
    parse_documents,
    stage_table_set,
)
from tallyloom.sources.workbooks import UNREADABLE, parse_workbooks
from tallyloom.staging import stage

NOT_FOUND = "not_found"
UNSUPPORTED = "unsupported"


class LoadedSources(NamedTuple):
    """``catalog`` holds the load status of each ``data_source``; ``loaded`` holds the tables, keyed by file ID."""

    catalog: DataFrame
    loaded: TableSet


def get_file_format(path_col: str) -> Column:
    """Return ``csv``, ``xlsx`` or null from the extension in ``path_col`` (case-insensitive). Content is not inspected."""
    return nullif(lower(regexp_extract(path_col, r"(?i)\.(csv|xlsx)\z", 1)), lit(""))


def get_latest_versions(files: DataFrame) -> DataFrame:
    """Return the ``file_id`` of the latest version of each ``file_path``, without reading file content."""
    return files.groupBy("file_path").agg(
        expr("max(struct(modified_at, file_id)).file_id AS file_id")
    )


def filter_by_file_ids(files: DataFrame, file_ids: DataFrame) -> DataFrame:
    return files.join(file_ids.select("file_id"), "file_id", "left_semi")


def select_workbooks(files: DataFrame) -> DataFrame:
    """Select .xlsx files and repartition them across all task slots, as they are expensive to parse for their size."""
    workbooks = files.filter(get_file_format("file_path") == "xlsx").selectExpr(
        "file_id AS table_id", "file_bytes AS content"
    )
    return workbooks.repartition(get_parallelism(files.sparkSession), "table_id")


def select_csv_texts(files: DataFrame) -> DataFrame:
    """Select .csv files as text, decoding invalid UTF-8 bytes as replacement characters."""
    csv_files = files.filter(get_file_format("file_path") == "csv")
    return csv_files.selectExpr(
        "file_id AS table_id", "make_valid_utf8(string(file_bytes)) AS text"
    )


def load_files(files: DataFrame, detect_delimiters: bool = False) -> TableSet:
    """Load each file as a table with ``status`` ok, unsupported or unreadable. A bad file does not fail the job."""
    return stage_table_set(_parse_files(files, detect_delimiters))


def load_formatted_workbooks(files: DataFrame) -> TableSet:
    """Like `load_files`, but load only workbooks and format cells as a spreadsheet displays them."""
    return stage_table_set(parse_workbooks(select_workbooks(files), as_displayed=True))


def validate_files(files: DataFrame) -> TableSet:
    """Like `load_files`, but drop the data rows, for callers that only need each table's status and size."""
    return stage_table_set(_parse_files(files).filter("row_no = 0"))


def load_latest_files(files: DataFrame) -> TableSet:
    return load_files(filter_by_file_ids(files, get_latest_versions(files)))


def load_sources(
    definitions: DataFrame,
    files: DataFrame,
    load: Callable[[DataFrame], TableSet] = load_files,
) -> LoadedSources:
    """Load the latest version of each ``data_source`` once, even if several definitions reference it."""
    report_counts = (
        definitions.filter("data_source IS NOT NULL")
        .groupBy("data_source")
        .agg(row_count("n_reports"))
    )
    latest_versions = get_latest_versions(files).withColumnRenamed(
        "file_path", "data_source"
    )
    sources = stage(report_counts.join(latest_versions, "data_source", "left"))
    loaded = load(filter_by_file_ids(files, sources))
    load_results = loaded.tables.selectExpr(
        "table_id AS file_id", "status", "n_rows", "array_size(headings) AS n_columns"
    )
    missing_sources = sources.filter("file_id IS NULL").withColumn(
        "status", lit(NOT_FOUND)
    )
    catalog = sources.join(load_results, "file_id").unionByName(
        missing_sources, allowMissingColumns=True
    )
    file_format = get_file_format("data_source").alias("reader")
    return LoadedSources(
        catalog.select(*sources.columns, file_format, "status", "n_rows", "n_columns"),
        loaded,
    )


def _parse_files(files: DataFrame, detect_delimiters: bool = False) -> DataFrame:
    file_format = get_file_format("file_path")
    text = col("file_bytes").cast("string")
    status = when(file_format.isNull(), UNSUPPORTED).when(
        ~is_valid_utf8(text), UNREADABLE
    )
    documents = files.filter(~file_format.eqNullSafe("xlsx")).select(
        col("file_id").alias("table_id"), text.alias("text"), status.alias("status")
    )
    if detect_delimiters:
        delimiters = detect_separators(select_csv_texts(files)).select(
            "table_id", "delimiter"
        )
        documents = documents.join(delimiters, "table_id", "left")
    return parse_workbooks(select_workbooks(files)).union(
        parse_documents(documents, malformed=UNREADABLE)
    )
