"""Jobs on the API request log."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import profile, strict
from tallyloom.operators.table_sets import TableSet, alias_table_id
from tallyloom.plans import requests
from tallyloom.session import fresh_folder
from tallyloom.sources.requests import (
    deduplicate_requests,
    load_requests,
    extract_payload_cells,
)
from tallyloom.sources.tables import read_table
from tallyloom.staging import stage


def parse_csv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's CSV payload into cells. An invalid request produces a single error row."""
    return alias_table_id(
        "request_id",
        extract_payload_cells(deduplicate_requests(_read_request_log(spark, data_dir))),
    )


def request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact and rounded statistics for each numeric column of each analysis request."""
    numeric_profiles = strict.profile(_load_analysis_requests(spark, data_dir)).filter(
        "is_numeric"
    )
    stats = alias_table_id(
        "request_id",
        numeric_profiles,
        "col_pos",
        "column_name",
        "n_values",
        *profile.STATISTICS
    )
    return profile.with_rounded_statistics(stats)


def request_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grouped chart data from each analysis request's payload. An invalid spec produces an error row."""
    payloads = _load_analysis_requests(spark, data_dir)
    charts = requests.compute_request_charts(
        payloads, stage(strict.describe_tables(payloads))
    )
    return alias_table_id(
        "request_id", charts.points_and_errors().drop("kind", "title")
    )


def analyze_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a response to every analysis request, and return a summary of each response."""
    summaries = requests.process_analysis_requests(
        _read_request_log(spark, data_dir), fresh_folder(spark, "responses")
    ).read("answers")
    return summaries.select(
        "request_id",
        "status",
        "n_rows",
        "n_columns",
        "n_numeric",
        "charts_ok",
        "charts_failed",
    )


def export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a workbook for every export request, and return the export log."""
    return requests.export_requests(
        _read_request_log(spark, data_dir), fresh_folder(spark, "exports")
    ).read("exports")


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests")


def _load_analysis_requests(spark: SparkSession, data_dir: str) -> TableSet:
    return load_requests(
        deduplicate_requests(_read_request_log(spark, data_dir), "analyze")
    )
