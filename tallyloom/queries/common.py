"""Ledger constants and table readers shared by the predefined jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.tables import read_table
from tallyloom.specs import build_default_charts

ROW_ID = "row_id"
MEASURES = ("revenue", "expenses", "units")
BAR, LINE, PIE = LEDGER_CHARTS = build_default_charts(
    "month_name", "region_name", "category", "revenue", "expenses"
)

REPORT_NAME = "Monthly Sales Report"
RUN_TIME = datetime(2024, 5, 1, 8)
LEDGER_START = datetime(2023, 11, 1)


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger")


def ledger_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_text")
