"""Schemas and readers for the service's tables, each stored as a Parquet dataset in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyloom.operators.table_sets import TableSet

_CHART_SPEC_SCHEMA = """kind string, title string, x_col string, y_col string, y_cols array<string>,
    label_col string, value_col string"""
_BUDGET_MEASURES_SCHEMA = ", ".join(
    f"{version}_{measure}_{month:02d} {'bigint' if measure == 'units' else money_type}"
    for version, money_type in (("plan", "decimal(14,2)"), ("actual", "double"))
    for measure in ("revenue", "expenses", "units")
    for month in range(1, 13)
)

# Each table's first column is its row ID and sort key. The three log tables may contain duplicate rows.
SCHEMAS = {
    "ledger": """row_id bigint, received_at timestamp_ntz, booked_at timestamp_ntz, branch string, account string,
        month_name string, region_name string, category string, revenue double, expenses double, units bigint,
        adjustment double, taxed boolean, approved boolean, note string""",
    "ledger_text": """row_id bigint, month_name string, region_name string, category string, revenue string,
        expenses string, units string, discount string, paid string, entry_date string, spare string""",
    "budget_grid": f"""budget_id bigint, cost_centre string, region_name string, category string, frozen boolean,
        reviewed boolean, revised_at timestamp_ntz, {_BUDGET_MEASURES_SCHEMA}""",
    "chart_specs": f"chart_id bigint, {_CHART_SPEC_SCHEMA}",
    "source_files": "file_id bigint, file_path string, modified_at timestamp_ntz, file_bytes binary",
    "formatted_workbooks": "file_id bigint, file_path string, file_bytes binary",
    "report_configs": f"""report_id bigint, report_name string, data_source string, charts array<struct<{_CHART_SPEC_SCHEMA}>>,
        timing struct<run_mode string, at_time string, week_day string, every_hours int>,
        email struct<enabled boolean, sender string, recipients array<string>, subject string, body string>,
        started_at timestamp_ntz""",
    "sheets": "sheet_id bigint, pasted_at timestamp_ntz, lang string, headings array<string>",
    "sheet_rows": "line_id bigint, sheet_id bigint, cells array<string>",
    "ledger_drops": "drop_id bigint, file_name string, delivered_at timestamp_ntz, csv_text string",
    "api_requests": "request_id bigint, received_at timestamp_ntz, route string, body string",
    "selector_changes": "change_id bigint, sheet_id bigint, changed_at timestamp_ntz, selector string, picked string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema, or infer the schema from its files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_sheets(spark: SparkSession, data_dir: str) -> TableSet:
    return build_sheet_table_set(
        read_table(spark, data_dir, "sheets"), read_table(spark, data_dir, "sheet_rows")
    )


def build_sheet_table_set(sheets: DataFrame, sheet_rows: DataFrame) -> TableSet:
    """Build a `TableSet` from pasted sheets. Spark prunes the row count from any plan that does not use it."""
    rows = sheet_rows.selectExpr("sheet_id AS table_id", "line_id AS row_no", "cells")
    row_counts = rows.groupBy("table_id").agg(count("*").alias("n_rows"))
    tables = (
        sheets.withColumnRenamed("sheet_id", "table_id")
        .join(row_counts, "table_id", "left")
        .fillna(0, ["n_rows"])
    )
    return TableSet(tables, rows)
