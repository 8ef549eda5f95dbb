"""Report jobs on user-pasted sheets, each of which has its own schema."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.operators import lenient, strict
from tallyloom.operators.comparison import compare_rules
from tallyloom.operators.picks import SELECTORS
from tallyloom.operators.table_sets import TableSet, alias_table_id
from tallyloom.plans import auto
from tallyloom.plans.suggestions import learn_roles
from tallyloom.session import fresh_folder
from tallyloom.sources.tables import read_sheets, read_table

TRAINING_CUTOFF = datetime(2024, 3, 1)


def sheet_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of the first eight non-blank rows of each sheet."""
    return alias_table_id("sheet_id", lenient.previews(read_sheets(spark, data_dir)))


def infer_sheet_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sheet's column types, and report the cells that prevent a column from being numeric."""
    column_profiles = strict.profile(read_sheets(spark, data_dir))
    inference_cols = (
        "inferred_type",
        "n_missing",
        "n_values",
        "n_not_number",
        "first_not_number",
    )
    return alias_table_id(
        "sheet_id", column_profiles, "col_pos", "column_name", *inference_cols
    )


def classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column as numeric or not, using both lenient (prefix) and strict (full-string) parsing."""
    column_profiles = lenient.profile(read_sheets(spark, data_dir))
    return alias_table_id(
        "sheet_id",
        column_profiles,
        "col_pos",
        "column_name",
        "n_filled",
        "kind",
        "strict_kind",
    )


def guess_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default category, value and time columns for each sheet's charts."""
    sheets = read_sheets(spark, data_dir)
    roles = lenient.default_roles(lenient.profile(sheets)).join(
        sheets.tables, "table_id"
    )
    column_name_exprs = (
        f"get(headings, {role}_pos - 1) AS {role}_column" for role in SELECTORS
    )
    return alias_table_id(
        "sheet_id", roles, *(f"{role}_pos" for role in SELECTORS), *column_name_exprs
    )


def sheet_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's statistics, formatted for its user's locale."""
    formatted_stats = lenient.format_statistics(
        lenient.profile(read_sheets(spark, data_dir), "lang"), "lang"
    )
    text_exprs = (
        "total_text",
        "average_text",
        "minimum_text AS min_text",
        "maximum_text AS max_text",
    )
    return alias_table_id(
        "sheet_id",
        formatted_stats,
        "col_pos",
        "column_name",
        "n_rows",
        "total",
        "average",
        *text_exprs,
    )


def stats_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns whose statistics differ between strict and lenient parsing."""
    return alias_table_id("sheet_id", compare_rules(read_sheets(spark, data_dir)))


def auto_report_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the totals and trend charts of every sheet."""
    store = auto.chart_sheets(
        *_read_sheets_and_changes(spark, data_dir), fresh_folder(spark, "sheet_charts")
    )
    return store.read("charts")


def export_sheet_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three report tabs of every sheet, and return the exported rows."""
    store = auto.export_sheets(
        *_read_sheets_and_changes(spark, data_dir), fresh_folder(spark, "sheet_exports")
    )

    def read_tab_rows(tab: str, *columns: str) -> DataFrame:
        return (
            store.read(tab)
            .selectExpr("sheet_id", f"'{tab}' AS tab", *columns)
            .filter(col("pos") > 0)
        )

    return (
        read_tab_rows(
            auto.SUMMARY,
            "bigint(col_pos) AS pos",
            "column_name AS label",
            *lenient.STATISTICS,
        )
        .unionByName(
            read_tab_rows(auto.CHART_DATA, "pos", "label", "value AS total"),
            allowMissingColumns=True,
        )
        .unionByName(
            read_tab_rows(auto.RAW_DATA, "pos", "nullif(cells[0], '') AS label"),
            allowMissingColumns=True,
        )
    )


def learn_role_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on user selections from earlier sheets, and suggest category and value columns for later sheets."""
    store = learn_roles(
        *_read_sheets_and_changes(spark, data_dir),
        TRAINING_CUTOFF,
        fresh_folder(spark, "role_model"),
    )
    return alias_table_id("sheet_id", store.read("suggestions"))


def _read_sheets_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[TableSet, DataFrame]:
    return read_sheets(spark, data_dir), read_table(spark, data_dir, "selector_changes")
