"""Tests that compare each built-in job with an exact result to its equivalent SQL or reference implementation."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyloom import queries
from tests.compare import arrow_to_rows, assert_rows_equal, get_query_plan, run_sql
from tests.plain import files, ledger, read, requests, sheets, text

QUERIES = queries.discover_jobs()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if queries.get_equivalent_sql(query)
]
REFERENCE_MODULES = files, ledger, requests, sheets
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in REFERENCE_MODULES
    for name in QUERIES
    if hasattr(module, name)
}


def get_rounded_columns(job_name, data_dir):
    """Map each column that rounds one of the job's own aggregates to a function that recomputes it from a row.

    Return None if the job has no such columns.
    """

    def make_rounder(column):
        return lambda row: text.round_scaled(row[column])

    def make_formatter(column):
        languages = {
            sheet["sheet_id"]: sheet["lang"] for sheet in read(data_dir, "sheets")
        }
        return lambda row: text.format_thousands(
            row[column], 1, languages[row["sheet_id"]]
        )

    def format_summary(row):
        formatted_stats = [
            text.figure_text(row[stat]) for stat in ("total", "mean", "maximum")
        ]
        if row["n_unique"] is None:
            return "sum={} | avg={} | max={}".format(*formatted_stats)
        return f"{row['n_unique']} unique values"

    stat_rounders = {
        f"{stat}_2dp": make_rounder(stat)
        for stat in ("total", "mean", "maximum", "minimum")
    }
    return {
        "numeric_stats": stat_rounders,
        "request_stats": stat_rounders,
        "coerced_stats": {
            "average_2dp": lambda row: text.round_nearest(row["average"])
        },
        "column_summary": {"summary": format_summary},
        "sheet_summary_lines": {
            f"{stat}_text": make_formatter(stat) for stat in ("total", "average")
        },
        "stats_matrix": {"shown": lambda row: text.figure_text(row["value"])},
    }.get(job_name)


def assert_scalable(df):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(df)
    )


@pytest.fixture(autouse=True)
def scalable_writes(monkeypatch):
    """Also check the query plan of every table that a job stages or publishes while running."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer, path):
        assert_scalable(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)


@pytest.mark.tables("sf0.001", "built-odd+split")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(queries.get_equivalent_sql(QUERIES[name]), data_dir)
    assert_scalable(result_df)
    assert result_df.columns == expected.column_names
    assert_rows_equal(
        result_df, arrow_to_rows(expected), get_rounded_columns(name, data_dir)
    )


@pytest.mark.tables("built-odd+split")
@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_matches_reference_implementation(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert_scalable(result_df)
    assert_rows_equal(
        result_df,
        REFERENCE_IMPLEMENTATIONS[name](data_dir),
        get_rounded_columns(name, data_dir),
    )


def test_workbook_reports_use_displayed_values(spark, sample_dir):
    assert_rows_equal(
        QUERIES["displayed_workbook_reports"](spark, sample_dir),
        files.displayed_workbook_reports(sample_dir),
    )
