"""Jobs that profile the typed tables: shapes, statistics and previews."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyloom.functions.columns import numeric_columns
from tallyloom.operators import profile, rows
from tallyloom.queries.common import ROW_ID, ledger
from tallyloom.session import fresh_folder
from tallyloom.sinks.store import Store
from tallyloom.sources.tables import read_table


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and ordered data columns of each large source table."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("ledger", "ledger_text", "budget_grid")
    }
    return reduce(
        DataFrame.union,
        (
            profile.shape(table.drop(table.columns[0])).select(
                lit(name).alias("table_name"), "*"
            )
            for name, table in tables.items()
        ),
    )


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact and rounded sum, mean, maximum and minimum of each numeric ledger column."""
    stats = profile.numeric_stats(ledger(spark, data_dir).drop(ROW_ID))
    return profile.with_rounded_statistics(
        stats.select("column_name", "n_values", *profile.STATISTICS)
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each string and datetime column in the ledger."""
    return profile.distinct_counts(ledger(spark, data_dir)).drop("col_pos")


def stats_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the budget's formatted Sum, Mean and Max matrix, and return its cells."""
    budget_df = _read_budget(spark, data_dir)
    numeric_cols = numeric_columns(budget_df)
    store = Store(spark, fresh_folder(spark, "stats_matrix"))
    cells = store.write(
        {
            "cells": profile.build_matrix_cells(
                profile.numeric_stats(budget_df.select(numeric_cols))
            )
        }
    ).read("cells")
    store.write({"matrix": profile.pivot_matrix_cells(cells, numeric_cols)}).commit()
    return cells


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per budget column."""
    return profile.column_summary(_read_budget(spark, data_dir)).drop("kind")


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ledger's numeric columns."""
    return rows.select_numeric(ledger(spark, data_dir), ROW_ID)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the ledger."""
    return rows.preview(ledger(spark, data_dir), ROW_ID)


def _read_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "budget_grid").drop("budget_id")
