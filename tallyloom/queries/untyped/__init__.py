"""Cleaning, type inference and report jobs on the untyped (all-string) ledger."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, zeroifnull

from tallyloom.functions.cells import lenient_value
from tallyloom.functions.columns import typed_literal
from tallyloom.operators import lenient, profile, rows, strict
from tallyloom.operators.picks import SELECTORS
from tallyloom.operators.table_sets import OK, TableSet
from tallyloom.plans import auto
from tallyloom.queries.common import ROW_ID, ledger_text
from tallyloom.session import fresh_folder
from tallyloom.sinks.store import Store


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the table with inferred column types, and profile each column of the written output."""
    typed_df = strict.typed(ledger_text(spark, data_dir), ROW_ID)
    store = (
        Store(spark, fresh_folder(spark, "infer_types"))
        .write({"typed": typed_df})
        .commit()
    )
    return profile.profile_column_contents(
        store.read("typed").drop(ROW_ID)
    ).withColumnRenamed("data_type", "inferred_type")


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop blank rows, emitting a `NoDataWarning` if no rows remain."""
    return rows.warn_if_empty(
        rows.drop_blank_rows(ledger_text(spark, data_dir), ROW_ID)
    )


def coerce_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each amount cell to the numeric values used by lenient statistics and lenient charts."""
    amount_cols = ["revenue", "expenses", "units", "discount", "paid"]
    cells = rows.melt(ledger_text(spark, data_dir), [ROW_ID], amount_cols, "string")
    coerced_df = cells.select(
        ROW_ID, "column_name", lenient_value(col("value")).alias("stat_value")
    )
    return coerced_df.withColumn("series_value", zeroifnull("stat_value"))


def coerced_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for the numeric-like columns, treating blanks as zero."""
    return lenient.statistics(
        lenient.profile(TableSet.of(ledger_text(spark, data_dir), ROW_ID))
    ).drop("table_id")


def group_sum_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by region, including blank regions, ordered by first occurrence."""
    chart_inputs = lenient.extract_table_chart_inputs(
        ledger_text(spark, data_dir), ROW_ID, "region_name", "revenue"
    )
    return lenient.totals(chart_inputs).select("label", "pos", "n_rows", "value")


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a revenue series with one point per row, labelled by entry date."""
    return _compute_trend(spark, data_dir, "revenue", time="entry_date")


def sequence_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a units series with one point per row, labelled by category or position."""
    return _compute_trend(spark, data_dir, "units", time=None)


def auto_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an auto-configured report, and return its column roles, statistics, totals and trend by section."""
    store = auto.report_table(
        ledger_text(spark, data_dir), ROW_ID, fresh_folder(spark, "auto_report")
    )
    metadata = store.facts
    header_rows = [
        {"section": "rows", "name": "rows", "pos": 1, "value": metadata["n_rows"]}
    ]
    header_rows += [
        {"section": role, "name": metadata[role], "pos": 1}
        for role in SELECTORS
        if metadata.get(role)
    ]
    sections = [
        spark.range(1).select(inline(typed_literal(header_rows, profile.SECTIONS_TYPE)))
    ]
    if metadata["status"] == OK:
        stat_names = dict(zip(("sum", "average", "min", "max"), lenient.STATISTICS))
        sections.append(
            profile.unpivot_statistics(store.read(auto.SUMMARY), names=stat_names)
        )
        for section, dataset in (("total", auto.CHART_DATA), ("trend", "Trend")):
            sections.append(
                store.read(dataset).select(
                    lit(section), lit(metadata["value"]), "pos", "label", "value"
                )
            )
    return reduce(DataFrame.union, sections)


def _compute_trend(
    spark: SparkSession, data_dir: str, value: str, time: str | None
) -> DataFrame:
    chart_inputs = lenient.extract_table_chart_inputs(
        ledger_text(spark, data_dir), ROW_ID, "category", value, time
    )
    return lenient.trend(chart_inputs, within=[]).select(
        col("row_no").alias(ROW_ID), "pos", "label", "value"
    )
