"""Analyze a typed table and publish the result as a JSON document."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tallyloom.functions.aggregates import collect_sorted_structs
from tallyloom.functions.columns import column, typed_literal, numeric_columns
from tallyloom.operators.charts import ChartList, Charts
from tallyloom.operators.profile import (
    SECTIONS_TYPE,
    STATISTICS,
    numeric_stats,
    unpivot_statistics,
)
from tallyloom.operators.rows import data_columns, json_records, preview
from tallyloom.session import run_in_parallel
from tallyloom.sinks import documents
from tallyloom.sinks.store import Store
from tallyloom.specs import DEFAULT_CHART_TITLE, ChartSpec, build_default_charts
from tallyloom.staging import stage

DOCUMENT_NAME = "analysis.json"


class Analysis(NamedTuple):
    """The published document's store and its unrounded content. ``first_rows`` has row numbers in ``_pos``."""

    store: Store
    n_rows: int
    stats: DataFrame
    charts: Charts
    first_rows: DataFrame

    def sections(self) -> DataFrame:
        """Return the content in long format, with columns ``section``, ``name``, ``pos``, ``label`` and ``value``."""
        preview_df = self.first_rows.drop("_pos")
        numeric_cols = numeric_columns(preview_df)
        shape_rows = [
            {"section": "rows", "name": "rows", "pos": 1, "value": self.n_rows}
        ]
        shape_rows += [
            {"section": "column", "name": name, "pos": pos}
            for pos, name in enumerate(preview_df.columns, 1)
        ]
        cells = array(
            *(
                struct(
                    lit(name).alias("name"),
                    (lit(None) if name in numeric_cols else column(name))
                    .cast("string")
                    .alias("label"),
                    (column(name) if name in numeric_cols else lit(None))
                    .cast("double")
                    .alias("value"),
                )
                for name in preview_df.columns
            )
        )
        return reduce(
            DataFrame.unionByName,
            [
                preview_df.sparkSession.range(1).select(
                    inline(typed_literal(shape_rows, SECTIONS_TYPE))
                ),
                unpivot_statistics(self.stats),
                self.charts.points.selectExpr(
                    "kind AS section", "series AS name", "pos", "label", "value"
                ),
                self.first_rows.select(
                    lit("preview").alias("section"),
                    col("_pos").alias("pos"),
                    inline(cells),
                ),
            ],
        )


def analyze_table(
    table: DataFrame, order: str, folder: str, specs: Sequence[ChartSpec] = ()
) -> Analysis:
    """Publish ``analysis.json`` with the table's shape, statistics, preview rows and grouped chart data.

    The default charts are used if ``specs`` is empty. A failed chart is reported with its title and error.
    """
    n_rows, stats, charts, first_rows = run_in_parallel(
        table.sparkSession,
        [
            table.count,
            lambda: stage(numeric_stats(table.drop(order))),
            ChartList(
                table, specs or build_default_charts(), untitled=DEFAULT_CHART_TITLE
            ).grouped,
            lambda: stage(preview(table, order, pos="_pos").drop(order)),
        ],
    )
    analysis = Analysis(
        Store(table.sparkSession, folder), n_rows, stats, charts, first_rows
    )
    analysis.store.write_files(
        "document",
        partial(documents.write_document, _build_document(analysis), DOCUMENT_NAME),
    )
    analysis.store.commit()
    return analysis


def _build_document(analysis: Analysis) -> DataFrame:
    column_names = typed_literal(
        data_columns(analysis.first_rows, "_pos"), "array<string>"
    )
    stats = analysis.stats.agg(
        collect_sorted_structs("col_pos", "column_name", *STATISTICS)
    ).scalar()
    records_df = json_records(analysis.first_rows, "_pos").agg(
        collect_sorted_structs("_pos", "record")["record"].alias("records")
    )
    header = documents.head(
        lit(analysis.n_rows), column_names, col("stats"), col("records")
    )
    header_df = records_df.withColumn("stats", stats).select(header.alias("head"))
    header_df, outcomes_df, points_df = (
        df.withColumn("table_id", lit(0)) for df in (header_df, *analysis.charts)
    )
    return documents.assemble(header_df, Charts(outcomes_df, points_df))
