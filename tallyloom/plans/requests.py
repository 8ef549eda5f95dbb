"""Process logged analysis and export requests, each of which carries its own table."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    lit,
    map_from_entries,
    regexp_extract,
    struct,
    transform,
    when,
    zip_with,
)

from tallyloom.folders import literal_path
from tallyloom.functions.aggregates import collect_sorted_structs, total
from tallyloom.functions.cells import present
from tallyloom.functions.columns import typed_literal
from tallyloom.functions.labels import (
    format_file_timestamp,
    to_json_line,
    deduplicate_headers,
)
from tallyloom.functions.numbers import finite_or_null
from tallyloom.operators import set_charts, strict
from tallyloom.operators.charts import Charts
from tallyloom.operators.rows import ANALYSIS_PREVIEW_ROWS
from tallyloom.operators.table_sets import NO_DATA, OK, TableSet, alias_table_id
from tallyloom.session import run_in_parallel
from tallyloom.sinks import documents, workbooks
from tallyloom.sinks.shards import DATA_TAB
from tallyloom.sinks.store import KeyedRows, Store
from tallyloom.sources.files import read_files
from tallyloom.sources.requests import (
    BAD_CSV,
    BAD_REQUEST,
    deduplicate_requests,
    load_requests,
)
from tallyloom.sources.workbooks import extract_workbook_cells
from tallyloom.specs import build_default_charts
from tallyloom.staging import stage, staging_scope

# Error messages returned for rejected requests, keyed by status.
ERROR_MESSAGES = {
    BAD_REQUEST: "The body must be a JSON object whose csv is a string.",
    NO_DATA: "The request holds no CSV data.",
    BAD_CSV: "The CSV has no record, a quote left open, or a record longer than its header.",
}


def compute_request_charts(requests: TableSet, tables: DataFrame) -> Charts:
    """Compute the grouped charts specified by each request, falling back to the default charts.

    ``tables`` is the output of `strict.describe_tables`.
    """
    default_specs = typed_literal(
        [spec.as_row() for spec in build_default_charts()],
        tables.schema["charts"].dataType.simpleString(),
    )
    chart_specs = when(array_size("charts") > 0, col("charts")).otherwise(default_specs)
    valid_tables = tables.filter(col("status") == OK)
    return set_charts.grouped(
        requests,
        valid_tables.select(
            "table_id", "headings", "columns", chart_specs.alias("charts")
        ),
    )


def process_analysis_requests(log: DataFrame, folder: str) -> Store:
    """Process each analysis request exactly once, skipping those already recorded in the store.

    ``responses`` gets one JSON line per request, regardless of size, containing the analysis or an error.
    ``answers`` gets one row per request summarizing its response.
    """
    return write_answers(log, Store(log.sparkSession, folder)).commit()


@staging_scope()
def write_answers(log: DataFrame, store: Store) -> Store:
    """Write the outputs of `process_analysis_requests`, leaving the commit to the caller."""
    requests = load_requests(
        store.unseen("answers", deduplicate_requests(log, "analyze"), "request_id")
    )
    preview_rows = requests.rows.filter(col("row_no") <= ANALYSIS_PREVIEW_ROWS)
    previews = preview_rows.groupBy("table_id").agg(
        collect_sorted_structs("row_no", "cells")["cells"].alias("preview")
    )
    tables = stage(strict.describe_tables(requests).join(previews, "table_id", "left"))
    charts = compute_request_charts(requests, tables)

    def write_responses(folder: str) -> None:
        documents.write_json_lines(
            _build_responses(tables, charts), "request_id", folder
        )

    run_in_parallel(
        store.spark,
        [
            lambda: store.write_files("responses", write_responses, append=True),
            lambda: store.write(
                append={
                    "answers": KeyedRows(
                        stage(_summarize_responses(tables, charts)), ["request_id"]
                    )
                }
            ),
        ],
    )
    return store


def read_responses(store: Store) -> DataFrame:
    """Read the ``request_id`` and JSON ``response`` of every processed request."""
    lines = store.spark.read.text(
        [literal_path(path) for path in store.paths("responses")]
    ).toDF("response")
    return lines.select(
        regexp_extract("response", r"-?\d+", 0).cast("long").alias("request_id"),
        "response",
    )


@staging_scope()
def export_requests(log: DataFrame, folder: str) -> Store:
    """Write each export request's payload as a workbook with typed cells, and log every request in ``exports``.

    Files are named ``<request id>-<file name>`` so that requests received in the same second do not
    collide. ``volumes`` lists each file with its row count. The cell counts and total in ``exports``
    are computed by reading the written files back.
    """
    spark = log.sparkSession
    requests = load_requests(deduplicate_requests(log, "export"))
    file_stem = when(
        col("status") == OK,
        concat(lit("report_"), format_file_timestamp(col("received_at"))),
    )
    tables = requests.tables.withColumn("file_name", concat(file_stem, lit(".xlsx")))
    valid_tables = tables.filter(col("status") == OK).withColumn(
        "book", concat_ws("-", "table_id", file_stem)
    )
    column_types = strict.collect_columns(strict.profile(requests), "inferred_type")
    rows = requests.rows_with(
        column_types.join(valid_tables.select("table_id", "book"), "table_id")
    )
    data_tab = workbooks.Tab(
        headers=valid_tables.withColumn("xml", workbooks.header_xml(col("headings"))),
        rows=rows.withColumns(
            {"pos": col("row_no"), "xml": workbooks.inferred_row_xml()}
        ),
    )
    store = Store(spark, folder).write_files(
        "workbooks", partial(workbooks.write_workbooks, {DATA_TAB: data_tab})
    )

    cell_stats = _read_written_cells(
        read_files(spark, store.paths("workbooks")[0], "xlsx")
    )
    exports = tables.join(cell_stats, "table_id", "left").selectExpr(
        "table_id AS request_id",
        "status",
        "file_name",
        "n_rows",
        "array_size(headings) AS n_columns",
        *(
            f"if(status = '{OK}', coalesce({name}, 0), NULL) AS {name}"
            for name in cell_stats.columns[1:]
        ),
    )
    volumes = alias_table_id(
        "request_id", workbooks.volumes(valid_tables), "file_name", "n_rows"
    )
    return store.write({"exports": exports, "volumes": volumes}).commit()


def _read_written_cells(files: DataFrame) -> DataFrame:
    """Return the cell counts and numeric total of each request's workbook, excluding the header row."""
    cells = extract_workbook_cells(
        files.withColumn(
            "table_id", regexp_extract("file_name", r"-?\d+", 0).cast("long")
        )
    )
    is_number = col("kind") == "number"
    return (
        cells.filter("row_no > 1")
        .groupBy("table_id")
        .agg(
            count_if(is_number).alias("n_number_cells"),
            count_if(~is_number).alias("n_other_cells"),
            total(when(is_number, col("cell").cast("double"))).alias("number_total"),
        )
    )


def _summarize_responses(tables: DataFrame, charts: Charts) -> DataFrame:
    with_chart_counts = tables.join(
        set_charts.outcome_counts(charts.outcomes, "table_id"), "table_id", "left"
    )
    return with_chart_counts.withColumn(
        "numeric", expr("filter(columns, c -> c.is_numeric)")
    ).selectExpr(
        "table_id AS request_id",
        "received_at",
        "status",
        "n_rows",
        "array_size(headings) AS n_columns",
        "array_size(numeric) AS n_numeric",
        "charts_ok",
        "charts_failed",
        "if(headings IS NULL, NULL, coalesce(array_size(preview), 0)) AS n_preview",
        "get(numeric, 0).col_pos AS first_numeric_pos",
        "get(numeric, 0).total AS first_total",
    )


def _build_responses(tables: DataFrame, charts: Charts) -> DataFrame:
    status = col("status")
    analysis_responses = documents.assemble(
        _build_document_heads(tables.filter(status == OK)), charts
    )
    error_body = struct(
        status.alias("error"),
        typed_literal(ERROR_MESSAGES, "map<string, string>")[status].alias("message"),
    )
    error_responses = tables.filter(status != OK).select(
        "table_id", lit(0), to_json_line(error_body)
    )
    return analysis_responses.union(error_responses)


def _build_document_heads(tables: DataFrame) -> DataFrame:
    def to_json_record(cells: Column) -> Column:
        def to_map_entry(name: Column, index: Column) -> Column:
            return struct(
                name,
                _cell_to_variant(
                    get(cells, index), get("columns.inferred_type", index)
                ),
            )

        return to_json_line(map_from_entries(transform("names", to_map_entry)))

    column_profiles = zip_with(
        "columns", "names", lambda profile, name: profile.withField("column_name", name)
    )
    numeric_stats = F.filter(column_profiles, lambda profile: profile["is_numeric"])
    head = documents.head(
        col("n_rows"),
        col("names"),
        numeric_stats,
        transform(coalesce("preview", array()), to_json_record),
    )
    return tables.withColumn("names", deduplicate_headers(col("headings"))).select(
        "table_id", head.alias("head")
    )


def _cell_to_variant(cell: Column, inferred_type: Column) -> Column:
    value = present(cell)
    return (
        when(inferred_type == "long", value.cast("long").cast("variant"))
        .when(
            inferred_type == "double",
            finite_or_null(value.cast("double")).cast("variant"),
        )
        .when(inferred_type == "boolean", value.cast("boolean").cast("variant"))
        .otherwise(value.cast("variant"))
    )
