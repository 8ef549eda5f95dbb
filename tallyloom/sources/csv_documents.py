"""Parse CSV documents stored in a DataFrame column, each with its own header."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_if,
    expr,
    get,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyloom.functions import csv_text
from tallyloom.functions.cells import filled
from tallyloom.operators.table_sets import BLOCK_ROWS, OK, TableSet, resize_cells
from tallyloom.session import get_parallelism
from tallyloom.staging import stage

# Candidate separators for delimiter detection, in order of preference.
SEPARATORS = {"comma": ",", "tab": "\t", "bar": "|", "semicolon": ";"}


def explode_records(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``records`` into rows with the ``keys``, a 0-based ``row_no``, ``record``, and ``facts`` on row 0.

    Every document has a row 0, even if it has no records. Records are shuffled in blocks, so the
    task that holds a very large document only splits it, and all downstream work runs in parallel.
    """
    block_starts = f"sequence(1, greatest(array_size(records), 1), {BLOCK_ROWS})"
    blocks = f"transform({block_starts}, start -> slice(records, start, {BLOCK_ROWS}))"
    return (
        documents.selectExpr(
            *keys, "facts", f"posexplode({blocks}) AS (block_no, block)"
        )
        .withColumn("facts", expr("if(block_no = 0, facts, NULL)"))
        .repartition(get_parallelism(documents.sparkSession), *keys, "block_no")
        .selectExpr(
            *keys, "block_no", "facts", "posexplode_outer(block) AS (record_no, record)"
        )
        .selectExpr(
            *keys,
            f"block_no * {BLOCK_ROWS}L + coalesce(record_no, 0) AS row_no",
            "record",
            "if(record_no > 0, NULL, facts) AS facts",
        )
    )


def parse_documents(documents: DataFrame, malformed: str) -> DataFrame:
    """Parse ``table_id``, ``text`` and ``status`` into ``row_no``, ``cells`` and, on row 0, ``facts``.

    Documents whose ``status`` is already set are not parsed. The rest get the status ``ok`` or the
    value of ``malformed``. Fields are comma-separated unless a ``delimiter`` column names one of the
    `SEPARATORS`. Any extra columns are passed through as table metadata in ``facts``.
    """
    keys = [name for name in ("table_id", "delimiter") if name in documents.columns]
    extra_columns = [
        name for name in documents.columns if name not in (*keys, "text", "status")
    ]
    apply_delimiter = (
        _dispatch_by_delimiter
        if "delimiter" in keys
        else lambda function, *arguments: function(*arguments)
    )
    text, is_ok = col("text"), col("status") == OK
    parse_status = when(
        apply_delimiter(csv_text.is_well_formed, text, array_size("headings")), OK
    ).otherwise(malformed)
    validated = (
        documents.withColumn(
            "text", when(col("status").isNull(), csv_text.strip_bom(text))
        )
        .withColumn("records", apply_delimiter(csv_text.records, text))
        .withColumn(
            "headings",
            transform(apply_delimiter(csv_text.fields, get("records", 0)), filled),
        )
        .withColumn("status", coalesce("status", parse_status))
        .withColumns({name: when(is_ok, col(name)) for name in ("records", "headings")})
        .withColumn(
            "facts",
            struct(
                "status",
                "headings",
                expr("array_size(records) - 1L AS n_rows"),
                *extra_columns,
            ),
        )
        .withColumn("width", array_size("headings"))
    )
    rows = explode_records(validated, [*keys, "width"]).withColumn(
        "cells", apply_delimiter(csv_text.fields, col("record"))
    )
    return rows.select(
        "table_id", "row_no", resize_cells("width").alias("cells"), "facts"
    )


def stage_table_set(parsed: DataFrame) -> TableSet:
    """Stage parsed rows as a `TableSet`, so each document is parsed only once however often it is used."""
    staged = stage(parsed)
    return TableSet(
        staged.filter("row_no = 0").select("table_id", "facts.*"),
        staged.filter("row_no > 0").drop("facts"),
    )


def detect_separators(documents: DataFrame) -> DataFrame:
    """Pick, per ``table_id``, the ``delimiter`` for which the most records in ``text`` match the header's field count.

    Quotes open only at the start of a field, so record boundaries depend on the separator. A separator
    that does not split the header is discarded without scoring its records. The comma is always
    evaluated because it is the fallback when no separator qualifies.
    """
    text = col("text")

    def build_candidate(name: str, separator: str) -> Column:
        records = when(
            lit(separator == ",") | text.contains(separator),
            csv_text.records(text, separator),
        )
        return struct(lit(name).alias("delimiter"), records.alias("records"))

    def count_fields(record: Column) -> Column:
        return zeroifnull(
            array_size(_dispatch_by_delimiter(csv_text.raw_fields, record))
        )

    candidates = (
        documents.withColumn("text", csv_text.strip_bom(text))
        .select(
            "table_id",
            posexplode(
                array(*(build_candidate(*entry) for entry in SEPARATORS.items()))
            ),
        )
        .selectExpr("table_id", "pos AS preference", "col.*", "NULL AS facts")
        .withColumn("n_columns", count_fields(get("records", 0)))
        .filter("n_columns > 1 OR preference = 0")
    )
    candidate_keys = ["table_id", "delimiter", "preference", "n_columns"]
    scores = (
        explode_records(candidates, candidate_keys)
        .groupBy(*candidate_keys)
        .agg(
            F.max("row_no").alias("n_rows"),
            count_if(
                (col("row_no") > 0) & (count_fields(col("record")) == col("n_columns"))
            ).alias("n_matching"),
        )
    )
    ranking_key = expr("struct(n_columns > 1, n_matching, n_columns, -preference)")
    best_candidate = max_by(
        struct("delimiter", "n_columns", "n_rows", "n_matching"), ranking_key
    )
    return (
        scores.groupBy("table_id")
        .agg(best_candidate.alias("best"))
        .select("table_id", "best.*")
    )


def _dispatch_by_delimiter(
    function: Callable[..., Column], *arguments: Column
) -> Column:
    """Apply a `csv_text` function using the separator named in each row's ``delimiter`` column."""
    apply = partial(function, *arguments)
    return coalesce(
        *(
            when(col("delimiter") == name, apply(separator))
            for name, separator in SEPARATORS.items()
        )
    )
