"""Read CSV extracts against a declared schema, quarantining invalid files and records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, size, struct, when

from tallyloom.functions import csv_text
from tallyloom.functions.cells import (
    boolean_value,
    decimal_value,
    integer_value,
    present,
)
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.table_sets import OK, block_index
from tallyloom.sources.csv_documents import explode_records
from tallyloom.sources.csv_files import read_records
from tallyloom.sources.files import read_files
from tallyloom.staging import stage

# Column names and types of a sales extract, in header order.
SALES_EXTRACT_SCHEMA = {
    "Month": "string",
    "Region": "string",
    "Category": "string",
    "Revenue": "double",
    "Expenses": "double",
    "Units": "long",
}

# Files up to this size are read whole, which avoids numbering records across tasks. The result is the same.
MAX_WHOLE_FILE_BYTES = 64 << 20

# Metadata columns that a scan adds to each record. The underscore avoids collisions with the extract's own columns.
STATUS_COL = "_status"
REJECTED_TEXT_COL = "_rejected_text"
FRAGMENT_NO_COL = "_fragment_no"

_PARSERS_BY_TYPE = {
    "string": present,
    "double": decimal_value,
    "long": integer_value,
    "boolean": boolean_value,
}


def scan_extracts(
    spark: SparkSession,
    folder: str,
    schema: Mapping[str, str],
    max_record_bytes: int | None = None,
) -> DataFrame:
    """Parse a folder's CSV files as in `parse_extracts`, keyed by ``file_name``. Large files are split across tasks.

    A record too large for one row, e.g. after an unclosed quote in a huge file, is marked ``oversized``. Its
    full text is kept in rows whose `FRAGMENT_NO_COL` ascends from 1; that column is 0 for all other records.
    Reassembling a record takes many times its size in memory, so use a lower ``max_record_bytes`` on
    small executors.
    """
    files = read_files(spark, folder, "csv")
    is_large = col("length") > min(
        MAX_WHOLE_FILE_BYTES, max_record_bytes or MAX_WHOLE_FILE_BYTES
    )
    small_files = files.filter(~is_large).selectExpr(
        "file_name", "string(content) AS csv_text"
    )
    parsed = parse_extracts(small_files, ["file_name"], schema).withColumn(
        FRAGMENT_NO_COL, expr("0L")
    )
    large_files = files.filter(is_large).drop("content")
    return (
        parsed.unionByName(
            _scan_in_splits(large_files, folder, schema, max_record_bytes)
        )
        if large_files.count()
        else parsed
    )


def parse_extracts(
    files: DataFrame, keys: Sequence[str], schema: Mapping[str, str]
) -> DataFrame:
    """Parse each ``csv_text`` into one row per data record: the ``keys``, ``record_no``, `STATUS_COL` and typed columns.

    A record that is ``too_long`` or has a ``bad_number`` keeps its raw text in `REJECTED_TEXT_COL` and
    has null values. A file that is ``empty`` or has a ``bad_header`` produces one such row, numbered 0.
    """
    _validate_schema(schema, keys)
    documents = (
        files.select(
            *keys,
            csv_text.records(csv_text.strip_bom(col("csv_text"))).alias("records"),
        )
        .withColumn("facts", _get_header_error(get("records", 0), schema))
        .withColumn("records", expr("nvl2(facts, slice(records, 1, 1), records)"))
    )
    records = explode_records(documents, keys).filter("row_no > 0 OR facts IS NOT NULL")
    return _cast_records(records, keys, schema)


def get_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(col(STATUS_COL) == OK).drop(
        STATUS_COL, REJECTED_TEXT_COL, FRAGMENT_NO_COL
    )


def get_rejected_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the quarantined files and records with their source, ``reason``, ``text`` and any ``fragment_no``."""
    rejected = records.filter(col(STATUS_COL) != OK)
    fragment_no = (
        [f"{FRAGMENT_NO_COL} AS fragment_no"]
        if FRAGMENT_NO_COL in records.columns
        else []
    )
    return rejected.selectExpr(
        *keys,
        "record_no",
        f"{STATUS_COL} AS reason",
        f"{REJECTED_TEXT_COL} AS text",
        *fragment_no,
    )


def _scan_in_splits(
    files: DataFrame, folder: str, schema: Mapping[str, str], max_bytes: int | None
) -> DataFrame:
    records = stage(
        read_records(files, folder, max_record_bytes=max_bytes)
    ).withColumnRenamed("fragment_no", FRAGMENT_NO_COL)
    header_keys = files.selectExpr("file_name", "0L AS row_no")
    headers = header_keys.join(
        records.filter("row_no = 0"), ["file_name", "row_no"], "left"
    ).fillna(0, [FRAGMENT_NO_COL])
    header_error = when(col(FRAGMENT_NO_COL) > 0, "bad_header").otherwise(
        _get_header_error(col("record"), schema)
    )
    headers = stage(headers.withColumn("facts", header_error))
    valid_files = headers.filter("facts IS NULL").select("file_name", "facts")
    data_records = lookup_join(
        records.filter("row_no > 0"),
        valid_files,
        ["file_name"],
        struct(block_index("row_no"), FRAGMENT_NO_COL),
    )
    return _cast_records(
        data_records.unionByName(headers.filter("facts IS NOT NULL")),
        ["file_name", FRAGMENT_NO_COL],
        schema,
    )


def _validate_schema(schema: Mapping[str, str], keys: Sequence[str]) -> None:
    for name, dtype in schema.items():
        if dtype not in _PARSERS_BY_TYPE:
            raise ValueError(
                f"Expected the type of {name} to be one of {', '.join(_PARSERS_BY_TYPE)}, not {dtype!r}."
            )
        if name.lower() in (
            *keys,
            "record_no",
            STATUS_COL,
            REJECTED_TEXT_COL,
            FRAGMENT_NO_COL,
        ):
            raise ValueError(
                f"The column name {name} is needed to say where a record came from."
            )


def _get_header_error(header: Column, schema: Mapping[str, str]) -> Column:
    return when(header.isNull(), "empty").when(
        csv_text.fields(header) != lit(list(schema)), "bad_header"
    )


def _cast_records(
    records: DataFrame, keys: Sequence[str], schema: Mapping[str, str]
) -> DataFrame:
    cells = {name: get("cells", i) for i, name in enumerate(schema)}
    typed_values = struct(
        *(
            _PARSERS_BY_TYPE[dtype](cells[name]).alias(name)
            for name, dtype in schema.items()
        )
    )
    parsed = records.withColumn("cells", csv_text.fields(col("record"))).withColumn(
        "values", typed_values
    )
    status = (
        when(col("facts").isNotNull(), col("facts"))
        .when(
            col(FRAGMENT_NO_COL) > 0 if FRAGMENT_NO_COL in keys else lit(False),
            "oversized",
        )
        .when(size("cells") > len(schema), "too_long")
    )
    for name, dtype in schema.items():
        if dtype != "string":
            status = status.when(
                col("values")[name].isNull() & present(cells[name]).isNotNull(),
                "bad_number",
            )
    validated = parsed.withColumn(STATUS_COL, status.otherwise(OK)).selectExpr(
        *keys,
        "row_no AS record_no",
        STATUS_COL,
        f"if({STATUS_COL} = '{OK}', `values`, NULL) AS `values`",
        f"if({STATUS_COL} = '{OK}', NULL, record) AS {REJECTED_TEXT_COL}",
    )
    return validated.select(
        *keys, "record_no", STATUS_COL, "values.*", REJECTED_TEXT_COL
    )
