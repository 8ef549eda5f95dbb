"""Read workbooks in parallel from a binary column or from files.

A workbook is a single compressed stream and is not splittable, but the format limits a worksheet to
1,048,576 rows, which bounds the rows a task processes per table.
"""

import io
from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import batched, islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, expr, transform, when

from tallyloom.folders import arrow_location
from tallyloom.functions import csv_text
from tallyloom.functions.display import format_cell
from tallyloom.operators.table_sets import BLOCK_ROWS, OK, TableSet, resize_cells
from tallyloom.session import ship_package
from tallyloom.sources import xlsx
from tallyloom.sources.files import read_files
from tallyloom.staging import stage

UNREADABLE = "unreadable"

# Output columns for each cell's attributes, in `xlsx.Cell` order.
CELL_ATTRIBUTES = ("cells", "kinds", "formats")

# A worksheet whose rows exceed this buffer size is read twice: once to validate it and once to emit the rows.
MAX_HELD_BYTES = 64 << 20

_READ_BUFFER_BYTES = 1 << 20


def sheet_rows(
    workbooks: DataFrame, n_aspects: int = 1, tab: str | None = None
) -> DataFrame:
    """Read one worksheet per ``table_id`` and ``content`` as ``row_no`` and the first ``n_aspects`` `CELL_ATTRIBUTES`.

    Reads the worksheet named ``tab``, or the first by default. Row 0 is the header. It is padded to the
    table width and carries ``n_rows``, which is null if the file is not a valid workbook or lacks the sheet.
    Empty rows before the last value are included, with no cells. When ``formats`` are read, dates
    remain serial numbers for their number formats to render.
    """
    ship_package()
    read = partial(_read_workbooks, n_aspects, tab)
    return workbooks.select("table_id", "content").mapInArrow(
        read, _build_row_schema(workbooks, n_aspects)
    )


def read_stored_sheet_rows(
    files: DataFrame, n_aspects: int = 1, tab: str | None = None
) -> DataFrame:
    """Like `sheet_rows`, but read each ``table_id`` from ``file_name`` in ``folder`` (a `Folder.uri`).

    Missing files yield no rows. Tasks open files by name, which avoids listing folders and shuffling content.
    """
    ship_package()
    read = partial(_read_stored_workbooks, n_aspects, tab)
    return files.select("table_id", "folder", "file_name").mapInArrow(
        read, _build_row_schema(files, n_aspects)
    )


def stream_sheet_rows(files: DataFrame) -> DataFrame:
    """Like `read_stored_sheet_rows`, but stream each first worksheet in one pass, buffering neither the file nor all rows.

    Rows may be emitted before the row 0 that flags a corrupt or missing file, so callers must fail in that case.
    """
    ship_package()
    return files.select("table_id", "folder", "file_name").mapInArrow(
        _stream_workbooks, _build_row_schema(files, 1)
    )


def read_formatted_rows(workbooks: DataFrame) -> DataFrame:
    """Like `sheet_rows`, but format ``cells`` as a spreadsheet displays them."""
    formatted = transform(
        arrays_zip(*CELL_ATTRIBUTES),
        lambda cell: format_cell(cell["cells"], cell["kinds"], cell["formats"]),
    )
    return sheet_rows(workbooks, len(CELL_ATTRIBUTES)).select(
        "table_id", "row_no", "n_rows", formatted.alias("cells")
    )


def parse_workbooks(workbooks: DataFrame, as_displayed: bool = False) -> DataFrame:
    """Parse workbooks into the row schema expected by `csv_documents.stage_table_set`."""
    rows = read_formatted_rows(workbooks) if as_displayed else sheet_rows(workbooks)
    metadata_expr = f"""struct(
        nvl2(n_rows, '{OK}', '{UNREADABLE}') AS status, nvl2(n_rows, cells, NULL) AS headings, n_rows
    )"""
    return rows.selectExpr(
        "table_id", "row_no", "cells", f"if(row_no = 0, {metadata_expr}, NULL) AS facts"
    )


def extract_workbook_cells(workbooks: DataFrame) -> DataFrame:
    """Return one row per non-empty cell with its position and ``kind``, or one row at (0, 0) per unreadable file."""
    exploded = sheet_rows(workbooks, 2).selectExpr(
        "table_id",
        "row_no",
        "row_no = 0 AND n_rows IS NULL AS failed",
        "posexplode_outer(arrays_zip(cells, kinds))",
    )
    return exploded.filter("failed OR col.cells IS NOT NULL").selectExpr(
        "table_id",
        "if(failed, 0, row_no + 1) AS row_no",
        "if(failed, 0, pos + 1) AS col_pos",
        f"if(failed, '{UNREADABLE}', col.kinds) AS kind",
        "col.cells AS cell",
    )


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Apply `extract_workbook_cells` to a folder's .xlsx files, keyed by ``file_name``."""
    workbooks = read_files(spark, folder, "xlsx").withColumnRenamed(
        "file_name", "table_id"
    )
    return extract_workbook_cells(workbooks).withColumnRenamed("table_id", "file_name")


def render_csv_lines(workbooks: DataFrame) -> DataFrame:
    """Render each workbook as ``line_no`` and ``csv_line`` rows, formatting cells as a spreadsheet displays them.

    An unreadable file yields a single row with that ``status`` and a null ``csv_line``.
    """
    rows = stage(read_formatted_rows(workbooks))
    tables = rows.filter("row_no = 0").selectExpr(
        "table_id", "size(cells) AS width", "n_rows IS NOT NULL AS is_intact"
    )
    return (
        TableSet(tables, rows)
        .rows_with(tables)
        .select(
            "table_id",
            expr(f"if(is_intact, '{OK}', '{UNREADABLE}') AS status"),
            expr("if(is_intact, row_no + 1, 0) AS line_no"),
            when(col("is_intact"), csv_text.to_csv_record(resize_cells("width"))).alias(
                "csv_line"
            ),
        )
    )


def _build_row_schema(workbooks: DataFrame, n_aspects: int) -> str:
    attribute_fields = ", ".join(
        f"{name} array<string>" for name in CELL_ATTRIBUTES[:n_aspects]
    )
    return f"table_id {dict(workbooks.dtypes)['table_id']}, row_no long, n_rows long, {attribute_fields}"


def _read_workbooks(
    n_aspects: int, tab: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for table_id, content in zip(batch["table_id"], batch["content"]):
            yield from _read_validated_rows(table_id, content.as_py(), n_aspects, tab)


def _read_stored_workbooks(
    n_aspects: int, tab: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table_id, filesystem, path in _resolve_file_paths(batches):
        try:
            with filesystem.open_input_file(path) as file:
                content = file.read()
        except FileNotFoundError:
            continue
        yield from _read_validated_rows(table_id, content, n_aspects, tab)


def _stream_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table_id, filesystem, path in _resolve_file_paths(batches):
        try:
            with io.BufferedReader(
                filesystem.open_input_file(path), _READ_BUFFER_BYTES
            ) as file:
                yield from _iter_record_batches(table_id, xlsx.Worksheet(file), 1)
        except xlsx.CORRUPT_FILE_ERRORS:
            yield _to_record_batch(table_id, [_build_row(0, [], 1)])


def _resolve_file_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, FileSystem, str]]:
    resolve_uri = cache(arrow_location)
    for batch in batches:
        for table_id, uri, name in zip(
            batch["table_id"],
            batch["folder"].to_pylist(),
            batch["file_name"].to_pylist(),
        ):
            filesystem, folder = resolve_uri(uri)
            yield table_id, filesystem, f"{folder}/{name}"


def _read_validated_rows(
    table_id: pa.Scalar, content: bytes, n_aspects: int, tab: str | None
) -> Iterator[pa.RecordBatch]:
    """Buffer a workbook's rows as compact Arrow batches and yield them only after the whole file is validated."""
    buffered, n_bytes = [], 0
    try:
        sheet = xlsx.Worksheet(
            content, tab, dates_as_numbers="formats" in CELL_ATTRIBUTES[:n_aspects]
        )
        for batch in _iter_record_batches(table_id, sheet, n_aspects):
            n_bytes += batch.get_total_buffer_size()
            if n_bytes <= MAX_HELD_BYTES:
                buffered.append(batch)
    except xlsx.CORRUPT_FILE_ERRORS:
        yield _to_record_batch(table_id, [_build_row(0, [], n_aspects)])
        return
    yield from buffered
    if n_bytes > MAX_HELD_BYTES:
        yield from islice(
            _iter_record_batches(table_id, sheet, n_aspects), len(buffered), None
        )


def _iter_record_batches(
    table_id: pa.Scalar, sheet: xlsx.Worksheet, n_aspects: int
) -> Iterator[pa.RecordBatch]:
    return (
        _to_record_batch(table_id, rows)
        for rows in batched(_iter_table_rows(sheet, n_aspects), BLOCK_ROWS)
    )


def _iter_table_rows(sheet: xlsx.Worksheet, n_aspects: int) -> Iterator[tuple]:
    header, width, n_rows = [], 0, 0
    for sheet_row_no, cells in sheet:
        width = max(width, len(cells))
        if sheet_row_no == 1:
            header = cells
            continue
        for empty_row_no in range(n_rows + 1, sheet_row_no - 1):
            yield _build_row(empty_row_no, [], n_aspects)
        n_rows = sheet_row_no - 1
        yield _build_row(n_rows, cells, n_aspects)
    yield _build_row(
        0, header + [xlsx.EMPTY_CELL] * (width - len(header)), n_aspects, n_rows
    )


def _build_row(
    row_no: int, cells: list[xlsx.Cell], n_aspects: int, n_rows: int | None = None
) -> tuple:
    return row_no, n_rows, *([cell[i] for cell in cells] for i in range(n_aspects))


def _to_record_batch(table_id: pa.Scalar, rows: Sequence[tuple]) -> pa.RecordBatch:
    row_nos, row_counts, *attributes = zip(*rows)
    return pa.record_batch(
        {
            "table_id": pa.repeat(table_id, len(rows)),
            "row_no": pa.array(row_nos, pa.int64()),
            "n_rows": pa.array(row_counts, pa.int64()),
            **{
                name: pa.array(values, pa.list_(pa.string()))
                for name, values in zip(CELL_ATTRIBUTES, attributes)
            },
        }
    )
