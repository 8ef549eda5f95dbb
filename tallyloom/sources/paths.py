"""Load a table from a path: a CSV file, a folder of CSV files sharing a header, or a workbook."""

from collections.abc import Sequence
from itertools import chain, count
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyloom.folders import HadoopPath
from tallyloom.functions import csv_text
from tallyloom.functions.columns import column, quoted
from tallyloom.operators import strict
from tallyloom.operators.table_sets import alias_table_id
from tallyloom.sources.csv_files import read_records
from tallyloom.sources.files import read_files
from tallyloom.sources.workbooks import sheet_rows
from tallyloom.staging import stage

SOURCE_ROW_COL = "source_row"


class UnsupportedFormatError(ValueError):
    """Raised when the file extension is not a supported format."""


class UnreadableSourceError(ValueError):
    """Raised when a file is corrupt or its content does not match its extension."""


def load_table(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Load a table like `load_text_table`, converting missing values to null and inferring column types.

    CSV dates remain strings. Workbook columns of date cells are cast to ``timestamp_ntz``.
    """
    rows = stage(_rows(spark, path, separator))
    table = _build_text_table(rows, path)
    if table.isEmpty():
        return table
    date_cols = (
        [table.columns[col_pos] for col_pos in _find_date_column_positions(rows)]
        if "kinds" in rows.columns
        else []
    )
    return strict.typed(table, SOURCE_ROW_COL).withColumns(
        {name: column(name).cast("timestamp_ntz") for name in date_cols}
    )


def load_text_table(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Load all cells as strings, with `SOURCE_ROW_COL` as sort key. The extension (case-insensitive) selects the reader."""
    return _build_text_table(stage(_rows(spark, path, separator)), path)


def _rows(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read the source's rows as ``file_name``, ``row_no``, ``cells`` and ``is_sound``. The header is row 0."""
    source = HadoopPath(spark, path)
    extension = PurePosixPath(path).suffix.lower()
    if not source.exists():
        raise FileNotFoundError(f"No such source: {path}")
    if source.is_folder() or extension == ".csv":
        return _read_csv_rows(spark, path, separator)
    if extension == ".xlsx":
        workbook = sheet_rows(
            read_files(spark, path, "xlsx").withColumnRenamed("file_name", "table_id"),
            n_aspects=2,
        )
        return alias_table_id("file_name", workbook).withColumn(
            "is_sound", expr("row_no > 0 OR n_rows IS NOT NULL")
        )
    raise UnsupportedFormatError(f"Expected a .csv or .xlsx file, not {path}")


def _build_text_table(rows: DataFrame, path: str) -> DataFrame:
    headers = [
        row.cells
        for row in rows.filter("row_no = 0").select("cells").distinct().take(2)
    ]
    if len(headers) != 1:
        raise UnreadableSourceError(f"Expected exactly one header in {path}")
    if (
        bad_row := rows.filter(f"NOT is_sound OR size(cells) > {len(headers[0])}")
        .select("file_name", "row_no")
        .first()
    ):
        raise UnreadableSourceError(
            f"{bad_row.file_name} is damaged or wider than its header near row {bad_row.row_no}."
        )
    columns = (
        f"nullif(get(cells, {i}), '') AS {quoted(name)}"
        for i, name in enumerate(_make_unique_column_names(headers[0]))
    )
    return rows.filter("row_no > 0").selectExpr(
        f"struct(file_name, row_no) AS {SOURCE_ROW_COL}", *columns
    )


def _find_date_column_positions(rows: DataFrame) -> list[int]:
    kinds = (
        rows.filter("row_no > 0")
        .selectExpr("posexplode(kinds) AS (col_no, kind)")
        .filter("kind != 'error'")
    )
    date_flags = kinds.groupBy("col_no").agg(
        expr("every(kind = 'date') AS holds_dates")
    )
    return [row.col_no + 1 for row in date_flags.filter("holds_dates").collect()]


def _read_csv_rows(spark: SparkSession, path: str, separator: str) -> DataFrame:
    files = read_files(spark, path, "csv")
    if files.isEmpty():
        raise FileNotFoundError(f"No CSV file in {path}")
    record = col("record")
    return read_records(files, path, separator).select(
        "file_name",
        "row_no",
        csv_text.fields(record, separator).alias("cells"),
        (
            expr("is_utf8 AND fragment_no = 0")
            & ~csv_text.ends_inside_quotes(record, separator)
        ).alias("is_sound"),
    )


def _make_unique_column_names(headings: Sequence[str | None]) -> list[str]:
    """Make names unique ignoring case, as Spark requires: ``Unnamed: 3`` if empty, ``Revenue.1`` if duplicated."""
    names, seen = [], {SOURCE_ROW_COL}
    for i, heading in enumerate(headings):
        base_name = heading or f"Unnamed: {i}"
        name = next(
            name
            for name in chain([base_name], (f"{base_name}.{n}" for n in count(1)))
            if name.lower() not in seen
        )
        names.append(name)
        seen.add(name.lower())
    return names
