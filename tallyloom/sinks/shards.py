"""Export a table of any size as shards whose file names sort in row order, and read them back.

An export is committed through a `Store`, so a reader sees the shards of exactly one run. Shards from
earlier runs are retained for in-flight readers; `Store.superseded` lists their folders for cleanup.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    get,
    lit,
    spark_partition_id,
    struct,
    substring,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from tallyloom.folders import HadoopPath, literal_path
from tallyloom.functions.aggregates import row_count
from tallyloom.functions.cells import filled
from tallyloom.functions.columns import column, columns_of_type, replace_nan_with_null
from tallyloom.functions.labels import JSON_TIMESTAMP_OPTIONS, preview_text
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.windows import (
    with_global_windows,
    position,
    running_sum,
    with_range_partition,
)
from tallyloom.session import run_in_parallel, ship_package, get_parallelism
from tallyloom.sinks import xlsx
from tallyloom.sinks.files import write_files
from tallyloom.sinks.store import Store
from tallyloom.sinks.workbooks import MAX_DATA_ROWS, header_xml, typed_row_xml
from tallyloom.sources.files import read_files
from tallyloom.sources.workbooks import stream_sheet_rows
from tallyloom.staging import staging_scope

FORMATS = ("csv", "parquet", "xlsx")
DATA_TAB = "Data"

# Spark pads task numbers to five digits and per-task file numbers to three, so more would not sort by name.
MAX_SHARDS = 100_000
MAX_FULL_SHARDS_PER_TASK = 100

# Standard, lossless CSV: quotes escaped by doubling, no whitespace trimming, multiline quoted fields.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    **JSON_TIMESTAMP_OPTIONS,
}


@staging_scope()
def export_table(
    frame: DataFrame,
    order: str,
    folder: str,
    file_format: str = "csv",
    keep_order: bool = True,
    n_shards: int | None = None,
    max_rows: int = MAX_DATA_ROWS,
) -> Store:
    """Write all rows, sorted ascending by ``order``, as CSV, Parquet or workbook shards.

    The sort column is written unless ``keep_order`` is false. ``n_shards`` defaults to one shard per
    task slot; a shard that would exceed ``max_rows`` data rows is split into several. For CSV and
    Parquet, the ``offsets`` dataset records how many rows precede each shard.
    """
    writers = {
        "csv": _write_csv,
        "parquet": _write_parquet,
        "xlsx": _write_workbook_shards,
    }
    if file_format not in writers:
        raise ValueError(f"Expected one of {', '.join(FORMATS)}, not {file_format!r}.")
    spark, n_rows = frame.sparkSession, frame.count()
    n_ranges = max(
        n_shards or get_parallelism(spark),
        math.ceil(n_rows / (MAX_FULL_SHARDS_PER_TASK * max_rows)),
    )
    if n_ranges > MAX_SHARDS:
        raise ValueError(
            f"More than {MAX_SHARDS} ranges would not sort by name; ask for fewer or larger shards."
        )
    row_structs = replace_nan_with_null(frame).select(
        column(order).alias("place"), struct("*").alias("row")
    )
    ranged = with_range_partition(row_structs, col("place"), n_ranges, n_rows)
    rows = (
        ranged.repartitionById(n_ranges, "_range")
        .sortWithinPartitions("place")
        .select("row.*")
    )
    rows = rows if keep_order else rows.drop(order)
    store = Store(spark, folder).cleared()
    compute_offsets = partial(_compute_shard_offsets, ranged, max_rows)
    run_in_parallel(
        spark,
        [
            lambda: store.write_files(
                "shards", partial(writers[file_format], rows, max_rows)
            ),
            lambda: store.write(
                {} if file_format == "xlsx" else {"offsets": compute_offsets}
            ),
        ],
    )
    return store.commit(format=file_format, schema=rows.schema.jsonValue())


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest export, adding each row's position.

    CSV and Parquet exports get ``pos``, the row number across all shards in file name order.
    Workbook exports get ``shard_no`` and ``sheet_row``.
    """
    store = Store(spark, folder)
    (shards_path,), schema = store.paths("shards"), StructType.fromJson(
        store.facts["schema"]
    )
    if store.facts["format"] == "xlsx":
        return _read_workbook_shards(spark, shards_path, schema)
    rows = _scan(spark, shards_path, schema, store.facts["format"])
    offsets = store.read("offsets").selectExpr(
        "struct(task_no, file_no) AS _shard", "offset AS _offset"
    )
    with_offsets = lookup_join(rows, offsets, ["_shard"], col("_index"))
    return with_offsets.selectExpr(
        "* EXCEPT (_shard, _offset, _index)", "_offset + _index + 1 AS pos"
    )


def _compute_shard_offsets(ranged: DataFrame, max_rows: int) -> DataFrame:
    """Return each shard's row offset, keyed by the task and file numbers in its name. Reads only the sort column."""
    range_counts = with_global_windows(
        ranged.groupBy("_range").agg(row_count()),
        ["_range"],
        so_far=running_sum("n_rows"),
    )
    files = range_counts.selectExpr(
        "*", f"explode(sequence(0, int((n_rows - 1) div {max_rows}))) AS file_no"
    )
    return files.selectExpr(
        "_range AS task_no",
        "file_no",
        f"so_far - n_rows + file_no * {max_rows}L AS offset",
    )


def _write_csv(rows: DataFrame, max_rows: int, folder: str) -> None:
    string_columns = {
        name: filled(column(name)) for name in columns_of_type(rows, StringType)
    }
    if len(rows.columns) == 1:
        # A null in a single-column table would be a blank line, which is not a record, so write empty quotes.
        string_columns = {name: preview_text(column(name)) for name in rows.columns}
    rows.withColumns(string_columns).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=max_rows
    ).csv(folder)


def _write_parquet(rows: DataFrame, max_rows: int, folder: str) -> None:
    rows.write.options(maxRecordsPerFile=max_rows).parquet(folder)


def _write_workbook_shards(rows: DataFrame, max_rows: int, folder: str) -> None:
    header = rows.sparkSession.range(1).select(header_xml(rows.columns)).first()[0]
    xml_rows = rows.select(
        spark_partition_id().alias("partition"),
        typed_row_xml(rows, rows.columns).alias("xml"),
    )
    write_files(xml_rows, folder, partial(xlsx.pack_shards, DATA_TAB, header, max_rows))


def _scan(
    spark: SparkSession, folder: str, schema: StructType, file_format: str
) -> DataFrame:
    """Read the shards, adding ``_shard`` (task and file number) and ``_index`` (row index within the shard)."""
    ship_package()
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .format(file_format)
        .load(literal_path(folder))
    )
    file_name = col("_metadata.file_name")
    csv_row_index = arrow_udf(_index_in_run, "long").asNondeterministic()(
        xxhash64(file_name)
    )
    row_index = csv_row_index if file_format == "csv" else col("_metadata.row_index")
    task_no = substring(file_name, len("part-") + 1, 5)
    file_no = substring(substring_index(file_name, "-c", -1), 1, 3)
    shard_key = struct(
        task_no.cast("int").alias("task_no"), file_no.cast("int").alias("file_no")
    )
    return df.withColumns({"_shard": shard_key, "_index": row_index})


def _index_in_run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each row's index within its run of equal values. Relies on one task reading a whole CSV shard in order."""
    previous_value, run_length = None, 0
    for batch in batches:
        values = batch.to_numpy()
        positions = np.arange(len(batch))
        is_run_start = np.append(
            values[:1] != previous_value, values[1:] != values[:-1]
        )
        indexes = positions - np.maximum.accumulate(
            np.where(is_run_start, positions, -run_length)
        )
        if len(batch):
            previous_value = values[-1]
            run_length = indexes[-1] + 1
        yield pa.array(indexes)


def _read_workbook_shards(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    files = read_files(spark, folder, "xlsx").select(
        "file_name", lit(HadoopPath(spark, folder).uri).alias("folder")
    )
    shard_ids = with_global_windows(
        files.select("file_name"), ["file_name"], table_id=position()
    )
    rows = stream_sheet_rows(
        lookup_join(files, shard_ids, ["file_name"], col("file_name"))
    )
    is_data_row = "if(row_no = 0 AND n_rows IS NULL, raise_error('Shard ' || table_id || ' is damaged.'), row_no > 0)"
    return rows.filter(is_data_row).select(
        *(
            get("cells", i).cast(field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        ),
        expr("int(table_id) AS shard_no"),
        expr("int(row_no + 1) AS sheet_row"),
    )
