"""Incrementally maintain a table from CSV deliveries, each of which replaces the file of the same name.

A delivery has ``drop_id``, ``file_name``, ``delivered_at`` and ``csv_text``. Stored rows are tagged
with their delivery, and the table consists of the rows from each file's latest delivery. Replacing a
file therefore only appends its new rows, without rewriting existing data; `compact` removes superseded rows.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, regexp_replace, struct, zeroifnull

from tallyloom.functions.aggregates import row_count, sum_columns
from tallyloom.functions.columns import column, numeric_columns
from tallyloom.functions.labels import sanitize_file_stem
from tallyloom.operators.windows import with_global_windows, position
from tallyloom.session import get_parallelism
from tallyloom.sinks.files import write_files
from tallyloom.sinks.store import KeyedRows, Store, Upsert
from tallyloom.sources.extracts import (
    get_valid_records,
    parse_extracts,
    get_rejected_records,
)
from tallyloom.staging import stage, staging_scope

_DELIVERY_KEYS = ["drop_id", "file_name"]


def get_latest_deliveries(log_df: DataFrame) -> DataFrame:
    """Return the latest delivery and the log entry count per ``file_name``. Ties are broken by highest ``drop_id``."""
    return (
        log_df.groupBy("file_name")
        .agg(
            F.max(struct("delivered_at", "drop_id")).alias("latest"),
            row_count("n_deliveries"),
        )
        .select("file_name", "latest.drop_id", "latest.delivered_at", "n_deliveries")
    )


@staging_scope()
def land_current(deliveries: DataFrame, folder: str) -> None:
    """Write each file's latest delivery, unchanged, to a new folder that a report can use as its source.

    Delivered names are arbitrary, so each output file is named with the name's rank and sanitized stem.
    This preserves the sort order of the delivered names.
    """
    ranked_df = with_global_windows(
        get_latest_deliveries(deliveries), ["file_name"], rank=position()
    )
    stem = sanitize_file_stem(regexp_replace("file_name", r"(?i)\.csv\z", ""))
    file_names_df = ranked_df.select(
        "drop_id", format_string("%012d-%s.csv", "rank", stem).alias("file_name")
    )
    contents_df = deliveries.dropDuplicates(["drop_id"]).selectExpr(
        "drop_id", "csv_text AS content"
    )
    write_files(
        contents_df.join(file_names_df, "drop_id").repartition(
            get_parallelism(deliveries.sparkSession), "drop_id"
        ),
        folder,
    )


@staging_scope()
def reload(deliveries: DataFrame, schema: Mapping[str, str], folder: str) -> Store:
    """Apply a batch of deliveries to the stored table. The result is independent of ordering, duplicates and batching."""
    store = Store(deliveries.sparkSession, folder)
    apply_deliveries(store, deliveries, schema)
    return store.commit()


def apply_deliveries(
    store: Store,
    deliveries: DataFrame,
    schema: Mapping[str, str],
    transform: Callable[[DataFrame], DataFrame | KeyedRows] = lambda df: df,
) -> DataFrame:
    """Write the deliveries that supersede those in the store. The caller is responsible for committing.

    Duplicate deliveries are ignored, and stale ones are logged but never parsed. ``transform`` may
    aggregate the valid records before they are stored. Rejected records go to ``quarantine``.
    Only the incoming ids and file names are looked up. Returns the ``drop_id`` of each delivery that
    became current (``sign`` 1) or was superseded (``sign`` -1).
    """
    new_df = stage(
        store.unseen(
            "log",
            deliveries.select(*_DELIVERY_KEYS, "delivered_at").distinct(),
            "drop_id",
        )
    )
    existing_df = stage(store.matching("current", new_df, "file_name"))
    latest_df = get_latest_deliveries(new_df.unionByName(existing_df)).drop(
        "n_deliveries"
    )
    updates_df = stage(
        latest_df.join(existing_df, ["file_name", "drop_id"], "left_anti")
    )
    superseded_df = existing_df.join(updates_df, "file_name", "left_semi").select(
        "drop_id"
    )
    contents_df = deliveries.dropDuplicates(["drop_id"]).join(
        updates_df, "drop_id", "left_semi"
    )
    records_df = stage(parse_extracts(contents_df, _DELIVERY_KEYS, schema))
    rows = transform(get_valid_records(records_df))
    quarantine_df = get_rejected_records(records_df, _DELIVERY_KEYS)
    store.write(
        append={
            "log": KeyedRows(new_df, ["drop_id"]),
            "superseded": superseded_df,
            "rows": rows,
            "quarantine": quarantine_df,
        },
        upsert={"current": Upsert(updates_df, ["file_name"])},
    )
    return updates_df.selectExpr("drop_id", "1 AS sign").union(
        superseded_df.selectExpr("drop_id", "-1")
    )


def read_current_files(store: Store) -> DataFrame:
    return get_latest_deliveries(store.read("log"))


def read_current_rows(store: Store) -> DataFrame:
    """Return the stored rows from each file's latest delivery."""
    return store.read("rows").join(store.read("superseded"), "drop_id", "left_anti")


def compute_file_totals(store: Store) -> DataFrame:
    """Return each file's latest delivery with its stored row count (``n_rows``) and the sum of every numeric column."""
    rows_df = store.read("rows")
    files_df = read_current_files(store)
    measures = numeric_columns(rows_df.drop("drop_id", "record_no"))
    totals_df = rows_df.groupBy("drop_id").agg(row_count(), *sum_columns(*measures))
    metric_cols = (
        zeroifnull(column(name)).alias(name) for name in ["n_rows", *measures]
    )
    return files_df.join(totals_df, "drop_id", "left").select(
        *files_df.columns, *metric_cols
    )


def compact(store: Store) -> Store:
    """Rewrite the stored rows, dropping those from superseded deliveries."""
    empty_df = store.read("superseded").limit(0)
    return store.write(
        {"rows": read_current_rows(store).orderBy("drop_id"), "superseded": empty_df}
    ).commit()
