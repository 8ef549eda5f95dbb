"""Ingest a folder of CSV extracts into a typed table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from tallyloom.session import get_parallelism
from tallyloom.sinks.files import write_files
from tallyloom.sinks.store import Store
from tallyloom.sources.extracts import (
    get_valid_records,
    get_rejected_records,
    scan_extracts,
)
from tallyloom.staging import stage, staging_scope


@staging_scope()
def ingest_extracts(
    spark: SparkSession,
    source: str,
    schema: Mapping[str, str],
    folder: str,
    max_record_bytes: int | None = None,
) -> Store:
    """Publish the ``records`` that match ``schema``, and ``quarantine`` the rest with their file name, reason and raw text."""
    records_df = stage(scan_extracts(spark, source, schema, max_record_bytes))
    datasets = {
        "records": get_valid_records(records_df),
        "quarantine": get_rejected_records(records_df, ["file_name"]),
    }
    return Store(spark, folder).write(datasets).commit()


def restore_fragments(quarantine_df: DataFrame, folder: str) -> None:
    """Reassemble each fragmented quarantine record into the file ``<file_name>.<record_no>`` for repair.

    Fragments are streamed to the file, so there is no limit on record size.
    """
    file_name = concat_ws(".", "file_name", "record_no").alias("file_name")
    fragments_df = quarantine_df.filter("fragment_no > 0").select(
        file_name, "fragment_no", col("text").alias("content")
    )
    partitioned_df = fragments_df.repartition(
        get_parallelism(quarantine_df.sparkSession), "file_name"
    )
    write_files(partitioned_df.sortWithinPartitions("file_name", "fragment_no"), folder)
