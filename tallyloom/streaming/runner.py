"""Helpers for running a streaming query that writes to a `Store`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.sinks.store import Store
from tallyloom.staging import staging_scope


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files, including subfolders, as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def run_stream(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, Store], object],
    every: str | None,
    output_mode: str = "append",
) -> Store:
    """Call ``write_batch`` on each micro-batch and commit its writes together with the batch ID.

    If ``every`` is None, process the available data and return. With a trigger interval such as
    ``"5 minutes"``, run until stopped. The checkpoint is kept inside the store, so calling this again
    resumes the query. Replaying an already committed batch is idempotent.
    """
    store = Store(stream_df.sparkSession, folder)

    @staging_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # In complete mode a replayed batch must rerun to restore Spark's state; rewriting its output is idempotent.
        if output_mode == "complete" or batch_id > store.facts.get("batch_id", -1):
            write_batch(batch_df, store)
            store.commit(batch_id=batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.folder}/_checkpoint"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.foreachBatch(process_batch).trigger(**trigger).start().awaitTermination()
    return store
