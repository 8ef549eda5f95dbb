"""Jobs that maintain stored tables of per-period aggregates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit

from tallyloom.functions.aggregates import mean, merge_summary_stats, sum_columns
from tallyloom.functions.cadence import Cadence
from tallyloom.functions.columns import column
from tallyloom.operators.periods import (
    aggregate_by_period_and_key,
    compute_period_stats,
)
from tallyloom.sinks.store import KeyedRows, Store, Upsert
from tallyloom.staging import stage, staging_scope


@dataclass(frozen=True)
class PeriodTotalsSpec:
    """Definition of a totals table: ``measure`` aggregated by ``key`` and by the ``cadence`` period of ``time``."""

    time: str
    key: str
    measure: str
    cadence: Cadence


def publish_periods(
    df: DataFrame, time_col: str, measures: Sequence[str], cadence: Cadence, folder: str
) -> Store:
    """Publish per-period statistics as ``periods``. A rerun overwrites them, avoiding duplicates and including late-arriving rows."""
    return (
        Store(df.sparkSession, folder)
        .write({"periods": compute_period_stats(df, time_col, measures, cadence)})
        .commit()
    )


@staging_scope()
def merge_new_rows(
    source: DataFrame, row_id: str, arrival: str, spec: PeriodTotalsSpec, folder: str
) -> Store:
    """Incrementally merge the unprocessed rows of ``source`` into the stored ``totals``.

    Rows are deduplicated against earlier runs by ``row_id``, so runs may overlap or be repeated, and
    late-arriving rows are always counted. ``merged_through`` in the store's ``facts`` is the high-water mark
    of ``arrival``; a caller with a long history can pass only the rows since that mark minus a lookback window.
    """
    store = Store(source.sparkSession, folder)
    required_cols = map(
        column, dict.fromkeys([row_id, arrival, spec.time, spec.key, spec.measure])
    )
    new_df = stage(store.unseen("merged_ids", source.select(*required_cols), row_id))
    previous_watermark = lit(store.facts.get("merged_through")).cast(
        source.schema[arrival].dataType
    )
    n_new_rows, new_watermark = new_df.agg(
        count("*"), greatest(F.max(column(arrival)), previous_watermark).cast("string")
    ).first()
    if n_new_rows == 0 and "totals" in store:
        return store
    increments_df = aggregate_by_period_and_key(
        new_df, spec.time, spec.key, spec.measure, spec.cadence
    )
    return store.write(
        append={"merged_ids": KeyedRows(new_df.select(column(row_id)), [row_id])},
        upsert={"totals": build_totals_upsert(store, increments_df, spec.key)},
    ).commit(merged_through=new_watermark)


def build_totals_upsert(
    store: Store,
    increments_df: DataFrame,
    key: str,
    count_cols: Sequence[str] = ("n_rows",),
) -> Upsert:
    """Build the upsert that merges ``increments_df`` into ``totals``, matching on the period (led by its start ``day``) and key."""
    increments_df = stage(increments_df.selectExpr("date(period_start) AS day", "*"))
    merge_keys = ["day", "period_start", "period_end", key]
    combined_df = (
        store.matching("totals", increments_df, *merge_keys)
        .drop("mean")
        .unionByName(increments_df)
    )
    merged_df = combined_df.groupBy(*merge_keys).agg(
        *sum_columns(*count_cols), *merge_summary_stats()
    )
    return Upsert(merged_df.withColumn("mean", mean()), merge_keys)
