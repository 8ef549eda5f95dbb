"""Streaming jobs that merge each micro-batch into stored tables.

Input can arrive late or be duplicated with no time bound, so a watermark could never expire the state.
State is therefore kept in the store's tables instead of executor memory, and each batch reads and
writes only the keys it contains.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tallyloom.functions.aggregates import figures, row_count, sum_columns
from tallyloom.functions.columns import column, interval, replace_nan_with_null
from tallyloom.operators import balances, lenient, picks
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.lookups import prune_by_keys
from tallyloom.operators.periods import PERIOD_BOUNDS
from tallyloom.operators.table_sets import TableSet
from tallyloom.plans import deliveries
from tallyloom.plans.periodic import PeriodTotalsSpec, build_totals_upsert
from tallyloom.plans.requests import write_answers
from tallyloom.sinks.store import KeyedRows, Store, Upsert
from tallyloom.staging import stage
from tallyloom.streaming.runner import run_stream


def stream_period_totals(
    df: DataFrame,
    arrival_col: str,
    spec: PeriodTotalsSpec,
    grace_period: timedelta,
    folder: str,
    every: str | None = None,
) -> Store:
    """Maintain ``totals`` per period and key, counting only rows that arrive within ``grace_period`` of the period end.

    Lateness is determined by ``arrival_col``, not by a row's position in the stream. Late rows and rows
    with a null event time or key are appended to ``set_aside`` with a ``reason``.
    """
    event_time = column(spec.time)
    key = column(spec.key)
    # The window would drop rows with a null event time, so fall back to arrival time to get them into ``set_aside``.
    windowed_df = df.withColumn(
        "period", spec.cadence.period(coalesce(event_time, column(arrival_col)))
    )
    is_too_late = column(arrival_col) >= col("period.end") + interval(grace_period)
    reject_reason = (
        when(event_time.isNull(), "undated")
        .when(key.isNull(), "no_key")
        .when(is_too_late, "too_late")
    )
    is_valid = col("reason").isNull()
    count_exprs = count_if(is_valid).alias("n_rows"), count("reason").alias(
        "n_too_late"
    )

    def write_batch(batch_df: DataFrame, store: Store) -> None:
        batch_totals_df = (
            replace_nan_with_null(batch_df)
            .filter(event_time.isNotNull() & key.isNotNull())
            .groupBy("period", key)
            .agg(
                *count_exprs,
                *figures(when(is_valid, column(spec.measure).cast("double")))
            )
            .selectExpr(*PERIOD_BOUNDS, "* EXCEPT (period)")
        )
        store.write(
            append={"set_aside": batch_df.filter(~is_valid).drop("period")},
            upsert={
                "totals": build_totals_upsert(
                    store, batch_totals_df, spec.key, ["n_rows", "n_too_late"]
                )
            },
        )

    return run_stream(
        windowed_df.withColumn("reason", reject_reason), folder, write_batch, every
    )


def stream_delivery_totals(
    deliveries_df: DataFrame,
    schema: Mapping[str, str],
    key_col: str,
    measures: Sequence[str],
    folder: str,
    every: str | None = None,
) -> Store:
    """Maintain ``totals`` by key over the current delivery of each file.

    Only per-delivery subtotals are stored. Each batch adds the subtotals of new deliveries and retracts
    those of superseded ones. The arithmetic is exact, so it leaves no rounding error or empty groups.
    """
    metric_cols = ["n_files", "n_rows", *measures]

    def compute_subtotals(records_df: DataFrame) -> KeyedRows:
        grouped = records_df.filter(column(key_col).isNotNull()).groupBy(
            "drop_id", column(key_col).alias("label")
        )
        return KeyedRows(
            grouped.agg(lit(1).alias("n_files"), row_count(), *sum_columns(*measures)),
            ["drop_id"],
            ["label"],
        )

    def write_batch(batch_df: DataFrame, store: Store) -> None:
        changes_df = stage(
            deliveries.apply_deliveries(store, batch_df, schema, compute_subtotals)
        )
        subtotals_df = lookup_join(
            store.near("rows", changes_df, "drop_id"),
            changes_df,
            ["drop_id"],
            col("label"),
        )
        deltas_df = balances.to_balance_deltas(
            subtotals_df, "label", metric_cols, col("sign")
        )
        existing_df = (
            store.read("balances") if "balances" in store else deltas_df.limit(0)
        )
        store.write(
            {"balances": balances.net_balances(existing_df.union(deltas_df), "label")}
        )
        store.write(
            {
                "totals": balances.sums(
                    store.read("balances"),
                    "label",
                    [subtotals_df.schema[name] for name in metric_cols],
                )
            }
        )

    return run_stream(deliveries_df, folder, write_batch, every)


def stream_answers(log: DataFrame, folder: str, every: str | None = None) -> Store:
    """Answer each analysis request once as it arrives, ignoring duplicates however late they appear in the log."""
    return run_stream(log, folder, write_answers, every)


def stream_sheet_totals(
    changes_df: DataFrame, sheets: TableSet, folder: str, every: str | None = None
) -> Store:
    """Upsert user selections into ``picks`` and rebuild ``charts`` for sheets whose category or value selection changed.

    Each sheet is profiled once and copied into the store sorted by ID, so a batch can read it without scanning the others.
    """

    def write_batch(batch_df: DataFrame, store: Store) -> None:
        events_df = stage(
            batch_df.filter("selector IN ('category', 'value')").withColumn(
                "table_id", col("sheet_id")
            )
        )
        tables_df = _get_or_register_sheets(store, sheets, events_df)
        incoming_df = stage(picks.resolve_selections(events_df, tables_df))
        existing_df = stage(store.matching("picks", incoming_df, "table_id"))
        current_df = stage(
            picks.deduplicate_selections(existing_df.unionByName(incoming_df))
        )
        changed_df = current_df.join(
            existing_df, ["table_id", "selector", "col_pos"], "left_anti"
        )
        roles_df = stage(
            picks.apply_selections(
                tables_df.filter("n_rows > 0").join(
                    changed_df, "table_id", "left_semi"
                ),
                current_df,
            )
        )

        def build_charts() -> DataFrame:
            changed_sheets = TableSet(
                roles_df, store.near("sheet_rows", roles_df, "table_id")
            )
            return lenient.totals(
                lenient.extract_chart_inputs(
                    lenient.filter_non_blank_rows(changed_sheets, roles_df)
                ),
                "category_pos",
                "value_pos",
            )

        store.write(
            upsert={
                "picks": Upsert(current_df, ["table_id"]),
                "charts": Upsert(build_charts, ["table_id"], ["pos"]),
            }
        )

    return run_stream(changes_df, folder, write_batch, every)


def _get_or_register_sheets(
    store: Store, sheets: TableSet, keys_df: DataFrame
) -> DataFrame:
    """Return the sheets referenced by ``keys_df`` with their default roles.

    The first call registers all sheets in the store. Later calls register only referenced sheets that are missing.
    """
    headings_df = sheets.tables.select("table_id", "headings")
    if "sheets" not in store:
        _register_sheets(store, headings_df, sheets.rows)
    registered_df = stage(store.matching("sheets", keys_df, "table_id"))
    missing_keys_df = keys_df.join(registered_df, "table_id", "left_anti")
    new_sheets_df = prune_by_keys(headings_df, missing_keys_df, ["table_id"]).join(
        missing_keys_df, "table_id", "left_semi"
    )
    if new_sheets_df.isEmpty():
        return registered_df
    _register_sheets(
        store, new_sheets_df, prune_by_keys(sheets.rows, missing_keys_df, ["table_id"])
    )
    return stage(store.matching("sheets", keys_df, "table_id"))


def _register_sheets(store: Store, tables_df: DataFrame, rows_df: DataFrame) -> None:
    tables_df = stage(tables_df)
    rows_df = TableSet(tables_df, rows_df).rows_with(tables_df.select("table_id"))
    roles_df = lenient.default_roles(lenient.profile(TableSet(tables_df, rows_df)))
    store.write(
        append={
            "sheets": KeyedRows(
                tables_df.join(roles_df, "table_id", "left"), ["table_id"]
            ),
            "sheet_rows": KeyedRows(rows_df, ["table_id"], ["row_no"]),
        }
    )
