"""Complete-mode streaming aggregations, kept in Spark's state store and republished after every micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.cadence import Cadence
from tallyloom.functions.columns import column
from tallyloom.operators import lenient
from tallyloom.operators.charts import ChartList
from tallyloom.operators.estimates import unique_counts
from tallyloom.operators.periods import aggregate_by_period, with_cumulative
from tallyloom.operators.profile import numeric_stats
from tallyloom.operators.table_sets import (
    to_table_rows,
    explode_headings,
    to_table_metadata,
)
from tallyloom.sinks.store import Store
from tallyloom.specs import ChartSpec
from tallyloom.staging import stage
from tallyloom.streaming.runner import run_stream


def refresh_statistics(
    df: DataFrame,
    measures: Sequence[str],
    arrival_col: str,
    folder: str,
    every: str | None = None,
) -> Store:
    """Maintain ``statistics`` over all rows so far, with ``as_of`` set to the latest arrival time. State is one row."""
    return _publish_aggregate(
        numeric_stats(df, measures, as_of=F.max(column(arrival_col))),
        "statistics",
        folder,
        every,
    )


def refresh_periods(
    df: DataFrame,
    time_col: str,
    measures: Sequence[str],
    cadence: Cadence,
    folder: str,
    every: str | None = None,
) -> Store:
    """Maintain daily, weekly or N-hour aggregates in ``periods``, including all late rows. State is one row per period."""
    return _publish_aggregate(
        aggregate_by_period(df, time_col, measures, cadence),
        "periods",
        folder,
        every,
        with_cumulative,
    )


def refresh_unique_counts(
    df: DataFrame, columns: Sequence[str], folder: str, every: str | None = None
) -> Store:
    """Maintain approximate distinct counts in ``unique_counts``. State is one fixed-size sketch per column."""
    return _publish_aggregate(
        unique_counts(df, columns), "unique_counts", folder, every
    )


def refresh_charts(
    df: DataFrame, specs: Sequence[ChartSpec], folder: str, every: str | None = None
) -> Store:
    """Maintain grouped ``charts``, publishing them all in one commit. State is one row per key value."""
    charts = ChartList(df, specs)
    return _publish_aggregate(charts.sums(), "charts", folder, every, charts.points)


def refresh_profile(
    df: DataFrame, order_col: str, folder: str, every: str | None = None
) -> Store:
    """Maintain the lenient ``profile`` of a text table. State is one row per column.

    Each column's kind is inferred again from its counts on every batch, so one invalid cell can reclassify it.
    """

    def finalize(state_df: DataFrame) -> DataFrame:
        stat_exprs = (
            f"if(kind = 'numeric', {name}, NULL) AS {name}"
            for name in lenient.STATISTICS
        )
        profile_df = lenient.finalize_profile(
            explode_headings(to_table_metadata(df, order_col)), stage(state_df)
        )
        return profile_df.selectExpr(
            "col_pos",
            "column_name",
            "kind",
            "n_rows",
            "n_filled",
            "first_bad_row",
            *stat_exprs,
        )

    return _publish_aggregate(
        lenient.aggregate_cells(to_table_rows(df, order_col)),
        "profile",
        folder,
        every,
        finalize,
    )


def _publish_aggregate(
    aggregated_df: DataFrame,
    table_name: str,
    folder: str,
    every: str | None,
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Store:
    return run_stream(
        aggregated_df,
        folder,
        lambda state_df, store: store.write({table_name: finalize(state_df)}),
        every,
        "complete",
    )
