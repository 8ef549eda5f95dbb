"""Aggregate statistics per period of a cadence.

Rows are first aggregated to one per period and key. Window functions then run over the aggregated
rows, so the size of each partition is bounded by the calendar rather than by data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tallyloom.functions.aggregates import figures, mean, row_count, total
from tallyloom.functions.cadence import Cadence
from tallyloom.functions.columns import column, interval, replace_nan_with_null
from tallyloom.operators.series import with_shares
from tallyloom.staging import stage

PERIOD_BOUNDS = ("period.start AS period_start", "period.end AS period_end")


def compute_period_stats(
    df: DataFrame, time_col: str, measure_cols: Sequence[str], cadence: Cadence
) -> DataFrame:
    """Compute each measure's statistics per period, plus cumulative ``cum_`` statistics as of the period's end."""
    return with_cumulative(aggregate_by_period(df, time_col, measure_cols, cadence))


def aggregate_by_period(
    df: DataFrame, time_col: str, measure_cols: Sequence[str], cadence: Cadence
) -> DataFrame:
    """Aggregate each measure per period. This step of `compute_period_stats` also supports streaming input."""
    measure_aggs = [
        struct(lit(name).alias("measure"), *figures(column(name).cast("double")))
        for name in measure_cols
    ]
    return (
        replace_nan_with_null(df)
        .groupBy(cadence.period(column(time_col)).alias("period"))
        .agg(row_count(), array(*measure_aggs).alias("figures"))
        .selectExpr(*PERIOD_BOUNDS, "n_rows", "inline(figures)")
    )


def with_cumulative(periods: DataFrame) -> DataFrame:
    cum_window = (
        Window.partitionBy("measure")
        .orderBy("period_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cum_values = F.sum("n_values").over(cum_window)
    cum_total = F.sum("total").over(cum_window)
    return periods.select(
        "period_start",
        "period_end",
        "measure",
        "n_rows",
        "n_values",
        "total",
        mean().alias("mean"),
        "minimum",
        "maximum",
        F.sum("n_rows").over(cum_window).alias("cum_rows"),
        cum_values.alias("cum_values"),
        cum_total.alias("cum_total"),
        try_divide(cum_total, cum_values).alias("cum_mean"),
        F.min("minimum").over(cum_window).alias("cum_minimum"),
        F.max("maximum").over(cum_window).alias("cum_maximum"),
    )


def aggregate_by_period_and_key(
    df: DataFrame, time_col: str, key_col: str, measure_col: str, cadence: Cadence
) -> DataFrame:
    """Compute one measure's mergeable aggregates and ``n_rows`` per period and non-null key."""
    return (
        replace_nan_with_null(df)
        .filter(column(key_col).isNotNull())
        .groupBy(cadence.period(column(time_col)).alias("period"), column(key_col))
        .agg(row_count(), *figures(column(measure_col).cast("double")))
        .selectExpr(*PERIOD_BOUNDS, "* EXCEPT (period)")
    )


def find_restatements(
    df: DataFrame,
    time_col: str,
    arrival_col: str,
    key_col: str,
    measure_col: str,
    cadence: Cadence,
) -> DataFrame:
    """Return the initial and corrected aggregates for each period and key with late-arriving rows.

    ``settled_at`` is the first scheduled run by which all of the period's rows had arrived.
    """
    rows = (
        replace_nan_with_null(df)
        .filter(column(key_col).isNotNull())
        .withColumn("_period", cadence.period(column(time_col)))
    )
    is_on_time = column(arrival_col) < col("_period.end")
    value = column(measure_col).cast("double")
    period_totals = rows.groupBy(
        col("_period.start").alias("period_start"), column(key_col)
    ).agg(
        count_if(is_on_time).alias("first_rows"),
        total(when(is_on_time, value)).alias("first_total"),
        row_count("final_rows"),
        total(value).alias("final_total"),
        F.max(column(arrival_col)).alias("last_arrival"),
    )
    restated = period_totals.filter("first_rows < final_rows")
    return restated.withColumn(
        "settled_at", cadence.period("last_arrival")["end"]
    ).drop("last_arrival")


def compute_chart_history(
    df: DataFrame, arrival_col: str, key_col: str, measure_col: str, cadence: Cadence
) -> DataFrame:
    """Compute a point-in-time chart snapshot for each scheduled run, from the rows that had arrived by then.

    Each row is aggregated once, into the first run after its arrival; later runs use running totals.
    """
    increments = stage(
        replace_nan_with_null(df)
        .groupBy(
            cadence.period(column(arrival_col))["end"].alias("seen_at"),
            column(key_col).alias("label"),
        )
        .agg(row_count(), total(column(measure_col).cast("double")).alias("value"))
    )
    run_interval = interval(cadence.length)
    label_window = Window.partitionBy("label").orderBy("seen_at")
    labelled = increments.filter("label IS NOT NULL").withColumn(
        "last_run", increments.agg(F.max("seen_at")).scalar()
    )
    running_totals = labelled.select(
        "label",
        "seen_at",
        coalesce(lead("seen_at").over(label_window) - run_interval, "last_run").alias(
            "stands_until"
        ),
        col("n_rows").alias("new_rows"),
        F.sum("n_rows").over(label_window).alias("n_rows"),
        F.sum("value").over(label_window).alias("value"),
    )
    snapshots = running_totals.withColumn(
        "run_at", explode(sequence("seen_at", "stands_until", run_interval))
    )
    return with_shares(snapshots, ["run_at"], ["label"]).selectExpr(
        "run_at",
        "label",
        "pos",
        "n_rows",
        "if(run_at = seen_at, new_rows, 0) AS new_rows",
        "value",
        "pct",
    )
