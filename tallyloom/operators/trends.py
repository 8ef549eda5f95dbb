"""Downsampling, line simplification and linear regression for plotting long trend lines."""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    count,
    datediff,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
)

from tallyloom.functions.aggregates import total
from tallyloom.functions.columns import WIDE_INTEGER, column, replace_nan_with_null
from tallyloom.operators.rows import melt
from tallyloom.operators.windows import group_sum, with_group_windows, position
from tallyloom.session import ship_package

# Simplification keeps a point if its vertical distance from the segment exceeds the series' range divided by this.
RANGE_TO_TOLERANCE_RATIO = 4


def downsample_envelope(
    df: DataFrame, order_col: str, measure_cols: Sequence[str], n_buckets: int = 1000
) -> DataFrame:
    """Split each measure's series into at most ``n_buckets`` buckets, keeping their first, last, min and max points."""
    points = melt(
        replace_nan_with_null(df), [order_col], measure_cols, "double"
    ).filter("value IS NOT NULL")
    numbered = with_group_windows(
        points, ["column_name"], [order_col], pos=position(), n_points=group_sum(lit(1))
    )
    bucket = expr(f"int(1 + (pos - 1) * {n_buckets} div n_points) AS bucket")
    return numbered.groupBy(col("column_name").alias("series"), bucket).agg(
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
        expr("min_by(pos, struct(value, pos)) AS min_pos"),
        expr("min_by(pos, struct(-value, pos)) AS max_pos"),
        min_by("value", "pos").alias("first_value"),
        max_by("value", "pos").alias("last_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def fit_trend_lines(
    df: DataFrame,
    key_col: str,
    time_col: str,
    measure_col: str,
    origin: date,
    days_ahead: int = 7,
) -> DataFrame:
    """Fit a least-squares line to each key's daily sums, with a ``projected`` value ``days_ahead`` past its last day."""
    points = _aggregate_daily(
        replace_nan_with_null(df),
        key_col,
        time_col,
        total(column(measure_col).cast("double")),
    )
    x = datediff("day", lit(origin))
    fitted = points.groupBy(key_col).agg(
        count("*").alias("n_days"),
        F.max("day").alias("last_day"),
        regr_slope("value", x).alias("slope"),
        regr_intercept("value", x).alias("intercept"),
    )
    forecast_x = datediff("last_day", lit(origin)) + days_ahead
    return fitted.withColumn("projected", col("intercept") + col("slope") * forecast_x)


def simplify_lines(
    df: DataFrame, key_col: str, time_col: str, integer_measure_col: str
) -> DataFrame:
    """Simplify each key's daily sums with Douglas-Peucker, returning the retained points and their recursion ``depth``.

    Each series is collected into one array. This is safe for any key, as it has at most one point per calendar day.
    """
    ship_package()
    points = _aggregate_daily(
        df,
        key_col,
        time_col,
        total(column(integer_measure_col).cast(WIDE_INTEGER)).cast("long"),
    )
    lines = points.groupBy(key_col).agg(
        expr(
            "sort_array(collect_list(struct(unix_date(day) AS x, value AS y))) AS line"
        )
    )
    depths = arrow_udf(_douglas_peucker_batch, "array<int>")("line.x", "line.y")
    return (
        lines.withColumn("depth", depths)
        .select(key_col, inline(arrays_zip("line", "depth")))
        .filter("depth IS NOT NULL")
        .selectExpr(
            key_col, "date_from_unix_date(line.x) AS day", "line.y AS value", "depth"
        )
    )


def _aggregate_daily(
    df: DataFrame, key_col: str, time_col: str, agg_expr: Column
) -> DataFrame:
    valid_df = df.filter(column(key_col).isNotNull() & column(time_col).isNotNull())
    return valid_df.groupBy(key_col, column(time_col).cast("date").alias("day")).agg(
        agg_expr.alias("value")
    )


def _douglas_peucker_batch(xs: pa.Array, ys: pa.Array) -> pa.Array:
    return pa.array(
        [_douglas_peucker_depths(x, y) for x, y in zip(xs.to_pylist(), ys.to_pylist())],
        pa.list_(pa.int32()),
    )


def _douglas_peucker_depths(x: list[int], y: list[int]) -> list[int | None]:
    """Return each point's depth, or None if dropped. Distances are scaled by the segment width to stay integers."""
    last, y_range = len(x) - 1, max(y) - min(y)
    depths: list[int | None] = [None] * len(x)
    depths[0] = depths[last] = 0
    segments = [(0, last, 1)]
    while segments:
        left, right, depth = segments.pop()
        dx, dy = x[right] - x[left], y[right] - y[left]
        offset = y[left] * dx - x[left] * dy
        distances = [
            abs(y[i] * dx - x[i] * dy - offset) for i in range(left + 1, right)
        ]
        if max(distances, default=0) * RANGE_TO_TOLERANCE_RATIO > y_range * dx:
            farthest = left + 1 + distances.index(max(distances))
            depths[farthest] = depth
            segments += [(left, farthest, depth + 1), (farthest, right, depth + 1)]
    return depths
