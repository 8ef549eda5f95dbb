"""Skew-resistant window functions that stay parallel when one group holds most of the rows.

A plain window sends each group to one task. Here a large group is split into ranges of its sort
order; each range is a separate window partition, and a small broadcast table supplies the carry
values from the other ranges. The range bounds are sampled but embedded in the plan as a literal,
so range assignment is deterministic and a retried task produces the same result.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    greatest,
    lit,
    row_number,
    size,
    struct,
    to_json,
    try_element_at,
    when,
)

from tallyloom.functions.labels import JSON_TIMESTAMP_OPTIONS
from tallyloom.session import get_parallelism
from tallyloom.staging import is_staged_within, stage

# A staged table up to this size, or any table up to this row count, is too small to be worth splitting.
MAX_UNCUT_BYTES = 1 << 20
MIN_ROWS_PER_RANGE = 50_000

RANGES_PER_SLOT = 4
SAMPLES_PER_RANGE = 16


class WindowAggregate(NamedTuple):
    """A running or whole-group window aggregate.

    ``combine`` merges the carry value from other ranges with the result for the row's own range.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    running: bool
    combine: Callable[[Column, Column], Column]


def position() -> WindowAggregate:
    """Return an aggregate for the 1-based row number within the group, as a 64-bit integer."""
    return running_sum(lit(1))


def running_sum(value: Column | str) -> WindowAggregate:
    return WindowAggregate(
        F.sum, value, True, lambda carry, local: coalesce(carry + local, local, carry)
    )


def running_max(value: Column | str) -> WindowAggregate:
    return WindowAggregate(F.max, value, True, greatest)


def group_sum(value: Column | str) -> WindowAggregate:
    return WindowAggregate(F.sum, value, False, coalesce)


def group_min(value: Column | str) -> WindowAggregate:
    return WindowAggregate(F.min, value, False, coalesce)


def with_group_windows(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[str],
    n_rows: int | None = None,
    /,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by ``within`` and sorted ascending by ``order``.

    ``order`` must be unique within a group. The rows are shuffled once, but their key columns
    are scanned up to three more times, so stage a DataFrame that is expensive to compute. Passing
    ``n_rows`` saves one of these scans; it is only used to size the ranges, so an estimate is enough.
    """
    if within and is_staged_within(df, MAX_UNCUT_BYTES):
        return df.withColumns(_build_window_columns(aggregates, within, order))
    group = struct(*within) if within else lit(0)
    key = struct(group.alias("group"), struct(*order).alias("order"))
    keys = df.select(key.alias("key"))
    bounds, n_bounds = _sample_range_bounds(
        keys, keys.count() if n_rows is None else n_rows, is_one_group=not within
    )
    if n_bounds == 0:
        return df.withColumns(_build_window_columns(aggregates, within, order))

    segmented_df = _with_range_segment(df, key, bounds, n_bounds)
    return (
        segmented_df.withColumns(
            _build_window_columns(aggregates, [*within, "_piece"], order)
        )
        .join(
            broadcast(_compute_carry_values(segmented_df, bounds, aggregates)),
            "_piece",
            "left",
        )
        .withColumns(
            {
                name: agg.combine(col(f"_carried_{name}"), col(name))
                for name, agg in aggregates.items()
            }
        )
        .drop("_piece", *(f"_carried_{name}" for name in aggregates))
    )


def with_global_windows(
    df: DataFrame, order: Sequence[str], /, **aggregates: WindowAggregate
) -> DataFrame:
    """Stage ``df`` and apply `with_group_windows` to all of its rows as a single group."""
    return with_group_windows(
        stage(df.withColumn("_group", lit(0))), ["_group"], order, **aggregates
    ).drop("_group")


def first_rows(
    df: DataFrame, within: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``pos``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    window = Window.partitionBy(*within).orderBy(*order)
    return df.withColumn("pos", row_number().over(window)).filter(col("pos") <= n)


def with_range_partition(
    df: DataFrame,
    order: Column,
    n_ranges: int,
    n_rows: int,
    samples_per_range: int = 64,
) -> DataFrame:
    """Add a 0-based ``_range`` id that splits rows into at most ``n_ranges`` similar-sized ranges by ascending ``order``.

    Unlike Spark's built-in range partitioning, this assigns a row the same range in every job that reads the result.
    """
    key = struct(order.alias("order"))
    sample = df.select(key.alias("key")).sample(
        min(1.0, n_ranges * samples_per_range / max(n_rows, 1)), seed=0
    )
    is_range_start = f"bigint(i) * {n_ranges} div size(sample) > bigint(i - 1) * {n_ranges} div size(sample)"
    ranged_df = _binary_search_range(
        df, key, *_select_range_bounds(sample, f"i > 0 AND {is_range_start}")
    )
    return ranged_df.withColumn("_range", explode(array("_range"))).drop("_key")


def _build_window_columns(
    aggregates: dict[str, WindowAggregate],
    partition_cols: Sequence[str],
    order: Sequence[str],
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        name: agg.aggregate(agg.value).over(
            running_window if agg.running else full_window
        )
        for name, agg in aggregates.items()
    }


def _sample_range_bounds(
    keys: DataFrame, n_rows: int, is_one_group: bool
) -> tuple[Column | None, int]:
    """Return the sorted range bounds for splitting large groups, and the number of bounds.

    The sample size is bounded by the number of task slots, regardless of data volume. A table treated
    as one group is always split; otherwise a group is split only if it fills at least half a range.
    """
    n_ranges = min(
        math.ceil(n_rows / MIN_ROWS_PER_RANGE),
        RANGES_PER_SLOT * get_parallelism(keys.sparkSession),
    )
    if n_ranges == 0 or (n_ranges == 1 and not is_one_group):
        return None, 0

    sample = keys.sample(min(1.0, n_ranges * SAMPLES_PER_RANGE / n_rows), seed=0)
    is_in_large_group = (
        "true"
        if is_one_group
        else f"key.group = get(sample, i - {SAMPLES_PER_RANGE // 2}).group"
    )
    return _select_range_bounds(
        sample, f"i % {SAMPLES_PER_RANGE} = 0 AND {is_in_large_group}"
    )


def _select_range_bounds(sample: DataFrame, predicate: str) -> tuple[Column, int]:
    """Filter the sorted ``sample`` by a SQL predicate on ``key`` and its index ``i``; return an array literal and its size."""
    collected_df = sample.selectExpr("sort_array(collect_list(key)) AS sample")
    bounds_df = collected_df.selectExpr(
        f"filter(sample, (key, i) -> {predicate}) AS cuts"
    )
    bounds_json, n_bounds = bounds_df.select(
        to_json("cuts", JSON_TIMESTAMP_OPTIONS), size("cuts")
    ).first()
    return (
        from_json(
            lit(bounds_json), bounds_df.schema["cuts"].dataType, JSON_TIMESTAMP_OPTIONS
        ),
        n_bounds,
    )


def _with_range_segment(
    df: DataFrame, key: Column, bounds: Column, n_bounds: int
) -> DataFrame:
    """Add each row's segment id as ``_piece``, using a binary search over the range bounds.

    Range ``r`` holds the rows with ``r`` bounds at or below their key, and has three segments: ``3r``
    for the lower bound's group, ``3r + 2`` for the upper bound's group, and ``3r + 1`` for the
    groups in between, which lie entirely within the range.

    The search uses one projection per bit of the result, which keeps it in generated code. The result
    passes through a single-row generator as an optimization barrier; otherwise the optimizer would push
    join and filter predicates on it through all the projections and inline each into the next.
    """
    range_id = col("_range")
    lower_group = get(bounds, range_id - 1)["group"]
    upper_group = get(bounds, range_id)["group"]
    group = col("_key.group")
    segment_offset = (
        when(lower_group == group, 0).when(upper_group == group, 2).otherwise(1)
    )
    ranged_df = _binary_search_range(df, key, bounds, n_bounds)
    return ranged_df.withColumn(
        "_piece", explode(array(range_id * 3 + segment_offset))
    ).drop("_key", "_range")


def _binary_search_range(
    df: DataFrame, key: Column, bounds: Column, n_bounds: int
) -> DataFrame:
    """Add each row's ``_key`` and its ``_range``, the number of bounds at or below that key."""
    key_type = df.select(bounds[0]).schema[0].dataType
    ranged_df = df.withColumns({"_key": key.cast(key_type), "_range": lit(0)})
    for bit in reversed(range(n_bounds.bit_length())):
        probe = col("_range").bitwiseOR(1 << bit)
        is_at_or_above_bound = try_element_at(bounds, probe) <= col("_key")
        ranged_df = ranged_df.withColumn(
            "_range", when(is_at_or_above_bound, probe).otherwise(col("_range"))
        )
    return ranged_df


def _compute_carry_values(
    segmented_df: DataFrame, bounds: Column, aggregates: dict[str, WindowAggregate]
) -> DataFrame:
    """Compute each segment's carry values from the partial aggregates of its split group. Returns at most three rows per range."""
    partial_aggs_df = segmented_df.groupBy("_piece").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    bound_index = expr(
        "int(CASE _piece % 3 WHEN 0 THEN _piece div 3 - 1 WHEN 2 THEN _piece div 3 END)"
    )
    window = Window.partitionBy("_group").orderBy("_piece")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_split_group = col("_group").isNotNull()
    return partial_aggs_df.withColumn(
        "_group", get(bounds, bound_index)["group"]
    ).select(
        "_piece",
        *(
            when(
                is_split_group,
                agg.aggregate(name).over(
                    preceding_window if agg.running else full_window
                ),
            ).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
