"""Operators for individual chart series, and helpers shared with the multi-chart operators."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    coalesce,
    col,
    desc,
    expr,
    get,
    inline,
    lit,
    posexplode,
)
from pyspark.sql.types import IntegralType

from tallyloom.functions.aggregates import (
    pie_total,
    row_count,
    share,
    sum_columns,
    pie_total_agg,
)
from tallyloom.functions.columns import (
    WIDE_INTEGER,
    to_double_array,
    column,
    replace_nan_with_null,
    quoted,
    slots,
)
from tallyloom.operators.windows import (
    first_rows,
    group_min,
    group_sum,
    with_group_windows,
    with_global_windows,
    position,
)
from tallyloom.staging import stage

OTHER_LABEL = "(other)"


def key_slots_by_type(rows: DataFrame, keys: Sequence[str]) -> dict[str, str]:
    """Map each distinct data type of the key columns to the name of a slot column for keys of that type."""
    key_types = dict.fromkeys(rows.schema[key].dataType.simpleString() for key in keys)
    return {data_type: f"_slot_{i}" for i, data_type in enumerate(key_types)}


def aggregate_by_each_key(
    rows: DataFrame,
    within: Sequence[str],
    keys: Sequence[str],
    *agg_exprs: Column,
    **per_key_exprs: Sequence[str],
) -> DataFrame:
    """Aggregate by each key column separately, in a single pass.

    Each row is unpivoted into one narrow row per key, holding its ``key_no``, the key's value in the slot
    column for its type (see `key_slots_by_type`), and that key's expression from each of ``per_key_exprs``.
    The cost is therefore linear in the number of keys. Rows with a null key are excluded from that key's groups.
    """
    slot_names = key_slots_by_type(rows, keys)
    stack_args = []
    for key_no, key in enumerate(keys):
        key_type = rows.schema[key].dataType.simpleString()
        stack_args += [
            str(key_no),
            *(key if slot_type == key_type else "NULL" for slot_type in slot_names),
        ]
        stack_args += [exprs[key_no] for exprs in per_key_exprs.values()]
    stack_expr = expr(f"stack({len(keys)}, {', '.join(stack_args)})").alias(
        "key_no", *slot_names.values(), *per_key_exprs
    )
    unpivoted = (
        rows.drop("key_no")
        .select("*", stack_expr)
        .dropna(how="all", subset=list(slot_names.values()))
    )
    return unpivoted.groupBy(*within, *slot_names.values(), "key_no").agg(*agg_exprs)


def slot_label(slot_names: Iterable[str]) -> Column:
    """Return the only non-null slot column of an `aggregate_by_each_key` row, cast to string."""
    return coalesce(*(col(name).cast("string") for name in slot_names))


def with_shares(
    slices: DataFrame, within: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each pie slice's position ``pos`` and ``pct``, its percentage of the ``within`` group's total ``value``."""
    window_aggs = {
        "pos": position(),
        "_sum": group_sum("value"),
        "_min": group_min("value"),
    }
    ranked = (
        with_group_windows(slices, within, order_cols, **window_aggs)
        if within
        else with_global_windows(slices, order_cols, **window_aggs)
    )
    group_total = pie_total(col("_sum"), col("_min"))
    return ranked.withColumn("pct", share(col("value"), group_total)).drop(
        "_sum", "_min"
    )


def axis_positions(df: DataFrame, order_col: str, keys: Sequence[str]) -> DataFrame:
    """Return each key column's distinct values with their axis positions in sorted and first-seen order."""
    key_slots = slots("key", keys)
    rows = replace_nan_with_null(df.withColumns(key_slots))
    groups = stage(
        aggregate_by_each_key(
            rows,
            [],
            list(key_slots),
            row_count(),
            F.min(column(order_col)).alias("first_row"),
        )
    )
    slot_names = list(key_slots_by_type(rows, list(key_slots)).values())
    ranked = with_group_windows(groups, ["key_no"], slot_names, sorted_pos=position())
    return with_group_windows(
        ranked, ["key_no"], ["first_row"], first_seen_pos=position()
    ).select(
        get(lit(list(keys)), "key_no").alias("key_column"),
        slot_label(slot_names).alias("label"),
        "n_rows",
        "sorted_pos",
        "first_seen_pos",
    )


def row_series(
    df: DataFrame, order_col: str, key_col: str, measure_cols: Sequence[str]
) -> DataFrame:
    """Return one point per row and measure, keeping ``order_col``. Missing values are preserved as gaps."""
    order_col = quoted(order_col)
    measure_slots = slots("measure", measure_cols)
    rows = (
        replace_nan_with_null(df)
        .withColumns(measure_slots)
        .select(
            order_col, column(key_col).cast("string").alias("label"), *measure_slots
        )
    )
    points = arrays_zip(
        lit(list(measure_cols)).alias("series"),
        to_double_array(list(measure_slots)).alias("value"),
    )
    return (
        with_group_windows(rows, [], [order_col], pos=position())
        .select(
            order_col, "pos", "label", posexplode(points).alias("series_no", "point")
        )
        .selectExpr(
            order_col,
            "point.series",
            "series_no + 1 AS series_pos",
            "pos",
            "label",
            "point.value",
        )
    )


def row_shares(
    df: DataFrame, order_col: str, key_col: str, measure_col: str
) -> DataFrame:
    """Compute each row's percentage of the measure's total. The total is a scalar subquery, so rows are not shuffled."""
    label = column(key_col).cast("string")
    value = column(measure_col).cast("double")
    rows = replace_nan_with_null(df).select(
        column(order_col), label.alias("label"), value.alias("value")
    )
    return rows.withColumn(
        "pct", share(col("value"), rows.agg(pie_total_agg("value")).scalar())
    )


def top_n_with_other(
    df: DataFrame, within: str, key_col: str, measure_col: str, n: int = 9
) -> DataFrame:
    """Return pie slices for the top ``n`` keys of each ``within`` group, plus one "other" slice for the rest.

    Integer measures are summed exactly. The "other" slice is the group's total minus its top slices,
    so the long tail of small keys is never ranked.
    """
    is_integer = isinstance(df.schema[measure_col].dataType, IntegralType)
    value = column(measure_col).cast(WIDE_INTEGER if is_integer else "double")
    rows = replace_nan_with_null(df).select(
        within, column(key_col).alias("label"), value.alias("value")
    )
    key_totals = stage(
        rows.dropna(subset=[within, "label"])
        .groupBy(within, "label")
        .agg(*sum_columns("value"))
    )

    top_slices = (
        first_rows(key_totals, [within], [desc("value"), "label"], n)
        .groupBy(within)
        .agg(
            expr(
                "collect_list(struct(pos, string(label) AS label, value, 1L AS n_groups)) AS top"
            ),
            F.sum("value").alias("top_value"),
        )
    )
    group_totals = key_totals.groupBy(within).agg(
        F.sum("value").alias("whole"), row_count("n_keys")
    )
    other_slice = f"struct({n + 1} AS pos, '{OTHER_LABEL}' AS label, whole - top_value AS value, n_keys - {n} AS n_groups)"
    pies = top_slices.join(group_totals, within).withColumn(
        "slices", expr(f"if(n_keys > {n}, top || array({other_slice}), top)")
    )
    denominator = pie_total(col("whole"), array_min("slices.value")).cast("double")
    return pies.select(within, inline("slices"), denominator.alias("whole")).select(
        within,
        "pos",
        "label",
        col("value").cast("long" if is_integer else "double").alias("value"),
        "n_groups",
        share(col("value").cast("double"), col("whole")).alias("pct"),
    )
