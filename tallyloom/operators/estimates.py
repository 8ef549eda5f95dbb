"""Approximate statistics from sketches and samples, for tables where exact aggregation is too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyloom.functions.aggregates import row_count, total, sum_columns
from tallyloom.functions.cadence import Cadence
from tallyloom.functions.columns import column, replace_nan_with_null
from tallyloom.operators.rows import melt
from tallyloom.session import get_parallelism

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14

# With this many counters, a frequent-items sketch has an error below 0.05% of the number of input values.
MAX_TRACKED_LABELS = 6_000


def distinct_count_sketch(col_name: str) -> Column:
    """Build a mergeable distinct-count sketch. Values are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(
        when(column(col_name).isNotNull(), xxhash64(column(col_name))), SKETCH_BITS
    ).alias("sketch")


def unique_counts(
    df: DataFrame, col_names: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the exact ``n_values`` and ``approx_unique`` per group and column. Supports streaming DataFrames."""
    column_aggs = [
        struct(
            lit(name).alias("column_name"),
            count(column(name)).alias("n_values"),
            distinct_count_sketch(name),
        )
        for name in col_names
    ]
    return (
        df.groupBy(*within)
        .agg(array(*column_aggs).alias("sketches"))
        .select(*within, inline("sketches"))
        .selectExpr(
            "* EXCEPT (sketch)",
            "least(hll_sketch_estimate(sketch), n_values) AS approx_unique",
        )
    )


def build_period_sketches(
    df: DataFrame, time_col: str, key: str, distinct_col: str, cadence: Cadence
) -> DataFrame:
    """Return ``n_rows`` and a distinct-count ``sketch`` of ``distinct_col`` per non-null key and period."""
    return (
        df.filter(column(key).isNotNull())
        .groupBy(key, cadence.period(column(time_col))["start"].alias("period_start"))
        .agg(row_count(), distinct_count_sketch(distinct_col))
    )


def estimate_period_distinct_counts(sketches_df: DataFrame, key: str) -> DataFrame:
    """Estimate per-period and cumulative distinct counts from any number of `build_period_sketches` batches."""
    merged_df = sketches_df.groupBy(key, "period_start").agg(
        *sum_columns("n_rows"), hll_union_agg("sketch").alias("sketch")
    )
    cumulative_window = (
        Window.partitionBy(key)
        .orderBy("period_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return merged_df.select(
        key,
        "period_start",
        "n_rows",
        hll_sketch_estimate("sketch").alias("approx_unique"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "cum_approx_unique"
        ),
    )


def estimate_frequent_labels(
    df: DataFrame, col_names: Sequence[str], min_share: float = 0.004
) -> DataFrame:
    """Return the labels estimated to make up at least ``min_share`` of a column's non-null values.

    Only sketches are shuffled. They are merged in two stages so that no single task has to merge all of them.
    """
    bucket = spark_partition_id() % get_parallelism(df.sparkSession)
    values_df = (
        melt(df, [], col_names, "string")
        .filter("value IS NOT NULL")
        .withColumn("lane", bucket)
    )
    partial_sketches_df = values_df.groupBy("column_name", "lane").agg(
        row_count("n_values"),
        expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_LABELS}) AS sketch"),
    )
    merged_df = partial_sketches_df.groupBy("column_name").agg(
        *sum_columns("n_values"),
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_LABELS}) AS sketch"),
    )
    max_candidates = math.ceil(2 / min_share)
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {max_candidates})) AS (label, approx_rows)"
    return merged_df.selectExpr("column_name", top_k_expr, "n_values").filter(
        f"approx_rows >= {min_share} * n_values"
    )


def is_sampled(row_key: str, one_in: int, seed: int = 0) -> Column:
    """Return whether a row is in the sample. Sampling hashes the key, so every run selects the same rows."""
    return pmod(xxhash64(column(row_key), lit(seed)), lit(one_in)) == 0


def estimate_totals_from_sample(
    df: DataFrame, sample_df: DataFrame, one_in: int, key: str, measure: str
) -> DataFrame:
    """Return the exact ``n_rows`` and an ``approx_value`` extrapolated from the sample, per non-null key of ``df``."""
    label = column(key).alias("label")
    scaled_total = total(column(measure).cast("double")) * one_in
    counts_df = df.groupBy(label).agg(row_count()).filter("label IS NOT NULL")
    estimates_df = (
        replace_nan_with_null(sample_df)
        .groupBy(label)
        .agg(row_count("n_sampled"), scaled_total.alias("approx_value"))
    )
    return counts_df.join(estimates_df, "label", "left").selectExpr(
        "label",
        "n_rows",
        "coalesce(n_sampled, 0) AS n_sampled",
        "coalesce(approx_value, 0) AS approx_value",
    )
