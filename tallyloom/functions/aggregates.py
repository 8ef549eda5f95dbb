"""Aggregate and percentage expressions shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallyloom.functions.columns import column


def row_count(name: str = "n_rows") -> Column:
    return count("*").alias(name)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return the `total` of each column, aliased to its original name."""
    return [total(column(name)).alias(name) for name in names]


def figures(value: Column | str) -> list[Column]:
    """Return mergeable summary statistics: ``n_values``, ``total``, ``minimum`` and ``maximum``."""
    return [
        count(value).alias("n_values"),
        total(value).alias("total"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
    ]


def merge_summary_stats() -> list[Column]:
    """Merge partial aggregates produced by `figures` into overall statistics."""
    return [
        *sum_columns("n_values", "total"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
    ]


def mean() -> Column:
    """Compute the mean from the `figures` columns, or null when there are no values."""
    return try_divide("total", "n_values")


def collect_sorted_structs(*fields: str) -> Column:
    """Collect a group's rows into an array of structs sorted by ``fields``. Use only on groups of bounded size."""
    return sort_array(collect_list(struct(*fields)))


def pie_total(slice_sum: Column, slice_min: Column) -> Column:
    """Return the denominator for pie percentages: the sum, or null if any slice is negative or none is positive."""
    return when((slice_min >= 0) & (slice_sum > 0), slice_sum)


def pie_total_agg(value: Column | str) -> Column:
    """Compute `pie_total` as an aggregate over the slices."""
    return pie_total(F.sum(value), F.min(value))


def share(value: Column, denominator: Column) -> Column:
    return try_divide(100.0 * value, denominator)
