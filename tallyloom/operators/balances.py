"""Incremental sums that support exact retraction of any value.

Subtracting doubles leaves rounding error, and cannot undo an infinity or a value so large that it
absorbed the others. Each value is therefore stored as an integer number of *units*, where the unit is
a power of two chosen by magnitude, and unit counts are summed exactly. An infinity or NaN is its own
unit, and integers have a unit of 1. Each sum takes a few rows, and updating it requires only the
added and retracted values.
"""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    inline,
    lit,
    log2,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StructField

from tallyloom.functions.aggregates import total
from tallyloom.functions.columns import column
from tallyloom.functions.numbers import finite_or_null

_MANTISSA_BITS = 53
_MIN_EXPONENT = -1074
_EXPONENTS_PER_UNIT = 8


def to_balance_deltas(
    df: DataFrame, key: str, measures: Sequence[str], sign: Column
) -> DataFrame:
    """Convert each row's ``measures`` to ``n_units`` of a ``unit``. A ``sign`` of 1 adds the row and -1 retracts it."""

    def build_delta(measure_idx: int, name: str) -> Column:
        is_integral = isinstance(df.schema[name].dataType, IntegralType)
        unit, n_units = (
            (lit(1.0), column(name))
            if is_integral
            else _split_into_units(column(name).cast("double"))
        )
        signed_units = (n_units.cast("decimal(19,0)") * sign).cast("decimal(38,0)")
        return struct(
            lit(measure_idx).alias("figure_no"),
            unit.alias("unit"),
            signed_units.alias("n_units"),
        )

    return df.select(key, inline(array(*starmap(build_delta, enumerate(measures)))))


def net_balances(deltas_df: DataFrame, key: str) -> DataFrame:
    """Sum `to_balance_deltas` output into balances with the same columns. Fully retracted keys are dropped."""
    return (
        deltas_df.groupBy(key, "figure_no", "unit")
        .agg(F.sum("n_units").alias("n_units"))
        .filter("n_units != 0")
    )


def sums(
    balances_df: DataFrame, key: str, measure_fields: Sequence[StructField]
) -> DataFrame:
    """Return the sum of each measure per key, as a 64-bit integer or a double."""

    def sum_measure(measure_idx: int, field: StructField) -> Column:
        n_units = when(col("figure_no") == measure_idx, col("n_units"))
        if isinstance(field.dataType, IntegralType):
            return total(n_units).cast("long").alias(field.name)
        return total(n_units.cast("double") * col("unit")).alias(field.name)

    return balances_df.groupBy(key).agg(
        *starmap(sum_measure, enumerate(measure_fields))
    )


def _split_into_units(value: Column) -> tuple[Column, Column]:
    exponent = (
        floor(log2(F.abs(finite_or_null(value))) / _EXPONENTS_PER_UNIT)
        * _EXPONENTS_PER_UNIT
        - _MANTISSA_BITS
    )
    unit = F.pow(2.0, greatest(exponent, lit(_MIN_EXPONENT)))
    is_non_finite = value.isNotNull() & finite_or_null(value).isNull()
    return when(is_non_finite, value).otherwise(unit), when(is_non_finite, 1).otherwise(
        (value / unit).cast("long")
    )
