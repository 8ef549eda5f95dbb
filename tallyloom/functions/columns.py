"""Helpers for referencing the columns of a typed DataFrame and embedding small literals in a query plan."""

import json
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, from_json, lit, transform
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

# Integers summed in this type stay exact, and no partial sum can overflow.
WIDE_INTEGER = "decimal(28,0)"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return F.col(quoted(name))


def parse_expressions(*sql_exprs: str) -> list[Column]:
    """Convert SQL expression strings to columns, for methods that have no ``Expr`` variant."""
    return [expr(sql_expr) for sql_expr in sql_exprs]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once per row.

    The optimizer would inline an ordinary column into the lambdas that use it, where it would be
    evaluated once per element.
    """
    return transform(array(value), lambda x: body(x))[0]


def slots(
    prefix: str, names: Sequence[str], data_type: str | None = None
) -> dict[str, Column]:
    """Map internal aliases such as ``_key_0``, which are safe to use in SQL strings, to the named columns."""
    cols = [
        column(name).cast(data_type) if data_type else column(name) for name in names
    ]
    return {f"_{prefix}_{i}": col for i, col in enumerate(cols)}


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the integer, decimal and floating-point column names in schema order. Booleans are excluded."""
    return columns_of_type(df, NumericType)


def float_columns(df: DataFrame) -> list[str]:
    return columns_of_type(df, FloatType, DoubleType)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, since a single NaN would propagate through aggregates."""
    return df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in float_columns(df)}
    )


def to_double_array(names: list[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    cast_exprs = ", ".join(f"CAST({quoted(name)} AS double)" for name in names)
    return expr(f"CAST(array({cast_exprs}) AS array<double>)")


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given type."""
    return from_json(lit(json.dumps(value)), data_type)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal, unaffected by any time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {duration.total_seconds():f} SECONDS")
