"""Row-level operators on a single table. ``order_col`` holds the source row order and is not a data column."""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode, struct

from tallyloom.functions.aggregates import collect_sorted_structs
from tallyloom.functions.columns import (
    column,
    float_columns,
    replace_nan_with_null,
    numeric_columns,
    quoted,
)
from tallyloom.functions.labels import to_json_line
from tallyloom.functions.numbers import finite_or_null
from tallyloom.specs import NoDataWarning

# Preview row limits for an analysis and for a report without a config.
ANALYSIS_PREVIEW_ROWS = 10
AUTO_PREVIEW_ROWS = 8


def data_columns(df: DataFrame, order_col: str) -> list[str]:
    return [name for name in df.columns if name != order_col]


def preview(
    df: DataFrame, order_col: str, n: int = ANALYSIS_PREVIEW_ROWS, pos: str = "pos"
) -> DataFrame:
    """Return the first ``n`` rows in source order, with their row number in ``pos``.

    Only the order column is scanned in full. Its n-th value becomes a filter on the second scan,
    which skips every row group that starts later.
    """
    cutoff = (
        df.select(column(order_col))
        .orderBy(column(order_col))
        .limit(n)
        .agg(F.max(column(order_col)))
        .scalar()
    )
    head_df = replace_nan_with_null(
        df.filter(column(order_col) <= cutoff).orderBy(column(order_col)).limit(n)
    )
    collected = head_df.select(
        column(order_col).alias("place"), struct("*").alias("row")
    ).agg(collect_sorted_structs("place", "row"))
    return collected.select(posexplode(collected[0])).select(
        (col("pos") + 1).alias(pos), "col.row.*"
    )


def select_numeric(df: DataFrame, order_col: str) -> DataFrame:
    """Select the order column and the numeric data columns, replacing NaN with null."""
    return replace_nan_with_null(
        df.select(*map(column, [order_col, *numeric_columns(df.drop(order_col))]))
    )


def drop_blank_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Drop rows in which every data column is null or an empty string."""
    predicates = [
        f"CAST({quoted(name)} AS string) != ''" for name in data_columns(df, order_col)
    ]
    return df.filter(" OR ".join(predicates) or "false")


def warn_if_empty(df: DataFrame) -> DataFrame:
    """Emit a `NoDataWarning` if the DataFrame is empty, and return it unchanged."""
    if df.isEmpty():
        warnings.warn("no data", NoDataWarning, stacklevel=2)
    return df


def melt(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], data_type: str
) -> DataFrame:
    """Unpivot ``value_cols`` into ``column_name`` and ``value`` (cast to ``data_type``), keeping ``id_cols``."""
    cast_df = df.select(
        *map(column, id_cols),
        *(column(name).cast(data_type).alias(name) for name in value_cols),
    )
    return cast_df.unpivot(
        [column(name) for name in id_cols],
        [column(name) for name in value_cols],
        "column_name",
        "value",
    )


def json_records(df: DataFrame, order_col: str) -> DataFrame:
    """Serialize each row to a JSON ``record`` and add ``n_nulls``. JSON has no NaN or infinity, so they become null."""
    quoted_cols = [quoted(name) for name in data_columns(df, order_col)]
    n_nulls = expr(" + ".join(f"int({name} IS NULL)" for name in quoted_cols) or "0")
    return df.withColumns(
        {name: finite_or_null(column(name)) for name in float_columns(df)}
    ).select(
        column(order_col),
        to_json_line(struct(*quoted_cols)).alias("record"),
        n_nulls.alias("n_nulls"),
    )
