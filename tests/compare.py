"""Helpers for building test inputs and comparing results, ignoring row order and floating-point rounding error."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table(spark, schema, rows):
    """Create a small DataFrame through Arrow, which avoids starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_rows(df):
    return arrow_to_rows(df.toArrow())


def arrow_to_rows(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).arrow().read_all()


def assert_rows_equal(df, expected, derived=None):
    """Assert that ``df`` contains the ``expected`` rows, in any order.

    ``derived`` maps a column name to a function that computes its exact expected value from the actual row.
    Use it for columns that round a sum: the last bit of a floating-point sum depends on summation order
    and can flip a rounding tie, so these columns are checked against the sum actually returned.
    """
    columns, derived = df.columns, derived or {}
    sort_key_indices = [
        i
        for i, (name, dtype) in enumerate(df.dtypes)
        if dtype != "double" and name not in derived
    ]

    def sort_rows(rows):
        return sorted(
            map(tuple, rows), key=lambda row: [repr(row[i]) for i in sort_key_indices]
        )

    actual = sort_rows(collect_rows(df))
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        row = dict(zip(columns, actual_row))
        for name, actual_value, expected_value in zip(
            columns, actual_row, expected_row, strict=True
        ):
            if name in derived:
                assert values_match(
                    actual_value, derived[name](row), tolerance=0
                ), f"{name} of {row}"
            else:
                assert values_match(
                    actual_value, expected_value
                ), f"{name} of {row}, expected {expected_row}"
    assert len(actual) == len(expected)


def values_match(actual, expected, tolerance=1e-9):
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
