"""Tests for chart lists with many grouping keys."""

import re

from pyspark.sql.functions import expr

from tallyloom.operators.charts import ChartList
from tallyloom.specs import ChartSpec
from tests.compare import assert_rows_equal, get_query_plan

N_KEYS, N_ROWS = 64, 200
KEY_TYPES = {"string": str, "bigint": int, "double": float}


def build_wide_chart_list(spark):
    """Build a chart list with one pie chart per key column, each using a separate measure."""
    type_names = list(KEY_TYPES)
    keys = (
        expr(f"CAST(nullif(id % {i + 2}, 0) AS {type_names[i % 3]}) AS key{i}")
        for i in range(N_KEYS)
    )
    measures = (expr(f"id + {i} AS measure{i}") for i in range(N_KEYS))
    specs = [
        ChartSpec("pie", key=f"key{i}", measures=(f"measure{i}",))
        for i in range(N_KEYS)
    ]
    return ChartList(spark.range(N_ROWS).select(*keys, *measures), specs)


def test_each_key_is_aggregated_and_sorted_in_its_native_type(spark):
    expected = []
    for i in range(N_KEYS):
        convert = list(KEY_TYPES.values())[i % 3]
        sums = {
            convert(key): sum(row_id + i for row_id in range(key, N_ROWS, i + 2))
            for key in range(1, i + 2)
        }
        for pos, key in enumerate(sorted(sums), 1):
            expected.append(
                (
                    i + 1,
                    pos,
                    str(key),
                    float(sums[key]),
                    100 * sums[key] / sum(sums.values()),
                )
            )
    assert_rows_equal(
        build_wide_chart_list(spark)
        .grouped()
        .points.select("chart_pos", "pos", "label", "value", "pct"),
        expected,
    )


def test_aggregate_schema_does_not_grow_with_key_count(spark):
    sums_df = build_wide_chart_list(spark).sums()
    assert len(sums_df.columns) == len(KEY_TYPES) + 2
    assert set(
        re.findall(
            r"^(?:Keys|Functions) \[(\d+)\]", get_query_plan(sums_df), re.MULTILINE
        )
    ) == {"4", "1"}
