"""Tests for window functions and joins on skewed data, where one hot key holds most of the rows."""

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tallyloom.operators import joins, windows
from tallyloom.operators.windows import (
    group_min,
    group_sum,
    with_group_windows,
    position,
    running_max,
    running_sum,
)
from tests.compare import assert_rows_equal, get_query_plan, collect_rows, table
from tests.plain import grouped


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE so that shuffle partitions are not coalesced and their sizes can be measured per task."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def largest_task_share(df):
    partition_sizes = Counter(
        row[-1] for row in collect_rows(df.select("*", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    ("key_type", "keys"),
    [
        ("string", [None, "", "𝒵", "Ｚ", '"']),
        (
            "timestamp_ntz",
            [datetime(2024, 3, 10, 2, 30, 0, microsecond) for microsecond in range(5)],
        ),
    ],
)
def test_window_results_are_unchanged_when_groups_are_split(
    spark, as_if_huge, key_type, keys
):
    rng = random.Random(1)
    rows = [
        (
            *rng.choices(keys, [30, 1, 20, 1, 2]),
            row_id,
            rng.choice([None, None, -5, 1, 2**40]),
        )
        for row_id in rng.sample(range(-(2**61), 2**61), 1500)
    ]
    result_df = with_group_windows(
        table(spark, f"key {key_type}, id long, value long", rows),
        ["key"],
        ["id"],
        pos=position(),
        so_far=running_sum("value"),
        peak=running_max("value"),
        whole=group_sum("value"),
        least=group_min("value"),
    )
    assert "_piece" in get_query_plan(result_df)

    def aggregate(agg_fn, window_rows):
        values = [value for _, _, value in window_rows if value is not None]
        return agg_fn(values) if values else None

    groups = grouped(sorted(rows, key=lambda row: row[1]), lambda row: row[0]).values()
    assert_rows_equal(
        result_df,
        [
            (
                *row,
                pos,
                aggregate(sum, group[:pos]),
                aggregate(max, group[:pos]),
                aggregate(sum, group),
                aggregate(min, group),
            )
            for group in groups
            for pos, row in enumerate(group, 1)
        ],
    )


def test_row_numbering_distributes_hot_key_across_tasks(spark, as_if_huge, uncoalesced):
    skewed_df = spark.range(20_000).withColumn(
        "key", expr("if(id % 10 < 8, -1, id % 100)")
    )
    assert (
        largest_task_share(
            with_group_windows(skewed_df, ["key"], ["id"], pos=position())
        )
        < 0.25
    )


def test_row_numbering_scales_to_thousands_of_range_boundaries(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(windows, "RANGES_PER_SLOT", 1000)
    numbered_df = with_group_windows(spark.range(100_000), [], ["id"], pos=position())
    assert numbered_df.filter("pos = id + 1").count() == 100_000


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_row_numbering_handles_empty_and_tiny_tables(spark, n_rows):
    assert_rows_equal(
        with_group_windows(spark.range(n_rows), [], ["id"], pos=position()),
        [(i, i + 1) for i in range(n_rows)],
    )


def test_lookup_join_distributes_hot_key_across_tasks(spark, as_if_huge, uncoalesced):
    skewed_df = spark.range(20_000).withColumn(
        "key", expr("if(id % 10 < 8, 0, id % 100)")
    )
    lookup_df = spark.range(99).selectExpr("id AS key", "id * 2 AS fact")
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], expr("id div 50"))
    assert largest_task_share(joined_df) < 0.25
    assert_rows_equal(joined_df, collect_rows(skewed_df.join(lookup_df, "key")))


def test_lookup_join_broadcasts_small_table_without_salting(spark):
    joined_df = joins.lookup_join(
        spark.range(10**12), spark.range(5), ["id"], col("id")
    )
    assert "BroadcastHashJoin" in get_query_plan(joined_df)
    assert "_lane" not in get_query_plan(joined_df)


def test_as_of_join_matches_latest_version_at_or_before_event(spark, as_if_huge):
    rng = random.Random(2)
    events = [
        (i, rng.choice(["hot"] * 8 + ["cold", "new", None]), rng.randrange(50))
        for i in range(600)
    ]
    versions = [
        (i, rng.choice(["hot"] * 8 + ["cold"]), rng.randrange(5, 50))
        for i in range(200)
    ]

    def get_latest_version_id(key, event_time):
        return max(
            (
                (ts, version_id)
                for version_id, version_key, ts in versions
                if version_key == key and ts <= event_time
            ),
            default=[None],
        )[-1]

    input_dfs = table(spark, "event int, key string, at int", events), table(
        spark, "id int, key string, at int", versions
    )
    joined_df = joins.as_of_join(*input_dfs, "key", "at", "event", "id")
    assert_rows_equal(
        joined_df, [(*event, get_latest_version_id(*event[1:])) for event in events]
    )


@pytest.mark.parametrize("estimate", [0, 50, 500, 50_000])
def test_row_numbering_is_independent_of_row_count_estimate(
    spark, as_if_huge, estimate
):
    numbered_df = with_group_windows(
        spark.range(500), [], ["id"], estimate, pos=position()
    )
    assert sorted(collect_rows(numbered_df)) == [(i, i + 1) for i in range(500)]
