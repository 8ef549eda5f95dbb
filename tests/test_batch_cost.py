"""Check that the I/O cost of a small incremental batch stays roughly constant as the stored history grows tenfold."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import expr, lit
from tallyloom.functions.columns import timestamp_ntz_literal
from tallyloom.operators.lookups import MAX_COVERING_RANGES, MAX_KEYS, ROWS_PER_PAGE
from tallyloom.plans import deliveries
from tallyloom.plans.requests import process_analysis_requests
from tallyloom.sinks.store import Store, Upsert
from tallyloom.sources.extracts import SALES_EXTRACT_SCHEMA
from tallyloom.sources.tables import build_sheet_table_set
from tallyloom.staging import stage
from tallyloom.streaming import merges
from tallyloom.streaming.runner import read_parquet_stream
from tests.compare import table
from tests.odd_tables import HEADER

SMALL, TENFOLD = 2_000, 20_000


@pytest.fixture
def records_moved(task_metrics):
    """Return a function that counts the records read and written by an action's tasks."""

    def count_records(action):
        tasks = task_metrics(action)
        return sum(
            task["Input Metrics"]["Records Read"]
            + task["Output Metrics"]["Records Written"]
            for task in tasks
        )

    return count_records


def with_timestamps(ids_df):
    return ids_df.withColumn(
        "at",
        timestamp_ntz_literal(datetime(2024, 1, 1))
        + expr("make_dt_interval(0, 0, int(id) * 20)"),
    )


def sample_history_ids(spark, size, offset=0):
    """Sample 500 IDs uniformly from a history of ``size`` rows, shifted by ``offset``."""
    return table(
        spark,
        "id bigint",
        [(offset + i,) for i in random.Random(0).sample(range(size), 500)],
    )


def build_deliveries(ids_df, n_files):
    """Build one delivery per ID. IDs at or above ``n_files`` redeliver an earlier file."""
    csv_text = lit(f"{HEADER}\nJan,North,Food,4,2,3")
    name_expr = f"hex(xxhash64(id % {n_files})) || '.csv' AS file_name"
    return (
        with_timestamps(ids_df)
        .selectExpr("id AS drop_id", name_expr, "at AS delivered_at")
        .withColumn("csv_text", csv_text)
    )


def read_feed_stream(df, base_dir):
    df.write.mode("append").parquet(str(base_dir / "feed"))
    return read_parquet_stream(df.sparkSession, str(base_dir / "feed"), df.schema)


def reloads(spark, size):
    return lambda ids_df, base_dir: deliveries.reload(
        build_deliveries(ids_df, size), SALES_EXTRACT_SCHEMA, base_dir
    )


def delivery_totals(spark, size):
    def run_job(ids_df, base_dir):
        stream_df = read_feed_stream(build_deliveries(ids_df, size), base_dir)
        merges.stream_delivery_totals(
            stream_df, SALES_EXTRACT_SCHEMA, "Region", ["Revenue"], base_dir / "out"
        )

    return run_job


def answers(spark, size):
    def run_job(ids_df, base_dir):
        requests_df = with_timestamps(ids_df).selectExpr(
            "id AS request_id",
            "at AS received_at",
            "'analyze' AS route",
            "'{}' AS body",
        )
        process_analysis_requests(requests_df, base_dir)

    return run_job


def sheet_totals(spark, size):
    sheets = build_sheet_table_set(
        stage(
            spark.range(size).selectExpr(
                "id AS sheet_id", "array('a', 'b') AS headings"
            )
        ),
        stage(
            spark.range(size).selectExpr(
                "id AS line_id", "id AS sheet_id", "array('x', '1') AS cells"
            )
        ),
    )

    def run_job(ids_df, base_dir):
        picked_expr = f"if(id < {size}, 'a', 'b') AS picked"
        columns = (
            "id AS change_id",
            f"id % {size} AS sheet_id",
            "at AS changed_at",
            "'category' AS selector",
            picked_expr,
        )
        merges.stream_sheet_totals(
            read_feed_stream(with_timestamps(ids_df).selectExpr(*columns), base_dir),
            sheets,
            base_dir / "out",
        )

    return run_job


@pytest.mark.parametrize("make_job", [reloads, delivery_totals, answers, sheet_totals])
def test_batch_cost_does_not_scale_with_history(
    spark, tmp_path, records_moved, make_job
):
    costs = []
    for size in (SMALL, TENFOLD):
        run_job, base_dir = make_job(spark, size), tmp_path / str(size)
        run_job(spark.range(size), base_dir)
        late_and_new_df = spark.range(1).union(spark.range(size, size + 3))
        costs.append(records_moved(lambda: run_job(late_and_new_df, base_dir)))
    assert 0 < costs[1] < costs[0] + (TENFOLD - SMALL) / 10


@pytest.mark.parametrize(
    "key", ["id * 7", "repeat('folder/', 12) || hex(xxhash64(id))"]
)
def test_random_lookups_read_at_most_one_page_per_key_at_any_store_size(
    spark, tmp_path, records_moved, key
):
    for size in (200_000, 2_000_000):
        upsert = Upsert(spark.range(size).selectExpr(f"{key} AS key", "id"), ["key"])
        store = (
            Store(spark, tmp_path / str(size)).write(upsert={"rows": upsert}).commit()
        )
        keys_df = sample_history_ids(spark, size).selectExpr(f"{key} AS key")
        result_df = store.near("rows", keys_df, "key")
        assert (
            result_df.count()
            == 500
            <= records_moved(result_df.collect)
            <= 500 * ROWS_PER_PAGE
        )


def test_large_batch_with_few_late_keys_avoids_full_scan(
    spark, tmp_path, records_moved
):
    size, n_recent = 600_000, MAX_KEYS + 1
    key_expr = "'drops/' || date_add(DATE'2022-01-01', int(id div 1000)) || '/' || lpad(id, 7, '0') || '.csv' AS key"
    store = Store(spark, tmp_path).write(
        upsert={"rows": Upsert(spark.range(size).selectExpr(key_expr), ["key"])}
    )
    keys_df = (
        spark.range(size - n_recent, size)
        .union(spark.range(0, 500_000, 25_000))
        .selectExpr(key_expr)
    )
    assert store.matching("rows", keys_df, "key").count() == n_recent + 20
    assert (
        records_moved(store.near("rows", keys_df, "key").count)
        <= n_recent + MAX_COVERING_RANGES * ROWS_PER_PAGE
    )


@pytest.mark.parametrize("make_job", [reloads, delivery_totals, sheet_totals])
def test_random_update_cost_does_not_scale_with_history(
    spark, tmp_path, records_moved, make_job
):
    costs = []
    for size in (200_000, 600_000):
        run_job, base_dir = make_job(spark, size), tmp_path / str(size)
        run_job(spark.range(size), base_dir)
        costs.append(
            records_moved(
                lambda: run_job(sample_history_ids(spark, size, offset=size), base_dir)
            )
        )
    assert 0 < costs[1] < 1.1 * costs[0]
