"""Tests that streaming jobs match batch results as files arrive, despite failures before and after a commit."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tallyloom.operators.charts import ChartList
from tallyloom.operators.profile import numeric_stats
from tallyloom.plans.requests import read_responses
from tallyloom.queries.common import LEDGER_CHARTS, MEASURES
from tallyloom.sinks.store import Store
from tallyloom.sources.extracts import SALES_EXTRACT_SCHEMA
from tallyloom.sources.tables import SCHEMAS, read_sheets, read_table
from tallyloom.streaming import merges, summaries
from tallyloom.streaming.runner import read_parquet_stream
from tests.compare import assert_rows_equal, collect_rows
from tests.plain import deliveries, grouped, ledger, read, requests, sheets


@pytest.fixture
def with_stops(spark, odd_dir, tmp_path, monkeypatch):
    """Stream a table to a job as two files, injecting a failure before its first commit and another just after it."""

    def run_with_failures(table_name, job):
        input_dir = tmp_path / "feed"
        arrow_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        original_commit = Store.commit
        input_dir.mkdir()

        def run_job():
            return job(
                read_parquet_stream(
                    spark, str(input_dir), SCHEMAS[table_name], files_per_batch=1
                ),
                tmp_path / "out",
            )

        def fail_before_commit(store, **metadata):
            raise InterruptedError

        def fail_after_commit(store, **metadata):
            original_commit(store, **metadata)
            raise InterruptedError

        pq.write_table(arrow_table[1::2], input_dir / "first.parquet")
        for failing_commit in (fail_before_commit, fail_after_commit):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(Store, "commit", failing_commit)
                run_job()
        pq.write_table(arrow_table[::2], input_dir / "second.parquet")
        assert run_job().facts["batch_id"] == 1
        return Store(spark, tmp_path / "out")

    return run_with_failures


def test_statistics_match_batch(spark, odd_dir, with_stops):
    store = with_stops(
        "ledger",
        lambda stream_df, output_dir: summaries.refresh_statistics(
            stream_df, MEASURES, "received_at", output_dir
        ),
    )
    max_received_at = max(row["received_at"] for row in read(odd_dir, "ledger"))
    batch_df = numeric_stats(read_table(spark, odd_dir, "ledger"), MEASURES)
    streamed_df = store.read("statistics").select(*batch_df.columns, "as_of")
    assert_rows_equal(
        streamed_df, [(*row, max_received_at) for row in collect_rows(batch_df)]
    )


def test_charts_match_batch(spark, odd_dir, with_stops):
    store = with_stops(
        "ledger",
        lambda stream_df, output_dir: summaries.refresh_charts(
            stream_df, LEDGER_CHARTS, output_dir
        ),
    )
    batch_charts = ChartList(read_table(spark, odd_dir, "ledger"), LEDGER_CHARTS)
    assert_rows_equal(
        store.read("charts"), collect_rows(batch_charts.points(batch_charts.sums()))
    )


def test_unique_counts_match_batch(odd_dir, with_stops):
    store = with_stops(
        "ledger",
        lambda stream_df, output_dir: summaries.refresh_unique_counts(
            stream_df, ["note"], output_dir
        ),
    )
    notes = [row["note"] for row in read(odd_dir, "ledger") if row["note"] is not None]
    assert collect_rows(store.read("unique_counts")) == [
        ("note", len(notes), len(set(notes)))
    ]


def test_profile_matches_batch(odd_dir, with_stops):
    store = with_stops(
        "ledger_text",
        lambda stream_df, output_dir: summaries.refresh_profile(
            stream_df, "row_id", output_dir
        ),
    )
    assert_rows_equal(store.read("profile"), ledger.stream_auto_profile(odd_dir))


def test_delivery_totals_match_batch(odd_dir, with_stops):
    def job(stream_df, output_dir):
        return merges.stream_delivery_totals(
            stream_df,
            SALES_EXTRACT_SCHEMA,
            "Region",
            ["Revenue", "Expenses"],
            output_dir,
        )

    assert_rows_equal(
        with_stops("ledger_drops", job).read("totals"),
        deliveries.stream_drop_totals(odd_dir),
    )


def test_request_responses_match_batch(odd_dir, with_stops):
    store = with_stops("api_requests", merges.stream_answers)
    assert_rows_equal(
        store.read("answers").drop("charts_ok", "charts_failed"),
        requests.stream_request_answers(odd_dir),
    )
    assert read_responses(store).count() == store.read("answers").count()


def test_sheet_totals_match_batch(spark, odd_dir, with_stops):
    sheet_tables = read_sheets(spark, odd_dir)
    store = with_stops(
        "selector_changes",
        lambda stream_df, output_dir: merges.stream_sheet_totals(
            stream_df, sheet_tables, output_dir
        ),
    )
    charts_df = store.read("charts").select(
        "table_id", "pos", "category_pos", "value_pos", "label", "value"
    )
    assert_rows_equal(charts_df, sheets.stream_selector_charts(odd_dir))
