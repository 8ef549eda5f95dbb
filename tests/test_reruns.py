"""Tests for job reruns, recovery after interruption and incremental loads."""

import random
from datetime import datetime

import pytest

from tallyloom.__main__ import main
from tallyloom.plans import auto, catalog, deliveries
from tallyloom.queries.common import RUN_TIME
from tallyloom.sinks.store import Store
from tallyloom.sources.extracts import SALES_EXTRACT_SCHEMA
from tallyloom.sources.tables import SCHEMAS, read_sheets, read_table
from tests.compare import assert_rows_equal, collect_rows, table
from tests.plain import deliveries as plain_deliveries
from tests.plain import files as plain_files
from tests.plain import read, sheets, workbook


@pytest.fixture
def definitions(spark, odd_dir):
    return read_table(spark, odd_dir, "report_configs")


@pytest.fixture
def files(spark, odd_dir):
    return read_table(spark, odd_dir, "source_files")


def build_hourly_report(spark, amounts):
    """Build the config and source file tables for an hourly emailed report on one column of amounts.

    The schedule starts on 1 January 2024. The email addresses are test placeholders.
    """
    csv_bytes = "\n".join(
        ["Name,Amount", *(f"n{amount},{amount}" for amount in amounts)]
    ).encode()
    start = datetime(2024, 1, 1)
    report_config = {
        "report_id": 1,
        "report_name": "Año 100%",
        "data_source": "a.csv",
        "charts": [{"kind": "bar", "x_col": "Name", "y_col": "Amount"}],
        "timing": {"run_mode": "interval", "every_hours": 1},
        "email": {
            "enabled": True,
            "sender": "a@example.com",
            "recipients": ["b@example.com"],
        },
        "started_at": start,
    }
    return (
        table(spark, SCHEMAS["report_configs"], [report_config.values()]),
        table(spark, SCHEMAS["source_files"], [(1, "a.csv", start, csv_bytes)]),
    )


def test_cli_runs_and_backfills_configured_reports(spark, sample_dir, tmp_path, capsys):
    def run_cli(command, run_time):
        main(
            [
                command,
                sample_dir,
                "--run-time",
                run_time.isoformat(),
                "--output",
                str(tmp_path / command),
            ]
        )
        return Store(spark, capsys.readouterr().out.strip())

    assert_rows_equal(
        run_cli("run-all", RUN_TIME).read("RunLog"),
        plain_files.run_configured_reports(sample_dir),
    )
    assert "outbox" in Store(spark, tmp_path / "run-all" / "outbox")
    assert_rows_equal(
        run_cli("catch-up", plain_files.SCHEDULE_END).read("history"),
        plain_files.scheduled_reports(sample_dir),
    )


def test_rerun_does_not_duplicate_upload_reports(files, odd_dir, tmp_path):
    auto.report_uploads(files.filter("file_id < 1010"), tmp_path)
    store = auto.report_uploads(files, tmp_path)
    expected = list(plain_files.auto_report_uploads(odd_dir))
    assert_rows_equal(store.read("uploads"), expected)
    assert store.read("trends").count() == sum(upload[2] or 0 for upload in expected)
    assert store.read("previews").count() == sum(
        min(upload[2] or 0, 8) for upload in expected
    )


def test_skipped_files_are_listed_with_reason(files, tmp_path):
    reasons = dict(
        collect_rows(
            catalog.consolidate(files, "Region", "Revenue", tmp_path)
            .read("left_out")
            .drop("file_id")
        )
    )
    assert (reasons["old.xls"], reasons["latin.csv"]) == ("unsupported", "unreadable")
    assert "missing_column" in reasons.values()


def test_empty_sheets_and_rows_with_extra_cells_are_listed(spark, odd_dir, tmp_path):
    store = auto.chart_sheets(
        read_sheets(spark, odd_dir),
        read_table(spark, odd_dir, "selector_changes"),
        tmp_path,
    )
    tables_by_id = sheets.tables(odd_dir)
    assert_rows_equal(
        store.read("empty_sheets"),
        zip(tables_by_id.keys() - sheets.kept_tables(odd_dir)),
    )
    rows = [
        row for row in read(odd_dir, "sheet_rows") if row["sheet_id"] in tables_by_id
    ]
    too_long_line_ids = [
        row["line_id"]
        for row in rows
        if len(row["cells"]) > len(tables_by_id[row["sheet_id"]].headings)
    ]
    assert_rows_equal(
        store.read("surplus_rows").select("line_id"), zip(too_long_line_ids)
    )


def test_reload_result_is_independent_of_delivery_order(spark, odd_dir, tmp_path):
    delivery_rows = read(odd_dir, "ledger_drops")
    random.Random(6).shuffle(delivery_rows)
    batches = [
        table(
            spark,
            SCHEMAS["ledger_drops"],
            [row.values() for row in delivery_rows[i::3]],
        )
        for i in range(3)
    ]
    committed_totals = collect_rows(
        deliveries.compute_file_totals(
            deliveries.reload(batches[0], SALES_EXTRACT_SCHEMA, tmp_path)
        )
    )
    deliveries.apply_deliveries(
        Store(spark, tmp_path), batches[1], SALES_EXTRACT_SCHEMA
    )
    assert_rows_equal(
        deliveries.compute_file_totals(Store(spark, tmp_path)), committed_totals
    )

    for batch_df in (batches[1], batches[2], batches[0]):
        store = deliveries.reload(batch_df, SALES_EXTRACT_SCHEMA, tmp_path)
    expected = list(plain_deliveries.reload_changed_drops(odd_dir))
    assert_rows_equal(deliveries.compute_file_totals(store), expected)
    assert_rows_equal(
        deliveries.compute_file_totals(deliveries.compact(store)), expected
    )
    assert store.read("rows").count() == sum(row[4] for row in expected)
    reasons_df = store.read("quarantine").select("reason").distinct()
    assert_rows_equal(
        reasons_df, zip(["empty", "bad_header", "too_long", "bad_number"])
    )
