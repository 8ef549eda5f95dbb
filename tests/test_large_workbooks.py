"""Check that workbooks are written and read without a task loading an entire workbook into memory."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from tallyloom.sinks.shards import export_table, read_export
from tallyloom.sources import workbooks
from tallyloom.sources.xlsx import Worksheet
from tests.compare import assert_rows_equal, collect_rows
from tests.plain import workbook


def test_shards_are_streamed_from_disk_and_corrupt_shard_raises(
    spark, task_metrics, tmp_path
):
    df = spark.range(20_000).selectExpr("id", "sha2(string(id), 256) AS note")
    output_dir = tmp_path / "año 100%"
    (shard,) = Path(
        export_table(df, "id", output_dir, "xlsx", n_shards=1).paths("shards")[0]
    ).iterdir()
    expected = [(row_id, note, 1, row_id + 2) for row_id, note in collect_rows(df)]
    tasks = task_metrics(
        lambda: assert_rows_equal(read_export(spark, output_dir), expected)
    )
    assert (
        sum(task["Input Metrics"]["Bytes Read"] for task in tasks)
        < shard.stat().st_size / 10
    )

    # Simulate corruption by zeroing 100 bytes of the shard.
    content = shard.read_bytes()
    shard.write_bytes(content[:500_000] + bytes(100) + content[500_100:])
    with pytest.raises(Exception, match="Shard 1 is damaged"):
        read_export(spark, output_dir).collect()


def test_only_start_of_large_worksheet_is_buffered(monkeypatch):
    def read_batches(rows_xml):
        files_batch = pa.record_batch(
            {"table_id": [1], "content": [workbook.build_workbook(rows_xml)]}
        )
        return workbooks._read_workbooks(1, None, iter([files_batch]))

    monkeypatch.setattr(workbooks, "MAX_HELD_BYTES", 1 << 20, raising=False)
    rows = [[f"{i:0100d}"] for i in range(80_000)]
    rows_xml = workbook.build_text_rows_xml(rows)
    actual = []
    baseline_bytes = pa.total_allocated_bytes()
    for batch in read_batches(rows_xml):
        assert pa.total_allocated_bytes() - baseline_bytes < 4 << 20
        actual += zip(batch["row_no"].to_pylist(), batch["cells"].to_pylist())
    assert sorted(actual) == list(enumerate(rows))

    # A synthetic out-of-order row at the very end still makes the whole file unreadable.
    (batch,) = read_batches(rows_xml + workbook.build_text_rows_xml([["late"]]))
    assert batch.to_pylist() == [
        {"table_id": 1, "row_no": 0, "n_rows": None, "cells": []}
    ]
