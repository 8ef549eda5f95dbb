"""Round-trip tests for exports, using both the library's readers and independent ones."""

import csv
import json
import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from tallyloom.plans.requests import export_requests
from tallyloom.queries.common import RUN_TIME
from tallyloom.queries.files import workbook_display_text
from tallyloom.queries.formats import to_json_records
from tallyloom.queries.reports import export_workbook_shards
from tallyloom.sinks.shards import FORMATS, export_table, read_export
from tallyloom.sources.tables import read_table
from tests.compare import assert_rows_equal, collect_rows, table
from tests.odd_tables import NOTES
from tests.plain import files, grouped, read, text, workbook
from tests.plain.ledger import known


def list_data_files(store, name):
    return sorted(
        path
        for path in Path(store.paths(name)[0]).iterdir()
        if not path.name.startswith(("_", "."))
    )


def test_json_records_round_trip(spark, data_dir):
    rows_by_id = {
        row.pop("row_id"): {name: known(value) for name, value in row.items()}
        for row in read(data_dir, "ledger")
    }
    records = collect_rows(to_json_records(spark, data_dir))
    assert len(records) == len(rows_by_id)
    for row_id, record, n_nulls in records:
        parsed = json.loads(record, parse_constant=pytest.fail)
        timestamps = {
            name: datetime.fromisoformat(parsed[name])
            for name in ("received_at", "booked_at")
            if parsed[name]
        }
        assert "\n" not in record
        assert (parsed | timestamps, n_nulls) == (
            rows_by_id[row_id],
            list(parsed.values()).count(None),
        )


def test_workbook_shards_round_trip_in_order(spark, data_dir):
    def to_exported_value(value):
        return (
            value.replace(microsecond=0)
            if isinstance(value, datetime)
            else None if value == "" else known(value)
        )

    actual = sorted(
        collect_rows(export_workbook_shards(spark, data_dir)), key=lambda row: row[1:3]
    )
    expected = sorted(
        tuple(map(to_exported_value, row.values())) for row in read(data_dir, "ledger")
    )
    assert [(row[0], *row[3:]) for row in actual] == expected
    shards = grouped(actual, lambda row: row[1])
    assert list(shards) == list(range(1, len(shards) + 1))
    assert all(
        [row[2] for row in rows] == list(range(2, len(rows) + 2))
        for rows in shards.values()
    )


def test_workbook_shard_rolls_over_at_max_rows(spark, tmp_path):
    rows = [
        (i, -math.inf, True, datetime(1899 + i, 1, 1, 2, 3, 4, 5), "=A1")
        for i in range(5)
    ]
    df = table(
        spark,
        "id long, `a&b` double, flag boolean, at timestamp_ntz, note string",
        rows,
    )
    store = export_table(df, "id", tmp_path, "xlsx", n_shards=1, max_rows=2)
    shard_contents = [path.read_bytes() for path in list_data_files(store, "shards")]
    assert [workbook.get_sheet_names(content) for content in shard_contents] == [
        ["Data"]
    ] * 3
    assert [workbook.table(content)[0] for content in shard_contents] == [
        df.columns
    ] * 3
    cell_types = [
        kind
        for (row_no, _), (kind, _) in workbook.cells(shard_contents[2]).items()
        if row_no > 1
    ]
    assert cell_types == ["number", "number", "boolean", "date", "text"]
    assert_rows_equal(
        read_export(spark, tmp_path),
        [
            (
                i,
                amount,
                flag,
                timestamp.replace(microsecond=0),
                note,
                i // 2 + 1,
                i % 2 + 2,
            )
            for i, amount, flag, timestamp, note in rows
        ],
    )


def test_csv_shards_are_standard_csv_ordered_by_file_name(spark, tmp_path):
    store = export_table(
        table(spark, "id int, note string", list(enumerate(NOTES))[::-1]),
        "id",
        tmp_path,
    )
    records = []
    for path in list_data_files(store, "shards"):
        with path.open(newline="", encoding="utf-8") as stream:
            header, *rows = csv.reader(stream)
        assert header == ["id", "note"]
        records += rows
    assert records == [[str(i), note or ""] for i, note in enumerate(NOTES)]


@pytest.mark.parametrize("file_format", FORMATS)
def test_rerun_publishes_only_new_shards_and_retains_old_files(
    spark, tmp_path, file_format
):
    old_shards = list_data_files(
        export_table(spark.range(100), "id", tmp_path, file_format, n_shards=4),
        "shards",
    )
    store = export_table(spark.range(3), "id", tmp_path, file_format, n_shards=1)
    (new_shard,) = list_data_files(store, "shards")
    assert len(old_shards) == 4 and store.superseded("shards") == [
        str(old_shards[0].parent)
    ]
    assert set(tmp_path.glob("shards/*/part-*")) == {*old_shards, new_shard}
    assert_rows_equal(read_export(spark, tmp_path).select("id"), zip(range(3)))


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_shards_respect_max_rows_and_record_row_positions(spark, tmp_path, file_format):
    store = export_table(
        spark.range(50_000), "id", tmp_path, file_format, n_shards=1, max_rows=12_000
    )
    assert len(list_data_files(store, "shards")) == 5
    assert (
        read_export(spark, tmp_path).filter("pos = id + 1 AND id % 2 = 1").count()
        == 25_000
    )


def test_input_columns_do_not_collide_with_internal_columns(spark, tmp_path):
    df = spark.range(9).selectExpr(
        "-id AS _key", "id AS _range", "id AS row", "id AS `odd.name`"
    )
    export_table(df, "_key", tmp_path, n_shards=3)
    assert_rows_equal(
        read_export(spark, tmp_path), [(-i, i, i, i, 9 - i) for i in range(9)]
    )


def test_single_column_export_preserves_null_rows(spark, tmp_path):
    export_table(
        table(spark, "id int, pos int", [(1, 5), (2, None), (3, 7)]),
        "id",
        tmp_path,
        keep_order=False,
    )
    assert_rows_equal(read_export(spark, tmp_path), [(5, 1), (None, 2), (7, 3)])


def test_requests_with_same_timestamp_get_separate_typed_workbooks(spark, tmp_path):
    payloads = ["n,ok,mixed\n007,TRUE,1\nNA,false,x", "only"]
    request_rows = [
        (i, RUN_TIME, "export", json.dumps({"csv": payload}))
        for i, payload in enumerate(payloads)
    ]
    requests_df = table(
        spark,
        "request_id long, received_at timestamp_ntz, route string, body string",
        request_rows,
    )
    first, second = list_data_files(export_requests(requests_df, tmp_path), "workbooks")
    assert (first.name, second.name) == (
        "0-report_20240501_080000.xlsx",
        "1-report_20240501_080000.xlsx",
    )
    assert workbook.table(second.read_bytes()) == (["only"], [])
    assert {
        address: cell
        for address, cell in workbook.cells(first.read_bytes()).items()
        if address[0] > 1
    } == {
        (2, 1): ("number", "7"),
        (2, 2): ("boolean", "true"),
        (2, 3): ("text", "1"),
        (3, 2): ("boolean", "false"),
        (3, 3): ("text", "x"),
    }


def parse_exact_decimal(cell):
    return None if text.decimal(cell) is None else Decimal(cell)


def normalize_cells(rows, parse_number):
    """Parse cells into typed values so that different representations of a number or boolean compare equal."""
    parsers = parse_number, text.boolean, lambda cell: cell or ""
    return [
        [
            next(value for parser in parsers if (value := parser(cell)) is not None)
            for cell in row
        ]
        for row in rows
    ]


def assert_worksheet_matches(
    content, sheet_idx, headings, rows, parse_number=text.decimal
):
    """Compare a worksheet to the expected table, padding it because trailing empty rows and columns are not stored."""
    header, sheet_rows = workbook.table(content, sheet_idx)
    actual = [
        text.pad_cells(row, len(headings))
        for row in [header, *sheet_rows, *[[]] * (len(rows) - len(sheet_rows))]
    ]
    assert normalize_cells(actual, parse_number) == normalize_cells(
        [headings, *rows], parse_number
    )


def test_workbook_display_text_preserves_shape_and_values(spark, data_dir):
    lines_by_file = grouped(
        sorted(collect_rows(workbook_display_text(spark, data_dir))), lambda row: row[0]
    )
    for file_id, row_no, col_pos, kind, cell in files.scan_excel(data_dir):
        if kind == "unreadable":
            assert lines_by_file[file_id] == [(file_id, kind, 0, None)]
            continue
        display_text = next(csv.reader([lines_by_file[file_id][row_no - 1][3]]))[
            col_pos - 1
        ]
        assert display_text == cell if kind == "text" else display_text
        if kind == "number":
            assert float(
                display_text.replace(",", "").removesuffix(" days")
            ) == pytest.approx(float(cell), abs=0.0501)
