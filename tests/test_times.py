"""Tests for formatting dates, times and durations with spreadsheet number format codes."""

import random
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape

import pytest
from pyspark.sql.functions import array, col, expr, lit, transform

from tallyloom.functions.display import format_cell, format_duration, format_datetime
from tallyloom.sources.workbooks import read_formatted_rows, sheet_rows
from tests.compare import collect_rows, table
from tests.plain import workbook

LAP_TIME_SERIAL = repr(83.456 / 86_400)
EPOCH_1900_CASES = [
    (47, LAP_TIME_SERIAL, "01:23.5"),
    ("h:mm:ss.000", LAP_TIME_SERIAL, "0:01:23.456"),
    ("[ss].00", LAP_TIME_SERIAL, "83.46"),
    ("[h]:mm:ss.0", f"-{LAP_TIME_SERIAL}", "-0:01:23.5"),
    ("yyyy-mm-dd hh:mm:ss.0", "45291.9999999", "2024-01-01 00:00:00.0"),
    ("yyyy-mm-dd hh:mm:ss.000", "45291.9999999", "2023-12-31 23:59:59.991"),
    ("dd.mm.yyyy", "45356", "05.03.2024"),
    ("h:mm A/P", "0.75", "6:00 P"),
    ("h:mma/p", "0", "12:00a"),
    ('h "AM/PM"', "0.75", "18 AM/PM"),
    ("mmmmm-yy", "45356", "M-24"),
    ('h "o" "clock" mm', "45356.53125", "12 o clock 45"),
    ('d"th" mm', "45356.53125", "5th 03"),
    ('mm" sales"', "45356.53125", "03 sales"),
    ("[Magenta]m/d/yy;@", "45356", "3/5/24"),
    ("m/d/yy;;", "0", ""),
    ('m/d/yy;;"never"', "0", "never"),
    ("[<1]h:mm;m/d/yy", "0.5", "12:00"),
    ("[<1]h:mm;m/d/yy", "45356.5", "3/5/24"),
    ("[>=1]0.0;h:mm", "2.25", "2.3"),
    ("h:mm;(h:mm)", "-0.25", "(6:00)"),
    ("yyyy-mm-dd", "59", "1900-02-28"),
    ("yyyy-mm-dd", "-1", "1899-12-29"),
    ("yyyy-mm-dd", "2958465", "9999-12-31"),
    ("yyyy-mm-dd", "2958466", "2958466"),
    ("[h]", "2958466", "71003184"),
    ("[h]", "1e300", "1e300"),
]
EPOCH_1904_CASES = [
    ("yyyy-mm-dd", "0", "1904-01-01"),
    ("dddd h:mm:ss.00", "43894.5000001", "Tuesday 12:00:00.01"),
    ("h:mm", "-0.25", "-6:00"),
    ("[h]:mm", "1.5", "36:00"),
    ("0.00", "1.5", "1.50"),
]


def build_single_row_workbook(spark, cases, is_1904=False, cell_type="n"):
    cells = (
        f'<c s="{style_id}" t="{cell_type}"><v>{value}</v></c>'
        for style_id, (_, value, _) in enumerate(cases, 1)
    )
    formats = [escape(code) if isinstance(code, str) else code for code, _, _ in cases]
    content = workbook.build_workbook(
        f"<row>{''.join(cells)}</row>", formats=formats, is_1904=is_1904
    )
    return table(spark, "table_id bigint, content binary", [(1, content)])


def get_formatted_cases(workbooks_df, cases):
    formatted_cells = read_formatted_rows(workbooks_df).first().cells
    return [
        (code, value, text)
        for (code, value, _), text in zip(cases, formatted_cells, strict=True)
    ]


@pytest.mark.parametrize(
    ("cases", "is_1904"), [(EPOCH_1900_CASES, False), (EPOCH_1904_CASES, True)]
)
def test_formatted_cells_match_expected_text(spark, cases, is_1904):
    assert (
        get_formatted_cases(build_single_row_workbook(spark, cases, is_1904), cases)
        == cases
    )


@pytest.mark.parametrize(("is_1904", "serial"), [(False, "45356.5"), (True, "43894.5")])
def test_iso_date_cells_format_like_serial_dates(spark, is_1904, serial):
    cases = [
        ("yyyy-mm-dd hh:mm:ss.00", "2024-03-05T23:59:59.875", "2024-03-05 23:59:59.88"),
        ("d mmm yyyy", "1900-02-01T00:00:00", "1 Feb 1900"),
        ("d mmm yyyy h:mm", "1815-06-18T11:30:00", "18 Jun 1815 11:30"),
        (0, "2024-03-05T12:00:00", serial),
    ]
    assert (
        get_formatted_cases(
            build_single_row_workbook(spark, cases, is_1904, "d"), cases
        )
        == cases
    )


def test_format_datetime_matches_python_datetime(spark):
    rng = random.Random(0)
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    timestamps = [
        dst_gap_timestamp,
        datetime(1582, 10, 10),
        datetime(1969, 12, 31, 23, 59, 59, 999_500),
    ]
    timestamps += [
        datetime(1000, 1, 1) + timedelta(microseconds=rng.randrange(2 * 10**17))
        for _ in range(300)
    ]
    codes = "dddd d mmmm yyyy hh:mm:ss AM/PM;@", "yy-mm-dd hh:mm:ss.000", "ss.000000"

    def format_with_strftime(ts):
        seconds_ts = ts + timedelta(milliseconds=500)
        millis_ts = ts + timedelta(microseconds=500)
        return (
            f"{seconds_ts:%A %-d %B %Y %I:%M:%S %p}",
            f"{millis_ts:%y-%m-%d %H:%M:%S.%f}"[:-3],
            f"{ts:%S.%f}",
        )

    df = table(spark, "at timestamp_ntz", zip([None, *timestamps]))
    formatted_df = df.select(*(format_datetime(col("at"), code) for code in codes))
    assert collect_rows(formatted_df) == [
        (None, None, None),
        *map(format_with_strftime, timestamps),
    ]
    dates_df = table(spark, "day date", [(date.min,), (date.max,)]).select(
        format_datetime(col("day"), "d/m/yyyy h:mm")
    )
    assert collect_rows(dates_df) == [("1/1/0001 0:00",), ("31/12/9999 0:00",)]


def test_format_datetime_matches_format_cell(spark):
    codes = [
        "",
        *(
            code
            for code, _, _ in EPOCH_1900_CASES[1:]
            if "[" not in code and ";" not in code
        ),
    ]
    timestamps = datetime(2024, 3, 5, 12, 45), datetime(
        2023, 12, 31, 23, 59, 59, 991_360
    )
    df = table(
        spark,
        "serial string, at timestamp_ntz",
        zip(["45356.53125", "45291.9999999"], timestamps),
    )
    formatted_cells = transform(
        lit(codes), lambda code: format_cell(col("serial"), lit("number"), code)
    )
    formatted_timestamps = array(*(format_datetime(col("at"), code) for code in codes))
    assert collect_rows(df.select(formatted_timestamps)) == collect_rows(
        df.select(formatted_cells)
    )


def test_format_duration_selects_matching_format_section(spark):
    durations = [
        None,
        timedelta(0),
        timedelta(seconds=-59.95),
        timedelta(days=400, minutes=5),
    ]
    df = table(spark, "length interval day to second", zip(durations))
    codes = "[h]:mm", '[mm]:ss.0;([mm]:ss.0);"on time"', '[>=1][h]" hours";[s]" s"'
    assert collect_rows(
        df.select(*(format_duration(col("length"), code) for code in codes))
    ) == [
        (None, None, None),
        ("0:00", "on time", "0 s"),
        ("-0:01", "(01:00.0)", "-60 s"),
        ("9600:05", "576005:00.0", "9600 hours"),
    ]
    assert (
        spark.range(1)
        .select(format_duration(expr("INTERVAL 2 DAYS"), "[h]"))
        .first()[0]
        == "48"
    )


def test_unformatted_read_uses_second_precision(spark):
    assert sheet_rows(
        build_single_row_workbook(spark, EPOCH_1900_CASES[:1])
    ).first().cells == ["1899-12-31 00:01:23"]
