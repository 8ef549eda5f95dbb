"""Tests for formatting numeric columns with spreadsheet number format codes."""

import math
import random
from decimal import Decimal

from pyspark.sql.functions import col, lit

from tallyloom.functions.display import format_cell, formatted
from tests.compare import collect_rows, table
from tests.plain import display

MASK_CASES = [
    ("000-0000", "5551234", "555-1234"),
    ("(000) 000-0000", "5551234", "(000) 555-1234"),
    ("(000) 000-0000", "-442071234567", "-(44207) 123-4567"),
    ("(###) ###-####", "5551234", "() 555-1234"),
    ("00000-0000", "21341001", "02134-1001"),
    ("000-00-0000", "999999999.5", "1000-00-0000"),
    ("# ##0.00", "1234567.5", "1234 567.50"),
    ("# ##0.00", "12.5", " 12.50"),
    ('00"h"00', "930", "09h30"),
    ('"No. 0"000"; #"', "7", "No. 0007; #"),
    (r"0\.00\.00", "12345", "1.23.45"),
    ("0.000 000", "3.1415926", "3.141 593"),
    ("?? ???", "42", "    42"),
    (".00", "12.5", "12.50"),
    ("#.##", "0", "."),
    ("0,000", "7", "0,007"),
    ('#,##0.0,,"M"', "1234567890", "1,234.6M"),
    ("0 000.0%", "12.3456", "1 234.6%"),
    ('_("$"* #,##0.00_)', "1234.5", " $1,234.50 "),
    ('0"a_b"', "1", "1a_b"),
    (";(0)", "5", ""),
    (";(0)", "-5", "(5)"),
    ('0;"loss"', "-5", "loss"),
    ("[<=9999999]###-####;(###) ###-####", "2125551234", "(212) 555-1234"),
    ('General" kg"', "1.50", "1.5 kg"),
    ("##0.0E+0", "12345", "12.3E+3"),
    ("##0.0E+0", "0.005", "5.0E-3"),
    ("##0.0E+0", "999.96", "1.0E+3"),
    ("##0.0E+0", "99.96", "100.0E+0"),
    ("##0.0E+0", "-0", "0.0E+0"),
    ("0.0E-00", "12345", "1.2E04"),
    (r"#\ ?/?", "1.5", "1 1/2"),
    ("0", "1e40", "1" + "0" * 40),
    ("0.0", "0." + "9" * 60, "1.0"),
    ("0.00", "1e999", "1e999"),
    ("0.00", "1.25e-2147483648", "0.00"),
    ("0-0", " +12 ", "1-2"),
]


def test_format_cell_matches_expected_strings(spark):
    cells_df = table(spark, "code string, cell string, expected string", MASK_CASES)
    assert (
        collect_rows(
            cells_df.select(
                "code", "cell", format_cell(col("cell"), lit("number"), col("code"))
            )
        )
        == MASK_CASES
    )


def test_formatted_doubles_match_exact_arithmetic_at_any_magnitude(spark):
    rng = random.Random(0)
    numbers = [None, math.nan, math.inf, -math.inf, 0.0, -0.0]
    numbers += [2e23, 2.82879384806159e17, 1.7976931348623157e308, 0.1 + 0.2]
    numbers += [
        float(f"{rng.choice([1, -5, 995, 9995, 12345])}e{rng.randint(-9, 9)}")
        for _ in range(300)
    ]
    numbers += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-300, 300) for _ in range(300)]
    codes = ["(000) 000-0000", "# ##0.00", "??-0.0# ?", "##0.0E+0", "00.000E+0"]
    formatted_df = table(spark, "number double", zip(numbers)).select(
        *(formatted(col("number"), code) for code in codes)
    )
    assert collect_rows(formatted_df) == [
        tuple(display.apply_digit_mask(number, code) for code in codes)
        for number in numbers
    ]


def test_formatting_preserves_precision_for_all_numeric_types(spark):
    row = -(2**63), Decimal("12345678901234567890123456.785"), 0.1, 0
    df = table(spark, "a bigint, b decimal(38,3), c float, d tinyint", [row])
    formatted_df = df.select(
        *(formatted(col(name), '0 000.0000000000;(0-0);"nil"') for name in df.columns)
    )
    assert collect_rows(formatted_df) == [
        (
            "(922337203685477580-8)",
            "12345678901234567890123 456.7850000000",
            "0 000.1000000000",
            "nil",
        )
    ]


def test_formats_nearest_fraction_for_any_denominator_width(spark):
    rng = random.Random(1)
    numbers = [
        "0.5",
        "2",
        "0.375",
        "0.000001",
        *(f"{rng.uniform(0, 9):.7f}" for _ in range(200)),
    ]
    rows = [
        (cell, f"# {'?' * width}/{'?' * width}")
        for cell in numbers
        for width in range(1, 6)
    ]
    cells_df = table(spark, "cell string, code string", rows)
    formatted_df = cells_df.select(format_cell(col("cell"), lit("number"), col("code")))
    assert collect_rows(formatted_df) == [
        (display.shown("number", cell, code, False),) for cell, code in rows
    ]
