"""Test cell and CSV parsing against the pure-Python reference implementations."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from tallyloom.functions import cells, csv_text
from tests.compare import assert_rows_equal, collect_rows, table
from tests.odd_tables import (
    CSV_TEXTS,
    NON_NUMERIC_VALUES,
    NBSP,
    MALFORMED_NUMBERS,
    NUMBERS,
)
from tests.plain import text

CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "a",
    "é",
    "\\",
    "|",
]


def generate_random_texts(fragments, n, fragment_limit):
    rng = random.Random(3)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
        for _ in range(n)
    ]


def test_cell_parsers_match_reference(spark):
    fragments = [
        *"0179.eE+-xXobf_ \t\n\x0b\x1c\x85~",
        NBSP,
        "0x",
        "Infinity",
        "true",
        "FALSE",
        "NA",
        "ſ",
    ]
    edge_cases = [
        "0x" + "f" * 40,
        "0b" + "1" * 70,
        "0o" + "0" * 30 + "7",
        "1e999",
        str(2**63),
        str(-(2**63)),
    ]
    edge_cases += [
        "0x20000000000001001",
        "0x20000000000001000",
        oct(2**70 + 2**17 + 1),
        bin(2**70 + 2**17 + 1),
    ]
    samples = [
        *NUMBERS,
        *MALFORMED_NUMBERS,
        *NON_NUMERIC_VALUES,
        *cells.MISSING_TOKENS,
        *edge_cases,
        *generate_random_texts(fragments, 20_000, 5),
    ]
    parsers = {
        cells.present: text.present,
        cells.decimal_value: text.decimal,
        cells.integer_value: text.integer,
        cells.boolean_value: text.boolean,
        cells.lenient_value: text.lenient,
        cells.starts_like_number: lambda cell: (
            None if cell is None else text.starts_like_number(cell)
        ),
        cells.strip: lambda cell: cell and cell.strip(text.WHITE_SPACE),
    }
    df = table(spark, "no int, cell string", enumerate(samples))
    parsed_df = df.select(
        "*", *(parser(col("cell")).alias(parser.__name__) for parser in parsers)
    )
    assert_rows_equal(
        parsed_df,
        [
            (i, cell, *(reference(cell) for reference in parsers.values()))
            for i, cell in enumerate(samples)
        ],
    )


def assert_split_matches_reference(spark, texts, separator):
    content = csv_text.strip_bom(col("text"))
    records = transform(
        csv_text.records(content, separator),
        lambda record: csv_text.fields(record, separator),
    )
    df = table(spark, "text string", zip(texts)).select(
        "text",
        records,
        csv_text.ends_inside_quotes(content, separator),
        csv_text.is_well_formed(content, lit(2), separator),
    )
    for document, actual, ends_inside_quotes, is_well_formed in collect_rows(df):
        expected, has_unclosed_quote = text.split_csv(document, separator)
        assert [
            [cell or None for cell in record] for record in actual
        ] == expected, repr(document)
        assert ends_inside_quotes == has_unclosed_quote, repr(document)
        assert is_well_formed == (
            not has_unclosed_quote and all(len(record) <= 2 for record in expected)
        ), repr(document)


@pytest.mark.parametrize("separator", [",", "\t", "|"])
def test_csv_split_matches_reference(spark, separator):
    assert_split_matches_reference(
        spark, CSV_TEXTS + generate_random_texts(CSV_FRAGMENTS, 5000, 14), separator
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    rows=st.lists(st.lists(st.text(), min_size=2, max_size=5), min_size=10, max_size=30)
)
def test_csv_record_round_trip(spark, rows):
    df = table(spark, "cells array<string>", zip(rows))
    assert collect_rows(
        df.select(csv_text.fields(csv_text.to_csv_record(col("cells"))))
    ) == list(zip(rows))


def test_long_fields_and_many_records_do_not_overflow_stack(spark):
    assert_split_matches_reference(
        spark, ['"' + 'ab""\n' * 100_000 + '"', "a,b\n" * 100_000, '"",' * 50_000], ","
    )
