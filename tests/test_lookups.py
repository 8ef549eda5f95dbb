"""Tests for key lookups in stored tables and for sums that support retractions."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tallyloom.operators import balances, lookups
from tallyloom.sinks.store import KeyedRows, Store
from tallyloom.sources.tables import SCHEMAS, build_sheet_table_set
from tallyloom.streaming.merges import stream_sheet_totals
from tests.compare import assert_rows_equal, collect_rows, table
from tests.test_batch_cost import with_timestamps, read_feed_stream

EDGE_CASE_STRINGS = [
    "",
    " ",
    "it's",
    "\\",
    "${x}",
    "a\nb",
    "é",
    "É",
    "🙂",
    "x" * 500 + "1",
    "x" * 500 + "2",
]
ROWS = [
    (text, number, date(2024, 1, 1 + number % 5))
    for text in EDGE_CASE_STRINGS
    for number in (-(2**63), -1, 0, 7, 2**63 - 1)
]
COLUMN_NAMES = ["odd.name", "no", "day"]


@pytest.mark.parametrize("max_keys", [2, 1000])
@pytest.mark.parametrize("keys", [["odd.name"], ["no"], ["day", "odd.name", "no"]])
def test_lookups_are_exact_for_every_strategy(
    spark, tmp_path, monkeypatch, keys, max_keys
):
    limits = {
        "MAX_KEYS": max_keys,
        "COMPARISONS_PER_SCAN": 6,
        "PAGE_BYTES": 1,
        "SMALL_TABLE_BYTES": 0,
    }
    for name, value in limits.items():
        monkeypatch.setattr(lookups, name, value)
    schema = "`odd.name` string, no bigint, day date"
    lookup_rows = [
        *ROWS[::14],
        ROWS[-1],
        ("absent", 5, date(2000, 1, 1)),
        (None, None, None),
    ]
    store = Store(spark, tmp_path).write(
        append={"rows": KeyedRows(table(spark, schema, ROWS), keys)}
    )

    def get_key(row):
        return [row[COLUMN_NAMES.index(key)] for key in keys]

    lookup_df = table(spark, schema, lookup_rows)
    assert_rows_equal(
        store.matching("rows", lookup_df, *keys).to(lookup_df.schema),
        [row for row in ROWS if get_key(row) in map(get_key, lookup_rows)],
    )
    assert_rows_equal(
        store.unseen("rows", lookup_df, *keys).to(lookup_df.schema), lookup_rows[-2:]
    )
    assert store.matching("rows", lookup_df.limit(0), *keys).isEmpty()


def test_retracted_rows_do_not_affect_sums(spark):
    retained_rows = [
        ("a", 2**62, 0.1),
        ("a", 1, 0.25),
        ("b", None, 5e-324),
        ("c", 0, math.inf),
        ("d", 1, None),
    ]
    retracted_rows = [
        ("a", -9, 1.7e308),
        ("a", 2**62, math.inf),
        ("a", 0, math.nan),
        ("b", 1, -1e17),
    ]
    retracted_rows += [("e", 1, 0.3), ("e", 0, 0.0)]
    schema = "label string, n bigint, amount double"
    measures = ["n", "amount"]
    insert_deltas_df = balances.to_balance_deltas(
        table(spark, schema, retained_rows + retracted_rows), "label", measures, lit(1)
    )
    retracted_df = table(spark, schema, retracted_rows)
    combined_df = balances.net_balances(insert_deltas_df, "label").union(
        balances.to_balance_deltas(retracted_df, "label", measures, lit(-1))
    )
    sums_df = balances.sums(
        balances.net_balances(combined_df, "label"), "label", retracted_df.schema[1:]
    )
    assert sorted(collect_rows(sums_df)) == [
        ("a", 2**62 + 1, 0.35),
        ("b", 0, 5e-324),
        ("c", 0, math.inf),
        ("d", 1, 0.0),
    ]


def test_sheet_added_after_stream_start_is_charted(spark, tmp_path):
    for n_sheets in (1, 2):
        sheets = build_sheet_table_set(
            table(
                spark,
                SCHEMAS["sheets"],
                [(i, None, "en", ["a", "b"]) for i in range(n_sheets)],
            ),
            table(
                spark,
                SCHEMAS["sheet_rows"],
                [(i, i, [f"x{i}", "4"]) for i in range(n_sheets)],
            ),
        )
        changes_df = with_timestamps(spark.range(n_sheets - 1, n_sheets)).selectExpr(
            "id AS change_id",
            "id AS sheet_id",
            "at AS changed_at",
            "'category' AS selector",
            "'a' AS picked",
        )
        store = stream_sheet_totals(
            read_feed_stream(changes_df, tmp_path), sheets, tmp_path / "out"
        )
    assert_rows_equal(
        store.read("charts").select("table_id", "label", "value"),
        [(0, "x0", 4.0), (1, "x1", 4.0)],
    )
