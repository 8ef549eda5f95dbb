"""Test sketches and sampling against exact counts, and the role model against held-out user selections."""

import math
from collections import Counter
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from tallyloom.operators import estimates
from tallyloom.plans.suggestions import learn_roles
from tallyloom.queries import estimates as queries
from tallyloom.queries.sheets import TRAINING_CUTOFF, learn_role_picks
from tallyloom.sources.tables import SCHEMAS, build_sheet_table_set
from tests.compare import assert_rows_equal, collect_rows, table
from tests.plain import grouped, read, sheets
from tests.plain.ledger import known

pytestmark = pytest.mark.tables("sf0.1", "built-odd")


def is_close(estimate, values):
    exact = len(set(values) - {None})
    return abs(estimate - exact) <= 0.05 * exact


def test_approx_distinct_counts_per_branch(spark, data_dir):
    rows_by_branch = grouped(read(data_dir, "ledger"), lambda row: row["branch"])
    actual = collect_rows(queries.approx_distinct_counts(spark, data_dir))
    assert len(actual) == 4 * len(rows_by_branch.keys() - {None})
    for branch, col_name, n_values, estimate in actual:
        values = [
            row[col_name] for row in rows_by_branch[branch] if row[col_name] is not None
        ]
        assert estimate <= n_values == len(values)
        assert is_close(estimate, values)


def test_distinct_count_sketch_is_accurate_at_high_cardinality(spark):
    ((_, n_values, estimate),) = collect_rows(
        estimates.unique_counts(spark.range(10**6).selectExpr("id div 2 AS n"), ["n"])
    )
    assert n_values == 10**6
    assert is_close(estimate, range(500_000))


def assert_frequent_items(actual, col_name, values):
    counts = Counter(value for value in values if value is not None)
    reported = {
        label: (n_rows, n_values)
        for column, label, n_rows, n_values in actual
        if column == col_name
    }
    n_values = counts.total()
    assert reported.keys() >= {
        label for label, count in counts.items() if count >= 0.005 * n_values
    }
    for label, (estimate, n_counted) in reported.items():
        assert n_counted == n_values
        assert counts[label] >= 0.003 * n_values
        assert abs(estimate - counts[label]) <= 0.001 * n_values


def test_frequent_labels(spark, data_dir):
    actual = collect_rows(queries.approx_frequent_labels(spark, data_dir))
    rows = read(data_dir, "ledger")
    for col_name in ("branch", "account", "note"):
        assert_frequent_items(actual, col_name, [row[col_name] for row in rows])


def test_frequent_labels_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr(
        "string(CASE WHEN id % 200 < 3 THEN id % 200 ELSE -id END) AS label"
    )
    actual = collect_rows(estimates.estimate_frequent_labels(df, ["label"]))
    assert len(actual) == 3
    assert_frequent_items(actual, "label", [label for (label,) in collect_rows(df)])


def test_sample_estimates_revenue_per_category(spark, data_dir):
    rows_by_category = grouped(read(data_dir, "ledger"), lambda row: row["category"])
    actual = collect_rows(queries.sampled_chart_draft(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(rows_by_category.keys() - {None})
    for label, n_rows, n_sampled, estimate in actual:
        revenues = [known(row["revenue"]) or 0.0 for row in rows_by_category[label]]
        assert n_rows == len(revenues)
        assert abs(n_sampled - n_rows / 10) <= 2 + 2 * math.sqrt(n_rows)
        assert abs(estimate - sum(revenues)) <= 21 * math.hypot(*revenues)


def test_sample_is_independent_of_partitioning(spark):
    is_sampled = estimates.is_sampled("id", 10)
    assert_rows_equal(
        spark.range(5000).repartition(7).filter(is_sampled),
        collect_rows(spark.range(5000).filter(is_sampled)),
    )


def test_holdout_accuracy_is_comparable_to_popularity_baseline(spark, data_dir):
    is_holdout = {
        sheet["sheet_id"]: sheet["pasted_at"] >= TRAINING_CUTOFF
        for sheet in read(data_dir, "sheets")
    }
    tables = sheets.kept_tables(data_dir)
    selectors = ("category", "value")
    selections = {
        (sheet_id, selector): tables[sheet_id].headings[col_idx]
        for sheet_id, sheet_selections in sheets.picks(data_dir).items()
        for selector, col_idx in sheet_selections.items()
        if sheet_id in tables and selector in selectors
    }
    popularity = Counter(
        (selector, name)
        for (sheet_id, selector), name in selections.items()
        if not is_holdout[sheet_id]
    )
    predictions = sorted(collect_rows(learn_role_picks(spark, data_dir)))
    assert [row[:2] for row in predictions] == list(
        product(sorted(filter(is_holdout.get, tables)), selectors)
    )
    accuracy_deltas = []
    for sheet_id, selector, col_pos, name, score in predictions:
        assert tables[sheet_id].headings[col_pos - 1] == name
        assert 0 <= score <= 1
        if (sheet_id, selector) in selections:
            counts = {
                heading: popularity[selector, heading]
                for heading in tables[sheet_id].headings
            }
            selected = selections[sheet_id, selector]
            accuracy_deltas.append(
                (name == selected) - (max(counts, key=counts.get) == selected)
            )
    assert (
        len(accuracy_deltas) < 100
        or sum(accuracy_deltas) / len(accuracy_deltas) >= -0.1
    )


def test_model_trains_only_on_sheets_before_cutoff(spark, tmp_path):
    before_cutoff = datetime(2024, 1, 1)
    after_cutoff = datetime(2024, 4, 1)
    sheet_records = [
        (i, before_cutoff, "en", ["Month", "Region", "Units", "Revenue"])
        for i in range(6)
    ]
    sheet_records += [(6, after_cutoff, "en", ["Mes", " REGION", "Peso", "revenue"])]
    rows = [(i, i, ["Jan", "North", "1", "2"]) for i in range(7)]
    tables = build_sheet_table_set(
        table(spark, SCHEMAS["sheets"], sheet_records),
        table(spark, SCHEMAS["sheet_rows"], rows),
    )
    changes_df = table(
        spark,
        SCHEMAS["selector_changes"],
        [
            (
                4 * sheet_id + col_idx,
                sheet_id,
                after_cutoff,
                selector,
                headings[col_idx],
            )
            for sheet_id, _, _, headings in sheet_records
            for selector, col_idx in (("category", 1), ("value", 3))
        ],
    )

    def train_and_evaluate(change_log_df):
        store = learn_roles(tables, change_log_df, TRAINING_CUTOFF, tmp_path)
        return dict(
            collect_rows(store.read("suggestions").select("selector", "col_pos"))
        ), store.read("accuracy")

    suggestions, accuracy_df = train_and_evaluate(changes_df)
    assert suggestions == {"category": 2, "value": 4}
    assert_rows_equal(accuracy_df, [("category", 1, 1.0, 0.0), ("value", 1, 1.0, 0.0)])
    assert train_and_evaluate(changes_df.filter(col("sheet_id") == 6))[0] == {
        "category": 1,
        "value": 3,
    }
