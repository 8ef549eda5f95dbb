"""Tests for single-table reports: published outputs and handling of partial failures."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tallyloom.__main__ import main
from tallyloom.operators import charts, profile, rows, series
from tallyloom.operators.charts import ChartList
from tallyloom.plans import auto, reports
from tallyloom.plans.analysis import analyze_table
from tallyloom.plans.branches import publish_branch_reports
from tallyloom.plans.requests import process_analysis_requests, read_responses
from tallyloom.queries import profiles
from tallyloom.queries.charts import row_share
from tallyloom.queries.reports import write_report_bundle
from tallyloom.sinks import documents
from tallyloom.sinks.shards import read_export
from tallyloom.sinks.store import Store
from tallyloom.sources.extracts import SALES_EXTRACT_SCHEMA
from tallyloom.sources.tables import SCHEMAS, read_table
from tallyloom.specs import ChartSpec, NoDataWarning, ReportSpec, build_default_charts
from tests.compare import assert_rows_equal, get_query_plan, collect_rows, table
from tests.odd_tables import HEADER
from tests.plain import grouped, ledger, requests, text, workbook

RUN_TIME = datetime(2024, 5, 1, 8)
TEAM_ROWS = [
    ("red", 10.0, True),
    ("blue", None, False),
    (None, 5.0, True),
    (None, None, None),
    ("red", 30.0, True),
]
TEAM_ROWS += [("green", 15.5, False)]
PIE_SPEC = ChartSpec("pie", "team", ("net.amount",))


@pytest.fixture
def teams(spark):
    indexed_rows = [(i, *row) for i, row in enumerate(TEAM_ROWS)]
    return table(
        spark, "id int, team string, `net.amount` double, active boolean", indexed_rows
    )


def read_json_document(store):
    (path,) = Path(store.paths("document")[0]).iterdir()
    return json.loads(path.read_text(encoding="utf-8"), parse_constant=pytest.fail)


def test_manifest_reconciles_with_ledger(spark, data_dir):
    sections = grouped(ledger.analyze(data_dir), lambda row: row[0])
    points = [
        row[-1] for kind in ("bar", "line", "pie") for row in sections.get(kind, [])
    ]
    revenue = sections["sum"][0][-1]
    bundle_name = "Monthly_Sales_Report_20240501_080000"
    assert_rows_equal(
        write_report_bundle(spark, data_dir),
        [
            (1, "Summary", 14, revenue, bundle_name),
            (2, "Data", sections["rows"][0][-1], revenue, bundle_name),
            (3, "Charts", len(points), sum(points), bundle_name),
        ],
    )


def test_rerun_replaces_partial_bundle_and_preserves_other_runs(
    spark, teams, tmp_path, monkeypatch
):
    def publish(run_time):
        return reports.publish_report(
            teams, "id", "../A report", [PIE_SPEC], run_time, tmp_path
        )

    previous_dir = Path(publish(RUN_TIME - timedelta(days=1)).folder)
    previous_files = sorted(previous_dir.rglob("*"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(reports, "_manifest", lambda store, control: 1 / 0)
        publish(RUN_TIME)
    (partial_dir,) = set(tmp_path.iterdir()) - {previous_dir}
    assert "Data" not in Store(spark, partial_dir)

    assert publish(RUN_TIME).folder == str(partial_dir)
    bundle = Store(spark, partial_dir)
    assert_rows_equal(
        bundle.read("Manifest").select("sheet", "n_rows"),
        [("Summary", 3), ("Data", 6), ("Charts", 6)],
    )
    assert [row[1:] for row in collect_rows(bundle.read("Data"))] == TEAM_ROWS
    assert sorted(previous_dir.rglob("*")) == previous_files


def test_report_quarantines_invalid_input_and_logs_chart_errors(spark, tmp_path):
    source = tmp_path / "in"
    spec = ReportSpec(
        str(source), charts=build_default_charts(), schema=SALES_EXTRACT_SCHEMA
    )
    with pytest.raises(FileNotFoundError):
        reports.run_report(spark, spec, RUN_TIME, tmp_path)
    source.mkdir()
    (source / "b.csv").write_text(
        f"{HEADER}\nFeb,South,Food,-1,1,1\nFeb,South,Food,lots,1,1"
    )
    (source / "a.csv").write_text(f"{HEADER}\nJan,North,Food,4,2,3")
    (source / "c.csv").write_text("Other\n1")
    bundle = reports.run_report(spark, spec, RUN_TIME, tmp_path)
    assert_rows_equal(
        bundle.read("Quarantine"),
        [
            ("b.csv", 2, "bad_number", "Feb,South,Food,lots,1,1", 0),
            ("c.csv", 0, "bad_header", "Other", 0),
        ],
    )
    assert_rows_equal(
        bundle.read("ChartLog").select("kind", "error"),
        [("bar", None), ("line", None), ("pie", "bad_pie")],
    )
    bars_df = (
        bundle.read("Charts").filter("kind != 'line'").select("pos", "label", "value")
    )
    assert_rows_equal(bars_df, [(1, "North", 4.0), (2, "South", -1.0)])
    formatted_stats_df = (
        bundle.read("Statistics")
        .filter("column_name = 'Revenue'")
        .select("statistic", "shown")
    )
    assert_rows_equal(
        formatted_stats_df, [("Sum", "3.00"), ("Mean", "1.50"), ("Max", "4.00")]
    )


def test_report_without_numeric_columns_or_charts_has_two_sheets(teams, tmp_path):
    bundle = reports.publish_report(
        teams.select("id", "team"), "id", "Plain", [PIE_SPEC], RUN_TIME, tmp_path
    )
    assert "Charts" not in bundle
    assert_rows_equal(
        bundle.read("Manifest").select("sheet", "control_total"),
        [("Summary", 0.0), ("Data", 0.0)],
    )


def test_boolean_columns_are_treated_as_numeric_only_without_nulls(teams):
    def get_summaries(df):
        return dict(
            collect_rows(
                profile.column_summary(df.drop("id")).select("column_name", "summary")
            )
        )

    assert get_summaries(teams)["active"] == "2 unique values"
    assert get_summaries(rows.drop_blank_rows(teams, "id")) == {
        "team": "3 unique values",
        "net.amount": "sum=60.50 | avg=15.12 | max=30.00",
        "active": "sum=3.00 | avg=0.60 | max=1.00",
    }


def test_all_charts_share_one_pruned_scan(spark, sample_dir):
    specs = build_default_charts(
        "month_name", "region_name", "category", "revenue", "expenses"
    )
    plan = get_query_plan(
        ChartList(read_table(spark, sample_dir, "ledger"), specs).sums()
    )
    assert plan.count("ReadSchema") == 1
    assert "note" not in plan
    assert "partial_sum" in plan


def test_stored_charts_support_many_specs_and_keys(spark):
    df = spark.range(2).selectExpr(
        "id AS amount", *(f"id + {i} AS key{i}" for i in range(66))
    )
    specs = [
        (i, "bar", None, f"key{i % 66}", "amount", None, None, None)
        for i in range(10_001)
    ]
    points_df = charts.compute_stored_charts(
        df, table(spark, SCHEMAS["chart_specs"], specs), "chart_id"
    ).points
    expected = [
        (i + 1, f"Chart {i + 1}", str(i % 66 + row_id), row_id)
        for i in range(10_001)
        for row_id in range(2)
    ]
    assert_rows_equal(
        points_df.select("chart_pos", "title", "label", "value"), expected
    )


def test_order_column_name_allows_special_characters(teams):
    df = teams.withColumnRenamed("id", "row id.1")
    points_df = series.row_series(df, "row id.1", "team", ["net.amount"])
    assert_rows_equal(
        points_df.select("pos", "label", "value"),
        [(pos, *row[:2]) for pos, row in enumerate(TEAM_ROWS, 1)],
    )
    assert series.row_shares(df, "row id.1", "team", "net.amount").count() == len(
        TEAM_ROWS
    )


def test_published_matrix_has_one_row_per_statistic(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(profiles, "fresh_folder", lambda spark, label: tmp_path)
    cells = sorted(
        collect_rows(
            profiles.stats_matrix(spark, sample_dir).select(
                "stat_pos", "col_pos", "shown"
            )
        )
    )
    assert_rows_equal(
        Store(spark, tmp_path).read("matrix"),
        [
            (
                pos,
                name,
                *(
                    formatted_value
                    for stat_pos, _, formatted_value in cells
                    if stat_pos == pos
                ),
            )
            for pos, name in enumerate(("Sum", "Mean", "Max"), 1)
        ],
    )


def test_row_share_avoids_hash_shuffle(spark, sample_dir):
    assert "hashpartitioning" not in get_query_plan(row_share(spark, sample_dir))


@pytest.mark.parametrize("part_characters", [40, documents.PART_CHARACTERS])
def test_analysis_writes_single_json_document(
    teams, tmp_path, monkeypatch, part_characters
):
    monkeypatch.setattr(documents, "PART_CHARACTERS", part_characters)
    store = analyze_table(
        teams,
        "id",
        tmp_path,
        [ChartSpec("bar", "team", ("active",), "Wrong"), PIE_SPEC],
    ).store
    slices = [
        {
            "series": "net.amount",
            "label": label,
            "value": value,
            "pct": pytest.approx(100 * value / 55.5),
        }
        for label, value in (("blue", 0), ("green", 15.5), ("red", 40))
    ]
    assert read_json_document(store) == {
        "rows": 6,
        "columns": ["team", "net.amount", "active"],
        "stats": {"net.amount": {"sum": 60.5, "mean": 15.12, "max": 30, "min": 5}},
        "preview": [dict(zip(teams.columns[1:], row)) for row in TEAM_ROWS],
        "charts": [
            {"title": "Wrong", "error": "bad_column"},
            {"title": "Chart", "type": "pie", "points": slices},
        ],
    }


def test_every_request_gets_one_valid_response(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(documents, "PART_CHARACTERS", 40)
    response_rows = collect_rows(
        read_responses(
            process_analysis_requests(
                read_table(spark, data_dir, "api_requests"), tmp_path
            )
        )
    )
    responses = {
        request_id: json.loads(response, parse_constant=pytest.fail)
        for request_id, response in response_rows
    }
    assert len(response_rows) == len(requests.logged(data_dir, "analyze"))
    for request_id, _, status, payload, specs in requests.logged(data_dir, "analyze"):
        response = responses[request_id]
        if not payload:
            assert response["error"] == status
            continue
        column_names = response["columns"]
        assert (response["rows"], len(set(column_names))) == (
            len(payload.rows),
            len(payload.headings),
        )
        assert list(response["stats"]) == [column_names[i] for i in payload.numeric]
        for i in payload.numeric:
            exact_stats = dict(
                zip(
                    ("sum", "mean", "min", "max"),
                    text.figures(text.numbers(payload.columns[i])),
                )
            )
            stats = response["stats"][column_names[i]]
            assert stats == {
                name: value and pytest.approx(value, 1e-12, 0.00501)
                for name, value in exact_stats.items()
            }
            assert all(
                value is None or value == round(value, 2) for value in stats.values()
            )
        parsers_by_type = {
            "long": text.integer,
            "double": text.decimal,
            "boolean": text.boolean,
            "string": text.present,
        }
        parsers = [
            parsers_by_type[text.inferred_type(cells)] for cells in payload.columns
        ]
        preview_rows = [
            [parse(cell) for parse, cell in zip(parsers, row)]
            for row in payload.rows[:10]
        ]
        assert response["preview"] == [
            dict(zip(column_names, row)) for row in preview_rows
        ]
        for chart, spec in zip(response["charts"], specs, strict=True):
            error, points = payload.chart(spec, is_grouped=True)
            assert (chart["title"], chart.get("error")) == (
                spec.get("title", "Chart"),
                error,
            )
            assert [
                (point["series"], point["label"]) for point in chart.get("points", [])
            ] == [p[2:4] for p in points]


def test_input_columns_can_share_names_with_output_columns(spark, tmp_path):
    df = table(
        spark,
        "id int, label string, value int, pos int, kind string",
        [(1, "a", 5, 9, "x")],
    )
    bar_spec = ChartSpec("bar", "label", ("pos",))
    bundle = reports.publish_report(df, "id", "Names", [bar_spec], RUN_TIME, tmp_path)
    assert collect_rows(
        bundle.read("Charts").select("pos", "kind", "label", "value")
    ) == [(1, "bar", "a", 9)]
    document = read_json_document(
        analyze_table(df, "id", tmp_path / "analysis", [bar_spec]).store
    )
    assert document["preview"] == [{"label": "a", "value": 5, "pos": 9, "kind": "x"}]


def test_single_branch_report_can_be_read_by_key(teams, tmp_path):
    bar_spec = ChartSpec("bar", "active", ("net.amount",))
    store = publish_branch_reports(
        teams, "id", "team", ["net.amount"], [bar_spec], tmp_path
    )
    assert_rows_equal(store.read("Manifest"), [("blue", 1), ("green", 1), ("red", 2)])
    assert collect_rows(store.read_key("Rows", "team", "red").select("id")) == [
        (0,),
        (4,),
    ]
    metrics = dict(
        collect_rows(
            store.read_key("Figures", "team", "red").select("section", "value")
        )
    )
    assert metrics == {"sum": 40, "mean": 20, "max": 30, "min": 10, "bar": 40}


def test_column_roles_are_inferred_unless_overridden(teams, tmp_path):
    inferred_report = auto.report_table(teams, "id", tmp_path)
    assert inferred_report.facts == {
        "status": "ok",
        "n_rows": 5,
        "category": "team",
        "value": "net.amount",
        "time": None,
    }
    totals = [(1, "red", 40), (2, "blue", 0), (3, "(blank)", 5), (4, "green", 15.5)]
    assert_rows_equal(inferred_report.read(auto.CHART_DATA), totals)
    assert [
        label for _, label, _ in sorted(collect_rows(inferred_report.read("Trend")))
    ] == ["red", "blue", "#3", "red", "green"]
    assert (
        inferred_report.read("Preview").count()
        == inferred_report.read(auto.RAW_DATA).count()
        == 5
    )

    overridden_report = auto.report_table(
        teams, "id", tmp_path, category="active", value="active", time="team"
    )
    assert_rows_equal(
        overridden_report.read(auto.CHART_DATA), [(1, "true", 3), (2, "false", 0)]
    )
    with pytest.raises(ValueError, match="Team"):
        auto.report_table(teams, "id", tmp_path, category="Team")

    empty_report = auto.report_table(teams.filter("id = 3"), "id", tmp_path)
    assert (empty_report.facts, auto.SUMMARY in empty_report) == (
        {"status": "no_data", "n_rows": 0},
        False,
    )


def test_warns_when_all_rows_are_dropped(teams):
    with pytest.warns(NoDataWarning, match="no data"):
        rows.warn_if_empty(rows.drop_blank_rows(teams.filter("id = 3"), "id"))


def test_cli_commands_write_expected_outputs(spark, sample_dir, tmp_path, capsys):
    def run_cli(command, *args):
        main([command, *map(str, args), "--output", str(tmp_path / command)])
        return Store(spark, capsys.readouterr().out.strip())

    source = tmp_path / "sales.csv"
    config = tmp_path / "report.json"
    source.write_text(f"{HEADER}\nJan,North,Food,4,2,3\nFeb,North,Toys,12,NA,1\n")
    config.write_text(
        json.dumps(
            {"data_source": str(source), "charts": [{"x": "Region", "y": "Revenue"}]}
        )
    )

    bundle = run_cli("report", config, "--run-time", "2024-05-01T08:00", "--workbook")
    assert bundle.folder.endswith("Automated_Report_20240501_080000")
    workbook_bytes = Path(
        bundle.paths("workbooks")[0], "Automated_Report_20240501_080000.xlsx"
    ).read_bytes()
    assert workbook.get_sheet_names(workbook_bytes) == ["Summary", "Data", "Charts"]
    title_row, summary_rows = workbook.table(workbook_bytes, 0)
    assert [row[0] for row in (title_row, *summary_rows[:4])] == [
        "Automated Report",
        "Generated: 2024-05-01 08:00",
        "Rows processed: 2",
        None,
        "Column",
    ]
    assert summary_rows[7] == ["Revenue", "sum=16.00 | avg=8.00 | max=12.00"]
    assert workbook.table(workbook_bytes, 1)[1][1] == [
        "Feb",
        "North",
        "Toys",
        "12",
        None,
        "1",
    ]
    assert_rows_equal(
        bundle.read("Charts").select("title", "pos", "value"),
        [("Chart 1", 1, 4), ("Chart 1", 2, 12)],
    )
    assert [
        point["pct"]
        for point in read_json_document(run_cli("analyze", source))["charts"][2][
            "points"
        ]
    ] == [25, 75]
    assert_rows_equal(
        run_cli("auto", source, "--category", "Region").read(auto.CHART_DATA),
        [(1, "North", 16)],
    )
    exported_df = read_export(spark, run_cli("export", source).folder)
    assert_rows_equal(
        exported_df.select("Month", "Expenses"), [("Jan", 2), ("Feb", None)]
    )
    assert run_cli("query", "preview", sample_dir).read("preview").count() == 10
    with pytest.raises(SystemExit, match="No such source"):
        run_cli("analyze", tmp_path / "absent.csv")
