"""Reference implementations that compute the expected rows for the request log jobs."""

import json
from functools import cache

from tests.plain import read, text
from tests.plain.table import Table

DEFAULT_SPECS = [
    {"type": "bar", "title": "Revenue by Region", "x": "Region", "y": "Revenue"},
    {
        "type": "line",
        "title": "Monthly Trend",
        "x": "Month",
        "y_cols": ["Revenue", "Expenses"],
    },
    {
        "type": "pie",
        "title": "Revenue Distribution",
        "label": "Category",
        "value": "Revenue",
    },
]


def parse_request_body(body):
    """Parse a JSON request body into (status, table, chart specs)."""
    try:
        fields = json.loads(body or "")
    except ValueError:
        fields = None
    if not isinstance(fields, dict) or not isinstance(fields.get("csv", ""), str):
        return "bad_request", None, []
    if not (payload := fields.get("csv", "").strip(text.WHITE_SPACE)):
        return "no_data", None, []
    if not (parsed := text.parse_csv_table(payload)):
        return "bad_csv", None, []
    requested_specs = fields["charts"] if isinstance(fields.get("charts"), list) else []
    return (
        "ok",
        Table(*parsed),
        [normalize_chart_spec(spec) for spec in requested_specs or DEFAULT_SPECS],
    )


def normalize_chart_spec(spec):
    key_mapping = {"type": "kind", "title": "title", "y_cols": "y_cols"}
    return {
        key_mapping.get(key, f"{key}_col"): value
        for key, value in (spec.items() if isinstance(spec, dict) else [])
        if isinstance(value, list if key == "y_cols" else str)
    }


@cache
def logged(data_dir, route=None):
    rows_by_id = {
        row["request_id"]: row
        for row in read(data_dir, "api_requests")
        if route in (None, row["route"])
    }
    return [
        (request_id, row["received_at"], *parse_request_body(row["body"]))
        for request_id, row in rows_by_id.items()
    ]


def get_table_dimensions(table):
    return len(table.rows), len(table.headings), len(table.numeric)


def parse_csv_text(data_dir):
    for request_id, _, status, table, _ in logged(data_dir):
        if not table:
            yield request_id, 0, 0, None, status
            continue
        for row_no, row in enumerate([table.headings, *table.rows]):
            yield from (
                (request_id, row_no, pos, cell, None) for pos, cell in enumerate(row, 1)
            )


def request_stats(data_dir):
    for request_id, _, _, table, _ in logged(data_dir, "analyze"):
        for col_idx in table.numeric if table else []:
            values = text.numbers(table.columns[col_idx])
            total, mean, minimum, maximum = text.figures(values)
            stats = total, mean, maximum, minimum
            yield request_id, col_idx + 1, table.headings[col_idx], len(
                values
            ), *stats, *map(text.round_scaled, stats)


def request_chart_data(data_dir):
    for request_id, _, _, table, specs in logged(data_dir, "analyze"):
        for chart_pos, spec in enumerate(specs, 1):
            error, points = table.chart(spec, is_grouped=True)
            for point in [(0, 0, None, None, None, None)] if error else points:
                yield request_id, chart_pos, *point, error


def analyze_requests(data_dir):
    for request_id, _, status, table, specs in logged(data_dir, "analyze"):
        n_valid_charts = [
            table.chart(spec, is_grouped=True)[0] for spec in specs
        ].count(None)
        counts = (
            (*get_table_dimensions(table), n_valid_charts, len(specs) - n_valid_charts)
            if table
            else [None] * 5
        )
        yield request_id, status, *counts


def export_requests(data_dir):
    for request_id, received_at, status, table, _ in logged(data_dir, "export"):
        summary = [None] * 6
        if table:
            numbers = [
                value
                for col_idx in table.numeric
                for value in text.numbers(table.columns[col_idx])
            ]
            n_non_null = sum(
                bool(text.present(cell)) for row in table.rows for cell in row
            )
            file_name = f"report_{received_at:%Y%m%d_%H%M%S}.xlsx"
            summary = (
                file_name,
                *get_table_dimensions(table)[:2],
                len(numbers),
                n_non_null - len(numbers),
                float(sum(numbers)),
            )
        yield request_id, status, *summary


def stream_request_answers(data_dir):
    for request_id, received_at, status, table, _ in logged(data_dir, "analyze"):
        counts = (
            (*get_table_dimensions(table), min(len(table.rows), 10))
            if table
            else [None] * 4
        )
        first_numeric = None, None
        if table and table.numeric:
            first_numeric = table.numeric[0] + 1, float(
                sum(text.numbers(table.columns[table.numeric[0]]))
            )
        yield request_id, received_at, status, *counts, *first_numeric
