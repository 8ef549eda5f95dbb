"""Expected output rows for the jobs that process the ``ledger`` and ``ledger_text`` tables."""

import math
from fractions import Fraction
from itertools import pairwise

from tests.plain import display, grouped, read, text
from tests.plain.table import Table

TEXT_COLUMNS = "month_name region_name category revenue expenses units discount paid entry_date spare".split()


def known(value):
    return None if isinstance(value, float) and math.isnan(value) else value


def load_retained_text_rows(data_dir):
    """Return the sorted IDs of the non-empty ``ledger_text`` rows and a ``Table`` of those rows."""
    rows = sorted(
        (row["row_id"], [row[name] for name in TEXT_COLUMNS])
        for row in read(data_dir, "ledger_text")
    )
    non_empty_rows = {row_id: cells for row_id, cells in rows if any(cells)}
    return list(non_empty_rows), Table(TEXT_COLUMNS, non_empty_rows.values())


def round_measures(data_dir):
    for row in read(data_dir, "ledger"):
        value = known(row["adjustment"])
        yield row["row_id"], text.round_scaled(value), text.round_nearest(value), row[
            "units"
        ]


def format_locale(data_dir):
    for row in read(data_dir, "ledger"):
        for name in ("revenue", "adjustment"):
            value = row[name]
            formatted_values = (
                text.format_thousands(value),
                text.format_thousands(value, 1, "es"),
                text.format_thousands(value, 3),
            )
            yield row["row_id"], name, *formatted_values


def simplify_trend_lines(data_dir):
    valid_rows = [
        row
        for row in read(data_dir, "ledger")
        if row["branch"] is not None and row["booked_at"]
    ]
    for branch, rows in grouped(valid_rows, lambda row: row["branch"]).items():
        rows_by_day = grouped(rows, lambda row: row["booked_at"].date())
        daily_units = {
            day: sum(row["units"] or 0 for row in rows_by_day[day])
            for day in sorted(rows_by_day)
        }
        tolerance = Fraction(max(daily_units.values()) - min(daily_units.values()), 4)
        vertex_depths, depth = {min(daily_units): 0, max(daily_units): 0}, 0
        while depth in vertex_depths.values():
            depth += 1
            for left, right in pairwise(sorted(vertex_depths)):
                slope = Fraction(
                    daily_units[right] - daily_units[left], (right - left).days
                )
                interior_days = [day for day in daily_units if left < day < right]
                deviations = {
                    day: abs(
                        daily_units[day] - daily_units[left] - slope * (day - left).days
                    )
                    for day in interior_days
                }
                if deviations and max(deviations.values()) > tolerance:
                    vertex_depths[max(deviations, key=deviations.get)] = depth
        yield from (
            (branch, day, daily_units[day], level)
            for day, level in vertex_depths.items()
        )


def infer_types(data_dir):
    rows = read(data_dir, "ledger_text")
    for pos, name in enumerate(TEXT_COLUMNS, 1):
        column_type = text.inferred_type([None, *(row[name] for row in rows)])
        parser = {
            "long": text.integer,
            "double": text.decimal,
            "boolean": text.boolean,
            "string": str,
        }[column_type]
        values = [parser(row[name]) for row in rows if text.present(row[name])]
        total = None if column_type == "string" else float(sum(values))
        yield pos, name, column_type, len(rows) - len(values), len(set(values)), total


def coerce_number(data_dir):
    for row in read(data_dir, "ledger_text"):
        for name in ("revenue", "expenses", "units", "discount", "paid"):
            yield row["row_id"], name, text.lenient(row[name]), text.lenient(
                row[name]
            ) or 0.0


def coerced_stats(data_dir):
    _, table = load_retained_text_rows(data_dir)
    for idx in table.number_like:
        n_values = len(text.parse_lenient_numbers(table.columns[idx]))
        stats = table.lenient_figures(idx)
        yield idx + 1, TEXT_COLUMNS[idx], n_values, len(
            table.rows
        ) - n_values, *stats, text.round_nearest(stats[1])


def group_sum_first_seen(data_dir):
    _, table = load_retained_text_rows(data_dir)
    for pos, (label, n_rows, value) in enumerate(
        table.totals({"category": 1, "value": 3}), 1
    ):
        yield label, pos, n_rows, value


def trend_series(data_dir):
    row_ids, table = load_retained_text_rows(data_dir)
    return [
        (row_id, *point)
        for row_id, point in zip(row_ids, table.trend({"value": 3, "time": 8}))
    ]


def sequence_series(data_dir):
    row_ids, table = load_retained_text_rows(data_dir)
    return [
        (row_id, *point)
        for row_id, point in zip(
            row_ids, table.trend({"category": 2, "value": 5, "time": None})
        )
    ]


def auto_report(data_dir):
    _, table = load_retained_text_rows(data_dir)
    yield "rows", "rows", 1, None, len(table.rows)
    if not table.rows:
        return
    roles = table.default_roles()
    measure = TEXT_COLUMNS[roles["value"]]
    yield from ((role, TEXT_COLUMNS[idx], 1, None, None) for role, idx in roles.items())
    for idx in table.number_like:
        for section, value in zip(
            ("sum", "average", "min", "max"), table.lenient_figures(idx)
        ):
            yield section, TEXT_COLUMNS[idx], 1, None, value
    yield from (
        ("total", measure, pos, label, value)
        for pos, (label, _, value) in enumerate(table.totals(roles), 1)
    )
    yield from (("trend", measure, *point) for point in table.trend(roles))


def stream_auto_profile(data_dir):
    row_ids, table = load_retained_text_rows(data_dir)
    for idx, cells in enumerate(table.columns):
        non_numeric_ids = [
            row_id
            for row_id, cell in zip(row_ids, cells)
            if cell and not text.starts_like_number(cell)
        ]
        first_non_numeric_id = min(non_numeric_ids, default=None)
        column_type = "numeric" if idx in table.number_like else "categorical"
        stats = table.lenient_figures(idx) if column_type == "numeric" else [None] * 4
        yield idx + 1, TEXT_COLUMNS[idx], column_type, len(row_ids), sum(
            map(bool, cells)
        ), first_non_numeric_id, *stats


def analyze(data_dir):
    rows = sorted(read(data_dir, "ledger"), key=lambda row: row["row_id"])
    dimensions = TEXT_COLUMNS[:3]
    measures = TEXT_COLUMNS[3:6]
    yield "rows", "rows", 1, None, len(rows)
    yield from (
        ("column", name, pos, None, None)
        for pos, name in enumerate(dimensions + measures, 1)
    )
    for name in measures:
        stats = text.figures(
            [float(row[name]) for row in rows if known(row[name]) is not None]
        )
        yield from (
            (section, name, 1, None, value)
            for section, value in zip(("sum", "mean", "min", "max"), stats)
        )
    charts = [
        ("bar", "region_name", "revenue"),
        ("line", "month_name", "revenue"),
        ("line", "month_name", "expenses"),
    ]
    for chart_type, key, name in [*charts, ("pie", "category", "revenue")]:
        groups = grouped(
            (row for row in rows if row[key] is not None), lambda row, key=key: row[key]
        )
        sums = {
            label: sum(known(row[name]) or 0.0 for row in groups[label])
            for label in sorted(groups)
        }
        if chart_type != "pie" or text.compute_percentages(list(sums.values())):
            yield from (
                (chart_type, name, pos, *point)
                for pos, point in enumerate(sums.items(), 1)
            )
    for pos, row in enumerate(rows[:10], 1):
        yield from (("preview", name, pos, row[name], None) for name in dimensions)
        yield from (("preview", name, pos, None, known(row[name])) for name in measures)


def format_digit_masks(data_dir):
    formats = [
        ("row_id", "(000) 000-0000"),
        ("row_id", "00000-0000"),
        ("units", "0 000 000"),
        ("expenses", "# ##0.00"),
        ("revenue", "##0.0E+0"),
        ("adjustment", "##0.0E+0"),
    ]
    for row in read(data_dir, "ledger"):
        yield row["row_id"], *(
            display.apply_digit_mask(row[name], format_code)
            for name, format_code in formats
        )
