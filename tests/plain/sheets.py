"""Reference implementations that compute the expected rows for the pasted sheet jobs."""

from functools import cache
from operator import itemgetter

from tests.plain import grouped, read, text
from tests.plain.table import Table


@cache
def tables(data_dir):
    rows_by_sheet = grouped(
        sorted(read(data_dir, "sheet_rows"), key=lambda row: row["line_id"]),
        lambda row: row["sheet_id"],
    )
    return {
        sheet["sheet_id"]: Table(
            sheet["headings"],
            [row["cells"] for row in rows_by_sheet.get(sheet["sheet_id"], [])],
        )
        for sheet in read(data_dir, "sheets")
    }


@cache
def kept_tables(data_dir):
    return {
        sheet_id: filtered
        for sheet_id, table in tables(data_dir).items()
        if (filtered := table.kept()).rows
    }


def picks(data_dir):
    selections = {sheet_id: {} for sheet_id in tables(data_dir)}
    for change in sorted(
        read(data_dir, "selector_changes"), key=itemgetter("changed_at", "change_id")
    ):
        sheet_id, selector = change["sheet_id"], change["selector"]
        if sheet_id in selections and (selector, change["picked"]) == (
            "time",
            "(none)",
        ):
            selections[sheet_id][selector] = None
        elif (
            sheet_id in selections
            and (col_idx := tables(data_dir)[sheet_id].find(change["picked"]))
            is not None
        ):
            selections[sheet_id][selector] = col_idx
    return selections


def iter_sheets_with_roles(data_dir):
    selections = picks(data_dir)
    for sheet_id, table in kept_tables(data_dir).items():
        yield sheet_id, table, table.default_roles() | selections[sheet_id]


def infer_sheet_types(data_dir):
    for sheet_id, table in tables(data_dir).items():
        for pos, (name, cells) in enumerate(zip(table.headings, table.columns), 1):
            values = list(filter(text.present, cells))
            non_numeric = [value for value in values if text.decimal(value) is None]
            counts = len(cells) - len(values), len(values), len(non_numeric)
            yield sheet_id, pos, name, text.inferred_type(cells), *counts, next(
                iter(non_numeric), None
            )


def sheet_summary_lines(data_dir):
    languages = {sheet["sheet_id"]: sheet["lang"] for sheet in read(data_dir, "sheets")}
    for sheet_id, table in kept_tables(data_dir).items():
        for col_idx in table.number_like:
            stats = table.lenient_figures(col_idx)
            formatted_stats = [
                text.format_thousands(stat, 1, languages[sheet_id]) for stat in stats
            ]
            yield sheet_id, col_idx + 1, table.headings[col_idx], len(
                table.rows
            ), *stats[:2], *formatted_stats


def stats_rule_comparison(data_dir):
    for sheet_id, table in kept_tables(data_dir).items():
        for col_idx in {*table.numeric, *table.number_like}:
            strict_values = text.numbers(table.columns[col_idx])
            lenient_values = text.parse_lenient_numbers(table.columns[col_idx])
            strict_stats = (
                (len(strict_values), *text.figures(strict_values)[:2])
                if col_idx in table.numeric
                else (None,) * 3
            )
            lenient_stats = (
                (len(lenient_values), *text.figures(lenient_values)[:2])
                if col_idx in table.number_like
                else (None,) * 3
            )
            match_status = "same" if strict_stats[0] == lenient_stats[0] else "differs"
            if None in (strict_stats[0], lenient_stats[0]):
                match_status = (
                    "strict_only" if col_idx in table.numeric else "lenient_only"
                )
            yield sheet_id, col_idx + 1, table.headings[
                col_idx
            ], *strict_stats, *lenient_stats, match_status


def auto_report_sheets(data_dir):
    for sheet_id, table, roles in iter_sheets_with_roles(data_dir):
        for pos, (label, _, value) in enumerate(table.totals(roles), 1):
            yield sheet_id, "total", pos, label, value, roles["category"] + 1, roles[
                "value"
            ] + 1
        axis_idx = roles["category" if roles["time"] is None else "time"]
        yield from (
            (sheet_id, "trend", *point, axis_idx + 1, roles["value"] + 1)
            for point in table.trend(roles)
        )


def export_sheet_reports(data_dir):
    for sheet_id, table, roles in iter_sheets_with_roles(data_dir):
        for col_idx in table.number_like:
            yield sheet_id, "Summary", col_idx + 1, table.headings[
                col_idx
            ], *table.lenient_figures(col_idx)
        for pos, (label, _, value) in enumerate(table.totals(roles), 1):
            yield sheet_id, "Chart Data", pos, label, value, None, None, None
        for pos, row in enumerate(table.rows, 1):
            yield sheet_id, "Raw Data", pos, row[0] or None, None, None, None, None


def stream_selector_charts(data_dir):
    selections = picks(data_dir)
    for sheet_id, table, roles in iter_sheets_with_roles(data_dir):
        if selections[sheet_id].keys() & {"category", "value"}:
            for pos, (label, _, value) in enumerate(table.totals(roles), 1):
                yield sheet_id, pos, roles["category"] + 1, roles[
                    "value"
                ] + 1, label, value
