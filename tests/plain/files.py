"""Expected output rows for the jobs that process source files and report configs."""

import re
from datetime import datetime, time, timedelta
from functools import cache
from itertools import count, pairwise, takewhile

from tests.plain import grouped, read, text, workbook
from tests.plain.table import Table

SCHEDULE_END = datetime(2024, 5, 1)
SEPARATORS = {"comma": ",", "tab": "\t", "bar": "|", "semicolon": ";"}


def reader(path):
    return next(
        (
            extension
            for extension in ("csv", "xlsx")
            if path.lower().endswith(f".{extension}")
        ),
        None,
    )


def load(path, content, separator=","):
    """Parse a file and return ``(status, table)``."""
    if reader(path) is None:
        return "unsupported", None
    try:
        parsed = (
            workbook.table(content)
            if reader(path) == "xlsx"
            else text.parse_csv_table(content.decode(), separator)
        )
    except UnicodeDecodeError:
        parsed = None
    return ("ok", Table(*parsed)) if parsed else ("unreadable", None)


@cache
def versions(data_dir):
    """Return the versions of each file path, oldest first, with ``status`` and ``table`` added."""
    rows = sorted(
        read(data_dir, "source_files"),
        key=lambda row: (row["modified_at"], row["file_id"]),
    )
    loaded = (
        row | dict(zip(("status", "table"), load(row["file_path"], row["file_bytes"])))
        for row in rows
    )
    return grouped(loaded, lambda row: row["file_path"])


def get_version_as_of(data_dir, path, as_of=datetime.max):
    candidates = [
        version
        for version in versions(data_dir).get(path, [])
        if version["modified_at"] <= as_of
    ]
    return (
        candidates[-1]
        if candidates
        else {"file_id": None, "status": "not_found", "table": None}
    )


def get_latest_tables(data_dir):
    latest = [history[-1] for history in versions(data_dir).values()]
    return {
        version["file_id"]: version["table"] for version in latest if version["table"]
    }


def size(table):
    return (len(table.rows), len(table.headings)) if table else (None, None)


def output_name(report):
    name = (
        "Automated Report" if report["report_name"] is None else report["report_name"]
    )
    return name.replace(" ", "_") + "_20240501_080000"


def get_chart_specs(report):
    return [spec or {} for spec in report["charts"] or []]


def scan_excel(data_dir):
    for row in read(data_dir, "source_files"):
        if reader(row["file_path"]) == "xlsx":
            cells = workbook.cells(row["file_bytes"])
            cells = {(0, 0): ("unreadable", None)} if cells is None else cells
            yield from (
                (row["file_id"], *address, *cell) for address, cell in cells.items()
            )


def load_table(data_dir):
    for path, reports in grouped(
        read(data_dir, "report_configs"), lambda report: report["data_source"]
    ).items():
        if path is not None:
            version = get_version_as_of(data_dir, path)
            table = version["table"]
            n_missing = table and sum(
                not text.present(cell) for row in table.rows for cell in row
            )
            yield path, len(reports), version["file_id"], reader(path), version[
                "status"
            ], *size(table), n_missing


def detect_delimiters(data_dir):
    for row in read(data_dir, "source_files"):
        if reader(row["file_path"]) == "csv":
            attempts = []
            for name, separator in SEPARATORS.items():
                records, _ = text.split_csv(
                    row["file_bytes"].decode(errors="surrogateescape"), separator
                )
                header_width, *row_widths = map(len, records or [[]])
                attempts.append(
                    (
                        name,
                        header_width,
                        len(row_widths),
                        row_widths.count(header_width),
                    )
                )
            candidates = [attempt for attempt in attempts if attempt[1] > 1]
            yield row["file_id"], *max(
                candidates,
                key=lambda attempt: (attempt[3], attempt[1]),
                default=attempts[0],
            )


def file_column_summaries(data_dir):
    for file_id, table in get_latest_tables(data_dir).items():
        for idx, (name, cells) in enumerate(zip(table.headings, table.columns)):
            values = list(filter(text.present, cells))
            booleans = list(map(text.boolean, cells))
            if idx in table.numeric or (cells and None not in booleans):
                column_type = "numeric" if idx in table.numeric else "boolean"
                total, mean, _, maximum = text.figures(
                    list(map(float, values if column_type == "numeric" else booleans))
                )
                yield file_id, idx + 1, name, column_type, len(
                    values
                ), total, mean, maximum, None
            else:
                yield file_id, idx + 1, name, "other", len(
                    values
                ), None, None, None, len(set(values))


def consolidate_sources(data_dir):
    rows = [
        (row[table.find("Region")], file_id, row[table.find("Revenue")])
        for file_id, table in get_latest_tables(data_dir).items()
        if {"Region", "Revenue"} <= set(table.headings)
        for row in table.rows
    ]
    for region, group in grouped(rows, lambda row: row[0]).items():
        if text.present(region):
            _, file_ids, cells = zip(*group)
            numbers = text.numbers(cells)
            n_invalid = len(list(filter(text.present, cells))) - len(numbers)
            yield region, len(set(file_ids)), len(group), len(
                numbers
            ), n_invalid, *text.figures(numbers)[:2]


def schema_drift(data_dir):
    def infer_schema(table):
        return {
            name: "numeric" if table.find(name) in table.numeric else "other"
            for name in table.headings
            if name
        }

    def references_column(report, name):
        fields = ("x_col", "y_col", "label_col", "value_col")
        return any(
            name in [*map(spec.get, fields), *(spec.get("y_cols") or [])]
            for spec in get_chart_specs(report)
        )

    reports_by_source = grouped(
        read(data_dir, "report_configs"), lambda report: report["data_source"]
    )
    for path, history in versions(data_dir).items():
        for old_version, new_version in pairwise(
            version for version in history if version["table"]
        ):
            old_schema = infer_schema(old_version["table"])
            new_schema = infer_schema(new_version["table"])
            for name in old_schema | new_schema:
                if old_schema.get(name) != new_schema.get(name):
                    change = (
                        "added"
                        if name not in old_schema
                        else "removed" if name not in new_schema else "retyped"
                    )
                    n_reports = sum(
                        references_column(report, name)
                        for report in reports_by_source.get(path, [])
                    )
                    drift_details = (
                        change,
                        old_schema.get(name),
                        new_schema.get(name),
                        n_reports,
                    )
                    yield new_version["file_id"], name, path, old_version[
                        "file_id"
                    ], *drift_details


def build_upload_report(file_id, status, table):
    table = table and table.kept()
    if not table or not table.rows:
        return file_id, "no_data" if table else status, *[None] * 8
    roles = table.default_roles()
    totals = [value for _, _, value in table.totals(roles)]
    positions = [None if idx is None else idx + 1 for idx in roles.values()]
    return (
        file_id,
        "ok",
        *size(table),
        len(table.number_like),
        *positions,
        len(totals),
        sum(totals),
    )


def auto_report_uploads(data_dir):
    for history in versions(data_dir).values():
        yield from (
            build_upload_report(version["file_id"], version["status"], version["table"])
            for version in history
        )


def auto_report_delimited_uploads(data_dir):
    separators = {
        file_id: SEPARATORS[name] for file_id, name, *_ in detect_delimiters(data_dir)
    }
    for row in read(data_dir, "source_files"):
        yield build_upload_report(
            row["file_id"],
            *load(row["file_path"], row["file_bytes"], separators.get(row["file_id"])),
        )


def run_configured_reports(data_dir):
    for report in read(data_dir, "report_configs"):
        version = get_version_as_of(data_dir, report["data_source"])
        summary = [None] * 6
        if table := version["table"]:
            errors = [
                table.chart(spec, is_grouped=False)[0]
                for spec in get_chart_specs(report)
            ]
            n_ok = errors.count(None)
            summary = (
                *size(table),
                len(table.numeric),
                n_ok,
                len(errors) - n_ok,
                output_name(report),
            )
        yield report["report_id"], version["file_id"], version["status"], *summary


def configured_chart_data(data_dir):
    for report in read(data_dir, "report_configs"):
        table = get_version_as_of(data_dir, report["data_source"])["table"]
        for chart_pos, spec in enumerate(get_chart_specs(report) if table else [], 1):
            resolved_spec = {"kind": "bar", "title": f"Chart {chart_pos}"}
            resolved_spec |= {
                key: value for key, value in spec.items() if value is not None
            }
            error, points = table.chart(spec, is_grouped=False)
            for series_pos, pos, *point in (
                [(0, 0, None, None, None, None)] if error else points
            ):
                yield report["report_id"], chart_pos, series_pos, pos, resolved_spec[
                    "kind"
                ], resolved_spec["title"], *point, error


def get_scheduled_times(report):
    schedule = {
        "run_mode": "once",
        "at_time": "08:00",
        "week_day": "monday",
        "every_hours": 6,
    }
    schedule |= {
        name: value
        for name, value in (report["timing"] or {}).items()
        if value is not None
    }
    mode = schedule["run_mode"]
    start = report["started_at"]
    if mode == "once":
        return [start] if start < SCHEDULE_END else []
    if mode == "interval" and 0 < schedule["every_hours"] < (
        SCHEDULE_END - start
    ) / timedelta(hours=1):
        return takewhile(
            SCHEDULE_END.__gt__,
            (
                start + timedelta(hours=schedule["every_hours"] * step)
                for step in count(1)
            ),
        )
    if mode in ("daily", "weekly") and re.fullmatch(
        "([01][0-9]|2[0-3])(:[0-5][0-9]){1,2}", schedule["at_time"]
    ):
        first_candidate = datetime.combine(
            start, time.fromisoformat(schedule["at_time"])
        )
        candidates = takewhile(
            SCHEDULE_END.__gt__,
            (first_candidate + timedelta(days=offset) for offset in count()),
        )
        return [
            run_time
            for run_time in candidates
            if run_time > start
            and (mode == "daily" or f"{run_time:%A}".lower() == schedule["week_day"])
        ]
    return []


def scheduled_reports(data_dir):
    for report in read(data_dir, "report_configs"):
        for run_time in get_scheduled_times(report):
            version = get_version_as_of(data_dir, report["data_source"], run_time)
            status = (
                version["status"]
                if version["status"] in ("ok", "not_found")
                else "failed"
            )
            yield report["report_id"], run_time, version["file_id"], status, *size(
                version["table"]
            )


def report_outbox(data_dir):
    for report in read(data_dir, "report_configs"):
        email = {
            name: value
            for name, value in (report["email"] or {}).items()
            if value is not None
        }
        if (
            email.get("enabled")
            and get_version_as_of(data_dir, report["data_source"])["table"]
        ):
            recipients = [
                address
                for address in email.get("recipients", [])
                if address is not None
            ]
            yield (
                report["report_id"],
                "ready" if recipients and "sender" in email else "incomplete",
                email.get("sender"),
                ", ".join(recipients) if recipients else None,
                email.get("subject", "Automated Report — 2024-05-01"),
                email.get("body", "Please find the automated report attached."),
                f"{output_name(report)}.xlsx",
                f"{output_name(report)}.pdf",
            )


def dispatch_reports(data_dir):
    messages = {message[0]: message for message in report_outbox(data_dir)}
    for report in read(data_dir, "report_configs"):
        table, message = get_version_as_of(data_dir, report["data_source"])[
            "table"
        ], messages.get(report["report_id"])
        if not message or message[1] != "ready":
            yield report["report_id"], (
                message[1] if message else "disabled" if table else "no_report"
            ), *[None] * 6
            continue
        title = (
            "Automated Report"
            if report["report_name"] is None
            else report["report_name"] or None
        )
        total = float(
            sum(
                value
                for idx in table.numeric
                for value in text.numbers(table.columns[idx])
            )
        )
        yield report["report_id"], "queued", message[3], message[6], title, *size(
            table
        ), total


def dispatch_scheduled_reports(data_dir):
    for report in read(data_dir, "report_configs"):
        email = {
            name: value
            for name, value in (report["email"] or {}).items()
            if value is not None
        }
        is_complete = "sender" in email and any(
            address is not None for address in email.get("recipients", [])
        )
        name = (
            "Automated Report"
            if report["report_name"] is None
            else report["report_name"]
        ).replace(" ", "_")
        for run_time in get_scheduled_times(report):
            version = get_version_as_of(data_dir, report["data_source"], run_time)
            table = version["table"]
            if not (table and email.get("enabled") and is_complete):
                status = (
                    "no_report"
                    if not table
                    else "incomplete" if email.get("enabled") else "disabled"
                )
                yield report["report_id"], run_time, status, *[None] * 6
                continue
            yield (
                report["report_id"],
                run_time,
                "queued",
                version["file_id"],
                email.get("subject", f"Automated Report — {run_time:%Y-%m-%d}"),
                f"{name}_{run_time:%Y%m%d_%H%M%S}.xlsx",
                f"Generated: {run_time:%Y-%m-%d %H:%M}",
                len(table.rows),
                float(
                    sum(
                        value
                        for idx in table.numeric
                        for value in text.numbers(table.columns[idx])
                    )
                ),
            )


def scheduled_report_contents(data_dir):
    def summarize_column(table, idx):
        values = text.numbers(table.columns[idx])
        total, mean, _, maximum = text.figures(values)
        return table.headings[idx], len(values), total, mean, maximum, None

    def build_content_rows(report, file_id, table):
        yield from (
            ("stats", idx + 1, 1, file_id, *summarize_column(table, idx))
            for idx in table.numeric
        )
        for pos, spec in enumerate(get_chart_specs(report), 1):
            error, points = table.chart(spec, is_grouped=False)
            if error:
                yield "chart", pos, 0, file_id, *[None] * 5, error
            for series_pos, name in {point[0]: point[2] for point in points}.items():
                yield "chart", pos, series_pos, file_id, *summarize_column(
                    table, table.find(name)
                )

    for report in read(data_dir, "report_configs"):
        runs = [
            (run_time, get_version_as_of(data_dir, report["data_source"], run_time))
            for run_time in get_scheduled_times(report)
        ]
        for file_id, file_runs in grouped(runs, lambda run: run[1]["file_id"]).items():
            table = file_runs[0][1]["table"]
            for content_row in (
                build_content_rows(report, file_id, table) if table else []
            ):
                yield from (
                    (report["report_id"], run_time, *content_row)
                    for run_time, _ in file_runs
                )


def displayed_workbook_reports(data_dir):
    def build_sections(content):
        parsed = workbook.table(content, as_displayed=True)
        table = parsed and Table(*parsed).kept()
        if not table or not table.rows:
            yield "no_data" if table else "unreadable", 1, None, None
            return
        roles = table.default_roles()
        yield "rows", 1, None, float(len(table.rows))
        yield from (
            (role, idx + 1, table.headings[idx] or None, None)
            for role, idx in roles.items()
            if idx is not None
        )
        for idx in table.number_like:
            for stat_name, stat_value in zip(
                ("sum", "average", "min", "max"), table.lenient_figures(idx)
            ):
                yield stat_name, idx + 1, table.headings[idx] or None, stat_value
        yield from (
            ("total", pos, label, value)
            for pos, (label, _, value) in enumerate(table.totals(roles), 1)
        )
        yield from (("trend", *point) for point in table.trend(roles))

    for table_name in ("source_files", "formatted_workbooks"):
        for row in read(data_dir, table_name):
            if reader(row["file_path"]) == "xlsx":
                yield from (
                    (table_name, row["file_id"], *section)
                    for section in build_sections(row["file_bytes"])
                )
