"""Expected output rows for the jobs that process delivered sales extracts."""

from tests.plain import grouped, read, text

HEADER = ["Month", "Region", "Category", "Revenue", "Expenses", "Units"]
COLUMN_PARSERS = [text.present] * 3 + [text.decimal] * 2 + [text.integer]


def parse_records(csv_text):
    """Yield the record number, parse status and six column values of each CSV record."""
    records, _ = text.split_csv(csv_text)
    if not records or records[0] != HEADER:
        yield 0, "bad_header" if records else "empty", *[None] * 6
        return
    for record_no, record in enumerate(records[1:], 1):
        cells = text.pad_cells(record, 6)
        values = [parser(cell) for parser, cell in zip(COLUMN_PARSERS, cells)]
        has_parse_error = any(
            text.present(cell) and value is None for cell, value in zip(cells, values)
        )
        status = (
            "too_long" if len(record) > 6 else "bad_number" if has_parse_error else "ok"
        )
        yield record_no, status, *(values if status == "ok" else [None] * 6)


def current(data_dir):
    """For each file, yield its latest delivery, its distinct delivery count and the latest valid records."""
    for deliveries in grouped(
        read(data_dir, "ledger_drops"), lambda delivery: delivery["file_name"]
    ).values():
        latest = max(
            deliveries,
            key=lambda delivery: (delivery["delivered_at"], delivery["drop_id"]),
        )
        records = [
            values
            for _, status, *values in parse_records(latest["csv_text"])
            if status == "ok"
        ]
        yield latest, len({delivery["drop_id"] for delivery in deliveries}), records


def scan_csv(data_dir):
    for drop_id, csv_text in {
        delivery["drop_id"]: delivery["csv_text"]
        for delivery in read(data_dir, "ledger_drops")
    }.items():
        yield from ((drop_id, *record) for record in parse_records(csv_text))


def run_report(data_dir):
    rows = [record for _, _, records in current(data_dir) for record in records]
    report_metadata = (
        len(rows),
        2 + bool(text.compute_percentages([row[3] for row in rows])),
        "Monthly_Sales_Report_20240501_080000",
    )
    for idx, name in enumerate(HEADER):
        values = [row[idx] for row in rows if row[idx] is not None]
        if idx < 3:
            yield idx + 1, name, len(set(values)), None, None, None, *report_metadata
        else:
            total, mean, _, maximum = text.figures(list(map(float, values)))
            yield idx + 1, name, None, total, mean, maximum, *report_metadata


def reload_changed_drops(data_dir):
    for delivery, n_deliveries, records in current(data_dir):
        sums = [sum(record[idx] or 0 for record in records) for idx in (3, 4, 5)]
        yield delivery["file_name"], delivery["drop_id"], delivery[
            "delivered_at"
        ], n_deliveries, len(records), *sums


def stream_drop_totals(data_dir):
    rows = [
        (*record, delivery["file_name"])
        for delivery, _, records in current(data_dir)
        for record in records
        if record[1]
    ]
    for region, group in grouped(rows, lambda row: row[1]).items():
        sums = [sum(row[idx] or 0.0 for row in group) for idx in (3, 4)]
        yield region, len({row[-1] for row in group}), len(group), *sums
