"""Small edge-case versions of the service's tables.

All data is synthetic, including the email addresses and the deliberately corrupted files.
Each table is built by the function of the same name, which samples values with a seeded ``pick``.
"""

import json
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.plain import workbook

BOM = "\N{BYTE ORDER MARK}"
NBSP = "\N{NO-BREAK SPACE}"
HEADER = "Month,Region,Category,Revenue,Expenses,Units"

LABELS = [
    None,
    "",
    " ",
    "NA",
    "(blank)",
    "North",
    "north",
    "North ",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "Ｚ",
    "𝒵",
    'a,"b"',
    "x\ny",
]
NOTES = [
    *LABELS,
    "=1+1",
    "a\\",
    '\\"',
    '"',
    '""',
    "#x",
    "cr\ronly",
    "cr\r\nlf",
    "\ttab ",
    "<&>]]>",
    "_x0041_",
    "_x005F_",
    "\x01\x0b",
    "a\x00b",
    "\x00",
    "&row;",
    "a\N{LINE SEPARATOR}b",
    f"{BOM}x",
    "📦" * 20,
    "long " * 3000,
]
NUMBERS = [
    "1",
    " 12",
    "+7",
    "007",
    "-0",
    ".5",
    "5.",
    "3e3",
    "-2.25",
    "4\t",
    "",
    None,
    "NA",
]
MALFORMED_NUMBERS = [
    "12kg",
    "1d",
    "1,200",
    "1_000",
    "0x1A",
    "0B11",
    "0o17",
    "-0x1A",
    "0x",
    "1e",
    "2024-01-05",
    f"{NBSP}8{NBSP}",
    "",
    None,
]
NON_NUMERIC_VALUES = [
    "$5",
    "inf",
    "NaN",
    "true",
    "TRUE",
    "True",
    "false",
    " true",
    " ",
    "١٢",
    ".",
    "-",
    "12\x1c",
    "N/A",
]
CELL_POOLS = [
    LABELS,
    NUMBERS[:-1] + MALFORMED_NUMBERS,
    NUMBERS,
    NUMBERS[:5],
    NON_NUMERIC_VALUES + MALFORMED_NUMBERS,
    ["true", "FALSE", "NA"],
    ["2024-01-05", ""],
    [None, ""],
]
AMOUNTS = [
    None,
    float("nan"),
    0.0,
    0.125,
    1.005,
    2.665,
    2.675,
    2.5,
    999.96,
    1234.55,
    0.25,
    0.005,
    123456789.125,
]
SIGNED_AMOUNTS = [*AMOUNTS, *(-amount for amount in AMOUNTS[1:]), -0.04]
BOOLEANS = [None, True, False]

# Cutoff times, adjacent boundary values, and times that DST skips or repeats in many time zones.
TIMESTAMPS = [
    datetime(2024, 1, 1, 8),
    datetime(2024, 1, 1, 7, 59, 59, 999999),
    datetime(2024, 1, 2, 8),
    datetime(2024, 1, 3, 8),
    datetime(2024, 2, 29, 23, 59, 59, 500000),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 11, 8),
    datetime(2023, 10, 31, 18),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 4, 29, 6),
]

CSV_TEXTS = [
    "",
    " \t\r\n\n",
    BOM,
    HEADER,
    f"{BOM}{HEADER}\r\nJan,North,Food,1.5,2,3\r\n\r\n \t\r\nFeb,NA,,,,\r\n,,,,,\r\nFeb\r\n",
    f'{HEADER}\rJan,"No,rth","a""b"c"d,+7,.5,007\rMar,"two\r\n\r\nlines", "x",3e3,5., 12 ',
    f"{HEADER}\nJan,North,Food,1,2,3,4\nJan,North,Food,1,2,3\nJan,North,Food,1,2,3",
    f"{HEADER}\nJan,North,Food,$5,2,3\nJan,South,Food,1,2,3.0\nJan,East,Toys,1,inf,3\nJan,West,Toys,1,2,{2**63}",
    f'{HEADER}\nJan,North,Food,8,2,3\nFeb,"open,Food,1,2,3\nMar,South,Food,1,2,3\n',
    f"{HEADER}\nJan,North,Food,-4,2,3\nFeb,north,Food,9,2,3\nFeb,,Toys,0,,\nNA,North,NA,-50,1,1",
    f"{HEADER}\nJan,North,Food,0,2,3\nJan,North,Toys,,2,3",
    f"{HEADER}\n10,{2**53 + 1},1.0,1,2,3\n2,{2**53},1,1,2,3\n02,{2**53 + 1},-0,1,2,3\n2,1,0,1,2,3",
    '"Month","Region",Category,Revenue,Expenses,"Units"\n"Jan",a\\,"","1","2","3"\n""\n',
    "Revenue,,Revenue,Region,Revenue.1,Holiday\n1,x,y,North,2,true\n2,,z,(blank),3,FALSE\n3,,,,4,True",
    'Region;Revenue\nNorth;1,5\n"So;uth";2',
    "a\tb|c\n1\t2|3\n1\t2\n\t\n",
    ",\n,\n",
    "only\nNA\n",
]

SPECS = [
    None,
    {},
    {"kind": "bar", "title": "", "x_col": "Region", "y_col": "Revenue"},
    {"x_col": "Revenue", "y_col": "Revenue"},
    {"kind": "Bar", "x_col": "Region", "y_col": "Revenue"},
    {"kind": "", "x_col": "Region", "y_col": "Revenue"},
    {"kind": "bar", "x_col": "", "y_col": "Revenue"},
    {"kind": "bar", "x_col": "region", "y_col": "Revenue"},
    {"kind": "line", "x_col": "Month", "y_cols": ["Revenue", "Units", "Revenue"]},
    {"kind": "line", "x_col": "Month", "y_cols": []},
    {"kind": "line", "x_col": "Month", "y_cols": ["Revenue", None]},
    {"kind": "line", "x_col": "Month", "y_col": "Revenue"},
    {
        "kind": "pie",
        "title": 'A "pie" }',
        "label_col": "Category",
        "value_col": "Revenue",
    },
    {"kind": "pie", "label_col": "Region", "value_col": "Holiday"},
]


def with_ids(rows):
    """Prepend an ID to each row. IDs are unsorted, and some are negative or exceed 32 bits."""
    return [
        (idx * 3 - 20 if idx % 2 else 2**40 - idx * 2**33, *row)
        for idx, row in enumerate(rows)
    ]


def ledger(pick):
    pools = [
        TIMESTAMPS,
        [None, *TIMESTAMPS],
        ["main"] * 3 + LABELS[:4],
        [None, "", *"abcdefghijklmn"],
        LABELS,
        ["North"] * 9 + LABELS,
        LABELS,
        AMOUNTS,
        SIGNED_AMOUNTS,
        [None, 0, 2, 10, -3, 2**40],
        SIGNED_AMOUNTS,
        BOOLEANS,
        BOOLEANS,
        NOTES,
    ]
    return [
        *with_ids(map(pick, pools) for _ in range(240)),
        (
            2**50,
            TIMESTAMPS[0],
            datetime(1969, 12, 31, 7, 0, 0, 5),
            "lonely",
            *[None] * 11,
        ),
        (2**50 + 1, TIMESTAMPS[0], *[None] * 13),
    ]


def ledger_text(pick):
    pools = [LABELS, LABELS, *CELL_POOLS]
    return with_ids(
        [pick(pool if idx % 7 else [None, ""]) for pool in pools] for idx in range(120)
    )


def budget_grid(pick):
    amounts = [None, Decimal("0.01"), Decimal("999999999999.99")]
    units = [None, -3, 2**62]
    plan_pools = [amounts] * 24 + [units] * 12
    actual_pools = ([SIGNED_AMOUNTS] * 11 + [[None]]) * 2 + [units] * 11 + [[None]]
    pools = [
        LABELS,
        LABELS,
        LABELS,
        [True, False],
        BOOLEANS,
        [None, *TIMESTAMPS],
        *plan_pools,
        *actual_pools,
    ]
    return with_ids(map(pick, pools) for _ in range(12))


def chart_specs(pick):
    column_mapping = dict(
        zip(
            HEADER.split(","),
            ["month_name", "region_name", "category", "revenue", "expenses", "units"],
        )
    )
    column_mapping["Holiday"] = "taxed"
    specs = [
        *(spec or {} for spec in SPECS if spec != SPECS[3]),
        {"x_col": "units", "y_col": "row_id"},
        {"kind": "pie", "label_col": "taxed", "value_col": "revenue"},
        {"kind": "pie", "label_col": "account", "value_col": "adjustment"},
    ]

    def to_ledger_columns(value):
        return (
            list(map(to_ledger_columns, value))
            if isinstance(value, list)
            else column_mapping.get(value, value)
        )

    fields = "kind", "title", "x_col", "y_col", "y_cols", "label_col", "value_col"
    return with_ids(
        [to_ledger_columns(spec.get(field)) for field in fields] for spec in specs
    )


def ledger_drops(pick):
    file_names = [
        "a.csv",
        "A.csv",
        "../up.csv",
        "_hidden.csv",
        "sp ace:*.txt",
        "",
        "é" * 200,
    ]
    file_names += map(str, range(len(CSV_TEXTS) - len(file_names)))
    deliveries = [
        (drop_id, name, TIMESTAMPS[3], text)
        for drop_id, (name, text) in enumerate(zip(file_names[::-1], CSV_TEXTS), -3)
    ]
    return [
        *deliveries,
        *deliveries[4:9],
        *(
            (2**40 + idx, "busy.csv", pick(TIMESTAMPS[:3]), text)
            for idx, text in enumerate(CSV_TEXTS[:11])
        ),
        (100, "emptied.csv", TIMESTAMPS[2], ""),
        (101, "emptied.csv", TIMESTAMPS[0], f"{HEADER}\nJan,Gone,Food,1,1,1"),
    ]


def workbooks():
    sales_xml = workbook.build_text_rows_xml(
        [HEADER.split(","), ["Jan", "North", "Food", "5", "NA", "1"]]
    )
    mixed_types_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c r="D1"><v>2024</v></c></row>'
        '<row r="2"><c r="A2" t="str"><f>A1</f><v> text </v></c><c r="B2" s="1"><v>45361.1041666</v></c>'
        '<c r="C2" s="2"><v>1.50</v></c><c r="D2" t="b"><v>1</v></c></row>'
        '<row r="5"><c r="A5" t="s"><v>2</v></c><c r="C5" t="e"><v>#DIV/0!</v></c>'
        '<c r="AB5"><f>1+1</f><v>2</v></c></row>'
        '<row r="9"><c r="A9" s="2"/><c r="AZ9" t="s"><v>2</v></c></row>'
    )
    shared_strings = [
        "<t>Region</t>",
        "<r><t>Rev</t></r><r><rPr><b/></rPr><t>enue</t></r>",
        "<t></t>",
    ]
    return [
        workbook.build_workbook(sales_xml),
        workbook.build_workbook(mixed_types_xml, shared_strings, [14, '0.0 "days"']),
        workbook.build_workbook(
            mixed_types_xml,
            shared_strings,
            ["yyyy-mm-dd hh:mm", "[Red]0.00"],
            is_1904=True,
        ),
        workbook.build_workbook(""),
        workbook.build_workbook('<row r="3"><c r="B3"><v>1</v></c></row>'),
        workbook.build_workbook(sales_xml)[:-40],
        workbook.build_workbook(sales_xml + "<row"),
        workbook.build_workbook(
            sales_xml + '<row r="3"><c r="A3" t="s"><v>7</v></c></row>'
        ),
        HEADER.encode(),
        b"",
    ]


def uploads():
    return {
        **{
            f"in/{idx}.{'csv' if idx % 2 else 'CSV'}": text.encode()
            for idx, text in enumerate(CSV_TEXTS)
        },
        **{
            f"in/año {idx}.{'xlsx' if idx % 2 else 'XLSX'}": content
            for idx, content in enumerate(workbooks())
        },
        "latin.csv": "a;é\n1;2".encode("latin-1"),
        "book.csv": workbooks()[0],
        "old.xls": b"x",
        "csv": b"a\n1",
    }


def source_files(pick):
    file_versions = [
        (1000 + 3 * idx + 1, "busy.csv", pick(TIMESTAMPS), text.encode())
        for idx, text in enumerate(CSV_TEXTS * 2)
    ]
    return (
        with_ids(
            (path, pick(TIMESTAMPS), content) for path, content in uploads().items()
        )
        + file_versions
    )


def formatted_workbooks(pick):
    formats = [
        0,
        2,
        4,
        9,
        11,
        13,
        37,
        46,
        49,
        "000000",
        '0.0;-0.0;;"/"@',
        '[>=1000]0.0,"K";0',
        '"$"* #,##0.00_)',
    ]
    numbers = ["0", "-0", "1.005", "0.3", "2", "999.96", "1234567.5", "1E-3", "12.25"]

    def build_cell(address, style):
        value = pick([f"><v>{pick(numbers)}</v>"] * 8 + [' t="str"><v>7</v>', ">"])
        return f'<c r="{address}" s="{style}"{value}</c>'

    def build_xlsx(style):
        rows = (
            f'<row r="{row_no}">{build_cell(f"A{row_no}", style)}{build_cell(f"B{row_no}", style - 1)}</row>'
            for row_no in range(2, 30)
        )
        return workbook.build_workbook(
            workbook.build_text_rows_xml([[pick(["Day", "Item"]), "Amount"]])
            + "".join(rows),
            formats=formats,
        )

    return with_ids(
        [
            *(("a.xlsx", build_xlsx(idx + 1)) for idx in range(len(formats))),
            ("b.XLSX", b"x"),
            ("c.xls", build_xlsx(1)),
        ]
    )


def report_configs(pick):
    schedules = [
        None,
        {},
        {"run_mode": "once", "every_hours": 0},
        {"run_mode": "Daily"},
        {
            "run_mode": "daily",
            "at_time": "02:30",
            "week_day": "never",
            "every_hours": 0,
        },
        *(
            {"run_mode": "daily", "at_time": time}
            for time in (None, "00:00", "8:00", "24:00", "08:00\n")
        ),
        {"run_mode": "weekly"},
        {"run_mode": "weekly", "at_time": "23:59:30", "week_day": "sunday"},
        {"run_mode": "weekly", "week_day": "Monday"},
        {"run_mode": "interval", "at_time": "x"},
        *(
            {"run_mode": "interval", "every_hours": hours}
            for hours in (0, -1, 36, 2**31 - 1)
        ),
    ]
    sender = "a@example.invalid"
    recipient = "b@example.invalid"
    email_configs = [
        None,
        {"enabled": False},
        {"enabled": True},
        {"enabled": True, "sender": sender, "recipients": [None]},
        {"enabled": True, "sender": "", "recipients": [""], "subject": "", "body": ""},
        {"enabled": True, "sender": sender, "recipients": [recipient, None, recipient]},
    ]
    names = [None, "", "Same  name", "../../up", "a:b"]
    charts = [None, [], SPECS, SPECS, SPECS[2:4]]
    sources = (
        [*uploads()] * 2
        + ["busy.csv"] * len(schedules)
        + [None, "absent.csv", "absent.xls", "BUSY.csv"]
    )
    start_times = [*TIMESTAMPS, datetime(2024, 5, 1)]
    return with_ids(
        (
            pick(names),
            source,
            pick(charts),
            schedules[idx % len(schedules)],
            pick(email_configs),
            pick(start_times),
        )
        for idx, source in enumerate(sources)
    )


def api_requests(pick):
    field_mapping = {
        "kind": "type",
        "x_col": "x",
        "y_col": "y",
        "label_col": "label",
        "value_col": "value",
    }
    specs = [
        spec and {field_mapping.get(key, key): value for key, value in spec.items()}
        for spec in SPECS
    ]
    wrong_type_specs = [
        7,
        "bar",
        [],
        {"type": 1, "title": [], "x": "Region", "y": "Revenue"},
    ]
    wrong_type_specs.append({"type": "line", "x": "Month", "y_cols": "Units"})
    edge_case_charts = [wrong_type_specs, [], None, {"type": "bar"}, json.dumps(specs)]
    padded_texts = [f"{NBSP}\n{text}\N{IDEOGRAPHIC SPACE}" for text in CSV_TEXTS]
    valid_body = json.dumps({"csv": CSV_TEXTS[4]})
    bodies = [
        *(
            json.dumps({"csv": value})
            for value in [*CSV_TEXTS, None, 5, "5", True, ["a"], {"csv": "a"}]
        ),
        *(
            json.dumps({"csv": text, "charts": specs}, ensure_ascii=False)
            for text in padded_texts
        ),
        *(
            json.dumps({"csv": CSV_TEXTS[9], "charts": charts})
            for charts in edge_case_charts
        ),
        f"[{valid_body}]",
        valid_body[:-1],
        valid_body + "}",
        valid_body + " x",
        f"{valid_body},{valid_body}",
        f" {valid_body}\n",
        None,
        "",
        "null",
        "{}",
        '"text"',
        "{'csv': 'a'}",
        '{"CSV": "a"}',
        '{"csv": "a", "csv": "b"}',
        '{"csv": "a\nb"}',
    ]
    requests = [(route, body) for route in ("analyze", "export") for body in bodies] + [
        ("sample", valid_body)
    ]
    rows = with_ids((pick(TIMESTAMPS), *request) for request in requests)
    return rows + rows[::5]


HEADINGS = [
    None,
    "",
    "Region",
    "Region",
    "Revenue",
    "updated_by",
    "WEEK",
    "wee\N{KELVIN SIGN}",
    "Fecha",
    "(none)",
]
SHEET_IDS = [sheet_id for (sheet_id,) in with_ids([()] * 40)]
UNKNOWN_SHEET_ID = 999


def sheets(pick):
    random_sheets = [
        (
            sheet_id,
            pick(TIMESTAMPS),
            pick([None, "en", "es", "ES"]),
            [pick(HEADINGS) for _ in range(idx % 6)],
        )
        for idx, sheet_id in enumerate(SHEET_IDS)
    ]
    return [
        *random_sheets,
        (5000, TIMESTAMPS[0], "es", ["Huge", "Edge"]),
        (5001, TIMESTAMPS[0], "en", ["Only surplus"]),
    ]


def sheet_rows(pick):
    pools_by_sheet = {
        sheet_id: [pick(CELL_POOLS) for _ in range(7)]
        for sheet_id in [*SHEET_IDS[3:], UNKNOWN_SHEET_ID]
    }
    row_sheet_ids = [
        pick([SHEET_IDS[5]] * 20 + list(pools_by_sheet)) for _ in range(400)
    ]
    return [
        *with_ids(
            (
                sheet_id,
                [pick(pool) for pool in pools_by_sheet[sheet_id][: pick(range(8))]],
            )
            for sheet_id in row_sheet_ids
        ),
        (2**60, 5000, ["Infinity", str(2**63 - 1)]),
        (2**60 + 1, 5000, ["1e999", "0"]),
        (2**60 + 2, 5001, ["", "x"]),
    ]


def selector_changes(pick):
    pools = [
        [*SHEET_IDS, UNKNOWN_SHEET_ID],
        TIMESTAMPS[:3],
        ["category", "value", "time", "colour"],
        HEADINGS,
    ]
    rows = with_ids(map(pick, pools) for _ in range(300))
    return rows + rows[::7]


def region(pick):
    return list(enumerate(["EAST", "WEST", "UNUSED"]))


def nation(pick):
    return [
        (nation_key, None, region_key)
        for nation_key, region_key in enumerate([0, 0, 1, 9])
    ]


def customer(pick):
    return [
        (customer_key, None, nation_key, None, None)
        for customer_key, nation_key in enumerate([0, 1, 2, 3, 9, None])
    ]


def orders(pick):
    return [
        (order_key, pick([None, 99, *range(6)]), None, pick(AMOUNTS), None, None)
        for order_key in range(60)
    ]


TABLE_BUILDERS = (
    ledger,
    ledger_text,
    budget_grid,
    chart_specs,
    ledger_drops,
    source_files,
    report_configs,
    api_requests,
    sheets,
    sheet_rows,
    selector_changes,
    formatted_workbooks,
    region,
    nation,
    customer,
    orders,
)


def write_tables(output_dir, schema_dir, is_empty=False):
    """Write the edge-case tables, or empty ones, as Parquet using the schemas of the tables in ``schema_dir``."""
    for builder in TABLE_BUILDERS:
        file_name = f"{builder.__name__}.parquet"
        schema = pq.read_schema(Path(schema_dir) / file_name)
        rows = [] if is_empty else builder(random.Random(7).choice)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), Path(output_dir) / file_name
        )
    return str(output_dir)
