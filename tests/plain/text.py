"""Pure-Python reference implementations of CSV parsing, cell parsing and number formatting."""

import math
import re
from decimal import ROUND_HALF_UP, Context, Decimal

from pandas._libs.parsers import STR_NA_VALUES

WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)
ASCII_SPACE = " \t\n\v\f\r"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
EXACT_DECIMAL_CONTEXT = Context(prec=400, rounding=ROUND_HALF_UP)


def split_csv(text, separator=","):
    """Return the records in CSV text and whether the text ends inside a quoted field."""
    records, fields, field, raw_record, state = [], [], "", "", "start"
    for character in [*text.removeprefix("\N{BYTE ORDER MARK}"), None]:
        if character is None or (character in "\r\n" and state != "quoted"):
            if raw_record.strip(" \t"):
                records.append([cell or None for cell in [*fields, field]])
            if character is None:
                return records, state == "quoted"
            fields, field, raw_record, state = [], "", "", "start"
            continue
        raw_record += character
        if state == "quoted":
            state, field = (
                ("closing", field) if character == '"' else (state, field + character)
            )
        elif character == '"' and state in ("start", "closing"):
            state, field = "quoted", field + '"' * (state == "closing")
        elif character == separator:
            fields, field, state = [*fields, field], "", "start"
        else:
            state, field = "plain", field + character


def parse_csv_table(text, separator=","):
    """Return the header and padded rows, or None if the CSV text is malformed."""
    records, has_unclosed_quote = split_csv(text, separator)
    if (
        has_unclosed_quote
        or not records
        or any(len(record) > len(records[0]) for record in records)
    ):
        return None
    return records[0], [pad_cells(record, len(records[0])) for record in records[1:]]


def pad_cells(cells, width):
    return (list(cells) + [None] * width)[:width]


def present(cell):
    return None if cell is None or cell in STR_NA_VALUES else cell


def decimal(cell):
    return (
        float(cell)
        if cell and re.fullmatch(DECIMAL_PATTERN, cell.strip(ASCII_SPACE))
        else None
    )


def integer(cell):
    if (
        cell
        and re.fullmatch(r"[+-]?[0-9]+", cell.strip(ASCII_SPACE))
        and -(2**63) <= int(cell) < 2**63
    ):
        return int(cell)
    return None


def boolean(cell):
    return (
        {"true": True, "false": False}.get(cell.lower())
        if cell and cell.isascii()
        else None
    )


def inferred_type(cells):
    values = [cell for cell in cells if present(cell)]
    if not values:
        return "double" if cells else "string"
    parsers = {"long": integer, "double": decimal, "boolean": boolean, "string": str}
    return next(
        name
        for name, parser in parsers.items()
        if all(parser(value) is not None for value in values)
    )


def is_numeric(cells):
    return inferred_type(cells) in ("long", "double")


def numbers(cells):
    return [decimal(cell) for cell in cells if decimal(cell) is not None]


def lenient(cell):
    stripped = (cell or "").strip(WHITE_SPACE)
    if not stripped or cell in ("false", "FALSE"):
        return 0.0
    if cell in ("true", "TRUE"):
        return 1.0
    if re.fullmatch(rf"{DECIMAL_PATTERN}|[+-]?Infinity", stripped):
        return float(stripped)
    if re.fullmatch(r"0[xX][0-9a-fA-F]+|0[oO][0-7]+|0[bB][01]+", stripped):
        return float(Decimal(int(stripped, 0)))
    return None


def parse_lenient_numbers(cells):
    return [lenient(cell) for cell in cells if lenient(cell) is not None]


def starts_like_number(cell):
    return bool(re.match(r"[+-]?(\.?[0-9]|Infinity)", cell.lstrip(WHITE_SPACE)))


def is_number_like(cells):
    return any(cells) and all(starts_like_number(cell) for cell in cells if cell)


def figures(values):
    """Return the sum, mean, minimum and maximum. Negative zero sorts before positive zero."""
    if not values:
        return 0.0, None, None, None
    sorted_values = sorted(values, key=lambda value: (value, math.copysign(1, value)))
    return (
        float(sum(values)),
        sum(values) / len(values),
        sorted_values[0],
        sorted_values[-1],
    )


def compute_percentages(values):
    """Return each value as a percentage of the total, or None if any is negative or all are zero or null."""
    non_null = [value for value in values if value is not None]
    if any(value < 0 for value in non_null) or not any(non_null):
        return None
    total = sum(non_null)
    return [None if value is None else 100 * value / total for value in values]


def is_finite(value):
    return value is not None and math.isfinite(value)


def round_scaled(value):
    if value is None:
        return None
    return round(value * 100) / 100 if is_finite(value * 100) else value * 100


def round_nearest(value):
    return (
        float(EXACT_DECIMAL_CONTEXT.quantize(Decimal(value), Decimal("0.01")))
        if is_finite(value)
        else value
    )


def format_fixed_point(value, places):
    return f"{value:.{places}f}" if is_finite(value) else None


def figure_text(value):
    return "nan" if value is None else f"{value:.2f}"


def format_thousands(value, places=1, language="en"):
    if not is_finite(value):
        return None
    text = f"{EXACT_DECIMAL_CONTEXT.quantize(Decimal(repr(value)), Decimal(10) ** -places):,f}".rstrip(
        "0"
    ).rstrip(
        "."
    )
    return (
        text.replace(",", "\N{NO-BREAK SPACE}").replace(".", ",")
        if language == "es"
        else text
    )
