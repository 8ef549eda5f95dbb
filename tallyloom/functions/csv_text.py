"""Parse CSV text stored in a column into records and fields.

Spark's ``from_csv`` requires one schema for all rows, while every document here has its own. The
dialect: LF, CRLF or CR ends a record; lines of only spaces and tabs are skipped; a field that
starts with a quote is quoted up to its closing quote and then continues unquoted. All quantifiers
are possessive, so matching takes linear time and constant stack space on input of any length.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_BLANK_LINE = r"[ \t]*+(?:[\r\n]|\z)"


def _field_pattern(separator: str) -> str:
    """Build the regex for a field. An unclosed quote extends to the end of the text."""
    return rf'(?:"{_QUOTED_CONTENT}"?+)?+[^{re.escape(separator)}\r\n]*+'


def _closed_field_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^{re.escape(separator)}\r\n]*+'


def strip_bom(text: Column) -> Column:
    return regexp_replace(text, r"\A\ufeff", "")


def records(text: Column, separator: str = ",") -> Column:
    """Split CSV text into an ordered array of raw records."""
    field = _field_pattern(separator)
    non_blank_line_start = rf"(?<![^\r\n])(?!{_BLANK_LINE})"
    return regexp_extract_all(
        text,
        lit(f"{non_blank_line_start}{field}(?:{re.escape(separator)}{field})*+"),
        0,
    )


def raw_fields(record: Column, separator: str = ",") -> Column:
    """Split a record into fields, preserving their quotes."""
    pattern = f"{re.escape(separator)}({_field_pattern(separator)})"
    return regexp_extract_all(concat(lit(separator), record), lit(pattern), 1)


def fields(record: Column, separator: str = ",") -> Column:
    """Split a record into unquoted fields. Records without quotes use a plain split."""
    return when(
        record.contains('"'), transform(raw_fields(record, separator), _unquote_field)
    ).otherwise(split(record, re.escape(separator)))


def is_well_formed(text: Column, width: Column, separator: str = ",") -> Column:
    """Check that every quote is closed and no record has more than ``width`` fields."""
    field = _closed_field_pattern(separator)
    pattern = concat(
        lit(rf"\A(?:{_BLANK_LINE}|{field}(?:{re.escape(separator)}{field}){{0,"),
        (width - 1).cast("string"),
        lit(r"}+(?:[\r\n]++|\z))*+\z"),
    )
    return regexp_like(text, pattern)


def ends_inside_quotes(text: Column, separator: str = ",") -> Column:
    """Check whether the text ends inside a quoted field. The text must start at a record boundary."""
    field = _closed_field_pattern(separator)
    return text.contains('"') & ~text.rlike(
        rf"\A{field}(?:[{re.escape(separator)}\r\n]{field})*+\z"
    )


def to_csv_record(cells: Column) -> Column:
    """Serialize an array of cells as a comma-separated record, quoting where needed."""

    def quote_if_needed(cell: Column) -> Column:
        quoted_cell = concat(lit('"'), regexp_replace(cell, '"', '""'), lit('"'))
        return when(cell.rlike(r'[",\r\n]'), quoted_cell).otherwise(cell)

    return array_join(transform(cells, quote_if_needed), ",", "")


def _unquote_field(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)
