"""Parse a worksheet from an .xlsx file. This runs on executors, as Spark has no reader for the format."""

import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# Exceptions that reading a corrupt, encrypted or misnamed file can raise.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Number formats that a workbook can reference by ID without defining them (ECMA-376, part 1, 18.8.30).
BUILT_IN_FORMATS = {
    0: "General",
    1: "0",
    2: "0.00",
    3: "#,##0",
    4: "#,##0.00",
    9: "0%",
    10: "0.00%",
    11: "0.00E+00",
    12: "# ?/?",
    13: "# ??/??",
    14: "m/d/yy",
    15: "d-mmm-yy",
    16: "d-mmm",
    17: "mmm-yy",
    18: "h:mm AM/PM",
    19: "h:mm:ss AM/PM",
    20: "h:mm",
    21: "h:mm:ss",
    22: "m/d/yy h:mm",
    37: "#,##0 ;(#,##0)",
    38: "#,##0 ;[Red](#,##0)",
    39: "#,##0.00;(#,##0.00)",
    40: "#,##0.00;[Red](#,##0.00)",
    45: "mm:ss",
    46: "[h]:mm:ss",
    47: "mm:ss.0",
    48: "##0.0E+0",
    49: "@",
} | dict.fromkeys([*range(27, 37), *range(50, 59)], "m/d/yy")

_CHUNK_BYTES = 1 << 14
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")

Cell = tuple[str | None, str | None, str | None]
EMPTY_CELL: Cell = (None, None, None)


class Worksheet:
    """Reader for the worksheet named ``tab``, or the first. Yields row numbers and (text, kind, number format) cells.

    Dates are timestamps rounded to the second. With ``dates_as_numbers`` they remain serial numbers for their
    format to render, and numbers in a workbook using the 1904 date system have the kind ``number_1904``.
    """

    def __init__(
        self,
        content: bytes | BinaryIO,
        tab: str | None = None,
        dates_as_numbers: bool = False,
    ):
        self._dates_as_numbers = dates_as_numbers
        self._column_number = cache(_column_number)
        self._shows_date = cache(_shows_date)
        self._archive = zipfile.ZipFile(
            io.BytesIO(content) if isinstance(content, bytes) else content
        )
        if corrupt_entry := self._archive.testzip():
            raise zipfile.BadZipFile(corrupt_entry)
        workbook_path = dict(self._links("").values())["officeDocument"]
        workbook = self._tree(workbook_path)
        rels = self._links(workbook_path)
        self._ns = workbook.tag.removesuffix("workbook")
        self._cell_tag, self._value_tag = f"{self._ns}c", f"{self._ns}v"
        self._inline_tag, self._text_tag = f"{self._ns}is", f"{self._ns}t"

        sheets = [
            sheet
            for sheet in workbook.iter(f"{self._ns}sheet")
            if tab in (None, sheet.get("name"))
        ]
        rel_ids = [
            value
            for sheet in sheets
            for key, value in sheet.items()
            if key.endswith("}id")
        ]
        self._path = [
            path
            for rel_type, path in (rels[rel_id] for rel_id in rel_ids)
            if rel_type == "worksheet"
        ][0]
        self._is_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iter(f"{self._ns}workbookPr")
        )
        parts = dict(rels.values())
        shared_strings = (
            self._tree(parts["sharedStrings"]) if "sharedStrings" in parts else []
        )
        self._strings = [self._rich_text(item) for item in shared_strings]
        self._formats = (
            self._number_formats(self._tree(parts["styles"]))
            if "styles" in parts
            else {}
        )

    def __iter__(self) -> Iterator[tuple[int, list[Cell]]]:
        row_no = 0
        for element in self._row_elements():
            prev_row_no = row_no
            row_no = int(element.get("r", row_no + 1))
            if not prev_row_no < row_no <= MAX_ROWS:
                raise ValueError(f"Row {row_no} is out of place.")
            if cells := self._cells(element):
                yield row_no, cells

    def _row_elements(self) -> Iterator[Element]:
        """Parse the worksheet incrementally, yielding completed rows and removing them from the tree."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(self._path) as part:
            while chunk := part.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for rows in document.iterfind(f"*/{self._ns}sheetData"):
                    yield from rows[:-1]
                    del rows[:-1]
        parser.close()
        yield from document.iterfind(f"*/{self._ns}sheetData/*")

    def _cells(self, row: Element) -> list[Cell]:
        """Return the row's cells up to its last value, filling gaps with `EMPTY_CELL`."""
        cells, col_pos = [], 0
        for element in row.findall(self._cell_tag):
            address = element.get("r")
            col_pos = (
                self._column_number(address.rstrip("0123456789"))
                if address
                else col_pos + 1
            )
            cell = self._cell(element)
            if cell[0] and col_pos == len(cells) + 1:
                cells.append(cell)
            elif cell[0]:
                cells += [EMPTY_CELL] * (col_pos - len(cells))
                cells[col_pos - 1] = cell
        return cells

    def _cell(self, element: Element) -> Cell:
        cell_type = element.get("t")
        format_code = self._formats.get(element.get("s", "0"), "General")
        if cell_type == "inlineStr":
            item = element.find(self._inline_tag)
            return (
                EMPTY_CELL
                if item is None
                else (self._rich_text(item), "text", format_code)
            )
        raw_value = element.findtext(self._value_tag)
        if not raw_value:
            return EMPTY_CELL
        match cell_type:
            case "s":
                return self._strings[int(raw_value)], "text", format_code
            case "str":
                return _unescape_text(raw_value), "text", format_code
            case "b":
                return (
                    "true" if raw_value in ("1", "true") else "false",
                    "boolean",
                    None,
                )
            case "e":
                return "#N/A", "error", raw_value
        iso_date = (
            datetime.fromisoformat(raw_value).replace(tzinfo=None)
            if cell_type == "d"
            else None
        )
        if self._dates_as_numbers:
            kind = "number_1904" if self._is_1904 else "number"
            return (
                repr(self._serial(iso_date)) if iso_date else raw_value,
                kind,
                format_code,
            )
        if iso_date:
            return _format_timestamp(iso_date), "date", format_code
        if self._shows_date(format_code) and (
            timestamp := self._moment(float(raw_value))
        ):
            return _format_timestamp(timestamp), "date", format_code
        return raw_value, "number", format_code

    def _moment(self, serial: float) -> datetime | None:
        """Convert a serial number to a datetime, or None if out of range. The 1900 system treats 1900 as a leap year."""
        epoch = (
            datetime(1904, 1, 1)
            if self._is_1904
            else datetime(1899, 12, 31 if 0 <= serial < 60 else 30)
        )
        try:
            return epoch + timedelta(days=serial)
        except (OverflowError, ValueError):
            return None

    def _serial(self, timestamp: datetime) -> float:
        """Convert a datetime to a serial number; the inverse of `_moment`."""
        is_before_leap_day = datetime(1899, 12, 31) <= timestamp < datetime(1900, 3, 1)
        epoch = (
            datetime(1904, 1, 1)
            if self._is_1904
            else datetime(1899, 12, 31 if is_before_leap_day else 30)
        )
        return (timestamp - epoch) / timedelta(days=1)

    def _rich_text(self, item: Element) -> str:
        """Return the item's plain text or its concatenated rich text runs, excluding phonetic guides."""
        text = item.findtext(self._text_tag)
        if text is None:
            text = "".join(
                run.findtext(self._text_tag, "") for run in item.findall(f"{self._ns}r")
            )
        return _unescape_text(text)

    def _number_formats(self, styles: Element) -> dict[str, str]:
        custom_formats = styles.iterfind(f"{self._ns}numFmts/{self._ns}numFmt")
        codes = BUILT_IN_FORMATS | {
            int(entry.attrib["numFmtId"]): entry.attrib["formatCode"]
            for entry in custom_formats
        }
        cell_styles = styles.iterfind(f"{self._ns}cellXfs/{self._ns}xf")
        return {
            str(i): codes.get(int(style.get("numFmtId", 0)), "General")
            for i, style in enumerate(cell_styles)
        }

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return a part's relationships as a mapping from ID to (type, target path)."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._tree(posixpath.join(folder, "_rels", f"{name}.rels"))
        }

    def _tree(self, path: str) -> Element:
        return ElementTree.fromstring(self._archive.read(path))


def _column_number(letters: str) -> int:
    number = sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters.upper()))
    )
    if not 1 <= number <= MAX_COLUMNS:
        raise ValueError(f"There is no column {letters}.")
    return number


def _shows_date(code: str) -> bool:
    """Return whether a format has date tokens outside literals. Bracketed tokens, as in ``[h]:mm``, mean a duration."""
    symbols = _FORMAT_LITERALS.sub("", code).lower()
    return "[" not in symbols and any(letter in symbols for letter in "ymdhs")


def _format_timestamp(timestamp: datetime) -> str:
    return (timestamp + timedelta(milliseconds=500)).isoformat(" ", "seconds")


def _unescape_text(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
