"""Test helpers that build and parse small XLSX workbooks directly as zipped XML."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.plain import display

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


def build_workbook(rows_xml, shared_strings=(), formats=(), is_1904=False):
    """Build a workbook with its first sheet stored as sheet2.xml. Style ``n`` uses the n-th ID or code in ``formats``."""

    def build_relationships_xml(*targets):
        entries = (
            f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
            for i, (rel_type, path) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{"".join(entries)}</Relationships>'

    formats_xml = "".join(
        f"<numFmt numFmtId='{200 + i}' formatCode='{code}'/>"
        for i, code in enumerate(formats)
    )
    format_ids = [
        code if isinstance(code, int) else 200 + i for i, code in enumerate(formats)
    ]
    styles_xml = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in format_ids)
    dummy_rows_xml = build_text_rows_xml([["decoy"]])
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{int(is_1904)}"/><sheets>'
        '<sheet name="First" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN_NS}"><numFmts>{formats_xml}</numFmts>'
        f"<cellXfs><xf/>{styles_xml}</cellXfs></styleSheet>",
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{"".join(f"<si>{item}</si>" for item in shared_strings)}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN_NS}"><sheetData>{dummy_rows_xml}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def build_text_rows_xml(rows):
    def build_cell_xml(row_no, col_idx, text):
        return f'<c r="{chr(65 + col_idx)}{row_no}" t="inlineStr"><is><t>{text}</t></is></c>'

    return "".join(
        f'<row r="{row_no}">{"".join(build_cell_xml(row_no, col_idx, text) for col_idx, text in enumerate(row))}</row>'
        for row_no, row in enumerate(rows, 1)
    )


def get_sheet_names(content):
    document = minidom.parseString(
        zipfile.ZipFile(io.BytesIO(content)).read("xl/workbook.xml")
    )
    return [
        sheet.getAttribute("name") for sheet in document.getElementsByTagName("sheet")
    ]


def cells(content, sheet_idx=0, as_displayed=False):
    """Return a sheet's non-empty cells as {(row, column): (kind, text)}, or None if the file is not a valid workbook."""
    try:
        return dict(
            _cells(zipfile.ZipFile(io.BytesIO(content)), sheet_idx, as_displayed)
        )
    except (zipfile.BadZipFile, ExpatError, LookupError):
        return None


def table(content, sheet_idx=0, as_displayed=False):
    sheet_cells = cells(content, sheet_idx, as_displayed)
    if sheet_cells is None:
        return None
    n_rows, n_cols = (
        max((address[axis] for address in sheet_cells), default=0) for axis in (0, 1)
    )
    text_by_address = {address: text for address, (_, text) in sheet_cells.items()}
    grid = [
        [text_by_address.get((row, col)) for col in range(1, n_cols + 1)]
        for row in range(1, max(n_rows, 1) + 1)
    ]
    return grid[0], grid[1:]


def _cells(archive, sheet_idx, as_displayed):
    def read_elements(path, tag, is_optional=False):
        if is_optional and path not in archive.namelist():
            return []
        return minidom.parseString(archive.read(path)).getElementsByTagName(tag)

    def extract_text(element, tag):
        joined = "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )
        return re.sub(
            "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), joined
        )

    rel_id = read_elements("xl/workbook.xml", "sheet")[sheet_idx].getAttribute("r:id")
    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        extract_text(item, "t")
        for item in read_elements("xl/sharedStrings.xml", "si", is_optional=True)
    ]
    date_format_ids = {str(format_id) for format_id in range(14, 23)} | {
        entry.getAttribute("numFmtId")
        for entry in read_elements("xl/styles.xml", "numFmt")
        if re.search(
            "[ydh]", re.sub(r'".*?"|\[.*?\]', "", entry.getAttribute("formatCode"))
        )
    }
    (styles,) = read_elements("xl/styles.xml", "cellXfs")
    is_date = [
        style.getAttribute("numFmtId") in date_format_ids for style in styles.childNodes
    ]
    custom_formats = read_elements("xl/styles.xml", "numFmt")
    codes = display.BUILT_IN_FORMATS | {
        int(fmt.getAttribute("numFmtId")): fmt.getAttribute("formatCode")
        for fmt in custom_formats
    }
    formats = [
        codes.get(int(style.getAttribute("numFmtId") or 0))
        for style in styles.childNodes
    ]
    is_1904 = any(
        entry.getAttribute("date1904") == "1"
        for entry in read_elements("xl/workbook.xml", "workbookPr")
    )
    epoch = datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)
    for cell in read_elements("xl/" + targets[rel_id].removeprefix("/xl/"), "c"):
        col_letters, row_no = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        col_pos = sum(
            26**exponent * (ord(letter) - 64)
            for exponent, letter in enumerate(col_letters[::-1])
        )
        raw_value = extract_text(cell, "v") or extract_text(cell, "t")
        cell_type = cell.getAttribute("t")
        if not raw_value:
            continue
        if cell_type == "s":
            value = "text", shared_strings[int(raw_value)]
        elif cell_type == "b":
            value = "boolean", str(raw_value == "1").lower()
        elif cell_type == "e":
            value = "error", "#N/A"
        elif cell_type == "d":
            value = "date", raw_value.replace("T", " ")
        elif cell_type in ("str", "inlineStr"):
            value = "text", raw_value
        elif is_date[int(cell.getAttribute("s") or 0)] and not as_displayed:
            value = "date", str(
                epoch + timedelta(seconds=round(float(raw_value) * 86400))
            )
        else:
            value = "number", raw_value
        if as_displayed and value[1]:
            kind = value[0]
            code = formats[int(cell.getAttribute("s") or 0)]
            display_text = display.shown(
                kind, value[1] if kind == "text" else raw_value, code, is_1904
            )
            yield (int(row_no), col_pos), (kind, display_text)
        elif value[1]:
            yield (int(row_no), col_pos), value
