"""Reading the cells of simple XLSX workbooks with the standard library.

An XLSX file is a zip archive of XML parts. Only what a table of readings needs is read: the first sheet
named in the workbook, its cells by reference (column letters and row number), shared and inline strings,
and numbers. Formatting, formulas and further sheets are ignored.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


class UnreadableWorkbook(ValueError):
    """The bytes are not a workbook this reader understands."""


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    try:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        rid = sheet.get(f"{{{_NS['r']}}}id") if sheet is not None else None
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall("rel:Relationship", _NS):
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    except KeyError:
        pass
    return "xl/worksheets/sheet1.xml"


def read_cells(data: bytes) -> dict[int, dict[str, object]]:
    """Cells of the first sheet as {row number: {column letters: value}}.

    Text cells give str, number cells give float; empty cells are absent.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(data))
    except zipfile.BadZipFile as exc:
        raise UnreadableWorkbook(f"not a zip archive: {exc}") from exc
    with z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        path = _first_sheet_path(z)
        try:
            sheet = ET.fromstring(z.read(path))
        except KeyError as exc:
            raise UnreadableWorkbook(f"workbook has no sheet part {path}") from exc
    rows: dict[int, dict[str, object]] = {}
    for c in sheet.iter(f"{{{_NS['m']}}}c"):
        m = _REF.match(c.get("r", ""))
        if not m:
            continue
        col, row = m.group(1), int(m.group(2))
        kind = c.get("t")
        v = c.find("m:v", _NS)
        if kind == "s" and v is not None:
            value = shared[int(v.text)]
        elif kind == "inlineStr":
            is_node = c.find("m:is", _NS)
            value = _text(is_node) if is_node is not None else ""
        elif kind in ("str", "e") and v is not None:
            value = v.text or ""
        elif v is not None and v.text is not None:
            try:
                value = float(v.text)
            except ValueError:
                value = v.text
        else:
            continue
        rows.setdefault(row, {})[col] = value
    return rows
