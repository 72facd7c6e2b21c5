"""Landing-folder jobs: SQL cross-checks on the landed tables and hand-built files for the decoders."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from galecast.sources.workbooks import read_cells


def _pdf(lines, truncate=False):
    body = "BT /F1 10 Tf 50 750 Td 14 TL " + " T* ".join(f"({ln}) Tj" for ln in lines) + " ET"
    data = (
        "%PDF-1.4\n1 0 obj\n<< /Type /Catalog >>\nendobj\n4 0 obj\n<< /Length "
        + str(len(body))
        + " >>\nstream\n"
        + body
        + "\nendstream\nendobj\ntrailer\n<< /Root 1 0 R >>\n%%EOF\n"
    ).encode("latin-1")
    return data[: len(data) // 2] if truncate else data


def _xlsx(rows, shared=True):
    strings = []

    def cell(ref, v):
        if isinstance(v, str):
            if shared:
                strings.append(v)
                return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    xml_rows = []
    for i, row in enumerate(rows, start=1):
        cells = "".join(cell(f"{col}{i}", v) for col, v in zip("ABCDE", row) if v is not None)
        xml_rows.append(f'<row r="{i}">{cells}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    sheet = f'<?xml version="1.0"?><worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if shared:
            sis = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {ns}>{sis}</sst>')
    return buf.getvalue()


HEADER = ["postal_code", "date", "temperature_avg", "wind_speed_avg", "phrase_short"]


def test_workbook_cells():
    data = _xlsx([HEADER, ["03000", 44365.0, 49.5, None, "Rain"], ["10001", "2023-04-20", None, 3.25, None]])
    cells = read_cells(data)
    assert cells[2] == {"A": "03000", "B": 44365.0, "C": 49.5, "E": "Rain"}
    assert cells[3] == {"A": "10001", "B": "2023-04-20", "D": 3.25}
