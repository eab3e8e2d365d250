"""Writes minimal .xlsx files with zipfile, for decoding tests (no spreadsheet
library is needed). Cells are given as Python values: str becomes a shared
string, ('inline', s) an inline string, ('formula', f, cached) a formula with
a cached numeric value, and numbers stay numbers; None leaves the cell out."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def make_xlsx(sheets: list[tuple[str, list[list]]], date1904: bool = False) -> bytes:
    strings: list[str] = []

    def sid(s: str) -> int:
        if s not in strings:
            strings.append(s)
        return strings.index(s)

    parts = {}
    for n, (_, rows) in enumerate(sheets, start=1):
        xml_rows = []
        for r, cells in enumerate(rows, start=1):
            xc = []
            for c, v in enumerate(cells):
                ref = f"{_col(c)}{r}"
                if v is None:
                    continue
                if isinstance(v, tuple) and v[0] == "inline":
                    xc.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v[1])}</t></is></c>')
                elif isinstance(v, tuple) and v[0] == "formula":
                    xc.append(f'<c r="{ref}"><f>{escape(v[1])}</f><v>{v[2]}</v></c>')
                elif isinstance(v, str):
                    xc.append(f'<c r="{ref}" t="s"><v>{sid(v)}</v></c>')
                else:
                    xc.append(f'<c r="{ref}"><v>{v}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(xc)}</row>')
        parts[f"xl/worksheets/sheet{n}.xml"] = (
            f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{_MAIN}">'
            f'<sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    sheet_xml = "".join(f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>'
                        for i, (name, _) in enumerate(sheets, start=1))
    parts["xl/workbook.xml"] = (f'<?xml version="1.0" encoding="UTF-8"?>'
                                f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}">{pr}'
                                f'<sheets>{sheet_xml}</sheets></workbook>')
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{_REL}/worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, len(sheets) + 1))
    parts["xl/_rels/workbook.xml.rels"] = (
        '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns='
        f'"http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
    parts["xl/sharedStrings.xml"] = (f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{_MAIN}" '
                                     f'count="{len(strings)}" uniqueCount="{len(strings)}">{sst}</sst>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, xml in parts.items():
            z.writestr(name, xml)
    return buf.getvalue()
