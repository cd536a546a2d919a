"""A minimal .xlsx writer for tests: enough package parts for the decoder."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def workbook(rows: list[list], shared: bool = True, notes_first_stored: bool = False) -> bytes:
    """Build a workbook whose first sheet holds ``rows``.

    Cell values: str (shared or inline string), int/float (number), bool,
    ("=", formula, cached) for a formula, None for a missing cell.
    With ``notes_first_stored`` a second sheet is stored as sheet1.xml and the
    data sheet as sheet2.xml, while the data sheet stays first in order.
    """
    strings: list[str] = []
    out_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, bool):
                cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
            elif isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif isinstance(v, tuple):
                cells.append(f'<c r="{ref}"><f>{escape(v[1])}</f><v>{v[2]}</v></c>')
            elif shared:
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
        out_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet = f'<?xml version="1.0"?><worksheet {ns}><sheetData>{"".join(out_rows)}</sheetData></worksheet>'
    notes = f'<?xml version="1.0"?><worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row></sheetData></worksheet>'
    data_part, notes_part = ("sheet2.xml", "sheet1.xml") if notes_first_stored else ("sheet1.xml", "sheet2.xml")
    wb = (f'<?xml version="1.0"?><workbook {ns} {rel_ns}><sheets>'
          '<sheet name="Roster" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/>'
          '</sheets></workbook>')
    rels = ('<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="worksheet" Target="worksheets/{data_part}"/>'
            f'<Relationship Id="rId2" Type="worksheet" Target="worksheets/{notes_part}"/></Relationships>')
    sst = (f'<?xml version="1.0"?><sst {ns}>' + "".join(f"<si><t>{escape(s)}</t></si>" for s in strings) + "</sst>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr(f"xl/worksheets/{data_part}", sheet)
        z.writestr(f"xl/worksheets/{notes_part}", notes)
        if strings:
            z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()
