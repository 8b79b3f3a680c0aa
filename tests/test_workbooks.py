"""Workbook reader on a hand-built .xlsx that stores text as shared strings."""

from __future__ import annotations

import zipfile

from webtide.plans import events
from webtide.sources.workbooks import parse_workbooks, read_workbooks

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_REL_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
_PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def _write_book(path):
    # Made-up pointer events; the second sheet must be ignored.
    strings = ["record timestamp", "client timestamp", "button", "state", "x", "y", "label", "NoButton", "Move", "Left"]
    sst = f'<sst {_NS}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>"
    header = '<row r="1">' + "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDEFG")) + "</row>"
    row2 = ('<row r="2"><c r="A2"><v>0.5</v></c><c r="B2"><v>0.016</v></c><c r="C2" t="s"><v>7</v></c>'
            '<c r="D2" t="s"><v>8</v></c><c r="E2"><v>100</v></c><c r="F2"><v>300</v></c><c r="G2"><v>1</v></c></row>')
    row4 = ('<row r="4"><c r="A4"><v>1</v></c><c r="B4"><v>1.25</v></c><c r="C4" t="s"><v>9</v></c>'
            '<c r="G4"><v>0</v></c></row>')
    sheet = f'<worksheet {_NS}><sheetData>{header}{row2}{row4}</sheetData></worksheet>'
    other = f'<worksheet {_NS}><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>'
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {_NS} {_REL_NS}><sheets>'
                    '<sheet name="events" sheetId="1" r:id="rId7"/><sheet name="notes" sheetId="2" r:id="rId8"/>'
                    "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships {_PKG}>'
                    '<Relationship Id="rId8" Type="ws" Target="worksheets/sheet2.xml"/>'
                    '<Relationship Id="rId7" Type="ws" Target="/xl/worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
        zf.writestr("xl/worksheets/sheet2.xml", other)
        zf.writestr("xl/sharedStrings.xml", sst)


def test_shared_strings_and_gaps(spark, tmp_path):
    _write_book(tmp_path / "train_demo.xlsx")
    (tmp_path / "notes.txt").write_text("not a workbook")
    rows = sorted(tuple(r) for r in read_workbooks(spark, str(tmp_path)).collect())
    assert rows == [
        ("train_demo.xlsx", 2, 0.5, 0.016, "NoButton", "Move", 100, 300, 1, None),
        ("train_demo.xlsx", 4, 1.0, 1.25, "Left", None, None, None, 0, None),
    ]


def test_damaged_files_are_reported(spark, tmp_path):
    _write_book(tmp_path / "good.xlsx")
    good = (tmp_path / "good.xlsx").read_bytes()
    files = [("good", good), ("cut", good[: len(good) // 2]), ("text", b"not a workbook"), ("none", None), ("broken", good.replace(b"PK", b"QK", 2))]
    got = parse_workbooks(spark.createDataFrame(files, "file string, content binary")).collect()
    assert {r.file for r in got if r.error} == {"cut", "text", "none", "broken"} and sum(r.error is None for r in got) == 2


def test_every_workbook_is_read_or_reported(spark, medium, tmp_path):
    names = {r.file for r in spark.read.parquet(f"{medium}/workbooks.parquet").collect()}
    rows = events.workbook_scan(spark, medium, str(tmp_path))
    bad = {r.file for r in spark.read.parquet(f"{tmp_path}/unreadable").collect()}
    assert bad and {r.file for r in rows.select("file").distinct().collect()} | bad == names
    assert rows.count() == rows.select("file", "row_no").distinct().count()
    assert rows.where("row_no < 2 or coalesce(record_ts, client_ts, button, state, x, y, label) is null").isEmpty()
