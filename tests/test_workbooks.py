"""Workbook decoding on a small workbook built by the test (made-up cells), through the export loader."""

from __future__ import annotations

import os
import tempfile
import zipfile

from caudal.sources import exports

WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Plan1" sheetId="1" r:id="rId1"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"
 Target="worksheets/sheet1.xml"/></Relationships>"""
SHARED = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>SS</t></si><si><t>Matrícula</t></si><si><t>Encerramento</t></si><si><t>Logradouro</t></si>
<si><t>CEP</t></si><si><r><t>rua </t></r><r><t>das flores</t></r></si></sst>"""
SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>
<c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>4</v></c></row>
<row r="2"><c r="A2"><v>123</v></c><c r="B2"><v>10000665</v></c><c r="C2"><v>45356.5</v></c>
<c r="D2" t="s"><v>5</v></c><c r="E2" t="inlineStr"><is><t>01310-100</t></is></c></row>
<row r="3"><c r="A3"><v>124</v></c><c r="C3" t="inlineStr"><is><t>31/02/2024 10:00</t></is></c></row>
</sheetData></worksheet>"""


def make_workbook(folder: str) -> str:
    path = os.path.join(folder, "exportacao.xlsx")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", SHARED)
        z.writestr("xl/worksheets/sheet1.xml", SHEET)
    return path


def test_workbook_rows_load(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    make_workbook(folder)
    raw = exports.read_exports(spark, folder, "xlsx")
    rows = sorted(raw.collect(), key=lambda r: r.ss)
    assert [(r.arquivo, r.ss, r.matricula, r.logradouro, r.cep, r.encerramento) for r in rows] == [
        ("exportacao.xlsx", "123", "10000665", "rua das flores", "01310-100", "45356.5"),
        ("exportacao.xlsx", "124", "", "", "", "31/02/2024 10:00"),
    ]
    good, bad = exports.load_exports(raw)
    (g,) = good.collect()
    assert (g.ss, g.logradouro, g.cep) == ("123", "RUA DAS FLORES", "01310100")
    assert g.data_encerramento.strftime("%Y-%m-%d %H:%M:%S") == "2024-03-05 12:00:00"
    (b,) = bad.collect()
    assert b.reasons == ["bad_data_encerramento"]
