"""Spreadsheet workbooks (.xlsx) as raw export rows, decoded on the executors.

Spark has no workbook source, so a folder of workbooks is read with the ``binaryFile`` source and each
file is decoded inside a task by ``mapInPandas``: files are spread over the cluster, and a task holds
one workbook at a time. Only what an export needs is read: the first sheet's cell values as text,
with shared strings resolved and the first row taken as the header. Dates stay workbook serial days,
which the export loader parses.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from caudal.sources.exports import EXPORT_COLUMNS, header_name

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Export headers kept from a workbook: the mapped ones plus the unmapped priority column.
WORKBOOK_COLUMNS = [*EXPORT_COLUMNS, "prioridade"]


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find(f"{MAIN}sheets/{MAIN}sheet")
    rel_id = first.get(f"{DOC_REL}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook without a first sheet")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{MAIN}t")) for si in root.iter(f"{MAIN}si")]


def _cell_text(cell, shared: list[str]) -> str:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{MAIN}t"))
    value = cell.find(f"{MAIN}v")
    text = value.text if value is not None and value.text is not None else ""
    if kind == "s" and text:
        return shared[int(text)]
    if kind == "b":
        return "TRUE" if text == "1" else "FALSE"
    return text


def sheet_rows(content: bytes) -> Iterator[list[str]]:
    """Cell texts of the first sheet, row by row, blank cells as ''."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = _shared_strings(book)
        with book.open(_first_sheet_path(book)) as sheet:
            for _, element in ElementTree.iterparse(sheet):
                if element.tag != f"{MAIN}row":
                    continue
                cells: dict[int, str] = {}
                for position, cell in enumerate(element.iter(f"{MAIN}c")):
                    ref = cell.get("r")
                    cells[_column_index(ref) if ref else position] = _cell_text(cell, shared)
                element.clear()
                width = max(cells) + 1 if cells else 0
                yield [cells.get(i, "") for i in range(width)]


def workbook_records(name: str, content: bytes, columns: Sequence[str]) -> list[list[str]]:
    """Rows of one workbook under ``columns`` (by plain lower-case header), tagged with ``name``."""
    rows = sheet_rows(content)
    header = next(rows, None)
    if header is None:
        return []
    position = {header_name(h): i for i, h in enumerate(header) if h}
    out = []
    for row in rows:
        if not any(row):
            continue
        out.append([name] + [row[position[c]] if c in position and position[c] < len(row) else "" for c in columns])
    return out


def read_workbooks(spark: SparkSession, path: str, columns: Sequence[str] = WORKBOOK_COLUMNS) -> DataFrame:
    """Raw export rows of every .xlsx workbook under ``path``: ``arquivo`` plus ``columns``, all text."""
    cols = list(columns)
    schema = ", ".join(["arquivo string", *[f"{c} string" for c in cols]])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                records = workbook_records(posixpath.basename(file_path), bytes(content), cols)
                yield pd.DataFrame(records, columns=["arquivo", *cols])

    return files.mapInPandas(decode, schema)
