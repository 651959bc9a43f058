"""Spreadsheet (XLSX) exports read as all-string rows, one task per group of files.

Files are loaded with the ``binaryFile`` source and parsed inside tasks with
the standard library (``zipfile`` and ``xml.etree``): first sheet, first row as
header, shared and inline strings, empty cells as NULL. Each file is parsed
independently, so files are read in parallel and none can affect another.
"""

from __future__ import annotations

import io
import re
import zipfile
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.session import ship_code

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
ROWS_SCHEMA = "file string, row int, cells map<string,string>"
_ARROW_ROWS = pa.schema([("file", pa.string()), ("row", pa.int32()),
                         ("cells", pa.map_(pa.string(), pa.string()))])


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError("first sheet not found")


def workbook_rows(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as lists of cell strings (None for empty cells)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", _NS)]
    sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.findall("m:sheetData/m:row", _NS):
        cells: dict[int, str | None] = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            idx = _col_index(c.get("r")) if c.get("r") else i
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s":
                val = shared[int(v.text)] if v is not None and v.text is not None else None
            elif kind == "inlineStr":
                is_el = c.find("m:is", _NS)
                val = _text(is_el) if is_el is not None else None
            else:
                val = v.text if v is not None else None
            cells[idx] = None if val == "" else val
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(j) for j in range(width)])
    return rows


def _parse_files(batches):
    for batch in batches:
        d = batch.to_pydict()
        out = []
        for path, content in zip(d["path"], d["content"]):
            rows = workbook_rows(content)
            if not rows:
                continue
            header = [h if h is not None else f"_c{j}" for j, h in enumerate(rows[0])]
            for r, values in enumerate(rows[1:], start=2):
                cells = [(h, values[j] if j < len(values) else None) for j, h in enumerate(header)]
                out.append({"file": path, "row": r, "cells": cells})
        yield pa.RecordBatch.from_pylist(out, schema=_ARROW_ROWS)


def read_workbooks(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Data rows of every ``*.xlsx`` under ``path`` with ``columns`` (from the header) as strings."""
    ship_code()
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    rows = files.mapInArrow(_parse_files, ROWS_SCHEMA)
    return rows.select("file", "row", *[F.col("cells")[c].alias(c) for c in columns])
