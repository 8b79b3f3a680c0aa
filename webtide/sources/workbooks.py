"""Reading folders of spreadsheet workbooks (.xlsx) into one table.

Each workbook is one ``binaryFile`` row; a task unpacks it with ``zipfile`` and
parses the first worksheet's XML inside an Arrow batch, so workbooks are read
in parallel and no cell passes through the driver.  Row 1 holds the column
names; every later row becomes a table row with the workbook's file name and
its row number.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from webtide.session import ship_package

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL = re.compile(r"^([A-Z]+)(\d+)$")

# Header text of the pointer-event workbooks and the column each one becomes.
POINTER_COLUMNS = {
    "record timestamp": ("record_ts", T.DoubleType()),
    "client timestamp": ("client_ts", T.DoubleType()),
    "button": ("button", T.StringType()),
    "state": ("state", T.StringType()),
    "x": ("x", T.IntegerType()),
    "y": ("y", T.IntegerType()),
    "label": ("label", T.IntegerType()),
}


def _first_sheet(book: zipfile.ZipFile) -> str:
    wb = ET.fromstring(book.read("xl/workbook.xml"))
    rid = wb.find(f"{_MAIN}sheets/{_MAIN}sheet").get(f"{_REL}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.iter(f"{_MAIN}si")]


def sheet_rows(content: bytes):
    """(row number, {column letters: text}) for every row of the first worksheet."""
    book = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(book)
    with book.open(_first_sheet(book)) as fh:
        for _, elem in ET.iterparse(fh):
            if elem.tag != f"{_MAIN}row":
                continue
            cells = {}
            for c in elem.iter(f"{_MAIN}c"):
                col = _CELL.match(c.get("r")).group(1)
                kind = c.get("t")
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(f"{_MAIN}t"))
                else:
                    v = c.find(f"{_MAIN}v")
                    text = None if v is None else v.text
                    if kind == "s" and text is not None:
                        text = strings[int(text)]
                cells[col] = text
            yield int(elem.get("r")), cells
            elem.clear()


def _convert(text, dtype):
    """A cell as a value of ``dtype``; null if it is empty or of another type."""
    if text is None or text == "":
        return None
    if isinstance(dtype, T.StringType):
        return text
    try:
        number = float(text)
        return number if isinstance(dtype, T.DoubleType) else int(number)
    except (ValueError, OverflowError):
        return None


def _rows(content: bytes | None, columns: dict):
    """(row number, values of ``columns``) for every row with a value, up to what can be read."""
    header = {}
    for number, cells in sheet_rows(content or b""):
        if number == 1:
            header = {col: columns[name] for col, text in cells.items() if (name := (text or "").strip()) in columns}
            continue
        row = {name: _convert(cells.get(col), dtype) for col, (name, dtype) in header.items()}
        if any(value is not None for value in row.values()):
            yield number, row


def parse_workbooks(files: DataFrame, columns: dict = POINTER_COLUMNS) -> DataFrame:
    """The rows of workbooks given as ``file`` (name) and ``content`` (bytes).

    Returns file, row_no, ``columns`` and error.  Columns are found by their header in
    row 1, in any order; others are ignored, and so are blank rows.  Cells of a wrong
    type are null.  A file that is no workbook, or is damaged, gives one row with an
    error in place of its rows.
    """
    ship_package(files.sparkSession)
    fields = [T.StructField(name, dtype) for name, dtype in columns.values()]
    schema = T.StructType([T.StructField("file", T.StringType()), T.StructField("row_no", T.IntegerType()), *fields, T.StructField("error", T.StringType())])
    arrow = to_arrow_schema(schema)

    def parse(batches):
        for batch in batches:
            for file, content in zip(batch.column("file"), batch.column("content")):
                try:
                    rows = [{"file": file.as_py(), "row_no": n, **row} for n, row in _rows(content.as_py(), columns)]
                except (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, ValueError, AttributeError, IndexError, EOFError) as e:
                    rows = [{"file": file.as_py(), "error": type(e).__name__}]
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return files.select("file", "content").mapInArrow(parse, schema)


def read_workbooks(spark: SparkSession, folder: str, columns: dict = POINTER_COLUMNS) -> DataFrame:
    """All ``*.xlsx`` workbooks of ``folder``, see ``parse_workbooks``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return parse_workbooks(files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"), columns)
