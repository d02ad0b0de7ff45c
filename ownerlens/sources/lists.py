"""Company-list files: CSV exports and spreadsheet workbooks.

The input is a file table shaped like Spark's ``binaryFile`` source (``path,
modification_time, length, content``). Every file may have its own delimiter, header
spelling and encoding problems, so a file is parsed as a whole inside one task by
``mapInArrow``; Spark spreads the files over the cluster. A record is one row with a map from
header to raw cell text, never a type guess, so header aliasing and normalisation are
expressions over that row and need no regrouping. The long form, one row per record and
header, is for inspection.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_SCHEMA = "path string, row_pos bigint, fields map<string, string>, valid_utf8 boolean"
_RECORD_FIELDS = pa.schema([("path", pa.string()), ("row_pos", pa.int64()),
                            ("fields", pa.map_(pa.string(), pa.string())), ("valid_utf8", pa.bool_())])
Record = tuple[int, dict[str, str | None], bool]


def is_workbook(path: Column) -> Column:
    """Workbooks are routed by extension, in any case."""
    low = F.lower(path)
    return low.endswith(".xlsx") | low.endswith(".xls")


# ---------------------------------------------------------------- CSV
def _repair(text: str) -> str:
    """Undo the byte escapes of an invalid UTF-8 field: each bad sequence becomes U+FFFD."""
    return text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")


def _has_bad_bytes(text: str) -> bool:
    return any("\udc80" <= ch <= "\udcff" for ch in text)


def parse_csv_bytes(content: bytes, delimiter: str = ";") -> Iterator[Record]:
    """Records of one CSV file as ``(row_pos, cell by header, valid_utf8)``.

    The delimiter is kept if it occurs in the first 1,024 characters, else comma if one
    occurs there, else tab. Header names are lower-cased and stripped; a later column
    wins over an earlier one of the same name. Blank lines are no records; a short record
    gives NULL for the missing cells and extra cells are dropped.
    """
    text = content.decode("utf-8", "surrogateescape")
    if text.startswith("\ufeff"):
        text = text[1:]
    sample = text[:1024]
    if delimiter not in sample:
        delimiter = "," if "," in sample else "\t"
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
    try:
        header = next(record for record in reader if record)
    except (StopIteration, csv.Error):
        return
    columns: dict[str, int] = {}
    for i, name in enumerate(header):
        columns[_repair(name).lower().strip()] = i
    pos = 0
    try:
        for record in reader:
            if not record:
                continue
            valid = not any(_has_bad_bytes(cell) for cell in record)
            yield pos, {name: _repair(record[i]) if i < len(record) else None
                        for name, i in columns.items()}, valid
            pos += 1
    except csv.Error:
        return


# Records handed back to Spark at a time, so a large file is never held whole as rows.
_RECORDS_PER_BATCH = 10_000


def _records(files: DataFrame, parse: Callable[[bytes], Iterator[Record]]) -> DataFrame:
    """Every record that ``parse`` finds in the content of each file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                records = parse(content.as_py() or b"")
                while rows := list(islice(records, _RECORDS_PER_BATCH)):
                    pos, fields, valid = zip(*rows)
                    yield pa.record_batch([[path] * len(rows), pos, [list(f.items()) for f in fields], valid],
                                          schema=_RECORD_FIELDS)
    return files.select("path", "content").mapInArrow(run, RECORD_SCHEMA)


def long_rows(records: DataFrame) -> DataFrame:
    """One row per record and header: ``path, row_pos, header, value, valid_utf8``."""
    return records.select("path", "row_pos", F.explode("fields").alias("header", "value"), "valid_utf8")


def csv_records(list_files: DataFrame, delimiter: str = ";") -> DataFrame:
    """Every record of every CSV list file: ``path, row_pos, fields, valid_utf8``."""
    return _records(list_files.where(~is_workbook(F.col("path"))),
                    lambda content: parse_csv_bytes(content, delimiter))


def csv_ingest(list_files: DataFrame, delimiter: str = ";") -> DataFrame:
    """Long rows ``path, row_pos, header, value, valid_utf8`` of every CSV list file."""
    return long_rows(csv_records(list_files, delimiter))


# ---------------------------------------------------------------- workbooks
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_name(z: zipfile.ZipFile) -> str:
    try:
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        rid = sheet.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall("pr:Relationship", _NS):
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    except (KeyError, AttributeError, ElementTree.ParseError):
        pass
    return "xl/worksheets/sheet1.xml"


def _elements(z: zipfile.ZipFile, part: str, name: str) -> Iterator[ElementTree.Element]:
    """Elements of one name in a part of the workbook, each dropped once it has been used."""
    with z.open(part) as stream:
        open_: list[ElementTree.Element] = []
        for event, node in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                open_.append(node)
                continue
            open_.pop()
            if node.tag == f"{{{_NS['m']}}}{name}":
                yield node
                if open_:
                    open_[-1].remove(node)


def _row_cells(row: ElementTree.Element, shared: list[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    for k, c in enumerate(row.findall("m:c", _NS)):
        idx = _col_index(c.get("r", "")) if c.get("r") else k
        kind = c.get("t", "n")
        v = c.find("m:v", _NS)
        if kind == "inlineStr":
            is_node = c.find("m:is", _NS)
            val = _text_of(is_node) if is_node is not None else None
        elif kind == "s" and v is not None and v.text is not None:
            try:
                val = shared[int(v.text)]
            except (ValueError, IndexError):
                val = None
        else:
            val = v.text if v is not None else None
        cells[idx] = val if val != "" else None
    return [cells.get(i) for i in range(max(cells, default=-1) + 1)]


def read_workbook_rows(content: bytes) -> Iterator[list[str | None]] | None:
    """Cell texts of the first sheet, row by row (None for empty cells, rows without any text left
    out); None when the bytes are not a readable workbook.

    The sheet is read twice, first to see that it is whole, so that a damaged one gives no rows.
    Only one row and the texts that the workbook shares between cells are held.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            shared = [_text_of(si) for si in _elements(z, "xl/sharedStrings.xml", "si")]
        sheet = _first_sheet_name(z)
        for _ in _elements(z, sheet, "row"):
            pass
    except (zipfile.BadZipFile, zlib.error, KeyError, ElementTree.ParseError, ValueError, OSError,
            EOFError, RuntimeError):  # damaged, cut off or encrypted
        return None
    rows = (_row_cells(row, shared) for row in _elements(z, sheet, "row"))
    return (row for row in rows if any(cell is not None for cell in row))


def _workbook_records(content: bytes) -> Iterator[Record]:
    rows = read_workbook_rows(content) or iter(())
    header = next(rows, [])
    for pos, row in enumerate(rows):
        fields: dict[str, str | None] = {}
        for i, name in enumerate(header):
            # Of columns with the same header, the first that holds text counts.
            if name is not None and fields.get(name) is None:
                fields[name] = row[i] if i < len(row) else None
        yield pos, fields, True


def workbook_records(list_files: DataFrame) -> DataFrame:
    """Every record of the first sheet of every workbook, by exact header."""
    return _records(list_files.where(is_workbook(F.col("path"))), _workbook_records)


def workbook_ingest(list_files: DataFrame) -> DataFrame:
    """Long rows ``path, row_pos, header, value`` of the first sheet of every workbook."""
    return long_rows(workbook_records(list_files)).drop("valid_utf8")


def workbook_readable(list_files: DataFrame) -> DataFrame:
    """``path, readable`` for every workbook file."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "path": batch["path"],
                "readable": [read_workbook_rows(bytes(c or b"")) is not None
                             for c in batch["content"]]})
    files = list_files.where(is_workbook(F.col("path"))).select("path", "content")
    return files.mapInPandas(run, "path string, readable boolean")
