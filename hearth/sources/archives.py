"""Readers for inputs Spark has no data source for: delimited text inside ZIP
archives and XLSX workbooks.

Both list the archives with the ``binaryFile`` source and decode them on the
executors with ``mapInArrow``: one archive per input row, emitted as bounded
Arrow batches of string columns plus ``src_file`` and ``src_row``. The decoded
strings then go through the same token normalisation and casts as the text
readers, in Spark. Parallelism comes from the number of archives (one archive
is one task); stage the result to Parquet once for repeated use.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.columns import MISSING_TOKENS
from hearth.sources.text import SRC_FILE, SRC_ROW, typed_columns

BATCH_ROWS = 8192
MAX_FIELD_CHARS = 2**31 - 1


def _string_schema(names: list[str]) -> str:
    cols = ", ".join(f"`{n}` string" for n in names)
    return f"{cols}, {SRC_FILE} string, {SRC_ROW} bigint"


def _batch(names: list[str], rows: list[list], path: str, first_row: int) -> pa.RecordBatch:
    cols = [pa.array([r[i] for r in rows], pa.string()) for i in range(len(names))]
    cols.append(pa.array([path] * len(rows), pa.string()))
    cols.append(pa.array(range(first_row, first_row + len(rows)), pa.int64()))
    return pa.RecordBatch.from_arrays(cols, names=[*names, SRC_FILE, SRC_ROW])


def _emit(names, records, path):
    """Bounded Arrow batches from an iterator of field lists (data lines only)."""
    buf, start = [], 1
    for rec in records:
        buf.append(rec)
        if len(buf) >= BATCH_ROWS:
            yield _batch(names, buf, path, start)
            start += len(buf)
            buf = []
    if buf:
        yield _batch(names, buf, path, start)


def _csv_member_decoder(names: list[str], sep: str, header: bool):
    """mapInArrow function: (path, content) archives -> string rows of their single member."""

    def decode(batches):
        csv.field_size_limit(MAX_FIELD_CHARS)
        for b in batches:
            for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    members = [m for m in zf.infolist() if not m.is_dir()]
                    if len(members) != 1:
                        raise ValueError(f"{path}: expected one member, found {len(members)}")
                    with zf.open(members[0]) as raw:
                        reader = csv.reader(io.TextIOWrapper(raw, encoding="utf-8", newline=""),
                                            delimiter=sep, quotechar='"', doublequote=True)
                        if header:
                            head = [h.strip() for h in next(reader, [])]
                            missing = [n for n in names if n not in head]
                            if missing:
                                raise ValueError(f"{path}: columns {missing} missing")
                            pos = [head.index(n) for n in names]
                            records = ([rec[p] if p < len(rec) else None for p in pos]
                                       for rec in reader)
                        else:
                            records = ([rec[i] if i < len(rec) else None
                                        for i in range(len(names))] for rec in reader)
                        yield from _emit(names, records, path)

    return decode


def read_zipped_delimited(spark: SparkSession, paths, columns: list[tuple[str, str]],
                          sep: str = ",", header: bool = True,
                          tokens=MISSING_TOKENS) -> DataFrame:
    """Delimited text files, each the single member of a ZIP archive.

    With ``header`` values bind by header name, otherwise by position. An
    archive with more than one member fails the job.
    """
    names = [n for n, _ in columns]
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    text = files.mapInArrow(_csv_member_decoder(names, sep, header), _string_schema(names))
    return text.select(*typed_columns(columns, F.col, tokens), SRC_FILE, SRC_ROW)


# ---------------------------------------------------------------- XLSX

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem) -> str:
    """Concatenated text of a string item (plain or rich-text runs)."""
    return "".join(t.text or "" for t in elem.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.findall("m:si", _NS)]


def _number_text(v: str) -> str:
    """Numeric cell text; integral values in float notation become plain integers."""
    if re.fullmatch(r"-?\d+", v):
        return v
    f = float(v)
    return str(int(f)) if f.is_integer() and abs(f) < 2 ** 63 else repr(f)


def _sheet_rows(zf: zipfile.ZipFile, path: str, strings: list[str]):
    """Rows of a sheet as lists of cell texts (None for empty or skipped cells)."""
    row_tag, cell_tag = f"{{{_NS['m']}}}row", f"{{{_NS['m']}}}c"
    with zf.open(path) as f:
        for _, elem in ET.iterparse(f, events=("end",)):
            if elem.tag != row_tag:
                continue
            cells = {}
            for c in elem.findall(cell_tag):
                kind, v = c.get("t", "n"), c.find("m:v", _NS)
                if kind == "s":
                    val = strings[int(v.text)] if v is not None else None
                elif kind == "inlineStr":
                    is_ = c.find("m:is", _NS)
                    val = _text_of(is_) if is_ is not None else None
                elif kind == "b":
                    val = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
                elif kind in ("str", "e"):
                    val = v.text if v is not None else None
                else:
                    val = _number_text(v.text) if v is not None and v.text else None
                ref = c.get("r")
                idx = _column_index(ref) if ref else len(cells)
                cells[idx] = val
            elem.clear()
            width = max(cells) + 1 if cells else 0
            yield [cells.get(i) for i in range(width)]


def _xlsx_decoder(names: list[str]):
    def decode(batches):
        for b in batches:
            for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    rows = _sheet_rows(zf, _first_sheet_path(zf), _shared_strings(zf))
                    head = [("" if h is None else h.strip()) for h in next(rows, [])]
                    missing = [n for n in names if n not in head]
                    if missing:
                        raise ValueError(f"{path}: columns {missing} missing")
                    pos = [head.index(n) for n in names]
                    records = ([r[p] if p < len(r) else None for p in pos] for r in rows)
                    yield from _emit(names, records, path)

    return decode


def read_xlsx(spark: SparkSession, paths, columns: list[tuple[str, str]],
              tokens=MISSING_TOKENS) -> DataFrame:
    """The first sheet of every workbook, first row as header, bound by name."""
    names = [n for n, _ in columns]
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    text = files.mapInArrow(_xlsx_decoder(names), _string_schema(names))
    return text.select(*typed_columns(columns, F.col, tokens), SRC_FILE, SRC_ROW)
