"""Parallel ingest of a folder of spreadsheet workbooks (.xlsx).

Files are listed by Spark's ``binaryFile`` source and spread over tasks; a
workbook cannot be split, so parallelism is one file per task at most; many
small ones share a task.  Each task opens its workbooks (zip archives of XML parts), reads the first sheet's
cells -- shared strings, inline strings, numbers, booleans and date serial
numbers -- and returns rows typed by the declared schema.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from functools import cache
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
#: Bytes of workbooks that small files fill a task with.
TASK_BYTES = 32 << 20
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_ROW, _CELL, _VALUE, _TEXT = (f"{{{_NS['m']}}}{tag}" for tag in ("row", "c", "v", "t"))


@cache
def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def sheet_rows(content: bytes) -> Iterator[list]:
    """Cell values of the first sheet, row by row (gaps filled with None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        with z.open(_first_sheet_path(z)) as f:
            for _, el in ET.iterparse(f):
                if el.tag != _ROW:
                    continue
                values: dict[int, object] = {}
                for c in el.iterfind(_CELL):
                    ref, t, v = c.get("r"), c.get("t"), c.find(_VALUE)
                    idx = _col_index(ref.rstrip("0123456789")) if ref else len(values)
                    if t == "inlineStr":
                        values[idx] = "".join(x.text or "" for x in c.iter(_TEXT))
                    elif v is None or v.text is None:
                        values[idx] = None
                    elif t == "s":
                        values[idx] = shared[int(v.text)]
                    elif t in ("str", "e"):
                        values[idx] = v.text
                    elif t == "b":
                        values[idx] = v.text == "1"
                    else:
                        values[idx] = Decimal(v.text)  # as written: a float would change long ids
                width = max(values) + 1 if values else 0
                yield [values.get(i) for i in range(width)]
                el.clear()


def _convert(v, dtype: T.DataType):
    if v is None or v == "":
        return None
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(Decimal(v))
    if isinstance(dtype, T.DoubleType):
        return float(v)
    if isinstance(dtype, T.BooleanType):
        return v if isinstance(v, bool) else str(v).strip().lower() in ("true", "1")
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        if isinstance(v, Decimal):
            ts = _EXCEL_EPOCH + dt.timedelta(days=float(v))
        else:
            ts = dt.datetime.fromisoformat(str(v).strip())
        return ts.date() if isinstance(dtype, T.DateType) else ts
    return f"{v:f}" if isinstance(v, Decimal) else str(v)


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.xlsx",
                   source_col: str | None = None) -> DataFrame:
    """One typed table from every workbook in ``folder``.

    The first row of a sheet names its columns; columns are matched to the
    schema by name, extra columns are ignored and missing ones are null.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    n_files, size = files.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    # Every core has several tasks, and no task much more than ``TASK_BYTES``.
    tasks = max(1, min(n_files, max(4 * spark.sparkContext.defaultParallelism, size // TASK_BYTES)))
    fields = list(schema.fields)
    out_schema = T.StructType(fields + ([T.StructField(source_col, T.StringType())] if source_col else []))

    def parse(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = sheet_rows(bytes(content))
                header = next(rows, None)
                if header is None:
                    continue
                pos = {str(h).strip(): i for i, h in enumerate(header) if h is not None}
                out = []
                for r in rows:
                    rec = [_convert(r[pos[f.name]] if f.name in pos and pos[f.name] < len(r) else None, f.dataType)
                           for f in fields]
                    if source_col:
                        rec.append(path)
                    out.append(rec)
                    if len(out) >= 50_000:
                        yield pd.DataFrame(out, columns=out_schema.names)
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=out_schema.names)

    return files.repartition(tasks, "path").mapInPandas(parse, out_schema)
