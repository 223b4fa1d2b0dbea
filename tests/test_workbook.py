"""Numbers of a workbook keep their exact value."""

import datetime as dt
import os
import tempfile
import zipfile

from pyspark.sql.types import StructType

from quarry.sources.workbook import read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_rows(path, sheet):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="A" sheetId="1" r:id="x"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="x" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>')


def test_small_workbooks_share_tasks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    most = 4 * spark.sparkContext.defaultParallelism
    for i in range(most + 5):
        write_rows(f"{folder}/{i}.xlsx", f'<row><c t="str"><v>id</v></c></row><row><c r="A2"><v>{i}</v></c></row>')
    found = read_workbooks(spark, folder, StructType.fromDDL("id bigint"))
    assert sorted(r.id for r in found.collect()) == list(range(most + 5))
    assert found.rdd.getNumPartitions() <= most


def test_long_ids_and_fractions_survive(spark):
    rows = [["id", "name", "share", "day"], [9007199254740993, 12345678901234567890, "0.1", 45658.5], [-1, "1.50", "1E-3", ""]]
    cell = lambda v: f'<c t="inlineStr"><is><t>{v}</t></is></c>' if v in rows[0] else f"<c><v>{v}</v></c>"
    sheet = "".join(f"<row>{''.join(map(cell, row))}</row>" for row in rows)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_rows(os.path.join(folder, "a.xlsx"), sheet)
    found = read_workbooks(spark, folder, StructType.fromDDL("id bigint, name string, share double, day timestamp_ntz")).collect()
    assert [tuple(r) for r in found] == [(9007199254740993, "12345678901234567890", 0.1, dt.datetime(2025, 1, 1, 12)), (-1, "1.50", 0.001, None)]
