"""Comma-separated exports: values survive, records that don't fit are set aside."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql.types import StructType

from quarry.sources.exports import ingest_exports

COLUMNS = "id bigint, note string, ok boolean, size int, weight double, at timestamp_ntz"
HEADER = "id,note,ok,size,weight,at\n"
GOOD = {
    # One record with each difficulty, and what it must become.
    '9007199254740993,"a, ""b"" \\ c",true,-5,0.1,2025-01-02 03:04:05.000006\n': (9007199254740993, 'a, "b" \\ c', True, -5, 0.1, dt.datetime(2025, 1, 2, 3, 4, 5, 6)),
    '2,"two\nlines\r\nand \\",false,,1e-320,\n': (2, "two\nlines\r\nand \\", False, None, 1e-320, None),
    '3,  Été  ,,,,\n': (3, "  Été  ", None, None, None, None),
    '4,"",,,,\n': (4, "", None, None, None, None),
    "5,,,,,\n": (5, None, None, None, None, None),
    '6,"null",true,2147483647,-0.0,2024-02-29T00:00:00\n': (6, "null", True, 2147483647, -0.0, dt.datetime(2024, 2, 29)),
    '7,"#\t\'",,,NaN,\n': (7, "#\t'", None, None, float("nan"), None),
}
BAD = {
    "x1,not a number,true,1,1.5,\n": ["id"],
    "11,too large,true,2147483648,1.5,\n": ["size"],
    "12,a share of one,yes,1.0,1.5,2025-02-30 00:00:00\n": ["ok", "size", "at"],
    "13,blanks, true,1,1.5,\n": ["ok"],
    "14,too few,true\n": None,
    "15,too many,true,1,1.5,,,\n": None,
}


def folder_of(**files):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_values_survive_and_misfits_are_set_aside(spark):
    good, bad = list(GOOD), list(BAD)
    folder = folder_of(a=HEADER + "".join(good[:4] + bad[:3]), b=HEADER + "".join(bad[3:] + good[4:] + good[:1]), c=HEADER)
    rows, set_aside = ingest_exports(spark, folder, StructType.fromDDL(COLUMNS), f"{folder}-read")
    assert rows.schema.simpleString() == StructType.fromDDL(COLUMNS).simpleString()
    assert sorted(map(repr, (tuple(r) for r in rows.collect()))) == sorted(map(repr, [*GOOD.values(), GOOD[good[0]]]))
    found = {r.fields[0]: r for r in set_aside.collect()}
    assert len(found) == set_aside.count() == len(BAD)
    for text, misfits in BAD.items():
        r = found[text.split(",")[0]]
        assert r.file.endswith(".csv")
        if misfits is None:
            assert r.record.strip() == text.strip()
        else:
            assert (r.misfits, r.fields[1], r.record) == (misfits, text.split(",")[1], None)


def test_other_columns_are_refused(spark):
    folder = folder_of(a="note,id,ok,size,weight,at\nx,1,,,,\n")
    with pytest.raises(Exception, match="(?i)header"):
        ingest_exports(spark, folder, StructType.fromDDL(COLUMNS), f"{folder}-read")[0].collect()
