"""CSV folder loading: fields matched by header, types inferred after null tokens."""

import os
from datetime import datetime

from feedwatch.sources import csv as csv_io


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_folder_aligns_columns_by_header(spark, tmp_dir):
    _write(tmp_dir, "a/x/m_1.csv", "A,B,C\n1,2.5,x\n2,NA,\"y, z\"\n")
    # columns swapped, a trailing extra column, CRLF line ends
    _write(tmp_dir, "b/m_2.csv", "B,A,C,D\r\n3.5,3,w,extra\r\n n/a ,4,\"multi\nline\",\r\n")
    # last column missing, a header-only file and an empty file
    _write(tmp_dir, "b/m_3.csv", "A,B\n5,6\n")
    _write(tmp_dir, "c/m_4.csv", "A,B,C\n")
    _write(tmp_dir, "c/m_5.csv", "")
    _write(tmp_dir, "c/other.csv", "Q\n1\n")
    df = csv_io.scan_csv_folder(spark, tmp_dir, "m_case", pattern="m_*.csv")
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("A", "bigint"),
        ("B", "double"),
        ("C", "string"),
        ("D", "string"),
    ]
    got = sorted(tuple(r) for r in spark.table("m_case").collect())
    assert got == [
        (1, 2.5, "x", None),
        (2, None, "y, z", None),
        (3, 3.5, "w", "extra"),
        (4, None, "multi\nline", None),
        (5, 6.0, None, None),
    ]


def test_typed_scan_ignores_null_tokens(spark, tmp_dir):
    _write(tmp_dir, "t.csv", "n;f;b;ts;s\n1;1.5;true;2024-01-02 03:04:05;NA\nNA;n/a;;;b\n 7 ;2;False;2024-01-03 00:00:00; c \n")
    df = csv_io.scan_csv_typed(spark, os.path.join(tmp_dir, "t.csv"), sep=";")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "boolean", "timestamp", "string"]
    rows = sorted(df.collect(), key=lambda r: (r.n is None, r.n))
    assert tuple(rows[0]) == (1, 1.5, True, datetime(2024, 1, 2, 3, 4, 5), None)
    assert tuple(rows[1]) == (7, 2.0, False, datetime(2024, 1, 3), " c ")
    assert tuple(rows[2]) == (None, None, None, None, "b")


def test_folder_without_match_raises(spark, tmp_dir):
    _write(tmp_dir, "x.csv", "A\n1\n")
    try:
        csv_io.scan_csv_folder(spark, tmp_dir, "none_case", pattern="nothing_*.csv")
    except FileNotFoundError:
        return
    raise AssertionError("expected FileNotFoundError")
