"""Known-answer cases for the table, calendar, text and log helpers."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feedwatch.functions import calendar, text
from feedwatch.operators import logs, tables
from feedwatch.sources import contracts
from feedwatch.sources import csv as csv_io


def storage_types(spark, rows, ddl):
    df = spark.createDataFrame(rows, ddl)
    return [r.storage_type for r in tables.profile_storage_types(df, "t").orderBy("ordinal").collect()]


def test_integer_widths_count_the_minus_sign(spark):
    rows = [(9999, -1000, 999999999, 1000000000, None)]
    assert storage_types(spark, rows, "a long, b long, c long, d long, e long") == [
        "SMALLINT", "INTEGER", "INTEGER", "BIGINT", "SMALLINT"
    ]


def test_varchar_counts_characters_not_bytes(spark):
    assert storage_types(spark, [("a",), ("été",), (None,)], "s string") == ["VARCHAR(3)"]
    assert storage_types(spark, [(None,)], "s string") == ["VARCHAR(1)"]


def test_other_storage_types(spark):
    rows = [(1.5, True, date(2024, 1, 1), datetime(2024, 1, 1, 10, 15))]
    assert storage_types(spark, rows, "f double, b boolean, d date, t timestamp_ntz") == [
        "REAL", "BOOLEAN", "DATE", "TIMESTAMP"
    ]


def test_unsupported_type_names_the_column(spark):
    df = spark.createDataFrame([([1],)], "xs array<int>")
    with pytest.raises(TypeError, match="xs"):
        tables.profile_storage_types(df, "t")


def test_column_contract():
    c = contracts.INSTRUMENT_MASTER_CONTRACT
    names = c.fieldNames()
    assert contracts.check_structure(names + ["extra"], c) is None
    assert contracts.check_structure([names[1], names[0], *names[2:]], c) == "wrong order"
    assert contracts.check_structure(names[:1], c) == "missing column"


def test_next_version_name():
    assert tables.next_version_name([], "t") == "t_v001"
    assert tables.next_version_name(["t_v001", "t_v007_20240101", "t_v3x", "tt_v009"], "t") == "t_v008"
    assert tables.next_version_name(["t_v999"], "t") == "t_v1000"
    assert tables.next_version_name([], "t", True, date(2024, 6, 14)) == "t_v001_20240614"
    # the base is taken literally, not as a pattern
    assert tables.next_version_name(["tXv005"], "t.") == "t._v001"


def test_versioned_tables_never_overwrite(spark, tmp_dir):
    db = "versions_case"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_dir}/db'")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    first = tables.write_versioned_table(df, "m", db).collect()[0]
    second = tables.write_versioned_table(df, "m", db).collect()[0]
    assert (first.table_name, first.n_rows, second.table_name) == ("m_v001", 2, "m_v002")


def test_csv_separator_is_checked(spark, tmp_dir):
    with pytest.raises(ValueError):
        csv_io.scan_csv_typed(spark, tmp_dir, sep=":")


def test_business_calendar(spark):
    got = [str(r.quote_date) for r in calendar.business_calendar(spark, date(2024, 6, 7), date(2024, 6, 10)).collect()]
    assert got == ["2024-06-07", "2024-06-10"]
    assert calendar.business_calendar(spark, date(2024, 6, 10), date(2024, 6, 7)).count() == 0


def test_business_month_end_calendar(spark):
    got = calendar.periodic_calendar(spark, date(2001, 1, 1), date(2001, 4, 15), "BM").orderBy("quote_date")
    assert [str(r.quote_date) for r in got.collect()] == ["2001-01-31", "2001-02-28", "2001-03-30"]
    starts = calendar.periodic_calendar(spark, date(2024, 6, 2), date(2024, 9, 30), "BMS").orderBy("quote_date")
    assert [str(r.quote_date) for r in starts.collect()] == ["2024-06-03", "2024-07-01", "2024-08-01", "2024-09-02"]


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("o")).collect()[0].o


def test_strip_control_chars(spark):
    assert one(spark, "a\tb\u0085é", text.strip_control_chars) == "abé"
    assert one(spark, " a\x00\x7f\x9f ", text.strip_control_chars) == " a "


def test_sanitize_path(spark):
    assert one(spark, "a b:c\\d", text.sanitize_path) == "a_b_c_d"
    assert one(spark, 'x<>"/|?*\x00y\tz', text.sanitize_path) == "x________y\tz"


def test_sanitize_filename(spark):
    import hashlib

    assert one(spark, "été/a b", text.sanitize_filename) == "été_a b"
    assert one(spark, "///", text.sanitize_filename) == "empty_name_" + hashlib.md5(b"///").hexdigest()
    assert one(spark, None, text.sanitize_filename) is None


def test_level_without_marker_is_success_and_digest_offset(spark):
    line = "20240101 00:00:00 - __main__ -ERROR - Query failed."
    df = spark.createDataFrame([(1, 1, line)], "run_id long, line_no long, line string")
    status = logs.log_run_status(df).collect()[0]
    assert (status.status, status.detail) == ("SUCCESS", None)
    assert [r.digest for r in logs.log_error_digest(df).collect()] == ["_ -ERROR - Query failed."]


def test_first_error_by_line_number(spark):
    rows = [
        (1, 3, "20240101 00:00:03 - x -INFO - ERROR: late\r"),
        (1, 2, "20240101 00:00:02 - x -INFO - ERROR: early"),
        (1, 2, "20240101 00:00:02 - x -INFO - ERROR: early"),
        (1, 1, None),
        (2, 1, ""),
    ]
    df = spark.createDataFrame(rows, "run_id long, line_no long, line string")
    got = {r.run_id: (r.status, r.detail) for r in logs.log_run_status(df).collect()}
    assert got == {1: ("ERROR", "ERROR: early"), 2: ("SUCCESS", None)}
    summary = {r.run_id: (r.n_digest, r.n_lines) for r in logs.run_log_mail_summary(df).collect()}
    assert summary == {1: (2, 3), 2: (0, 1)}


def test_tail_keeps_last_lines_once(spark):
    rows = [(1, i, f"l{i}") for i in range(1, 26)] + [(1, 25, "l25")]
    df = spark.createDataFrame(rows, "run_id long, line_no long, line string")
    got = logs.log_tail(df, 3).orderBy("line_no").collect()
    assert [(r.line_no, r.n_lines) for r in got] == [(23, 25), (24, 25), (25, 25)]


def test_parse_run_logs(spark):
    rows = [
        (1, 1, "20240101 10:00:00 - report.daily -INFO - Reading 5 shards"),
        (1, 2, "20241301 10:00:00 - x -INFO - bad month"),
        (1, 3, "Traceback (most recent call last):"),
        (1, 4, None),
        (1, 5, "20240101 10:00:00 - a -b -INFO - logger with a dash"),
    ]
    df = spark.createDataFrame(rows, "run_id long, line_no long, line string")
    got = {r.line_no: r for r in logs.parse_run_logs(df).collect()}
    assert (got[1].logger, got[1].level, got[1].message) == ("report.daily", "INFO", "Reading 5 shards")
    assert got[1].logged_at == datetime(2024, 1, 1, 10, 0, 0)
    assert got[2].logged_at is None and got[2].message == rows[1][2]
    assert got[3].level is None and got[3].message == rows[2][2]
    assert got[4].message is None
    assert got[5].logger is None
