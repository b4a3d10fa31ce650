"""Values, record ends and times that must come through unchanged."""

from datetime import date, datetime

from feedwatch.operators.logs import parse_run_logs
from feedwatch.operators.tables import next_version_name, spark_column_type
from feedwatch.plans.backfill import run_backfill
from feedwatch.sources.csv import infer_types
from feedwatch.sources.files import list_names
from feedwatch.sources.tables import MarketTables


def test_codes_stay_text(spark):
    rows = spark.createDataFrame([("NO", "12:30", "1D", "007", "7", "true")], "a string, b string, c string, d string, e string, f string")
    assert [t for _, t in infer_types(rows).dtypes] == ["string", "string", "string", "string", "bigint", "boolean"]


def test_log_times_ignore_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        line = spark.createDataFrame([(1, 1, "20250330 02:30:00 - job -INFO - hello")], "run_id long, line_no long, line string")
        assert parse_run_logs(line).first()["logged_at"] == datetime(2025, 3, 30, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stored_types_and_version_names():
    assert spark_column_type("REAL") == "DOUBLE"
    assert next_version_name(["master_v001"], "Master") == "Master_v002"


def test_finished_backfill_is_built_anew(spark, sf0001, tmp_dir):
    tables = MarketTables.load(spark, sf0001)
    early = tables.quotes.where("loaded_at < timestamp_ntz'2025-06-10 00:00:00'")
    start, end = date(2025, 6, 12), date(2025, 6, 13)
    before = run_backfill(MarketTables(early, *list(vars(tables).values())[1:]), start, end, tmp_dir).count()
    after = run_backfill(tables, start, end, tmp_dir).count()
    assert after > before
    assert len(list_names(spark, f"{tmp_dir}/runs/000002/reports/2025-06-13")) == 6
