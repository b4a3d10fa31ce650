"""Job entry points: each takes a SparkSession and the folder holding the tables.

These are what a scheduler calls. They load the tables from ``data_dir``,
run one library operator with its default parameters (the report date comes
from ``spark.feedwatch.asOf`` when set) and return the result DataFrame.
Jobs that publish files write under ``spark.feedwatch.outputDir``, or the
``reports`` folder of the session's shared work folder.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.functions import text
from feedwatch.operators import history, logs, master_history, price_history, quality, tables, trends
from feedwatch.operators import quotes as quote_ops
from feedwatch.operators.labels import label_counts, without_country_group
from feedwatch.plans import backfill, coverage_summary, presence_table, reports, snapshot_loads
from feedwatch.plans import extract_intake as intake
from feedwatch.session import fresh_dir, output_root, report_date
from feedwatch.sources import contracts, snapshots
from feedwatch.sources import csv as csv_io
from feedwatch.sources import quotes as quote_sources
from feedwatch.sources.tables import TABLE_NAMES, MarketTables, read_table
from feedwatch.specs import ASSET_CLASSES


def _tables(spark: SparkSession, data_dir: str) -> MarketTables:
    return MarketTables.load(spark, data_dir)


# ---- daily and monthly reports ------------------------------------------------


def _published(spark: SparkSession, rows: DataFrame, asset_class: str, grain: str) -> DataFrame:
    as_of = report_date(spark)
    publish = reports.publish_daily if grain == "daily" else reports.publish_monthly
    return reports.published_report(rows, asset_class, as_of, f"{output_root(spark)}/{grain}/{as_of.isoformat()}", publish)


def daily_equity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily equity counts; writes one file per country group."""
    return _published(spark, reports.daily_equity_report(_tables(spark, data_dir), report_date(spark)), "equity", "daily")


def daily_index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily index counts; writes the report file."""
    return _published(spark, reports.daily_report(_tables(spark, data_dir), "index", report_date(spark)), "index", "daily")


def daily_fund_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fund counts; writes the report file."""
    return _published(spark, reports.daily_report(_tables(spark, data_dir), "fund", report_date(spark)), "fund", "daily")


def monthly_equity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly equity counts; writes the report file."""
    return _published(spark, reports.monthly_report(_tables(spark, data_dir), "equity", report_date(spark)), "equity", "monthly")


def monthly_index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly index counts; writes the report file."""
    return _published(spark, reports.monthly_report(_tables(spark, data_dir), "index", report_date(spark)), "index", "monthly")


def monthly_fund_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fund counts; writes the report file."""
    return _published(spark, reports.monthly_report(_tables(spark, data_dir), "fund", report_date(spark)), "fund", "monthly")


def daily_coverage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    as_of = report_date(spark)
    out = f"{output_root(spark)}/daily/{as_of.isoformat()}"
    result = reports.run_daily(_tables(spark, data_dir), as_of, out)
    if result.status != "SUCCESS":
        raise RuntimeError(f"daily coverage run failed: {result.detail}")
    return result.rows


def monthly_coverage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    as_of = report_date(spark)
    out = f"{output_root(spark)}/monthly/{as_of.isoformat()}"
    result = reports.run_monthly(_tables(spark, data_dir), as_of, out)
    if result.status != "SUCCESS":
        raise RuntimeError(f"monthly coverage run failed: {result.detail}")
    return result.rows


# ---- report-derived checks ------------------------------------------------------


def ungrouped_country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    rows = reports.daily_report(t, "equity", report_date(spark))
    return without_country_group(rows, t.country_groups)


def coverage_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    as_of = report_date(spark)
    rows = label_counts(reports.daily_counts(t, ASSET_CLASSES, as_of), t.exchanges, t.countries)
    return quality.coverage_gap_days(rows, as_of)


def exchange_appearance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    as_of = report_date(spark)
    rows = reports.monthly_rows(_tables(spark, data_dir), ASSET_CLASSES, as_of)
    return quality.exchange_appearance_changes(rows, as_of)


def unlabelled_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.unlabelled_coverage(t.quotes, t.instruments, t.exchanges, t.countries, report_date(spark))


# ---- feed and reference-data quality ------------------------------------------------


def orphan_quote_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.orphan_quote_keys(t.quotes, t.instruments, t.exchanges)


def cross_region_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cross_region_duplicates(read_table(spark, data_dir, "quotes"))


def instrument_master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.instrument_master_conflicts(read_table(spark, data_dir, "instruments"))


def exchange_reference_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.exchange_reference_issues(t.exchanges, t.countries, t.country_groups)


def price_profile_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_profile_mix(read_table(spark, data_dir, "quotes"))


def shard_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.shard_inventory(read_table(spark, data_dir, "quotes"))


# ---- whole-history coverage ------------------------------------------------------


def all_class_daily_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    path = fresh_dir(spark, "presence")
    return presence_table.write_presence(history.all_class_daily_presence(t.quotes, t.instruments), path)


def instrument_listing_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.instrument_listing_spans(t.quotes, t.instruments)


def coverage_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.coverage_full_history(t.quotes, t.instruments, t.exchanges, t.countries)


def exchange_coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchanges ranked by how fast their monthly coverage shrinks."""
    return trends.exchange_coverage_trend(coverage_full_history(spark, data_dir))


def exchange_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the instruments of vanished exchanges live on."""
    t = _tables(spark, data_dir)
    return trends.exchange_succession(t.quotes, t.instruments)


def unpriced_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments without a price in the 16 days up to the report date."""
    t = _tables(spark, data_dir)
    return trends.unpriced_instruments(t.quotes, t.instruments, report_date(spark))


def late_quote_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.late_quote_impact(t.quotes, t.instruments)


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.approx_daily_coverage(t.quotes, t.instruments)


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return history.approx_monthly_coverage(t.quotes, t.instruments)


def coverage_expectation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    counts = history.daily_counts_all_history(t.quotes, t.instruments)
    scored = history.coverage_expectation(counts)
    labels = t.exchanges.select("exchange_id", "exchange_name")
    return scored.join(labels, "exchange_id", "left").select(
        "asset_class", "exchange_id", "exchange_name", "quote_date", "n_instruments", "expected", "ratio", "flagged"
    )


def quote_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late the prices of each exchange first arrive."""
    t = _tables(spark, data_dir)
    return history.quote_arrival_delay(t.quotes, t.instruments)


def coverage_any_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct instruments of the eight quarters from July 2023 on and of the year up to 2025-06-13."""
    t, path = _tables(spark, data_dir), fresh_dir(spark, "coverage-summary")
    coverage_summary.write_summary(t.quotes, t.instruments, path)
    starts = [date(2023 + q // 4, q % 4 * 3 + 1, 1) for q in range(2, 11)]
    windows = [(a, b - timedelta(1)) for a, b in zip(starts, starts[1:])] + [(date(2024, 6, 13), date(2025, 6, 13))]
    return coverage_summary.coverage_of_windows(spark, path, windows, t.exchanges, t.countries)


# ---- price history ------------------------------------------------------


def consolidated_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quote per class, day, instrument and exchange."""
    return price_history.consolidated_quotes(read_table(spark, data_dir, "quotes"))


def period_end_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known closing prices at every month end from July 2023 to June 2025."""
    return price_history.period_end_prices(read_table(spark, data_dir, "quotes"), date(2023, 7, 1), date(2025, 6, 30))


# ---- relational building blocks ------------------------------------------------


def union_distinct_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_ops.union_distinct_shards(read_table(spark, data_dir, "quotes"), report_date(spark))


def join_business_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_ops.join_business_calendar(read_table(spark, data_dir, "quotes"), report_date(spark))


def join_instrument_master(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quote_ops.join_instrument_master(t.quotes, t.instruments)


def scan_quote_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_sources.scan_quote_shards(read_table(spark, data_dir, "quotes"))


def scan_sql_params(spark: SparkSession, data_dir: str) -> DataFrame:
    params = {"cls": "index", "start": date(2025, 1, 1), "end": date(2025, 3, 31)}
    return quote_sources.query_with_params(
        spark, quote_sources.PARAM_QUERY, params, quotes=read_table(spark, data_dir, "quotes")
    )


# ---- string cleaning ------------------------------------------------------


def strip_control_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.strip_control_chars_table(read_table(spark, data_dir, "instruments"))


def sanitize_path_column(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = read_table(spark, data_dir, "exchanges")
    return ex.select("exchange_id", "exchange_name", text.sanitize_path(F.col("exchange_name")).alias("path_name"))


def sanitize_filename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = read_table(spark, data_dir, "exchanges")
    return ex.select("exchange_id", "exchange_name", text.sanitize_filename(F.col("exchange_name")).alias("file_name"))


# ---- run logs ------------------------------------------------------


def log_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.log_run_status(read_table(spark, data_dir, "run_logs"))


def log_error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.log_error_digest(read_table(spark, data_dir, "run_logs"))


def log_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.log_tail(read_table(spark, data_dir, "run_logs"))


def run_log_mail_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.run_log_mail_summary(read_table(spark, data_dir, "run_logs"))


def run_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, failures and time taken per day."""
    return logs.run_health_by_day(read_table(spark, data_dir, "run_logs"))


def log_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error messages of all runs by pattern."""
    return logs.log_error_patterns(read_table(spark, data_dir, "run_logs"))


def parse_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse_run_logs(read_table(spark, data_dir, "run_logs"))


# ---- extracts, snapshots and typed tables ------------------------------------------


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.snapshot_catalog(read_table(spark, data_dir, "extract_files"))


def snapshot_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.snapshot_header_drift(read_table(spark, data_dir, "extract_files"))


def scan_dated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.scan_dated_snapshots(read_table(spark, data_dir, "extract_files"))


def scan_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.scan_latest_snapshot(read_table(spark, data_dir, "extract_files"))


def scan_with_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of extracts that pass the contract; lists the rejected files under ``rejected_extracts``."""
    rows, rejected = contracts.scan_with_contract(read_table(spark, data_dir, "extract_files"))
    rejected.write.parquet(fresh_dir(spark, "rejected_extracts"))
    return rows


def snapshot_to_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "extract_files")
    table = f"extract_load_{uuid.uuid4().hex[:12]}"
    load = snapshot_loads.load_newest_extracts(files, table, report_date(spark), location=fresh_dir(spark, table))
    load.rejected.write.parquet(fresh_dir(spark, "rejected_extracts"))
    return load.rows


def extract_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take every extract in and list what became of it."""
    path = fresh_dir(spark, "extract-intake")
    intake.take_in(read_table(spark, data_dir, "extract_files"), path)
    return intake.read_ledger(spark, path)


def instrument_master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, name and currency of every instrument over time."""
    return master_history.instrument_master_history(read_table(spark, data_dir, "extract_files"))


def profile_storage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [tables.profile_storage_types(read_table(spark, data_dir, n), n) for n in TABLE_NAMES]
    return tables.union_all(frames)


def load_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = read_table(spark, data_dir, "exchanges")
    name = f"typed_exchanges_{uuid.uuid4().hex[:12]}"
    loaded = tables.load_typed_table(ex, name, report_date(spark), location=fresh_dir(spark, name))
    return loaded.select(
        "date_loading",
        F.col("exchange_id").cast("bigint"),
        F.col("country_id").cast("bigint"),
        F.col("exchange_name").cast("string"),
    )


def write_versioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    db = f"versions_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{fresh_dir(spark, db)}'")
    return tables.write_versioned_table(read_table(spark, data_dir, "instruments"), "instrument_master", db)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "instruments")
    path = csv_io.sink_csv(df, fresh_dir(spark, "instruments_csv") + "/out")
    return csv_io.read_csv_exact(spark, path, df.schema)


def cached_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "exchanges")
    return csv_io.load_table_cached(df, fresh_dir(spark, "extracts"), "exchanges", reuse=False)


# ---- backfills ------------------------------------------------------


def _backfill_dir(spark: SparkSession, kind: str, data_dir: str, start: date, end: date) -> str:
    """Progress is kept per input folder and range: a stopped run resumes, a finished one is built anew."""
    source = hashlib.md5(data_dir.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{kind}/{source}/{start.isoformat()}_{end.isoformat()}"


def daily_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and files of the daily reports of every weekday from April 2025 to the report date."""
    start, end = date(2025, 4, 1), report_date(spark)
    return backfill.run_backfill(_tables(spark, data_dir), start, end, _backfill_dir(spark, "backfill", data_dir, start, end))


def monthly_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and files of the monthly reports of every month end from July 2023 to June 2025."""
    start, end = date(2023, 7, 31), date(2025, 6, 30)
    return backfill.run_monthly_backfill(_tables(spark, data_dir), start, end, _backfill_dir(spark, "monthly-backfill", data_dir, start, end))
