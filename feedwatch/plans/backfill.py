"""Rebuilding the daily and monthly reports for a range of report dates.

The windows of neighbouring report dates overlap, so a backfill doesn't run the
reports date by date. A daily cell (class, exchange, day) has the same count
under every report date that sees the day: it is counted once and handed to each
of them. A month has the same count under every report date whose window covers
it whole. Where a window covers a part of a month, an instrument counts if its
last priced day of the month lies in the window (or its first one, where the
window ends within the month), so one pass over the quotes serves all dates.

Each run has a folder of its own. Its rows are written to a table partitioned
by ``as_of``, then the dates' report files, then a marker for each date. A
stopped run resumes with the dates that have no marker. After a finished run
the next call starts a new one, so late quotes are counted.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.calendar import month_label, trailing_window
from feedwatch.operators.labels import LABEL_COLUMNS, label_counts
from feedwatch.operators.presence import presence
from feedwatch.plans.report_files import publish_matrices
from feedwatch.plans.reports import DAILY_COLUMNS, MONTHLY_COLUMNS, daily_file_names, daily_rows, monthly_file_name
from feedwatch.sources.files import list_names, write_text
from feedwatch.sources.tables import MarketTables
from feedwatch.specs import ASSET_CLASSES, DAILY_WINDOW_DAYS, MONTHLY_RULES, MONTHLY_WINDOW_DAYS

BACKFILL_COLUMNS = ("as_of", "asset_class", "country_group", *DAILY_COLUMNS)
MONTHLY_BACKFILL_COLUMNS = ("as_of", "asset_class", *MONTHLY_COLUMNS)
FINISHED = "finished"


def report_dates(start: date, end: date) -> list[date]:
    """Monday-to-Friday report dates of an inclusive range (empty if start > end)."""
    days = (end - start).days + 1
    return [start + timedelta(d) for d in range(max(days, 0)) if (start + timedelta(d)).weekday() < 5]


def month_ends(start: date, end: date) -> list[date]:
    """The last calendar days of months in an inclusive range."""
    days = (end - start).days + 1
    return [d for d in (start + timedelta(n) for n in range(max(days, 0))) if (d + timedelta(1)).day == 1]


def backfill_rows(tables: MarketTables, start: date, end: date) -> DataFrame:
    """Rows of the daily run for every weekday report date in [start, end]."""
    cells = daily_rows(tables, end, start - timedelta(DAILY_WINDOW_DAYS))
    seen_by = F.filter(
        F.sequence(F.col("quote_date"), F.date_add("quote_date", DAILY_WINDOW_DAYS)),
        lambda d: (F.weekday(d) < 5) & (d >= F.lit(start)) & (d <= F.lit(end)),
    )
    return cells.select(F.explode(seen_by).alias("as_of"), *cells.columns).select(*BACKFILL_COLUMNS)


def monthly_backfill_rows(tables: MarketTables, dates: list[date]) -> DataFrame:
    """Rows of the monthly run, all classes, for each of the report dates."""
    windows = [(d, *trailing_window(d, MONTHLY_WINDOW_DAYS)) for d in dates]
    days = {"first_day": F.min("quote_date"), "last_day": F.max("quote_date")}
    first, last = min(w[1] for w in windows), max(w[2] for w in windows)
    seen = presence(tables.quotes, tables.instruments, MONTHLY_RULES, grain="month", start=first, end=last, extra=days)
    month = F.make_date("year", "month", F.lit(1))
    cell = ("asset_class", "exchange_id", "year", "month")
    count = F.count(F.lit(1)).alias("n_instruments")

    # One row per window and month that it touches; a month is cut by few windows, mostly by one.
    about = tables.quotes.sparkSession.createDataFrame(windows, "as_of date, opens date, closes date")
    touched = about.select("*", F.explode(F.expr("sequence(trunc(opens, 'month'), trunc(closes, 'month'), interval 1 month)")).alias("of_month"))
    whole = (F.col("opens") <= F.col("of_month")) & (F.col("closes") >= F.last_day("of_month"))
    full = seen.groupBy(*cell).agg(count).withColumn("of_month", month).join(touched.where(whole), "of_month")
    in_window = (F.col("last_day") >= F.col("opens")) & (F.col("first_day") <= F.col("closes"))
    cut = seen.withColumn("of_month", month).join(touched.where(~whole), "of_month").where(in_window)
    cut = cut.groupBy("as_of", *cell).agg(count)
    counts = full.select("as_of", *cell, "n_instruments").unionByName(cut)
    return label_counts(counts, tables.exchanges, tables.countries).select(*MONTHLY_BACKFILL_COLUMNS)


def daily_backfill_files(rows: DataFrame, dates: list[date], out_dir: str) -> list[str]:
    """Write the six daily files of each report date, all in one job."""
    names = {(d, key): name for d in dates for key, name in daily_file_names(d).items()}
    stem = F.concat_ws("_", "asset_class", "country_group", F.col("as_of").cast("string"))
    cells = rows.where(F.col("as_of").isin(dates)).select(
        F.col("as_of").cast("string").alias("folder"), F.concat(stem, F.lit(".csv")).alias("name"), *LABEL_COLUMNS,
        F.col("quote_date").cast("string").alias("period"), "n_instruments",
    )
    return publish_matrices(cells, [(d.isoformat(), name) for (d, _), name in names.items()], out_dir, ",")


def monthly_backfill_files(rows: DataFrame, dates: list[date], out_dir: str) -> list[str]:
    """Write the three monthly files of each report date, all in one job."""
    name = F.concat(F.lit("monthly_"), "asset_class", F.lit("_"), F.col("as_of").cast("string"), F.lit(".csv"))
    cells = rows.where(F.col("as_of").isin(dates)).select(
        F.col("as_of").cast("string").alias("folder"), name.alias("name"), *LABEL_COLUMNS,
        month_label(F.col("year"), F.col("month")).alias("period"), "n_instruments",
    )
    return publish_matrices(cells, [(d.isoformat(), monthly_file_name(c, d)) for d in dates for c in ASSET_CLASSES], out_dir, ";")


def _run(
    dates: list[date],
    rows_of: Callable[[list[date]], DataFrame],
    files_of: Callable[[DataFrame, list[date], str], list[str]],
    out_dir: str,
    chunk: int,
    empty: DataFrame,
) -> DataFrame:
    spark = empty.sparkSession
    if not dates:
        return empty
    runs = f"{out_dir.rstrip('/')}/runs"
    last = max((int(n) for n in list_names(spark, runs) if n.isdigit()), default=0)
    if not last or FINISHED in list_names(spark, f"{runs}/{last:06d}/done"):
        last += 1
    run = f"{runs}/{last:06d}"
    done = set(list_names(spark, f"{run}/done"))
    todo = [d for d in dates if d.isoformat() not in done]
    stored = spark.read.schema(empty.schema)
    for i in range(0, len(todo), chunk):
        part = todo[i : i + chunk]
        (
            rows_of(part)
            .repartition("as_of")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("as_of")
            .parquet(f"{run}/rows")
        )
        files_of(stored.parquet(f"{run}/rows"), part, f"{run}/reports")
        for d in part:
            write_text(spark, f"{run}/done/{d.isoformat()}", "")
    write_text(spark, f"{run}/done/{FINISHED}", "")
    return stored.parquet(f"{run}/rows").select(*empty.columns)


def run_backfill(tables: MarketTables, start: date, end: date, out_dir: str, chunk: int = 60) -> DataFrame:
    """Write rows and report files of the daily run for every weekday in [start, end], in chunks of dates.

    Returns the rows of the range read back from the run's table.
    """
    rows_of = lambda part: backfill_rows(tables, part[0], part[-1]).where(F.col("as_of").isin(part))
    empty = tables.quotes.sparkSession.createDataFrame([], backfill_rows(tables, end, end).schema)
    return _run(report_dates(start, end), rows_of, daily_backfill_files, out_dir, chunk, empty)


def run_monthly_backfill(tables: MarketTables, start: date, end: date, out_dir: str, chunk: int = 24) -> DataFrame:
    """Write rows and report files of the monthly run for every month end in [start, end], in chunks of dates.

    Returns the rows of the range read back from the run's table.
    """
    empty = tables.quotes.sparkSession.createDataFrame([], monthly_backfill_rows(tables, [end]).schema)
    return _run(month_ends(start, end), lambda part: monthly_backfill_rows(tables, part), monthly_backfill_files, out_dir, chunk, empty)
