"""The daily and monthly coverage reports and the jobs that publish them.

Daily: per weekday of the trailing 16-day window, the distinct priced
instruments of a class per exchange. Equities are split into country-group
files. Monthly: per calendar month of the trailing 366-day window (weekends
included), the same count over all regions and, for indices, over index and
equity shards together.

All classes of a job are computed from one scan of the quote table; the
counts are small (exchanges x periods), are labelled after aggregation, and
are cached once for the several files written from them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.calendar import trailing_window
from feedwatch.operators.labels import LABEL_COLUMNS, label_counts, with_country_group
from feedwatch.operators.matrix import daily_matrix, monthly_matrix
from feedwatch.operators.presence import count_instruments, presence
from feedwatch.sources.files import publish_single_csv
from feedwatch.sources.tables import MarketTables
from feedwatch.specs import (
    ASSET_CLASSES,
    COUNTRY_GROUPS,
    DAILY_RULES,
    DAILY_WINDOW_DAYS,
    MONTHLY_RULES,
    MONTHLY_WINDOW_DAYS,
    check_classes,
)

log = logging.getLogger("feedwatch.reports")

DAILY_COLUMNS = (*LABEL_COLUMNS, "quote_date", "n_instruments")
MONTHLY_COLUMNS = (*LABEL_COLUMNS, "year", "month", "n_instruments")


def daily_counts(tables: MarketTables, classes, as_of: date, start: date | None = None) -> DataFrame:
    """(asset_class, exchange_id, quote_date, n_instruments), unlabelled.

    The window is the 16 days ending on ``as_of``, or ``start`` .. ``as_of``.
    A cell's count does not depend on the report date, only on its day.
    """
    rules = {c: DAILY_RULES[c] for c in check_classes(classes)}
    start, end = (start, as_of) if start is not None else trailing_window(as_of, DAILY_WINDOW_DAYS)
    pres = presence(
        tables.quotes, tables.instruments, rules, grain="day", start=start, end=end, weekdays_only=True
    )
    return count_instruments(pres, "day", by_class=True)


def monthly_counts(tables: MarketTables, classes, as_of: date) -> DataFrame:
    """(asset_class, exchange_id, year, month, n_instruments), unlabelled."""
    rules = {c: MONTHLY_RULES[c] for c in check_classes(classes)}
    start, end = trailing_window(as_of, MONTHLY_WINDOW_DAYS)
    pres = presence(tables.quotes, tables.instruments, rules, grain="month", start=start, end=end)
    return count_instruments(pres, "month", by_class=True)


def daily_report(tables: MarketTables, asset_class: str, as_of: date) -> DataFrame:
    """Labelled daily counts of one class, all countries."""
    counts = daily_counts(tables, asset_class, as_of).drop("asset_class")
    return label_counts(counts, tables.exchanges, tables.countries).select(*DAILY_COLUMNS)


def daily_equity_report(tables: MarketTables, as_of: date) -> DataFrame:
    """Daily equity counts with their country group; ungrouped countries drop out."""
    return with_country_group(daily_report(tables, "equity", as_of), tables.country_groups)


def monthly_report(tables: MarketTables, asset_class: str, as_of: date) -> DataFrame:
    """Labelled monthly counts of one class."""
    counts = monthly_counts(tables, asset_class, as_of).drop("asset_class")
    return label_counts(counts, tables.exchanges, tables.countries).select(*MONTHLY_COLUMNS)


def daily_rows(tables: MarketTables, as_of: date, start: date | None = None) -> DataFrame:
    """Rows of all three daily reports, tagged by class; equities by group too."""
    counts = daily_counts(tables, ASSET_CLASSES, as_of, start)
    labelled = label_counts(counts, tables.exchanges, tables.countries)
    equity = with_country_group(labelled.where(F.col("asset_class") == "equity"), tables.country_groups)
    others = labelled.where(F.col("asset_class") != "equity").withColumn(
        "country_group", F.lit(None).cast("string")
    )
    cols = ["asset_class", "country_group", *DAILY_COLUMNS]
    return equity.select(*cols).unionByName(others.select(*cols))


def monthly_rows(tables: MarketTables, classes, as_of: date) -> DataFrame:
    counts = monthly_counts(tables, classes, as_of)
    labelled = label_counts(counts, tables.exchanges, tables.countries)
    return labelled.select("asset_class", *MONTHLY_COLUMNS)


@dataclass
class RunResult:
    """Outcome of a report job: its rows, the files written and a status."""

    rows: DataFrame
    files: list[str] = field(default_factory=list)
    status: str = "SUCCESS"
    detail: str | None = None


def daily_file_names(as_of: date) -> dict[tuple[str, str | None], str]:
    names: dict[tuple[str, str | None], str] = {
        ("equity", g): f"equity_{g}_{as_of.isoformat()}.csv" for g in COUNTRY_GROUPS
    }
    names[("index", None)] = f"index_{as_of.isoformat()}.csv"
    names[("fund", None)] = f"fund_{as_of.isoformat()}.csv"
    return names


def publish(parts: dict[str, Callable[[], DataFrame]], out_dir: str, sep: str) -> tuple[list[str], list[str]]:
    """Write each matrix as one CSV file of the given name; returns the paths and what failed.

    The small jobs are submitted together; Spark runs them side by side.
    """
    files, failed = [], []
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {
            name: pool.submit(lambda m=matrix, n=name: publish_single_csv(m(), f"{out_dir.rstrip('/')}/{n}", sep, LABEL_COLUMNS))
            for name, matrix in parts.items()
        }
        for name, future in futures.items():
            try:
                files.append(future.result())
                log.info("report written: %s", files[-1])
            except Exception as exc:  # the run reports the file and goes on
                log.error("ERROR: report %s failed: %s", name, exc)
                failed.append(f"{name}: {exc}")
    return files, failed


def daily_files(rows: DataFrame, as_of: date, classes=ASSET_CLASSES) -> dict[str, Callable[[], DataFrame]]:
    """The daily matrices of ``classes`` by file name, from rows tagged by class and country group."""
    parts = {}
    for (cls, group), name in daily_file_names(as_of).items():
        if cls in classes:
            part = rows.where(F.col("asset_class") == cls)
            part = part if group is None else part.where(F.col("country_group") == group)
            parts[name] = partial(daily_matrix, part.select(*DAILY_COLUMNS))
    return parts


def publish_daily(rows: DataFrame, as_of: date, out_dir: str, classes=ASSET_CLASSES) -> tuple[list[str], list[str]]:
    """Write the daily files of ``classes``."""
    return publish(daily_files(rows, as_of, classes), out_dir, ",")


def monthly_file_name(asset_class: str, as_of: date) -> str:
    return f"monthly_{asset_class}_{as_of.isoformat()}.csv"


def publish_monthly(rows: DataFrame, as_of: date, out_dir: str, classes=ASSET_CLASSES) -> tuple[list[str], list[str]]:
    """Write the monthly file of each class from rows tagged by class."""
    parts = {
        monthly_file_name(cls, as_of): partial(
            monthly_matrix, rows.where(F.col("asset_class") == cls).select(*MONTHLY_COLUMNS)
        )
        for cls in classes
    }
    return publish(parts, out_dir, ";")


def published_report(rows: DataFrame, asset_class: str, as_of: date, out_dir: str, writer) -> DataFrame:
    """Write the files of one report and return its rows; a file that fails raises."""
    rows = rows.cache()
    _, failed = writer(rows.withColumn("asset_class", F.lit(asset_class)), as_of, out_dir, (asset_class,))
    if failed:
        raise RuntimeError("; ".join(failed))
    return rows


def run_daily(tables: MarketTables, as_of: date, out_dir: str) -> RunResult:
    """The daily job: six matrix files and the rows behind them.

    Reruns for the same date replace the files. A file that fails marks the
    run as ERROR with its name; the others are still written.
    """
    rows = daily_rows(tables, as_of).cache()
    files, failed = publish_daily(rows, as_of, out_dir)
    return RunResult(rows, files, "ERROR" if failed else "SUCCESS", "; ".join(failed) or None)


def run_monthly(tables: MarketTables, as_of: date, out_dir: str, classes=ASSET_CLASSES) -> RunResult:
    """The monthly job: one semicolon matrix per requested class.

    Unknown class names reject the run before anything is read.
    """
    classes = check_classes(classes)
    rows = monthly_rows(tables, classes, as_of).cache()
    files, failed = publish_monthly(rows, as_of, out_dir, classes)
    return RunResult(rows, files, "ERROR" if failed else "SUCCESS", "; ".join(failed) or None)
