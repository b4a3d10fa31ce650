"""The presence table: which instrument had a usable price where and when.

A presence table is a folder of Parquet data plus numbered version manifests::

    <path>/data/asset_class=<c>/quote_month=<yyyy-MM>/w=<write id>/part-*.parquet
    <path>/_versions/<version>.json

Data folders are written once and never changed. A manifest maps every live
table partition (class and month) to the writes that hold its rows, so a
refresh of the trailing window writes only the one or two months it
touches and reuses every other partition as it is. How versions are committed
and read is in :mod:`feedwatch.plans.versions`.

The manifest also records the last stream batch merged into the table, which
lets a restarted stream skip batches that were already committed.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.functions.calendar import trailing_window
from feedwatch.operators.history import all_class_daily_presence
from feedwatch.plans.versions import base_version, commit, current_version, read_manifest, read_parts, retried, with_write, write_parts

COLUMNS = ("asset_class", "quote_date", "instrument_id", "exchange_id")
SCHEMA = "asset_class string, quote_date date, instrument_id bigint, exchange_id bigint"
PARTITIONS = ("asset_class", "quote_month")


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("quote_month", F.date_format("quote_date", "yyyy-MM"))


def months_between(start: date, end: date) -> list[str]:
    """Every ``yyyy-MM`` month that the inclusive range touches."""
    months, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def _write_rows(rows: DataFrame, path: str, write_id: str, columns=COLUMNS) -> list[str]:
    return write_parts(_with_month(rows.select(*columns)), path, write_id, PARTITIONS)


def read_versioned(
    spark: SparkSession,
    path: str,
    version: int | None = None,
    schema: str = SCHEMA,
    months: list[str] | None = None,
) -> DataFrame:
    """Rows of the newest version of a table (or of ``version``), optionally of some months."""
    if version is None:
        _, manifest = current_version(spark, path)
    elif version == 0:
        manifest = {"partitions": {}}
    else:
        manifest = read_manifest(spark, path, version)
    live = {p: w for p, w in manifest["partitions"].items() if months is None or _month_of(p) in months}
    return _read_writes(spark, path, live, schema)


def _read_writes(spark: SparkSession, path: str, partitions: dict[str, list[str]], schema: str) -> DataFrame:
    """Rows of the given writes of each table partition."""
    return read_parts(spark, path, partitions, schema, "asset_class string, quote_month string")


def read_presence(spark: SparkSession, path: str, version: int | None = None, months=None) -> DataFrame:
    """Rows of the newest version of a presence table (or of ``version``)."""
    return read_versioned(spark, path, version, SCHEMA, months)


def _month_of(part: str) -> str:
    return part.split("/")[1].split("=", 1)[1]


def write_presence(presence: DataFrame, path: str) -> DataFrame:
    """Commit ``presence`` as the whole new content of the table and read it back."""
    spark = presence.sparkSession
    version, _ = current_version(spark, path)
    write_id = uuid.uuid4().hex
    parts = _write_rows(presence, path, write_id)
    commit(spark, path, version + 1, {"partitions": {p: [write_id] for p in parts}})
    return read_presence(spark, path)


def replace_months(rows: DataFrame, path: str, months: list[str], columns=COLUMNS, version: int | None = None) -> int:
    """Commit a version whose rows in ``months`` are exactly ``rows``; other months are kept.

    ``rows`` must lie within ``months``. If they derive from rows of the table,
    ``version`` is the version read; the commit fails if another came between.
    Returns the committed version.
    """
    spark = rows.sparkSession
    version, manifest = base_version(spark, path, version)
    write_id = uuid.uuid4().hex
    parts = _write_rows(rows, path, write_id, columns)
    live = {p: w for p, w in manifest["partitions"].items() if _month_of(p) not in months}
    live.update({p: [write_id] for p in parts})
    return commit(spark, path, version + 1, {"partitions": live})


def append_rows(rows: DataFrame, path: str, columns=COLUMNS, version: int | None = None) -> int:
    """Commit a version holding the current rows plus ``rows``; returns the version.

    ``version`` is as in :func:`replace_months`. Without rows nothing is committed.
    """
    spark = rows.sparkSession
    version, manifest = base_version(spark, path, version)
    write_id = uuid.uuid4().hex
    parts = _write_rows(rows, path, write_id, columns)
    if not parts:
        return version
    return commit(spark, path, version + 1, {"partitions": with_write(manifest, parts, write_id)["partitions"]})


def compact(spark: SparkSession, path: str) -> int:
    """Rewrite every class and month that holds several writes as one; returns the version.

    The rows stay the same. Writes that others commit meanwhile are kept beside
    the new one, and a month that another writer replaced meanwhile stays as
    that writer left it.
    """
    version, manifest = current_version(spark, path)
    split = {part: writes for part, writes in manifest["partitions"].items() if len(writes) > 1}
    if not split:
        return version
    write_id = uuid.uuid4().hex
    _write_rows(_read_writes(spark, path, split, SCHEMA), path, write_id)

    def swap() -> int:
        newest, manifest = current_version(spark, path)
        live = manifest["partitions"]
        for part, old in split.items():
            if set(old) <= set(live.get(part, ())):
                live[part] = [write_id, *(w for w in live[part] if w not in old)]
        return commit(spark, path, newest + 1, {"partitions": live})

    return retried(swap)


def refresh_window(
    quotes: DataFrame,
    instruments: DataFrame,
    path: str,
    as_of: date,
    window_days: int = 15,
) -> DataFrame:
    """Replace the presence rows of the trailing window by those of the current quotes.

    Rows of the touched months outside the window are carried over from the
    current version; the window's rows come from the quotes, whose scan is
    pruned to the window dates. Both are written under one new write id and
    committed as one version. A rerun, or a rerun after a stop before or
    after the commit, leaves the same rows.
    """
    spark = quotes.sparkSession
    start, end = trailing_window(as_of, window_days)
    months = months_between(start, end)
    in_window = (F.col("quote_date") >= F.lit(start)) & (F.col("quote_date") <= F.lit(end))
    month_of = F.date_format("quote_date", "yyyy-MM")
    in_years = F.col("shard_year").between(start.year, end.year)
    fresh = all_class_daily_presence(quotes.where(in_window & in_years), instruments)

    def refresh() -> None:
        version, _ = current_version(spark, path)
        kept = read_presence(spark, path, version, months).where(month_of.isin(months) & ~in_window)
        replace_months(kept.unionByName(fresh), path, months, version=version)

    retried(refresh)
    return read_presence(spark, path)
