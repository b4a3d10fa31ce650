"""Streams of quotes merged into a presence table and a daily coverage table.

Each micro-batch (``foreachBatch``) turns its quote rows into counting keys
(class, day, instrument, exchange), drops the keys the presence table
already holds for the months the batch touches (a left anti-join against
just those partitions) and appends the rest as one committed version. The
merge is a set union, so the result depends neither on batch sizes nor on
arrival order, and a late quote simply lands in its own month.

A batch replayed after a restart adds nothing, because its keys are there
already; so do the same quotes in a second stream. Each merge commits on the
version it compared with and starts again if another writer came between.
The coverage table is then recomputed, for the months the batch touched, from
the presence table, and replaces those months; a stop between the two commits
is repaired by the replay.

Only the touched months are read per batch, never the whole table: a batch
in load order mostly touches the current month plus the few months its late
quotes belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from feedwatch.operators.presence import count_instruments, presence
from feedwatch.plans import presence_table as pt
from feedwatch.specs import DAILY_RULES, MONTHLY_RULES

COVERAGE_COLUMNS = ("asset_class", "exchange_id", "quote_date", "n_instruments")
COVERAGE_SCHEMA = "asset_class string, exchange_id bigint, quote_date date, n_instruments bigint"


def batch_keys(batch: DataFrame, instruments: DataFrame, rules, weekdays_only: bool) -> DataFrame:
    """Distinct counting keys of one batch of quote rows."""
    return presence(batch, instruments, rules, grain="day", weekdays_only=weekdays_only)


def merge_keys(keys: DataFrame, path: str) -> list[str]:
    """Add the keys the presence table lacks; returns the months the keys touch."""
    spark = keys.sparkSession
    keys = keys.persist()
    try:
        months = sorted(
            r.m for r in keys.select(F.date_format("quote_date", "yyyy-MM").alias("m")).distinct().collect()
        )

        def merge() -> None:
            version, _ = pt.current_version(spark, path)
            known = pt.read_presence(spark, path, version, months)
            pt.append_rows(keys.join(known, list(pt.COLUMNS), "left_anti"), path, version=version)

        if months:
            pt.retried(merge)
        return months
    finally:
        keys.unpersist()


def refresh_coverage(spark, presence_path: str, coverage_path: str, months: list[str]) -> None:
    """Recount the coverage cells of ``months`` from the presence table."""
    if not months:
        return

    def refresh() -> None:
        version, _ = pt.current_version(spark, coverage_path)
        counts = count_instruments(pt.read_presence(spark, presence_path, months=months), "day", by_class=True)
        pt.replace_months(counts, coverage_path, months, columns=COVERAGE_COLUMNS, version=version)

    pt.retried(refresh)


def read_coverage(spark, coverage_path: str) -> DataFrame:
    """The daily coverage table: (asset_class, exchange_id, quote_date, n_instruments)."""
    return pt.read_versioned(spark, coverage_path, schema=COVERAGE_SCHEMA)


def start_presence_upsert(
    quotes_stream: DataFrame,
    instruments: DataFrame,
    presence_path: str,
    checkpoint: str,
    rules=MONTHLY_RULES,
    weekdays_only: bool = False,
    coverage_path: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start merging a stream of quote rows into a presence table (and a coverage table).

    ``instruments`` is static. With ``coverage_path`` the daily coverage of
    every touched month is kept current as well. ``available_now`` processes
    what has arrived and stops; otherwise batches run every
    ``processing_time`` (or as soon as data arrives).
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        months = merge_keys(batch_keys(batch, instruments, rules, weekdays_only), presence_path)
        if coverage_path is not None:
            refresh_coverage(spark, presence_path, coverage_path, months)

    writer = quotes_stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_daily_coverage(
    quotes_stream: DataFrame,
    instruments: DataFrame,
    store: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep daily coverage counts current under the daily report rules.

    ``store`` holds the stream's own presence table (daily rules, weekdays
    only) under ``presence`` and the coverage table under ``coverage``.
    """
    return start_presence_upsert(
        quotes_stream,
        instruments,
        f"{store}/presence",
        checkpoint,
        rules=DAILY_RULES,
        weekdays_only=True,
        coverage_path=f"{store}/coverage",
        available_now=available_now,
        processing_time=processing_time,
    )


def quote_stream(reader: DataStreamReader, folder: str, schema, files_per_batch: int = 8) -> DataFrame:
    """Quote rows arriving as Parquet files in ``folder``, a few files per batch."""
    return reader.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
