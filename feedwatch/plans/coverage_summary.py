"""Exact coverage of any date range from a stored summary.

The summary holds one row per class, exchange, instrument and month with a usable
price, with the days that have one as the bits of an integer. Which instruments a
range covers follows from the bits of its days in each month it touches, without
the quotes. Rows are small however sparse the instrument ids are, and counts are
made by instrument, so that no task holds what a whole area or period has seen.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.operators.labels import exchange_labels
from feedwatch.operators.presence import presence
from feedwatch.plans.versions import commit, current_version, read_parts, write_parts
from feedwatch.specs import MONTHLY_RULES

SCHEMA = "asset_class string, exchange_id bigint, instrument_id bigint, year int, month int, days int"
PART = "year int"


def write_summary(quotes: DataFrame, instruments: DataFrame, path: str) -> int:
    """Summarise the whole quote history as the table's new content; returns the version."""
    spark = quotes.sparkSession
    days = F.expr("bit_or(shiftleft(1, day(quote_date) - 1))")
    months = presence(quotes, instruments, MONTHLY_RULES, grain="month", extra={"days": days})
    version, _ = current_version(spark, path)
    write_id = uuid.uuid4().hex
    parts = write_parts(months, path, write_id, ("year",))
    return commit(spark, path, version + 1, {"partitions": {p: [write_id] for p in parts}})


def coverage_of_windows(
    spark: SparkSession, path: str, windows: list[tuple[date, date]], exchanges: DataFrame, countries: DataFrame
) -> DataFrame:
    """Distinct instruments per window (both ends included), class and area.

    An area is an exchange, a country or all labelled exchanges together. Repeated
    windows count once; one that starts after its end gives no rows.
    """
    summary = read_parts(spark, path, current_version(spark, path)[1]["partitions"], SCHEMA, PART)
    asked = spark.createDataFrame(sorted({w for w in windows if w[0] <= w[1]}), "window_start date, window_end date")
    first = F.explode(F.expr("sequence(trunc(window_start, 'month'), trunc(window_end, 'month'), interval 1 month)"))
    touched = asked.select("*", first.alias("first")).select(
        "window_start",
        "window_end",
        F.year("first").alias("year"),
        F.month("first").alias("month"),
        F.expr("shiftleft(1L, day(least(window_end, last_day(first)))) - shiftleft(1L, day(greatest(window_start, first)) - 1)").alias("asked"),
    )
    group = ["window_start", "window_end", "asset_class"]
    seen = summary.join(F.broadcast(touched), ["year", "month"]).where(F.col("days").bitwiseAND(F.col("asked")) != 0)
    seen = seen.select(*group, "exchange_id", "instrument_id").distinct()
    labelled = seen.join(exchange_labels(exchanges, countries), "exchange_id")
    area = lambda kind, name: F.struct(F.lit(kind).alias("area_type"), name.alias("area"))
    areas = F.array(area("exchange", F.col("exchange_id").cast("string")), area("country", F.col("country")), area("all", F.lit("all")))
    in_areas = labelled.select(*group, "instrument_id", F.inline(areas)).distinct()
    return in_areas.groupBy(*group, "area_type", "area").agg(F.count("*").alias("n_instruments"))
