"""Feed-quality and reference-data checks around the coverage reports.

Each check aggregates before it joins: quote rows are first reduced to their
distinct keys (partial aggregation before the shuffle), and dimension tables
are joined onto those keys or onto per-exchange summaries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.calendar import trailing_window
from feedwatch.functions.prices import price_terms
from feedwatch.specs import ASSET_CLASSES, MONTHLY_RULES, MONTHLY_WINDOW_DAYS, REGIONS, DAILY_WINDOW_DAYS
from feedwatch.operators.presence import presence


def orphan_quote_keys(quotes: DataFrame, instruments: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Quote rows whose instrument or exchange does not resolve, per class and reason."""
    keys = quotes.groupBy("asset_class", "instrument_id", "exchange_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    known_i = instruments.select("instrument_id").distinct().withColumn("known_i", F.lit(True))
    known_e = exchanges.select("exchange_id").distinct().withColumn("known_e", F.lit(True))
    tagged = keys.join(known_i, "instrument_id", "left").join(known_e, "exchange_id", "left")
    reasons = F.filter(
        F.array(
            F.when(F.col("instrument_id").isNull(), F.lit("null_instrument")),
            F.when(F.col("instrument_id").isNotNull() & F.col("known_i").isNull(), F.lit("unknown_instrument")),
            F.when(F.col("exchange_id").isNull(), F.lit("null_exchange")),
            F.when(F.col("exchange_id").isNotNull() & F.col("known_e").isNull(), F.lit("unknown_exchange")),
        ),
        lambda r: r.isNotNull(),
    )
    return (
        tagged.withColumn("reason", F.explode(reasons))
        .groupBy("asset_class", "reason")
        .agg(
            F.sum("rows").cast("bigint").alias("n_rows"),
            F.countDistinct("instrument_id").alias("n_instruments"),
            F.countDistinct("exchange_id").alias("n_exchanges"),
        )
    )


def cross_region_duplicates(quotes: DataFrame) -> DataFrame:
    """Quote keys stored in two or more regional shards."""
    keys = ["asset_class", "quote_date", "instrument_id", "exchange_id"]
    return (
        quotes.where(F.col("instrument_id").isNotNull() & F.col("exchange_id").isNotNull())
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("shard_region")).alias("regions"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.size("regions") >= 2)
        .select(*keys, F.size("regions").cast("int").alias("n_regions"), "regions", "n_rows")
    )


def instrument_master_conflicts(instruments: DataFrame) -> DataFrame:
    """Ids stored more than once in the master, and whether their types disagree."""
    return (
        instruments.groupBy("instrument_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sort_array(F.collect_set("instrument_type")).alias("types"),
            F.max(F.col("instrument_type").isNull()).alias("has_null_type"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            "instrument_id", "n_rows", "types", "has_null_type", (F.size("types") >= 2).alias("conflicting")
        )
    )


def exchange_reference_issues(exchanges: DataFrame, countries: DataFrame, country_groups: DataFrame) -> DataFrame:
    """Exchanges whose reference data would drop or blur them in the reports."""
    shared = (
        exchanges.where(F.col("exchange_name").isNotNull())
        .groupBy("exchange_name")
        .agg(F.countDistinct("exchange_id").alias("n_ids"))
        .where(F.col("n_ids") > 1)
        .select("exchange_name", F.lit(True).alias("shared"))
    )
    co = countries.select("country_id", "country", F.lit(True).alias("known_country"))
    grouped = country_groups.select("country").distinct().withColumn("grouped", F.lit(True))
    name = F.col("exchange_name")
    t = (
        exchanges.join(shared, "exchange_name", "left")
        .join(co, "country_id", "left")
        .join(grouped, "country", "left")
    )
    issues = F.array_sort(
        F.filter(
            F.array(
                F.when(name.isNull(), F.lit("null_name")),
                F.when(name.startswith(" ") | name.endswith(" "), F.lit("padded_name")),
                F.when(F.col("shared"), F.lit("shared_name")),
                F.when(F.col("country_id").isNull(), F.lit("null_country_id")),
                F.when(F.col("country_id").isNotNull() & F.col("known_country").isNull(), F.lit("unknown_country")),
                F.when(F.col("known_country") & F.col("country").isNull(), F.lit("unnamed_country")),
                F.when(F.col("country").isNotNull() & F.col("grouped").isNull(), F.lit("ungrouped_country")),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return t.select("exchange_id", "exchange_name", issues.alias("issues")).where(F.size("issues") > 0)


def price_profile_mix(quotes: DataFrame) -> DataFrame:
    """Per class and month, how many rows carry each price term."""
    terms = price_terms()

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return quotes.groupBy(
        "asset_class",
        F.year("quote_date").cast("int").alias("year"),
        F.month("quote_date").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        n(F.col("instrument_id").isNotNull()).alias("n_identified"),
        n(terms["trade"]).alias("n_trade"),
        n(terms["official"]).alias("n_official"),
        n(terms["bid_ask"]).alias("n_bid_ask"),
        n(terms["best"]).alias("n_best"),
        n(terms["half_pair"]).alias("n_half_pair"),
        n(terms["fund"]).alias("n_fund"),
        n(terms["empty"]).alias("n_empty"),
    )


def shard_inventory(quotes: DataFrame, years=(2023, 2024, 2025)) -> DataFrame:
    """Which (class, region, year) shards exist, with size, date range and instruments."""
    spark = quotes.sparkSession
    years = sorted({int(y) for y in years})
    grid = spark.createDataFrame(
        [(c, r, y) for c in ASSET_CLASSES for r in REGIONS for y in years],
        "asset_class string, shard_region string, shard_year int",
    )
    keys = ["asset_class", "shard_region", "shard_year"]
    stats = (
        quotes.where(F.col("shard_year").isin(years) & F.col("asset_class").isin(list(ASSET_CLASSES)))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("quote_date").alias("first_date"),
            F.max("quote_date").alias("last_date"),
            F.countDistinct("instrument_id").alias("n_instruments"),
        )
    )
    return grid.join(stats, keys, "left").select(
        *keys,
        F.col("n_rows").isNotNull().alias("present"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "first_date",
        "last_date",
        F.coalesce("n_instruments", F.lit(0)).cast("bigint").alias("n_instruments"),
    )


def unlabelled_coverage(
    quotes: DataFrame, instruments: DataFrame, exchanges: DataFrame, countries: DataFrame, as_of: date
) -> DataFrame:
    """Coverage the monthly reports drop because an exchange cannot be labelled."""
    start, end = trailing_window(as_of, MONTHLY_WINDOW_DAYS)
    counts = (
        presence(quotes, instruments, MONTHLY_RULES, grain="all", start=start, end=end)
        .groupBy("asset_class", "exchange_id")
        .agg(F.count(F.lit(1)).alias("n_instruments"))
    )
    ex = exchanges.select("exchange_id", "exchange_name", "country_id", F.lit(True).alias("known_exchange"))
    co = countries.select("country_id", "country", F.lit(True).alias("known_country"))
    reason = (
        F.when(F.col("known_exchange").isNull(), "unknown_exchange")
        .when(F.col("exchange_name").isNull(), "no_name")
        .when(F.col("known_country").isNull() | F.col("country").isNull(), "no_country")
    )
    return (
        counts.join(ex, "exchange_id", "left")
        .join(co, "country_id", "left")
        .select("asset_class", "exchange_id", reason.alias("reason"), "n_instruments")
        .where(F.col("reason").isNotNull())
    )


def coverage_gap_days(daily_rows: DataFrame, as_of: date) -> DataFrame:
    """Window weekdays on which an exchange of a daily report has no count.

    ``daily_rows`` holds labelled daily counts with ``asset_class``. Each
    covered exchange's observed dates are collected (at most the window's
    weekdays) and subtracted from the window calendar; no join is needed.
    """
    start, end = trailing_window(as_of, DAILY_WINDOW_DAYS)
    window_days = F.filter(
        F.sequence(F.lit(start), F.lit(end)), lambda d: F.weekday(d) < 5
    )
    return (
        daily_rows.groupBy("asset_class", "exchange_id", "exchange_name", "country")
        .agg(F.collect_set("quote_date").alias("seen"))
        .select(
            "asset_class",
            "exchange_id",
            "exchange_name",
            "country",
            F.explode(F.array_except(window_days, F.col("seen"))).alias("quote_date"),
        )
    )


def exchange_appearance_changes(monthly_rows: DataFrame, as_of: date) -> DataFrame:
    """Exchanges that appear or disappear between consecutive window months.

    Per exchange the (month index -> count) map holds at most the 13 window
    months; transitions are read from it, so no self-join is needed.
    """
    start, end = trailing_window(as_of, MONTHLY_WINDOW_DAYS)
    first = start.year * 12 + start.month - 1
    last = end.year * 12 + end.month - 1
    idx = F.col("year") * 12 + F.col("month") - 1
    per_exchange = monthly_rows.groupBy("asset_class", "exchange_id", "exchange_name", "country").agg(
        F.map_from_entries(F.collect_list(F.struct(idx.alias("k"), F.col("n_instruments").alias("v")))).alias(
            "counts"
        )
    )
    steps = per_exchange.select(
        "*", F.explode(F.sequence(F.lit(first + 1), F.lit(last))).alias("i")
    )
    before = F.element_at(F.col("counts"), F.col("i") - 1)
    after = F.element_at(F.col("counts"), F.col("i"))
    change = F.when(before.isNull() & after.isNotNull(), "appeared").when(
        before.isNotNull() & after.isNull(), "disappeared"
    )
    return steps.select(
        "asset_class",
        "exchange_id",
        "exchange_name",
        "country",
        F.floor(F.col("i") / 12).cast("int").alias("year"),
        (F.col("i") % 12 + 1).cast("int").alias("month"),
        change.alias("change"),
        F.coalesce(before, F.lit(0)).cast("bigint").alias("n_before"),
        F.coalesce(after, F.lit(0)).cast("bigint").alias("n_after"),
    ).where(F.col("change").isNotNull())
