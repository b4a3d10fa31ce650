"""Which instrument had a usable price on which exchange and period.

The plan for every coverage figure is the same:

1. one scan of the quote table, filtered to the class's shard classes, the
   window (``quote_date`` and ``shard_year``, so shards outside the window are
   pruned), the price profile, and identified rows;
2. a distinct over (period, instrument, exchange) — partially aggregated before
   the shuffle, so repeated rows and regional copies collapse map-side and a
   hot exchange is spread by the instrument id in the shuffle key;
3. a join to the distinct (instrument id, type) pairs of the master, which
   never multiplies rows however often the master repeats an id. It runs after
   the distinct, on deduplicated keys; adaptive execution broadcasts the
   master side only when its measured size allows, otherwise it sort-merges.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.functions.calendar import is_business_day
from feedwatch.functions.prices import priced
from feedwatch.specs import ClassRule, Source

DAY = ("quote_date",)
MONTH = ("year", "month")
GRAIN_KEYS = {"day": DAY, "month": MONTH, "all": ()}


def period_columns(grain: str) -> list[Column]:
    """Grouping columns of a grain: ``day``, ``month`` of ``quote_date``, or ``all``."""
    if grain == "day":
        return [F.col("quote_date")]
    if grain == "month":
        return [
            F.year("quote_date").cast("int").alias("year"),
            F.month("quote_date").cast("int").alias("month"),
        ]
    if grain == "all":
        return []
    raise ValueError(f"unknown grain {grain!r}; expected 'day' or 'month'")


def window_filter(start: date | None, end: date | None, weekdays_only: bool = False) -> Column:
    """Date window on ``quote_date`` plus the matching ``shard_year`` range."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("quote_date") >= F.lit(start)) & (F.col("shard_year") >= start.year)
    if end is not None:
        cond = cond & (F.col("quote_date") <= F.lit(end)) & (F.col("shard_year") <= end.year)
    if weekdays_only:
        cond = cond & is_business_day(F.col("quote_date"))
    return cond


def source_filter(sources: tuple[Source, ...]) -> Column:
    """Rows of the sources' shard classes that pass their price profile."""
    return reduce(
        lambda a, b: a | b,
        [(F.col("asset_class") == s.shard_class) & priced(s.profile) for s in sources],
    )


def shard_classes(rules) -> list[str]:
    return sorted({s.shard_class for r in rules for s in r.sources})


def counting_quotes(
    quotes: DataFrame,
    rules: dict[str, ClassRule],
    start: date | None = None,
    end: date | None = None,
    weekdays_only: bool = False,
) -> DataFrame:
    """Identified, priced quote rows counted by at least one class rule.

    Adds ``asset_class`` (the counted class, not the shard class). A row that
    counts for two classes (an index in an equity shard) appears once per
    class. The whole filter is one pushed-down predicate over a single scan.
    """
    conds = {name: source_filter(rule.sources) for name, rule in rules.items()}
    counted = quotes.where(
        F.col("asset_class").isin(shard_classes(rules.values()))
        & reduce(lambda a, b: a | b, conds.values())
        & window_filter(start, end, weekdays_only)
        & F.col("instrument_id").isNotNull()
        & F.col("exchange_id").isNotNull()
    )
    if len(conds) == 1:
        (name,) = conds
        return counted.withColumn("asset_class", F.lit(name))
    tags = F.filter(
        F.array(*[F.when(c, F.lit(name)) for name, c in conds.items()]), lambda x: x.isNotNull()
    )
    return counted.withColumn("asset_class", F.explode(tags))


def class_type_code(rules: dict[str, ClassRule]) -> Column:
    code = None
    for name, rule in rules.items():
        cond = F.col("asset_class") == name
        code = F.when(cond, rule.instrument_type) if code is None else code.when(cond, rule.instrument_type)
    return code


def presence(
    quotes: DataFrame,
    instruments: DataFrame,
    rules: dict[str, ClassRule],
    grain: str = "day",
    start: date | None = None,
    end: date | None = None,
    weekdays_only: bool = False,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Distinct (asset_class, period, instrument_id, exchange_id) counted per class.

    ``extra`` names aggregate expressions over the rows of each key (for
    example the earliest load time); they are computed in the same
    aggregation as the distinct.

    The master test joins on (instrument_id, type code of the class) against
    distinct master pairs, so each key appears once however often the master
    repeats an id.
    """
    keys = period_columns(grain)
    rows = counting_quotes(quotes, rules, start, end, weekdays_only)
    group = [F.col("asset_class"), *keys, F.col("instrument_id"), F.col("exchange_id")]
    if extra:
        deduped = rows.groupBy(*group).agg(*[e.alias(n) for n, e in extra.items()])
    else:
        deduped = rows.select(*group).distinct()
    distinct_keys = deduped.withColumn("instrument_type", class_type_code(rules))
    codes = sorted({r.instrument_type for r in rules.values()})
    # Distinct (id, type) pairs joined with an inner join: equal to a semi-join,
    # but Catalyst keeps it above the distinct, so the join never shuffles
    # undeduplicated quote rows (a semi-join would be pushed below it).
    master = (
        instruments.where(F.col("instrument_type").isin(codes))
        .select("instrument_id", "instrument_type")
        .distinct()
    )
    return distinct_keys.join(master, ["instrument_id", "instrument_type"]).select(
        "asset_class", *GRAIN_KEYS[grain], "instrument_id", "exchange_id", *(extra or {})
    )


def count_instruments(presence_df: DataFrame, grain: str = "day", by_class: bool = False) -> DataFrame:
    """Distinct instruments per exchange and period from a presence table."""
    keys = (["asset_class"] if by_class else []) + ["exchange_id"] + list(GRAIN_KEYS[grain])
    return presence_df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_instruments"))
