"""Price predicates as Spark column expressions.

Prices are only tested for presence: a zero, negative or NaN value counts as a
price. The predicates are plain OR/AND trees of ``isNotNull`` so that Catalyst
can push them into the Parquet scan (a ``coalesce`` form would not be pushed).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwatch.specs import (
    BEST_PAIR,
    BID_ASK_PAIR,
    FUND_COLUMNS,
    OFFICIAL_COLUMN,
    PRICE_COLUMNS,
    TRADE_COLUMNS,
    PriceProfile,
)


def any_present(columns) -> Column:
    """True when at least one of the columns is not null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns])


def all_present(columns) -> Column:
    """True when every one of the columns is not null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def exactly_one_present(pair) -> Column:
    """True when exactly one side of a two-column pair is not null."""
    a, b = pair
    return F.col(a).isNotNull() != F.col(b).isNotNull()


def priced(profile: PriceProfile) -> Column:
    """The row-level price test of a profile."""
    terms = []
    if profile.trade:
        terms.append(any_present(TRADE_COLUMNS))
    if profile.official:
        terms.append(F.col(OFFICIAL_COLUMN).isNotNull())
    if profile.bid_ask:
        terms.append(all_present(BID_ASK_PAIR))
    if profile.best:
        terms.append(all_present(BEST_PAIR))
    if profile.fund:
        terms.append(any_present(FUND_COLUMNS))
    if not terms:
        raise ValueError(f"price profile {profile.name!r} has no term")
    return reduce(lambda a, b: a | b, terms)


def price_terms() -> dict[str, Column]:
    """Named feed-quality terms, each a boolean column over one quote row."""
    return {
        "trade": any_present(TRADE_COLUMNS),
        "official": F.col(OFFICIAL_COLUMN).isNotNull(),
        "bid_ask": all_present(BID_ASK_PAIR),
        "best": all_present(BEST_PAIR),
        "half_pair": exactly_one_present(BID_ASK_PAIR) | exactly_one_present(BEST_PAIR),
        "fund": any_present(FUND_COLUMNS),
        "empty": ~any_present(PRICE_COLUMNS),
    }
