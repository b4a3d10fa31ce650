"""Column names, price profiles, instrument type codes and report specs.

A quote row is *priced* when one term of its class's profile holds. The
profiles differ by class and, for indices, between the daily and the monthly
report; they are data here so that one coverage operator serves all reports.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Trade-like prices: any one of them present makes a row priced.
TRADE_COLUMNS = ("open_trade", "close_trade", "high_trade", "low_trade", "close_mid")
OFFICIAL_COLUMN = "open_official"
# Bid/ask pairs: a row is priced by a pair only when both sides are present.
BID_ASK_PAIR = ("close_bid", "close_ask")
BEST_PAIR = ("best_bid", "best_ask")
# Fund valuation columns.
FUND_COLUMNS = (
    "high_nav",
    "low_nav",
    "issue_value",
    "redemption_value",
    "reference_nav",
    "provider_assets",
    "provider_shares",
)
# All seventeen price columns, in table order.
PRICE_COLUMNS = (
    *TRADE_COLUMNS,
    OFFICIAL_COLUMN,
    *BID_ASK_PAIR,
    *BEST_PAIR,
    *FUND_COLUMNS,
)

ASSET_CLASSES = ("equity", "index", "fund")
REGIONS = ("europe", "asia", "america", "africa")
COUNTRY_GROUPS = ("eu", "as", "am", "af")

# Instrument master type codes of the three reported classes.
INSTRUMENT_TYPE = {"equity": 2, "fund": 3, "index": 7}

DAILY_WINDOW_DAYS = 15
MONTHLY_WINDOW_DAYS = 365

# Report date the job entry points use when no as_of is given.
DEFAULT_AS_OF = date(2025, 6, 13)


@dataclass(frozen=True)
class PriceProfile:
    """Which price terms make a row priced."""

    name: str
    trade: bool = True
    official: bool = False
    bid_ask: bool = True
    best: bool = False
    fund: bool = False


EQUITY_PROFILE = PriceProfile("equity", official=True, best=True)
INDEX_DAILY_PROFILE = PriceProfile("index_daily")
INDEX_MONTHLY_PROFILE = PriceProfile("index_monthly", best=True)
FUND_PROFILE = PriceProfile("fund", official=True, best=True, fund=True)


@dataclass(frozen=True)
class Source:
    """One shard class read under one price profile."""

    shard_class: str
    profile: PriceProfile


@dataclass(frozen=True)
class ClassRule:
    """How one asset class is counted: its sources and its master type code."""

    asset_class: str
    sources: tuple[Source, ...]
    instrument_type: int


DAILY_RULES = {
    "equity": ClassRule("equity", (Source("equity", EQUITY_PROFILE),), INSTRUMENT_TYPE["equity"]),
    "index": ClassRule("index", (Source("index", INDEX_DAILY_PROFILE),), INSTRUMENT_TYPE["index"]),
    "fund": ClassRule("fund", (Source("fund", FUND_PROFILE),), INSTRUMENT_TYPE["fund"]),
}

# Monthly indices also look in equity shards, which hold indices as well.
MONTHLY_RULES = {
    "equity": ClassRule("equity", (Source("equity", EQUITY_PROFILE),), INSTRUMENT_TYPE["equity"]),
    "index": ClassRule(
        "index",
        (Source("index", INDEX_MONTHLY_PROFILE), Source("equity", EQUITY_PROFILE)),
        INSTRUMENT_TYPE["index"],
    ),
    "fund": ClassRule("fund", (Source("fund", FUND_PROFILE),), INSTRUMENT_TYPE["fund"]),
}


def check_classes(classes) -> tuple[str, ...]:
    """Validate and deduplicate asset class names, keeping the canonical order."""
    if isinstance(classes, str):
        classes = [classes]
    names = list(classes)
    if not names:
        raise ValueError("at least one asset class is required")
    unknown = sorted({c for c in names if c not in ASSET_CLASSES})
    if unknown:
        raise ValueError(f"unknown asset class(es) {unknown}; expected {list(ASSET_CLASSES)}")
    return tuple(c for c in ASSET_CLASSES if c in set(names))
