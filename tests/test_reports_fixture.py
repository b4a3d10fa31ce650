"""The six reports on a small hand-built market with known answers.

The rows isolate one rule each: window bounds, weekends, half bid/ask pairs,
regional copies, null ids, unknown or unnamed exchanges, unknown countries,
countries in no group and indices stored in equity shards. All names and
numbers are made up for the test.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F

from feedwatch.plans import reports
from feedwatch.sources.tables import MarketTables
from feedwatch.specs import PRICE_COLUMNS

AS_OF = date(2024, 6, 14)

QUOTE_ROWS = [
    # class, region, date, instrument, exchange, priced columns
    ("equity", "europe", "2024-06-14", 1, 10, ["close_trade"]),
    ("equity", "asia", "2024-06-14", 1, 10, ["open_trade"]),
    ("equity", "europe", "2024-06-14", 2, 10, ["best_bid", "best_ask"]),
    ("equity", "europe", "2024-06-14", 3, 10, ["close_bid"]),
    ("equity", "europe", "2024-05-30", 1, 10, ["open_official"]),
    ("equity", "europe", "2024-05-29", 2, 10, ["close_trade"]),
    ("equity", "europe", "2024-06-08", 3, 10, ["close_trade"]),
    ("equity", "america", "2024-06-13", 1, 30, ["close_trade"]),
    ("equity", "europe", "2024-06-13", 1, 40, ["close_trade"]),
    ("equity", "europe", "2024-06-13", 1, 50, ["close_trade"]),
    ("equity", "europe", "2024-06-13", None, 10, ["close_trade"]),
    ("equity", "asia", "2024-06-13", 6, 20, ["open_official"]),
    ("index", "asia", "2024-06-13", 8, 20, ["best_bid", "best_ask"]),
    ("index", "asia", "2024-06-12", 7, 20, ["close_mid"]),
    ("fund", "europe", "2024-06-12", 9, 10, ["provider_assets"]),
    ("fund", "europe", "2023-06-15", 9, 10, ["reference_nav"]),
    ("fund", "europe", "2023-06-14", 9, 20, ["reference_nav"]),
]


@pytest.fixture(scope="module")
def market(spark):
    cols = ["quote_date", "instrument_id", "exchange_id", "asset_class", "shard_region", "shard_year", *PRICE_COLUMNS]
    rows = []
    for cls, region, d, inst, ex, priced in QUOTE_ROWS:
        prices = [1.5 if c in priced else None for c in PRICE_COLUMNS]
        rows.append((date.fromisoformat(d), inst, ex, cls, region, int(d[:4]), *prices))
    schema = ", ".join(
        ["quote_date date", "instrument_id bigint", "exchange_id bigint", "asset_class string",
         "shard_region string", "shard_year int"] + [f"{c} double" for c in PRICE_COLUMNS]
    )
    quotes = spark.createDataFrame(rows, schema).withColumn("loaded_at", F.to_timestamp_ntz(F.col("quote_date")))
    assert quotes.columns[: len(cols)] == cols
    instruments = spark.createDataFrame(
        [(1, 2), (1, 2), (2, 2), (3, 2), (6, 7), (7, 7), (8, 7), (9, 3)], "instrument_id bigint, instrument_type int"
    )
    exchanges = spark.createDataFrame(
        [(10, 1, "Paris"), (20, 2, "Tokyo"), (30, 3, "New York"), (40, 1, None), (50, 99, "Nowhere")],
        "exchange_id bigint, country_id int, exchange_name string",
    )
    countries = spark.createDataFrame(
        [(1, "France"), (2, "Japan"), (3, "United States")], "country_id int, country string"
    )
    groups = spark.createDataFrame([("France", "eu"), ("Japan", "as")], "country string, country_group string")
    return MarketTables(quotes, instruments, exchanges, countries, groups)


def cells(df, period):
    return sorted((r.exchange_name, str(r[period]), r.n_instruments) for r in df.collect())


def test_daily_equity(market):
    got = reports.daily_equity_report(market, AS_OF).collect()
    assert sorted((r.country_group, r.exchange_name, str(r.quote_date), r.n_instruments) for r in got) == [
        ("eu", "Paris", "2024-05-30", 1),
        ("eu", "Paris", "2024-06-14", 2),
    ]


def test_daily_index(market):
    assert cells(reports.daily_report(market, "index", AS_OF), "quote_date") == [("Tokyo", "2024-06-12", 1)]


def test_daily_fund(market):
    assert cells(reports.daily_report(market, "fund", AS_OF), "quote_date") == [("Paris", "2024-06-12", 1)]


def monthly_cells(df):
    return sorted((r.exchange_name, f"{r.year}-{r.month:02d}", r.n_instruments) for r in df.collect())


def test_monthly_equity(market):
    assert monthly_cells(reports.monthly_report(market, "equity", AS_OF)) == [
        ("New York", "2024-06", 1),
        ("Paris", "2024-05", 2),
        ("Paris", "2024-06", 3),
    ]


def test_monthly_index_reads_equity_shards_too(market):
    assert monthly_cells(reports.monthly_report(market, "index", AS_OF)) == [("Tokyo", "2024-06", 3)]


def test_monthly_fund(market):
    assert monthly_cells(reports.monthly_report(market, "fund", AS_OF)) == [
        ("Paris", "2023-06", 1),
        ("Paris", "2024-06", 1),
    ]


def test_repeated_and_moved_rows_change_nothing(market):
    doubled = MarketTables(
        market.quotes.unionByName(market.quotes.withColumn("shard_region", F.lit("africa"))),
        market.instruments.unionByName(market.instruments),
        market.exchanges,
        market.countries,
        market.country_groups,
    )
    for cls in ("equity", "index", "fund"):
        assert monthly_cells(reports.monthly_report(doubled, cls, AS_OF)) == monthly_cells(
            reports.monthly_report(market, cls, AS_OF)
        )
        assert cells(reports.daily_report(doubled, cls, AS_OF), "quote_date") == cells(
            reports.daily_report(market, cls, AS_OF), "quote_date"
        )


def test_daily_run_writes_six_files(market, tmp_dir):
    result = reports.run_daily(market, AS_OF, tmp_dir)
    assert result.status == "SUCCESS"
    names = sorted(p.rsplit("/", 1)[1] for p in result.files)
    assert names == sorted(
        [f"equity_{g}_2024-06-14.csv" for g in ("eu", "as", "am", "af")] + ["index_2024-06-14.csv", "fund_2024-06-14.csv"]
    )
    eu = open(f"{tmp_dir}/equity_eu_2024-06-14.csv", encoding="utf-8").read().splitlines()
    assert eu == ["country,exchange_id,exchange_name,2024-05-30,2024-06-14", "France,10,Paris,1,2"]
    # a group without rows still gets a file with its header
    assert open(f"{tmp_dir}/equity_am_2024-06-14.csv", encoding="utf-8").read().splitlines() == [
        "country,exchange_id,exchange_name"
    ]
    rerun = reports.run_daily(market, AS_OF, tmp_dir)
    assert sorted(rerun.files) == sorted(result.files)
    assert open(f"{tmp_dir}/equity_eu_2024-06-14.csv", encoding="utf-8").read().splitlines() == eu


def test_monthly_run_semicolon_matrix_with_blanks(market, tmp_dir):
    result = reports.run_monthly(market, AS_OF, tmp_dir, ["equity"])
    lines = open(result.files[0], encoding="utf-8").read().splitlines()
    assert lines == [
        "country;exchange_id;exchange_name;2024-05;2024-06",
        "France;10;Paris;2;3",
        "United States;30;New York;;1",
    ]


def test_monthly_run_rejects_unknown_class_before_reading(market, tmp_dir):
    with pytest.raises(ValueError):
        reports.run_monthly(market, AS_OF, tmp_dir, ["equity", "bonds"])
