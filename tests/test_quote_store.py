"""Loading deliveries into the quote store."""

import os
from collections import Counter

from pyspark.sql import functions as F

from feedwatch.plans import reports
from feedwatch.plans.quote_store import load_quotes, read_store
from feedwatch.plans.versions import current_version
from feedwatch.sources.tables import MarketTables
from feedwatch.specs import ASSET_CLASSES, DEFAULT_AS_OF


def _files(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(f"{path}/data") for f in fs if f.endswith(".parquet")}


def test_overlapping_deliveries_leave_each_quote_once(spark, odd_dir, tmp_dir):
    tables, path = MarketTables.load(spark, odd_dir), f"{tmp_dir}/store"
    quotes = tables.quotes
    assert read_store(spark, path).count() == 0 and load_quotes(quotes.limit(0), path) == 0
    load_quotes(quotes.where("loaded_at < TIMESTAMP_NTZ'2025-03-01 00:00:00'"), path)
    before = _files(path)
    late = quotes.where("loaded_at >= TIMESTAMP_NTZ'2025-02-01 00:00:00' and shard_region = 'asia'")
    version = load_quotes(late, path)
    after = _files(path)
    assert before.items() <= after.items() and all("shard_region=asia" in f for f in after.keys() - before.keys())
    assert load_quotes(late, path) == version == current_version(spark, path)[0] and _files(path).keys() == after.keys()
    load_quotes(quotes, path)

    text = lambda df: Counter(map(str, df.select(quotes.columns).collect()))
    assert text(read_store(spark, path)) == text(quotes.distinct()) and read_store(spark, path).schema.names == quotes.schema.names
    stored = MarketTables(read_store(spark, path), *(getattr(tables, n) for n in ("instruments", "exchanges", "countries", "country_groups")))
    for rows in (lambda t: reports.daily_rows(t, DEFAULT_AS_OF), lambda t: reports.monthly_rows(t, ASSET_CLASSES, DEFAULT_AS_OF)):
        assert Counter(rows(stored).collect()) == Counter(rows(tables).collect())


def test_shards_are_found_by_names_that_folders_escape(spark, odd_dir, tmp_dir):
    path = f"{tmp_dir}/store"
    quotes = MarketTables.load(spark, odd_dir).quotes.where("shard_region = 'asia'").withColumn("shard_region", F.lit("asia: 50%/south=1"))
    version = load_quotes(quotes, path)
    assert load_quotes(quotes, path) == version
    assert Counter(map(str, read_store(spark, path).collect())) == Counter(map(str, quotes.distinct().collect()))
