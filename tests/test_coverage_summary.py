"""The stored coverage summary, on quotes made up for the test."""

from datetime import date

from pyspark.sql import functions as F

from feedwatch.plans import coverage_summary
from feedwatch.specs import PRICE_COLUMNS


def test_sparse_instruments_take_one_small_row_a_month_and_count_exactly(spark, tmp_dir):
    days = [date(2024, 1, 1), date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 29)]
    rows = [(d, i * 1_000_000, 1 + i % 2, "equity", d.year) for i in range(1, 7) for d in days[: i - 1]]
    quotes = spark.createDataFrame(rows, "quote_date date, instrument_id long, exchange_id long, asset_class string, shard_year int")
    quotes = quotes.select("*", *(F.lit(1.0).alias(c) for c in PRICE_COLUMNS))
    instruments = spark.range(1, 7).select((F.col("id") * 1_000_000).alias("instrument_id"), F.lit(2).alias("instrument_type"))
    exchanges = spark.createDataFrame([(1, "A", 1), (2, "B", 1)], "exchange_id long, exchange_name string, country_id long")
    countries = spark.createDataFrame([(1, "France")], "country_id long, country string")
    coverage_summary.write_summary(quotes, instruments, tmp_dir)

    summary = spark.read.parquet(f"{tmp_dir}/data")
    assert summary.count() == len({(i, d.month) for d, i, *_ in rows})
    assert "binary" not in dict(summary.dtypes).values()

    windows = [(date(2024, 1, 31), date(2024, 1, 31)), (date(2024, 1, 2), date(2024, 2, 1)), (date(2024, 2, 1), date(2024, 2, 29)), (date(2024, 2, 2), date(2024, 2, 28))]
    found = coverage_summary.coverage_of_windows(spark, tmp_dir, windows, exchanges, countries).where("area_type <> 'country'").collect()
    expected = {}
    for start, end in windows:
        for area in (1, 2, "all"):
            seen = {i for d, i, x, *_ in rows if start <= d <= end and area in (x, "all")}
            if seen:
                expected[start, end, str(area)] = len(seen)
    assert {(r.window_start, r.window_end, r.area): r.n_instruments for r in found} == expected
