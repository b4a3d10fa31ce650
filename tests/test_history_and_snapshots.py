"""Queries without reference SQL, checked against brute-force versions."""

import csv
import io
import re
from datetime import date, timedelta

from feedwatch.operators import history
from feedwatch.operators.presence import count_instruments, presence
from feedwatch.sources.tables import read_table
from feedwatch.specs import DAILY_RULES, MONTHLY_RULES


def _exact(spark, data_dir, rules, grain, weekdays_only):
    quotes = read_table(spark, data_dir, "quotes")
    instruments = read_table(spark, data_dir, "instruments")
    pres = presence(quotes, instruments, rules, grain=grain, weekdays_only=weekdays_only)
    return count_instruments(pres, grain, by_class=True)


def _close(est, exact):
    # HLL with 2^14 buckets: small counts are exact in sparse mode, larger ones
    # within a few standard errors (about 0.8% each)
    return abs(est - exact) <= max(1.0, 0.05 * exact)


def test_approx_daily_coverage_is_close_to_exact(spark, sf001):
    quotes = read_table(spark, sf001, "quotes")
    instruments = read_table(spark, sf001, "instruments")
    approx = history.approx_daily_coverage(quotes, instruments)
    exact = _exact(spark, sf001, DAILY_RULES, "day", True)
    keys = ["asset_class", "exchange_id", "quote_date"]
    both = approx.join(exact, keys, "full_outer").collect()
    assert both and all(r.n_estimate is not None and r.n_instruments is not None for r in both)
    assert all(_close(r.n_estimate, r.n_instruments) for r in both)


def test_approx_monthly_coverage_is_close_to_exact(spark, odd_dir):
    quotes = read_table(spark, odd_dir, "quotes")
    instruments = read_table(spark, odd_dir, "instruments")
    approx = history.approx_monthly_coverage(quotes, instruments)
    exact = _exact(spark, odd_dir, MONTHLY_RULES, "month", False)
    keys = ["asset_class", "exchange_id", "year", "month"]
    both = approx.join(exact, keys, "full_outer").collect()
    assert both and all(r.n_estimate is not None and r.n_instruments is not None for r in both)
    assert all(_close(r.n_estimate, r.n_instruments) for r in both)


def test_coverage_expectation_against_brute_force(spark):
    # made-up counts: one exchange, weekdays only, a missing weekday and a drop
    start = date(2024, 1, 1)
    days = [start + timedelta(days=i) for i in range(60)]
    weekdays = [d for d in days if d.weekday() < 5]
    counts = {d: 100 + (i % 7) for i, d in enumerate(weekdays)}
    del counts[weekdays[10]]
    counts[weekdays[30]] = 20
    rows = [("fund", 9, d, n) for d, n in counts.items()]
    df = spark.createDataFrame(rows, "asset_class string, exchange_id bigint, quote_date date, n_instruments bigint")
    got = {r.quote_date: r for r in history.coverage_expectation(df, history_days=20, min_history=5).collect()}
    series = [(d, counts.get(d, 0)) for d in weekdays]
    assert set(got) == {d for d, _ in series}
    for i, (d, n) in enumerate(series):
        prev = sorted(v for _, v in series[max(0, i - 20) : i])
        expected = float(prev[(len(prev) + 1) // 2 - 1]) if prev else None
        assert got[d].n_instruments == n
        assert got[d].expected == expected
        assert got[d].flagged == (len(prev) >= 5 and n < expected * 0.5)
    assert got[weekdays[30]].flagged and got[weekdays[10]].flagged


DATED = re.compile(r"^(.*)/([^/]+)/([^/]+)/csv/([^/]+)$")
