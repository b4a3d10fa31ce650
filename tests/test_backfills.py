"""Backfills give the rows and files of the runs they stand for."""

import glob
from collections import Counter
from datetime import date

import pytest
from feedwatch.plans import backfill, reports
from feedwatch.sources.tables import MarketTables
from feedwatch.specs import ASSET_CLASSES


@pytest.fixture(scope="module")
def market(spark, odd_dir):
    return MarketTables.load(spark, odd_dir)


def _texts(folder):
    return {f.rsplit("/", 1)[1]: open(f, encoding="utf-8").read() for f in glob.glob(f"{folder}/*.csv")}


def test_monthly_backfill_equals_single_runs(market, tmp_dir):
    start, end = date(2024, 1, 31), date(2024, 4, 15)  # a leap year: one window starts on the first of a month
    found = backfill.run_monthly_backfill(market, start, end, f"{tmp_dir}/out", chunk=2)
    dates = backfill.month_ends(start, end)
    assert dates == [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)]
    want = Counter()
    for d in dates:
        run = reports.run_monthly(market, d, f"{tmp_dir}/single")
        want.update((d, *r) for r in map(tuple, run.rows.collect()))
    assert Counter(map(tuple, found.collect())) == want
    written = {k: v for d in dates for k, v in _texts(f"{tmp_dir}/out/runs/000001/reports/{d}").items()}
    assert written == _texts(f"{tmp_dir}/single") and len(written) == len(dates) * len(ASSET_CLASSES)
    assert backfill.run_monthly_backfill(market, end, start, f"{tmp_dir}/none").count() == 0


def test_stopped_daily_backfill_resumes_and_writes_each_file_once(market, tmp_dir, monkeypatch):
    start, end = date(2025, 6, 6), date(2025, 6, 10)
    write, tries = backfill.daily_backfill_files, []

    def interrupted(rows, dates, out):
        tries.append(dates)
        if len(tries) == 2:
            raise InterruptedError
        return write(rows, dates, out)

    monkeypatch.setattr(backfill, "daily_backfill_files", interrupted)
    with pytest.raises(InterruptedError):
        backfill.run_backfill(market, start, end, f"{tmp_dir}/out", chunk=1)
    found = backfill.run_backfill(market, start, end, f"{tmp_dir}/out", chunk=1)
    assert [d[0].day for d in tries] == [6, 9, 9, 10]
    want = Counter()
    for d in backfill.report_dates(start, end):
        run = reports.run_daily(market, d, f"{tmp_dir}/single/{d}")
        want.update((d, *r) for r in map(tuple, run.rows.collect()))
        assert _texts(f"{tmp_dir}/out/runs/000001/reports/{d}") == _texts(f"{tmp_dir}/single/{d}")
    assert Counter(map(tuple, found.collect())) == want
