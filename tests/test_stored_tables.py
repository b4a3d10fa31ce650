"""Growing tables, incremental extracts and differences of versions, on small made-up rows."""

import os
from collections import Counter
from datetime import date, datetime

import pytest
from feedwatch.functions.calendar import periodic_calendar
from feedwatch.operators import price_history
from feedwatch.operators.table_diff import table_diff
from feedwatch.plans import growing_table, incremental_extract
from feedwatch.plans.versions import current_version

DAY = date(2025, 6, 13)


def _files(path):
    return {os.path.join(d, f) for d, _, fs in os.walk(f"{path}/data") for f in fs if f.startswith("part-")}


def test_columns_widen_and_earlier_rows_stay(spark, tmp_dir):
    path, schema = f"{tmp_dir}/growing", "id bigint, `odd name` string, x double"
    loads = [[(1, "a", 0.5), (None, None, None)], [(123456, "a longer text", float("inf"))], [], [(12345678901, "", -1.0), (1, "a", 0.5)]]
    types = []
    for rows in loads:
        growing_table.load_growing(spark.createDataFrame(rows, schema), path, DAY)
        types.append(tuple(growing_table.column_types(spark, path).values()))
    assert types == [("SMALLINT", "VARCHAR(1)", "REAL"), *[("INTEGER", "VARCHAR(13)", "REAL")] * 2, ("BIGINT", "VARCHAR(13)", "REAL")]
    table = growing_table.read_growing(spark, path)
    assert table.columns == ["date_loading", "id", "odd name", "x"]
    assert Counter(map(tuple, table.collect())) == Counter((DAY, *row) for rows in loads for row in rows)
    with pytest.raises(ValueError):
        growing_table.load_growing(spark.createDataFrame([(1,)], "other int"), path, DAY)
    with pytest.raises(TypeError):
        growing_table.load_growing(spark.createDataFrame([(1, "a", "text")], "id int, `odd name` string, x string"), path, DAY)


def test_extract_rewrites_changed_buckets_only(spark, tmp_dir):
    path, schema = f"{tmp_dir}/extract", "id int, name string"
    odd = [(0, None), (0, ""), (None, 'a "quoted", text\n\r\t'), (7, " padded "), (7, " padded "), (8, "\u0085é")]
    rows = [*odd, *((i, f"name {i}") for i in range(100, 600))]
    frame = lambda rows: spark.createDataFrame(rows, schema).repartition(3)
    update = lambda rows: incremental_extract.update_extract(frame(rows), path, bucket_rows=20)
    read = lambda: Counter(map(tuple, incremental_extract.read_extract(spark, path).collect()))
    first = update(rows)
    before = _files(path)
    assert read() == Counter(rows) and update(rows[::-1]) == first and _files(path) == before and len(before) > 15
    assert update([*rows[:4], *rows[5:], (1000, "new")]) == first + 1
    assert read() == Counter([*rows[:4], *rows[5:], (1000, "new")])
    assert before < _files(path) and len({f.split("/bucket=")[1].split("/")[0] for f in _files(path) - before}) <= 2
    update([])
    assert read() == Counter()
    update(rows * 9)  # it has outgrown its buckets
    assert read() == Counter(rows * 9) and current_version(spark, path)[1]["buckets"] > 200


@pytest.mark.parametrize("frequency", ["D", "B", "W", "MS", "M", "BMS", "BM"])
def test_period_end_prices_equal_brute_force(spark, frequency):
    start, end = date(2024, 2, 3), date(2024, 4, 10)
    at = lambda d, h=0: datetime(2024, 5, d, h)
    quotes = [
        (date(2023, 1, 1), 1, 1, 5.0, at(1)), (date(2024, 2, 29), 1, 1, 0.0, at(1)), (date(2024, 2, 29), 1, 1, -1.0, at(2)),
        (date(2024, 3, 15), 1, 1, 3.0, at(1)), (date(2024, 3, 15), 1, 1, 4.0, at(1)), (date(2024, 3, 16), 1, 1, None, at(1)),
        (date(2024, 3, 30), 1, 2, 7.0, at(1)), (date(2024, 5, 1), 1, 2, 8.0, at(1)), (date(2024, 3, 1), None, 2, 9.0, at(1)), (date(2024, 2, 1), 2, 1, 6.0, at(1)),
    ]
    frame = spark.createDataFrame(quotes, "quote_date date, instrument_id long, exchange_id long, close_trade double, loaded_at timestamp_ntz")
    days = [r[0] for r in periodic_calendar(spark, start, end, frequency).collect()]
    want = Counter()
    for day in days:
        for key in {q[1:3] for q in quotes if None not in q[1:3]}:
            known = [(q[0], q[4], q[3]) for q in quotes if q[1:3] == key and q[3] is not None and q[0] <= day]
            if known:
                want[day, *key, max(known)[0], max(known)[2]] += 1
    found = price_history.period_end_prices(frame, start, end, frequency=frequency)
    assert len(days) > 1 and Counter(map(tuple, found.collect())) == want
    assert price_history.period_end_prices(frame, end, start, frequency=frequency).count() == 0


def test_difference_counts_repeated_rows(spark):
    nan = float("nan")
    old = spark.createDataFrame([(1, 0.0), (1, 0.0), (2, nan), (None, None), (3, 1.0)], "a int, n double")
    new = spark.createDataFrame([(1, -0.0), (2, nan), (None, None), (None, None), (4, 1.0)], "a int, n double")
    assert Counter(map(tuple, table_diff(old, new).collect())) == Counter([(1, 0.0, 2, 1), (None, None, 1, 2), (3, 1.0, 1, 0), (4, 1.0, 0, 1)])
    assert table_diff(new, new).count() == 0
