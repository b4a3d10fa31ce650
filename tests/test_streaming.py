"""Streams: results equal the batch operators whatever the arrivals, restarts and replays."""

import os

import pytest
from pyspark.sql import functions as F

from feedwatch.operators.history import all_class_daily_presence
from feedwatch.operators.logs import log_run_status
from feedwatch.plans import presence_table as pt
from feedwatch.plans.versions import ConcurrentCommitError
from feedwatch.sources.tables import read_table
from feedwatch.streaming import presence as ps
from feedwatch.streaming import run_status as rs


def _drain(start):
    query = start()
    query.awaitTermination()
    assert query.exception() is None


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_run_status_stream_any_order_and_twice(spark, tmp_dir):
    # made-up log lines for the test
    lines = [
        (1, 3, "20240101 10:00:03 - job -ERROR - ERROR: late but first"),
        (1, 5, "20240101 10:00:05 - job -ERROR - ERROR: second"),
        (2, 1, "20240101 10:00:01 - job -INFO - all good"),
        (3, 2, "20240101 10:00:02 - job -INFO - no marker ERROR here"),
        (4, 7, None),
    ]
    schema = "run_id bigint, line_no int, line string"
    incoming = os.path.join(tmp_dir, "incoming")
    status = os.path.join(tmp_dir, "status")
    checkpoint = os.path.join(tmp_dir, "checkpoint")

    def start():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        return rs.start_run_status(stream, status, checkpoint, available_now=True)

    spark.createDataFrame([lines[1], lines[2], lines[4]], schema).write.mode("append").parquet(incoming)
    _drain(start)
    first = {r.run_id: (r.status, r.detail) for r in rs.read_run_status(spark, status).collect()}
    assert first[1] == ("ERROR", "ERROR: second")
    # the lower line arrives later, and every line arrives a second time
    spark.createDataFrame(lines, schema).repartition(2).write.mode("append").parquet(incoming)
    _drain(start)
    got = rs.read_run_status(spark, status)
    _same(got, log_run_status(spark.createDataFrame(lines, schema)))
    assert {r.run_id: r.detail for r in got.collect()}[1] == "ERROR: late but first"


def test_presence_stream_equals_batch_presence(spark, sf0001, tmp_dir):
    quotes = read_table(spark, sf0001, "quotes")
    instruments = read_table(spark, sf0001, "instruments")
    incoming = os.path.join(tmp_dir, "incoming")
    path = os.path.join(tmp_dir, "presence")
    checkpoint = os.path.join(tmp_dir, "checkpoint")

    def start():
        stream = ps.quote_stream(spark.readStream, incoming, quotes.schema, files_per_batch=3)
        return ps.start_presence_upsert(stream, instruments, path, checkpoint, available_now=True)

    # newest rows first, then all rows again: order and repeats must not matter
    late = F.col("loaded_at") >= F.lit("2025-05-01 00:00:00").cast("timestamp_ntz")
    quotes.where(late).repartition(3).write.mode("append").parquet(incoming)
    _drain(start)
    quotes.repartition(5).write.mode("append").parquet(incoming)
    _drain(start)
    got = pt.read_presence(spark, path)
    _same(got, all_class_daily_presence(quotes, instruments))
    assert got.groupBy(*got.columns).count().where("count > 1").count() == 0


def test_replayed_batch_is_merged_once(spark, sf0001, tmp_dir):
    quotes = read_table(spark, sf0001, "quotes")
    instruments = read_table(spark, sf0001, "instruments")
    path = os.path.join(tmp_dir, "presence")
    keys = ps.batch_keys(quotes, instruments, ps.MONTHLY_RULES, weekdays_only=False)
    ps.merge_keys(keys, path)
    version, _ = pt.current_version(spark, path)
    ps.merge_keys(keys, path)
    assert pt.current_version(spark, path)[0] == version
    got = pt.read_presence(spark, path)
    _same(got, all_class_daily_presence(quotes, instruments))


def test_second_stream_with_new_checkpoint_adds_its_keys(spark, sf0001, tmp_dir):
    quotes = read_table(spark, sf0001, "quotes")
    instruments = read_table(spark, sf0001, "instruments")
    path = os.path.join(tmp_dir, "presence")
    for region in ("europe", "other"):
        part = quotes.where((F.col("shard_region") == "europe") == (region == "europe"))
        incoming = os.path.join(tmp_dir, region)
        part.write.parquet(incoming)
        stream = ps.quote_stream(spark.readStream, incoming, quotes.schema)
        checkpoint = os.path.join(tmp_dir, f"checkpoint-{region}")
        _drain(lambda: ps.start_presence_upsert(stream, instruments, path, checkpoint, available_now=True))
    _same(pt.read_presence(spark, path), all_class_daily_presence(quotes, instruments))


def test_commit_between_read_and_write_is_refused(spark, sf0001, tmp_dir):
    quotes = read_table(spark, sf0001, "quotes").limit(500)
    keys = ps.batch_keys(quotes, read_table(spark, sf0001, "instruments"), ps.MONTHLY_RULES, weekdays_only=False)
    path = os.path.join(tmp_dir, "presence")
    ps.merge_keys(keys, path)
    with pytest.raises(ConcurrentCommitError):
        pt.append_rows(keys, path, version=0)


def test_compaction_keeps_all_rows_and_later_commits(spark, sf0001, tmp_dir, monkeypatch):
    instruments = read_table(spark, sf0001, "instruments")
    keys = ps.batch_keys(read_table(spark, sf0001, "quotes"), instruments, ps.MONTHLY_RULES, weekdays_only=False)
    path = os.path.join(tmp_dir, "presence")
    part = F.pmod("instrument_id", F.lit(3))
    ps.merge_keys(keys.where(part == 0), path)
    ps.merge_keys(keys.where(part == 1), path)
    write = pt._write_rows

    def interrupted(rows, *args):
        monkeypatch.setattr(pt, "_write_rows", write)
        done = write(rows, *args)
        ps.merge_keys(keys.where(part == 2), path)  # another writer commits before the compaction does
        return done

    monkeypatch.setattr(pt, "_write_rows", interrupted)
    pt.compact(spark, path)
    _same(pt.read_presence(spark, path), keys)
    version = pt.compact(spark, path)
    assert all(len(writes) == 1 for writes in pt.current_version(spark, path)[1]["partitions"].values())
    _same(pt.read_presence(spark, path), keys)
    assert pt.compact(spark, path) == version


def test_daily_coverage_from_presence(spark, sf0001, tmp_dir):
    quotes = read_table(spark, sf0001, "quotes")
    instruments = read_table(spark, sf0001, "instruments")
    store = os.path.join(tmp_dir, "store")
    keys = ps.batch_keys(quotes, instruments, ps.DAILY_RULES, weekdays_only=True)
    months = ps.merge_keys(keys, f"{store}/presence")
    ps.refresh_coverage(spark, f"{store}/presence", f"{store}/coverage", months)
    # a stop between the two commits: the replay adds no key but still recounts
    months_again = ps.merge_keys(keys, f"{store}/presence")
    ps.refresh_coverage(spark, f"{store}/presence", f"{store}/coverage", months_again)
    got = ps.read_coverage(spark, f"{store}/coverage")
    want = keys.groupBy("asset_class", "exchange_id", "quote_date").agg(F.count(F.lit(1)).alias("n_instruments"))
    _same(got, want)
