"""The corpus pipeline, stage by stage, on small tables. All texts are made up for the tests."""

import os
import random
from collections import Counter

import corpus_pipeline
import pytest

from feedwatch.llm.tables import stored

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, copies string, shard string"


def _text(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["lo", "mi", "na", "ru", "te"], k=3)) for _ in range(n))


ITEM = _text(999, 12)


@pytest.fixture()
def folder(spark, tmp_dir):
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    return tmp_dir


def _documents():
    rows = [(i, _text(i), "aa", f"s{i % 3}") for i in range(60)]
    copied = _text(0).split()
    rows += [rows[1], (100, " ".join([*copied[:-1], "end"]), None, None), (None, _text(1), "aa", "s0"), (101, f"{_text(70)} {ITEM} {_text(71)}", "aa", "s1")]
    rows += [(102, None, "aa", "s1"), (103, "", None, None), (104, "12 34", "aa", "s2")]
    return [(*r, len(r[1] or ""), "a", "b", "c") for r in rows]


def test_every_stage_decides_about_its_own_input(spark, folder):
    docs = spark.createDataFrame(_documents(), COLUMNS)
    (_, language), (_, similar), (_, benchmarks), (_, mix), (_, shards) = corpus_pipeline.STAGES
    rows = lambda df: Counter(map(tuple, df.select(docs.columns).collect()))
    everything = rows(docs)

    kept = language(spark, docs, folder)
    assert kept.columns == docs.columns
    assert set(map(lambda r: r[0], everything - rows(kept))) == {100, 102, 103, 104}  # 100 is kept with its language filled in
    assert kept.filter("doc_id = 100 and lang = 'aa'").count() == 1

    kept = similar(spark, docs, folder)
    texts = [r.text for r in kept.collect()]
    assert len(texts) == len(everything) + 1 - 3 and texts.count(_text(1)) == 1 and not everything.keys() - rows(docs).keys()
    assert (_text(0) in texts) + (" ".join([*_text(0).split()[:-1], "end"]) in texts) == 1

    kept = benchmarks(spark, docs, folder)
    assert {r[0] for r in everything - rows(kept)} == {101}

    kept = mix(spark, docs, folder)
    assert set(rows(kept)) <= set(everything) and max(rows(kept).values()) <= 4 and kept.columns == docs.columns

    placed = shards(spark, docs, folder)
    assert placed.count() == docs.count() and set(docs.columns) - {"shard"} < set(placed.columns)


def test_every_stage_takes_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_the_whole_pipeline_runs(spark, folder):
    spark.createDataFrame(_documents(), COLUMNS).write.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and not {r.doc_id for r in found} & {101, 102, 103, 104}
    by = Counter(r.shard for r in found)
    assert all(0 <= r.slot < by[r.shard] for r in found)


def test_stored_texts_take_less_disk_than_plain_ones(spark, tmp_dir):
    docs = spark.createDataFrame([(i, _text(i, 200)) for i in range(500)], "doc_id long, text string").coalesce(1)
    docs.write.parquet(f"{tmp_dir}/plain")
    size = lambda df: sum(os.path.getsize(f.removeprefix("file://")) for f in df.inputFiles())
    kept = stored(docs, "texts")
    assert size(kept) < 0.85 * size(spark.read.parquet(f"{tmp_dir}/plain"))
    assert sorted(kept.collect()) == sorted(docs.collect())
