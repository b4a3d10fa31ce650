"""Prepares a corpus for language-model training, stage by stage.

``run`` reads ``documents`` from a data folder and applies the stages in order.
What a stage returns is written to the shared work folder and read again by the
next one, so a lost executor never costs more than the stage at work.

Stages that decide about single rows number the rows of their input and store
the numbers with them, so that every later read sees the same ones, and rows
that repeat a ``doc_id`` or lack one are told apart.

Null and empty texts count as texts without words. They have no language, so the
first stage drops them. An empty table gives an empty table in every stage, and
columns that the documents have besides their usual ones are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.llm import decontaminate, jaccard_join, language_id, mixing, sharding
from feedwatch.llm.tables import spare, stored
from feedwatch.sources.tables import read_table

#: Below this score no language stands out.
LEAST_LANGUAGE_SCORE = 0.3


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The stored rows with a number each, and the name of that column."""
    row = spare(docs, "row")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in ``lang`` where it is null."""
    guessed = language_id.with_language(docs, language_id.learn(docs))
    kept = guessed.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the first, of each group of near duplicates."""
    rows, row = _numbered(docs)
    groups = jaccard_join.similar_documents(rows.select(F.col(row).alias("doc_id"), "text"))
    others = stored(groups.filter("doc_id <> component_id").select(F.col("doc_id").alias(row)), "copies")
    return rows.join(others, row, "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Equal texts share their fate, so they are known by a hash."""
    name, own = spare(docs, "text_hash"), F.xxhash64("text")
    found = decontaminate.leaks(docs.select(own.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    found = found.select(F.col("doc_id").alias(name)).distinct()
    return docs.withColumn(name, own).join(found, name, "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    rows, row = _numbered(docs)
    copies = spare(docs, "copies")
    mix = mixing.mixed(rows.select(F.col(row).alias("doc_id"), "text", "source"))
    mix = mix.filter("copies > 0").select(F.col("doc_id").alias(row), F.sequence(F.lit(1), "copies").alias(copies))
    taken = rows.join(mix, row)
    return taken.withColumn(copies, F.explode(copies)).select(*docs.columns)


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's size, shard and slot."""
    return sharding.sharded(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_similar),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
    ("shards", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
