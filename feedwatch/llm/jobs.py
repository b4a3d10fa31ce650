"""Jobs that apply the operators to whole tables of a data folder.

Each takes a session and the folder with the tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwatch.llm import block_dedup, class_lm, decontaminate, jaccard_join, language_id, lexical_search, mixing, quality, sharding
from feedwatch.llm import token_alignment, url_reputation, vector_search
from feedwatch.llm.tables import stored
from feedwatch.llm.url_reputation import Rule
from feedwatch.sources.tables import read_table

RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/"))


def fold(folds: int) -> Column:
    """A fixed part of the documents, by ``doc_id``; -1 for a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)), F.lit(-1))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a shingle similarity of 0.75 or more, with their component."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"), percent=75)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, slightly edited or not."""
    return decontaminate.leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.learn(documents, labels.filter(fold(4) != 2), metadata=("n_chars",))
    scores = quality.with_quality(documents, model, metadata=("n_chars",))
    return scores.select(
        "doc_id",
        (fold(4) == 2).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of one and a half times all words, with sources weighted 5, 2, 1 in turn."""
    mix = mixing.mixed(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 40 shards of nearly equal bytes, tokens and rows."""
    placed = sharding.sharded(read_table(spark, data_dir, "documents").select("doc_id", "text"), shards=40)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the site rules or its host's reputation."""
    pages = url_reputation.page_outcomes(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return url_reputation.judged(pages.select("page_id", "url", "bad"), RULES).select("page_id", "host", "path", "rule", "verdict")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each that stays."""
    return block_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    filters = language_id.learn(documents.filter(fold(3) != 1))
    guessed = language_id.with_language(documents, filters, keep=["doc_id"])
    return guessed.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under word counts alone and under the class model."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model, counts = class_lm.learn(documents.filter(fold(7) != 2))
    scores = class_lm.scored(documents, model, counts)
    return scores.select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def token_agreement(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How well the tokens of a byte-level and a piece tokenizer line up in every document.

    ``tokenizer_dir`` holds both vocabularies; without it the folder is that of ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = token_alignment.Tokenizers.load(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    rows = token_alignment.aligned(read_table(spark, data_dir, "documents"), tokenizers)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rows = stored(rows.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), "aligned")
    return token_alignment.with_agreement(rows).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    return lexical_search.best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=50)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 vectors most like each hundredth one."""
    vectors = vector_search.whole_numbers(read_table(spark, data_dir, "embeddings"))
    return vector_search.nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)
