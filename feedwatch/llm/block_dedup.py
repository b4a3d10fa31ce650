"""Exact deduplication by naming blocks of text.

A text is cut into blocks of fixed size. Equal blocks get one integer name,
different blocks different names. Then adjacent names are paired and each pair
is named in turn, until one name is left for each text. Texts are equal exactly
when they end with the same name after the same number of rounds. Blocks and
pairs are compared whole, so no two different texts can share an identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.tables import stored
from feedwatch.llm.texts import SPACE

BLOCK_BYTES = 8192


def one_spaced(text: Column) -> Column:
    """The text with every run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def _named(rows: DataFrame, *content: str) -> DataFrame:
    """Add ``name``: the smallest ``at`` of the rows with the same content."""
    return rows.join(rows.groupBy(*content).agg(F.min("at").alias("name")), list(content))


def text_identities(documents: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``text_sha256`` and the identity (``rounds``, ``name``) of every document's text."""
    body = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", one_spaced(F.col("text")).alias("body")
    ).select("row", "doc_id", F.sha2("body", 256).alias("text_sha256"), F.encode("body", "utf-8").alias("body"))
    size = F.greatest(F.octet_length("body"), F.lit(1))
    starts = F.sequence(F.lit(0), F.floor((size - 1) / BLOCK_BYTES).cast("int"))
    cut = F.transform(starts, lambda i: F.substring(F.col("body"), i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    blocks = body.select("row", "doc_id", "text_sha256", F.size(starts).alias("blocks"), F.posexplode(cut).alias("place", "block"))
    blocks = blocks.withColumn("at", F.monotonically_increasing_id())
    named = stored(_named(blocks, "block").drop("block", "at"), "names")

    longest = named.agg(F.max("blocks")).first()[0] or 1
    level, rounds = named.filter("blocks > 1").select("row", "place", "name"), 0
    done = named.filter("blocks = 1").select("row", F.lit(0).alias("rounds"), "name")
    while longest > 1:
        rounds += 1
        longest = -(-longest // 2)
        pairs = level.groupBy("row", F.floor(F.col("place") / 2).alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("place") % 2 == 1, F.col("name")).otherwise(-1)).alias("right"),  # -1: none, at the end
        )
        pairs = stored(pairs, "pairs").withColumn("at", F.monotonically_increasing_id())
        level = stored(_named(pairs, "left", "right").select("row", "place", "name"), "names")
    if rounds:
        done = done.union(level.select("row", F.lit(rounds), "name"))
    return named.filter("place = 0").select("row", "doc_id", "text_sha256").join(done, "row")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose texts are equal but for the length and kind of white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest
    ``doc_id`` of the group), ``group_size``, ``kept`` (true for one row of each
    group, that with ``keep_id``) and ``text_sha256`` of the text with single
    spaces. Null counts as an empty text. Of repeated rows with the same
    ``doc_id`` and text one is kept; a null ``doc_id`` is kept only if the group
    has no other. Other columns are ignored.
    """
    rows = stored(text_identities(documents), "identities")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    groups = rows.groupBy("rounds", "name").agg(first.alias("first"), F.count("*").alias("group_size"))
    return rows.join(groups, ["rounds", "name"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    )
