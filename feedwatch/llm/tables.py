"""Intermediate tables and connected components shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared work folder and read it back.

    What follows reads the written rows, so a lost executor costs no earlier
    stage and every use sees the same rows. Texts are most of what is stored, and
    zstd takes about a quarter less disk for them than Spark's default.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def components(links: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it reaches.

    ``links`` has the long columns ``a`` and ``b``. Returns ``node`` and
    ``component`` for every node that has a link to another one. Rounds of two
    steps turn each component into a star around its smallest node: first all
    larger neighbours of a node move to its smallest neighbour, then all
    smaller ones do. The rounds grow with the logarithm of the longest chain.
    """
    state = None
    links = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = large.filter("a <> b")
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            down.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .filter("a <> b")
            .distinct()
        )
        links = stored(small, "links")
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", "node"))
