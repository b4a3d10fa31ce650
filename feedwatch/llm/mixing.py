"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words from its weight. A document's
expected number of copies is its source's target over its source's size. The
whole part is certain. For the rest, every document draws a random number
``u`` and is ranked by its odds ``u / (1 - u)`` over the odds of its inclusion;
the first documents in that order are taken until the source's words are spent.
Within a source, longer documents are likelier to be included than short ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.llm.tables import stored
from feedwatch.llm.texts import word_count

#: Ranks are first summed in so many slices of the unit interval per source.
SLICES = 4096


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Words to take from each source.

    The sources in order of code points, null last, get the weights in turn and
    share ``share`` times all words. A target above ``most`` times the source's
    size is cut to that, and the excess is shared again by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = dict(zip(order, cycle(weights)))
    left, total, targets = set(order), share * sum(sizes.values()), {}
    while left:
        each = total / sum(weight[s] for s in left)
        over = {s for s in left if weight[s] * each > most * sizes[s]}
        for s in over or left:
            targets[s] = most * sizes[s] if over else weight[s] * each
        if not over:
            break
        total -= sum(targets[s] for s in over)
        left -= over
    return targets


def _uniform(*columns: Column | str) -> Column:
    """A number between 0 and 1, both excluded, that depends on the values only."""
    return (F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) + 0.5) / (1 << 52)


def mixed(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0, preference: Column | None = None) -> DataFrame:
    """Decide how many copies of each document a mix of the sources takes.

    ``documents`` has ``doc_id``, ``text`` and ``source``. Returns ``doc_id``,
    ``size`` (words), ``source``, ``source_size``, ``target``, ``copies`` and
    ``text_hash``, one row per input row. The weights, the share of all words and
    the greatest multiple ``most`` of a source are those of ``source_targets``.
    ``preference``, a positive number per document, multiplies the odds of its
    inclusion; by default it is the logarithm of its words and one more. Equal input gives an equal mix. Of rows that repeat one ``doc_id``
    and text, any may be the one taken. Documents without words get the certain
    copies only. Sources are held in memory as a list of names and sizes.
    """
    rows = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"),
        (F.log1p(word_count(F.col("text"))) if preference is None else preference).cast("double").alias("preference"),
    )
    rows = stored(rows, "sizes")
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, share, most)
    about = documents.sparkSession.createDataFrame(
        [(s, sizes[s], float(t), int(t / sizes[s]) if sizes[s] else 0) for s, t in targets.items()],
        "of string, source_size long, target double, certain int",
    )
    rows = rows.join(about, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rest = F.col("target") - F.col("certain") * F.col("source_size")
    chance = rest / F.col("source_size")
    u = _uniform(F.lit(seed), "doc_id", "text_hash")
    rank = (u / (1 - u)) / (chance / (1 - chance) * F.col("preference"))
    ranked = rows.withColumn("rest", rest).withColumn("rank", F.when((F.col("rest") > 0) & (F.col("size") > 0), rank))
    ranked = ranked.withColumn("slice", F.floor(F.col("rank") / (1 + F.col("rank")) * SLICES))

    slices = ranked.filter("slice is not null").groupBy("source", "slice").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("of"), F.col("slice").alias("part"), "words", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier"))
    ranked = ranked.join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")), "left")

    # Only the slice in which a source's words run out needs its documents in order.
    cut = (F.col("earlier") < F.col("rest")) & (F.col("earlier") + F.col("words") > F.col("rest"))
    whole = ranked.filter(~F.coalesce(cut, F.lit(False))).withColumn("more", F.coalesce(F.col("earlier") + F.col("words") <= F.col("rest"), F.lit(False)))
    order = Window.partitionBy("source").orderBy("rank", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    spent = F.col("earlier") + F.coalesce(F.sum("size").over(order), F.lit(0))
    part = ranked.filter(cut).withColumn("more", spent + F.col("size") / 2 <= F.col("rest"))
    return whole.unionByName(part).select(
        "doc_id", "size", "source", "source_size", "target", (F.col("certain") + F.col("more").cast("int")).alias("copies"), "text_hash"
    )
