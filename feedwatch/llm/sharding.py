"""Sharding by vector bin packing.

Rows with equal texts form a group. Small groups are gathered into bundles, a
large one is a bundle of its own, and only one that no shard can hold is split. Each bundle is a vector of bytes, tokens and rows. The largest
come first, and each goes to the shard where the dot product of the bundle and
what the shard still holds free is highest. The number of bundles depends on
the number of shards, not on the data, so the packing itself stays small.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.llm.tables import stored
from feedwatch.llm.texts import word_count

#: Bundles of small groups per shard.
BUNDLES = 128
#: A group of more than this part of a shard's fair share is a bundle of its own, or several of this size if it exceeds the share.
LARGE = 1 / 64


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, a vector of what it needs of every resource.

    All shards offer the same: a fair share of the sum. A shard that would
    overflow in a resource is taken only if all would.
    """
    need = items / np.maximum(items.sum(0) / shards, 1)
    free = np.ones((shards, items.shape[1]))
    out = np.empty(len(items), np.int64)
    for i in np.argsort(-need.max(1), kind="stable"):
        fits = (free >= need[i]).all(1)
        fit = free @ need[i]
        out[i] = np.argmax(np.where(fits, fit, -np.inf)) if fits.any() else np.argmax(fit)
        free[out[i]] -= need[i]
    return out


def sharded(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Place every row into a shard so that shards hold nearly equal bytes, tokens and rows.

    Returns the rows of ``documents`` with ``size`` (UTF-8 bytes of the text and
    16 for the row), ``shard`` and ``slot``, the row's place in its shard,
    gapless from 0; columns of these names are replaced. Null texts have no
    bytes. Equal texts share a shard unless their group is larger than a shard's
    fair share. Of repeated rows, which gets which slot is open. An empty table
    gives no rows.
    """
    kept = [c for c in documents.columns if c.lower() not in ("size", "shard", "slot")]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    key = F.xxhash64("text")
    rows = stored(documents.select("doc_id", key.alias("key"), size.alias("size"), word_count(F.col("text")).alias("tokens")), "sizes")
    total = rows.agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")).first()
    share = F.greatest(*(F.col(c) / max(1, total[c] or 0) for c in ("size", "tokens", "rows"))) * shards
    groups = rows.groupBy("key").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    # Each row here stands for LARGE of a shard in one of three resources: at most 3 * shards / LARGE rows.
    large = groups.filter(share > LARGE).select("key", F.when(share > 1, F.ceil(share / LARGE)).otherwise(1).cast("int").alias("parts"))
    large = documents.sparkSession.createDataFrame([tuple(r) for r in large.collect()], "large long, parts int")

    def bundled(df: DataFrame) -> DataFrame:
        small = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(shards * BUNDLES))
        split = F.xxhash64("key", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
        return df.join(F.broadcast(large), F.col("key") == F.col("large"), "left").withColumn("bundle", F.when(F.col("parts").isNull(), small).otherwise(split)).drop("large", "parts")

    bundles = bundled(rows).groupBy("bundle").agg(F.sum("size"), F.sum("tokens"), F.count("*")).orderBy("bundle").collect()
    items = np.array([tuple(b)[1:] for b in bundles], float).reshape(-1, 3)
    homes = pack(items, shards)
    start, plan = np.zeros(shards, np.int64), []
    for bundle, home in zip(bundles, homes.tolist()):
        plan.append((bundle[0], home, int(start[home])))
        start[home] += bundle[3]
    plan = documents.sparkSession.createDataFrame(plan, "bundle long, shard int, start long")
    own = [F.col(c).alias(f"column {i}") for i, c in enumerate(kept)]  # so that no name clashes with those used here
    placed = bundled(documents.select(*own, "doc_id", size.alias("size"), key.alias("key"))).join(F.broadcast(plan), "bundle")
    within = F.row_number().over(Window.partitionBy("bundle").orderBy("key", "doc_id"))
    back = [F.col(f"column {i}").alias(c) for i, c in enumerate(kept)]
    return placed.select(*back, "size", "shard", (F.col("start") + within - 1).alias("slot"))
