"""Similarity join of documents by the Jaccard index of their word shingles.

The join is exact and never lists the pairs of a large group of copies.

1. Documents with equal shingle sets count as one set.
2. Two sets that reach the threshold share one of their first shingles in any
   fixed order of shingles. The order puts those that many documents share
   last. It affects the speed only, so counts over parts of the table will do.
3. Sets that share such first shingles are partitioned into groups of similar
   sets, bounded in size. A token-group matrix keeps the union of each group's
   first shingles.
4. Two groups meet only if the overlap of their unions allows a link. They do so
   as sketches first, of a few bits per shingle, which bound the overlap of two
   sets from above. Only sets that may have a link there are sent whole.
5. There each set is held against the other group's union before it meets its
   members, as bit vectors. What leaves a pair of groups is a spanning forest
   of its links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm import texts
from feedwatch.llm.tables import components, stored

#: Shingles that the order puts last, at most: 16 MB with their ranks.
COMMON_SHINGLES = 1 << 20
#: Shingles of the sets of one group, about.
GROUP_SHINGLES = 1 << 16
#: Shingles of one block of the exchange by shingle, about.
BLOCK_SHINGLES = 1 << 20


def _key(shingles: np.ndarray) -> int:
    """Identity of a shingle set."""
    total = texts.mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(shingles))
    return int(texts.mix(np.atleast_1d(total)).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> bytes:
    """A bit for each shingle, by its last bits: two to four times as many bits as shingles, at least 64."""
    bits = np.zeros(max(64, 1 << int(2 * len(shingles) - 1).bit_length()), bool)
    bits[shingles & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, identity and sketch of each document's set; shingles that three documents of a batch share."""
    for batch in texts.in_parts(batches, most=1 << 24):
        sizes, keys, sketches, seen, found = [], [], [], set(), []
        for shingles in texts.shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            keys.append(_key(shingles) if len(shingles) else None)
            sketches.append(_sketch(shingles) if len(shingles) else None)
            if keys[-1] not in seen and len(shingles):
                seen.add(keys[-1])
                found.append(shingles)
        common, times = np.unique(np.concatenate([*found, np.empty(0, np.uint64)]), return_counts=True)
        common, times = common[times >= 3].view(np.int64), times[times >= 3]
        names, none = ["doc_id", "n", "key", "sketch", "shingle", "times"], pa.nulls(len(common), pa.int64())
        about = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary())]
        yield pa.RecordBatch.from_arrays([*about, *[pa.nulls(len(sizes), pa.int64())] * 2], names)
        shared = [pa.nulls(len(common), pa.binary()), pa.array(common, pa.int64()), pa.array(times, pa.int64())]
        yield pa.RecordBatch.from_arrays([none, none, none, *shared], names)


class _Order:
    """The order of shingles: rare ones by hash, then the common ones from rare to frequent."""

    def __init__(self, common: np.ndarray, times: np.ndarray) -> None:
        by_value = np.argsort(common)
        self.common, self.rank = common[by_value], np.argsort(np.argsort(times, kind="stable"))[by_value].astype(np.uint64)
        self.hint = np.zeros(1 << 22, bool)
        self.hint[common & np.uint64(len(self.hint) - 1)] = True

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        places = shingles >> np.uint64(1)
        maybe = np.flatnonzero(self.hint[shingles & np.uint64(len(self.hint) - 1)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.common, shingles[maybe]), len(self.common) - 1)
            hit = self.common[at] == shingles[maybe]
            places[maybe[hit]] = self.rank[at[hit]] | np.uint64(1 << 63)
        return places


def _first_places(places: np.ndarray, percent: int) -> np.ndarray:
    n = len(places)
    return np.sort(places)[: n + (-percent * n // 100) + 1]


def _by_place(order, blocks: int, percent: int):
    """Deal the first shingles of all sets out to blocks, packed.

    Within its block a shingle is known by 32 bits; two that share them cost a
    needless comparison at most. Of a shingle that several sets of a batch share,
    one row goes to its block, marked. The others are known to share it; they stay
    in a block of the task, so no shingle weighs on its block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_order, task = order.value, TaskContext.get().partitionId()
        for batch in texts.in_parts(batches, most=1 << 24):
            seen, first = {}, []
            for shingles in texts.shingle_sets(batch.column("text")):
                if len(shingles) and (key := _key(shingles)) not in seen:
                    seen[key] = len(first)
                    first.append(_first_places(own_order(shingles), percent))
            if not first:
                continue
            place = texts.mix(np.concatenate(first))
            key = np.repeat(np.array(list(seen)), [len(x) for x in first])
            by = np.argsort(place)
            place, key = place[by], key[by]
            new = np.concatenate(([True], place[1:] != place[:-1]))
            shared = ~new | np.append(~new[1:], False)
            home = (place % np.uint64(blocks)).astype(np.int64)
            block = np.where(new, home, blocks + task)
            by = np.argsort(block, kind="stable")
            block = block[by]
            columns = [(place >> np.uint64(32)).astype(np.uint32)[by], key[by], home[by].astype(np.int32), shared[by]]
            cuts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
            ends = np.append(cuts[1:], len(block))
            packed = [pa.array([x[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()) for x in columns]
            yield pa.RecordBatch.from_arrays([pa.array(block[cuts]), *packed], ["block", "place", "key", "home", "shared"])

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First shingles that two different sets have, with the sets of this block that have them."""

    def opened(parts: list[dict]) -> pa.RecordBatch:
        kinds = {"place": np.uint32, "key": np.int64, "home": np.int32, "shared": bool}
        place, key, home, shared = (np.concatenate([np.frombuffer(p[c], kind) for p in parts]) for c, kind in kinds.items())
        place = home.astype(np.int64) << 32 | place
        by = np.lexsort((key, place))
        place, key, shared = place[by], key[by], shared[by]
        start = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        many = np.minimum.reduceat(key, start) < np.maximum.reduceat(key, start)
        many |= np.logical_or.reduceat(shared, start)
        keep = np.repeat(many, np.diff(np.append(start, len(place))))
        keep[1:] &= (place[1:] != place[:-1]) | (key[1:] != key[:-1])
        return pa.RecordBatch.from_arrays([pa.array(place[keep]), pa.array(key[keep])], ["place", "key"])

    rows = (row for batch in batches for row in batch.to_pylist())  # they come sorted by block
    for _, parts in groupby(rows, key=itemgetter("block")):
        yield opened(list(parts))


#: Bits of the filter for the documents whose sets are compared.
FILTER_BITS = 1 << 26


def _filter(ids: DataFrame) -> np.ndarray:
    """A bit for the hash of every id; its size is fixed, and a full one lets all pass."""
    bit = F.pmod("id", F.lit(FILTER_BITS))
    words = ids.select(F.shiftright(bit, 5).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(id, 32) as int))").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 32, np.uint32)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out


def _sets(wanted):
    """The sets of the documents that the filter lets pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.asarray(batch.column("id")) % FILTER_BITS
            passed = batch.filter(pa.array((wanted.value[at >> 5] >> (at & 31).astype(np.uint32) & 1).astype(bool)))
            for part in texts.in_parts([passed]):
                found = [(_key(s), s.tobytes()) for s in texts.shingle_sets(part.column("text")) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())], ["key", "shingles"])

    return run


def linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set of one group the members of the other that reach the threshold with it."""
    both = np.intersect1d(np.unique(np.concatenate(left)), np.unique(np.concatenate(right)), assume_unique=True)
    if not len(both):
        return

    def bits(sets: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(sets), -(-len(both) // 64) * 64), bool)
        for i, s in enumerate(sets):
            at = np.minimum(np.searchsorted(both, s), len(both) - 1)
            out[i, at[both[at] == s]] = True
        return np.packbits(out, axis=1).view(np.uint64)

    queries, members = bits(left), bits(right)
    sizes = np.array([len(s) for s in right])
    in_union = np.bitwise_count(queries).sum(1, dtype=np.int64)
    for i in np.flatnonzero(100 * in_union >= percent * np.array([len(s) for s in left])):
        overlap = np.bitwise_count(queries[i] & members).sum(1, dtype=np.int64)
        hits = np.flatnonzero(100 * overlap >= percent * (len(left[i]) + sizes - overlap))
        if len(hits):
            yield int(i), hits


def may_link(sketches: list[bytes], sizes: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may reach the threshold with another one of the other side, by their sketches.

    A bit that only one of two sets has stands for at least one shingle that the other lacks.
    """
    words, out = min(map(len, sketches)) // 8, np.zeros(len(sketches), bool)
    # The last bits of a shingle are its place in a smaller sketch, so a larger one folds into it.
    bits = np.array([np.bitwise_or.reduce(np.frombuffer(s, np.uint64).reshape(-1, words), axis=0) for s in sketches])
    members, n = bits[right], sizes[right]
    for i in left:
        own = np.bitwise_count(bits[i] & ~members).sum(1, dtype=np.int64)
        others = np.bitwise_count(members & ~bits[i]).sum(1, dtype=np.int64)
        overlap = np.minimum(sizes[i] - own, n - others)
        hits = right[(100 * overlap >= percent * (sizes[i] + n - overlap)) & (right != i)]
        out[hits] = True
        out[i] |= len(hits) > 0
    return out


def _near(percent: int):
    """The sets of each pair of groups that may have a link there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())  # they come sorted by pair of groups
        for (g, h), met in groupby(rows, key=itemgetter("g", "h")):
            met = list(met)
            second = np.array([r["second"] for r in met])
            left, right = np.flatnonzero(~second), np.flatnonzero(second if g != h else ~second)
            kept = may_link([r["sketch"] for r in met], np.array([r["n"] for r in met]), left, right, percent)
            keys = np.array([r["key"] for r in met])[kept]
            ends = [pa.array(np.full(len(keys), x, np.int64)) for x in (g, h)]
            yield pa.RecordBatch.from_arrays([*ends, pa.array(keys), pa.array(second[kept])], ["g", "h", "key", "second"])

    return run


def _pair(keys: list[int | None], roots: list[int | None]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(roots, pa.int64())], ["a", "b"])


def _forest(rows: list[dict], percent: int) -> pa.RecordBatch:
    """The links between two groups, or within one, as each set's link to one of its component."""
    keys = np.array([r["key"] for r in rows])
    sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
    left = [i for i, r in enumerate(rows) if not r["second"]]
    right = np.array([i for i, r in enumerate(rows) if r["second"]] or left)
    label = np.arange(len(rows))
    for i, hits in linked([sets[i] for i in left], [sets[i] for i in right], percent):
        joined = np.unique(np.append(label[right[hits]], label[left[i]]))
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]
    moved = np.flatnonzero(label != np.arange(len(rows)))
    return _pair(keys[moved].tolist(), keys[label[moved]].tolist())


def _open(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())  # they come sorted by pair of groups
        for _, opened in groupby(rows, key=itemgetter("g", "h")):
            yield _forest(list(opened), percent)

    return run


def _group_pairs(first: DataFrame, classes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Groups of similar sets (``group``, ``key``) and the pairs of groups that may hold a link (``g``, ``h``)."""
    hubs = first.groupBy("place").agg(F.min("key").alias("hub"))
    labels = first.join(hubs, "place").groupBy("key").agg(F.min("hub").alias("hub")).join(classes.select("key", "n"), "key")
    labels = labels.withColumn("band", F.floor(F.log("n") / F.log(F.lit(1.05))))
    parts = labels.groupBy("hub", "band").agg(F.ceil(F.sum(F.col("n") + 64) / GROUP_SHINGLES).alias("parts"))
    members = labels.join(parts, ["hub", "band"]).select(
        F.xxhash64("hub", "band", F.pmod(F.xxhash64("key"), "parts")).alias("group"), "key", "n"
    )
    members = stored(members, "groups")
    about = members.groupBy("group").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.count("*").alias("members"))
    matrix = stored(first.join(members.select("key", "group"), "key").select("place", "group").distinct(), "matrix")
    g, h = matrix.withColumnRenamed("group", "g"), matrix.withColumnRenamed("group", "h")
    overlap = g.join(h, "place").filter("g < h").groupBy("g", "h").agg(F.count("*").alias("overlap"))
    ends = [about.select(*(F.col(c).alias(("" if c == "group" else x) + (x if c == "group" else c)) for c in ("group", "low", "high"))) for x in "gh"]
    rest = F.ceil(F.greatest("ghigh", "hhigh") * percent / 100) - 1  # shingles after the first ones
    pairs = (
        overlap.join(ends[0], "g")
        .join(ends[1], "h")
        .filter((F.col("ghigh") * 100 >= F.col("hlow") * percent) & (F.col("hhigh") * 100 >= F.col("glow") * percent))
        .filter(F.col("overlap") + rest >= F.ceil((F.col("glow") + F.col("hlow")) * percent / (100 + percent)))
        .select("g", "h")
    )
    return members, pairs.union(about.filter("members > 1").select("group", "group"))


def similar_documents(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Link documents whose 5-word shingle sets have a Jaccard index of ``percent`` / 100 or more.

    ``documents`` has ``doc_id`` (long) and ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links reach. Texts of fewer
    than five words have one shingle, their whole sequence. Null and blank texts
    have none and stay alone. Repeated rows link with one another. A null
    ``doc_id`` takes part and is named after the others of its component.
    """
    spark = documents.sparkSession
    texts_only = documents.select("doc_id", "text")
    described = stored(texts_only.mapInArrow(_describe, "doc_id long, n long, key long, sketch binary, shingle long, times long"), "sets")
    sketched = described.filter("shingle is null").select("doc_id", "n", "key", "sketch")
    docs = sketched.drop("sketch")
    common = described.filter("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
    common = common.orderBy(F.desc("times"), "shingle").limit(COMMON_SHINGLES).toPandas()
    order = spark.sparkContext.broadcast(_Order(common["shingle"].to_numpy(np.int64).view(np.uint64), common["times"].to_numpy(np.int64)))

    total = docs.agg(F.sum("n")).first()[0] or 0
    blocks = max(1, total * (100 - percent) // 100 // BLOCK_SHINGLES)
    first = stored(
        texts_only.mapInArrow(_by_place(order, blocks, percent), "block long, place binary, key binary, home binary, shared binary")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_shared, "place long, key long"),
        "first",
    )
    classes = stored(docs.filter("key is not null").groupBy("key").agg(F.min("doc_id").alias("least"), F.min("n").alias("n")), "classes")
    members, pairs = _group_pairs(first, classes, percent)
    pairs = stored(pairs, "pairs")

    left = pairs.join(members, F.col("g") == F.col("group")).select("g", "h", "key", F.lit(False).alias("second"))
    right = pairs.filter("g <> h").join(members, F.col("h") == F.col("group")).select("g", "h", "key", F.lit(True).alias("second"))
    sketches = sketched.join(left.union(right).select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.min("n").alias("n"), F.first("sketch").alias("sketch"))
    met = left.union(right).join(sketches, "key").repartition("g", "h").sortWithinPartitions("g", "h")
    sides = stored(met.select("g", "h", "key", "second", "n", "sketch").mapInArrow(_near(percent), "g long, h long, key long, second boolean"), "sides")
    doc_hash = F.xxhash64(F.coalesce("doc_id", F.lit(0)))
    wanted = _filter(sides.select("key").distinct().join(classes, "key").select(F.xxhash64(F.coalesce("least", F.lit(0))).alias("id")))
    sets = documents.select(doc_hash.alias("id"), "text").mapInArrow(_sets(spark.sparkContext.broadcast(wanted)), "key long, shingles binary")
    sets = sets.groupBy("key").agg(F.first("shingles").alias("shingles"))
    opened = sides.join(sets, "key").repartition("g", "h").sortWithinPartitions("g", "h")
    links = opened.select("g", "h", "key", "second", "shingles").mapInArrow(_open(percent), "a long, b long")

    found = components(links).join(classes, F.col("node") == F.col("key")).select("key", "component", "least")
    smallest = found.groupBy("component").agg(F.min("least").alias("component_id"))
    named = found.join(smallest, "component").select("key", "component_id")
    named = classes.join(named, "key", "left").select("key", F.coalesce("component_id", "least").alias("component_id"))
    return docs.join(named, "key", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
