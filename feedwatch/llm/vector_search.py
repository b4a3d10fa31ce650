"""Exact search for the vectors with the highest inner product, with a table of pivots.

The distances from every vector to some pivots are stored once. By the triangle
inequality they bound the distance between a query and a vector from below, and
so their inner product from above. Vectors lie in the table by their nearest
pivot, so the bounds often rule out many at a time. The rest are evaluated in
the order of their bounds until none can reach the best found so far.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.ranking import Best, ranked
from feedwatch.llm.tables import stored

#: Pivots, and the vectors from which they are chosen.
PIVOTS, SAMPLE = 32, 1024
#: Queries that tasks hold at a time. More queries take more passes over the table.
QUERIES = 1 << 14
#: Vectors whose bounds are found at a time, and queries at a time.
TILE, GROUP = 2048, 256
#: Distances may be off by this share of the vectors' lengths.
ROUNDING = 1e-6


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, with zeros up to ``width``."""
    out, n = np.zeros((len(column), width)), column.value_lengths().to_numpy()
    out[np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)] = column.flatten().to_numpy()
    return out


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance from each vector to each pivot."""
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def far_apart(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the vectors, each the farthest from those before it."""
    chosen, nearest = [0], distances(vectors, vectors[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


def whole_numbers(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``embedding`` with each component x as floor(scale * x).

    Rows without ``vec_id`` or a vector, and vectors with a null, infinite or NaN
    component are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.filter("vec_id is not null").filter(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("embedding"))


@dataclass(frozen=True)
class Block:
    """Queries, their distances to the pivots, and the score each surely reaches ``k`` times."""

    ids: np.ndarray
    vectors: np.ndarray
    to_pivots: np.ndarray
    least: np.ndarray


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact as long as they fit 64 bits."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if most < 1 << 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _search(block: Block, k: int):
    width = block.vectors.shape[1]
    squares = (block.vectors**2).sum(1)

    def upper(group: np.ndarray, size: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Greatest product of each query with a vector of at most that square whose distances lie between ``low`` and ``high``."""
        apart = np.zeros((len(group), len(size)))
        for near, a, b in zip(block.to_pivots[group].T, low.T, high.T):
            np.maximum(apart, near[:, None] - b, out=apart)
            np.maximum(apart, a - near[:, None], out=apart)
        room = squares[group][:, None] + size
        apart = np.maximum(apart - ROUNDING * np.sqrt(room), 0)
        return (room * (1 + 1e-12) - apart**2) / 2 + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(block.least, k)
        for whole in batches:
            for start in range(0, len(whole), TILE):
                batch = whole.slice(start, TILE)
                ids, vectors = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"), width)
                near = batch.column("to_pivots").flatten().to_numpy().reshape(len(ids), -1)
                size = (vectors**2).sum(1)
                everyone = np.arange(len(block.ids))
                open_ = everyone[upper(everyone, size.max(keepdims=True), near.min(0, keepdims=True), near.max(0, keepdims=True))[:, 0] >= best.least]
                for group in np.split(open_, range(GROUP, len(open_), GROUP)):
                    bound = upper(group, size, near, near)
                    order = np.argsort(-bound.max(0, initial=0))
                    for part in np.split(order, range(GROUP, len(order), GROUP)):
                        hopeful = (bound[:, part] >= best.least[group][:, None]).any(1)
                        if hopeful.any():
                            asked = group[hopeful]
                            scores = products(block.vectors[asked], vectors[part])
                            query, row = np.nonzero((scores >= best.least[asked][:, None]) & (block.ids[asked][:, None] != ids[part]))
                            best.add(asked[query], scores[query, row], ids[part][row])
        yield best.batch(pa.array(block.ids), ["query_id", "vec_id", "score"])

    return run


def _blocks(queries: DataFrame, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows = []
    for row in queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).toLocalIterator():
        rows.append(row)
        if len(rows) == QUERIES:
            yield np.array([r[0] for r in rows]), _matrix(pa.array([r[1] for r in rows], pa.list_(pa.int64())), width)
            rows = []
    if rows:
        yield np.array([r[0] for r in rows]), _matrix(pa.array([r[1] for r in rows], pa.list_(pa.int64())), width)


def pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The vectors with their distances to the pivots, stored in the order of their nearest pivot."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = distances(_matrix(batch.column("embedding"), pivots.shape[1]), pivots)
            to_pivots = pa.ListArray.from_arrays(pa.array(np.arange(len(near) + 1) * len(pivots), pa.int32()), pa.array(near.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, to_pivots, pa.array(near.argmin(1))], [*batch.schema.names, "to_pivots", "cell"])

    rows = vectors.mapInArrow(measure, "vec_id long, embedding array<long>, to_pivots array<double>, cell long")
    return stored(rows.repartitionByRange("cell", "vec_id").sortWithinPartitions("cell", "vec_id"), "pivot-table")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``embedding`` as ``whole_numbers`` returns
    them. A query doesn't find rows with its own ``vec_id``. Equal scores are
    ranked by ``vec_id``. Each row of a repeated vector is ranked on its own; of
    several queries with one id, the one with the smallest vector counts. A shorter
    vector counts as one with zeros at its end. Products must fit 64 bits.
    Without vectors or queries there are no rows.
    """
    vectors = stored(vectors.select("vec_id", "embedding"), "vectors")
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    drawn, seen = _matrix(pa.array([r["embedding"] for r in sample], pa.list_(pa.int64())), width), np.array([r["vec_id"] for r in sample])
    pivots = far_apart(drawn, PIVOTS)
    table = pivot_table(vectors, pivots)
    found = []
    for ids, asked in _blocks(queries, width):
        scores = np.where(ids[:, None] == seen, np.iinfo(np.int64).min, products(asked, drawn))
        least = np.sort(scores, axis=1)[:, -k] if len(sample) >= k else np.full(len(ids), np.iinfo(np.int64).min)
        block = Block(ids, asked, distances(asked, pivots), least)
        found.append(stored(table.mapInArrow(_search(block, k), "query_id long, vec_id long, score long"), "nearest"))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return ranked(reduce(DataFrame.union, found), "query_id", "vec_id", k)
