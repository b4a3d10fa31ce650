"""Ranked search for many queries at once, with shared parts evaluated once.

The queries are sets of terms, and many share some. Terms that often stand side
by side are joined into nodes, nodes into larger nodes, until no two nodes
occur together in two queries. For each document every node gets the sum of its
terms' contributions once, and all queries that hold the node add that sum.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.ranking import Best, ids_of, ranked
from feedwatch.llm.tables import stored
from feedwatch.llm.texts import in_parts

#: A term is a run of ASCII letters, digits and any characters beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: UTF-8 bytes of terms, with A-Z lower-cased; all other bytes as a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Bytes of a long text that are split into terms at a time.
PART = 1 << 20
#: Characters of the queries that tasks hold at a time. More queries take more passes over the documents.
BLOCK_CHARS = 1 << 21
#: Sums that a task holds at a time, for some documents and all nodes.
SUMS = 1 << 22


def terms_of(text: str | None) -> set[str]:
    return {re.sub("[A-Z]+", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")}


def shared_sums(queries: list[list[int]], leaves: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Nodes that stand for two others each, and the queries with these nodes put in.

    Nodes below ``leaves`` are terms. Node ``leaves + i`` is the sum of the i-th
    pair, whose nodes come before it. Each round joins all pairs of neighbours
    found in two or more queries.
    """
    often = Counter(term for query in queries for term in query)
    queries = [sorted(query, key=lambda term: (-often[term], term)) for query in queries]
    sums: dict[tuple[int, int], int] = {}
    while True:
        pairs = Counter(pair for query in queries for pair in zip(query, query[1:]))
        joined = False
        for query in queries:
            i = 0
            while i + 1 < len(query):
                if pairs[pair := (query[i], query[i + 1])] > 1:
                    query[i : i + 2] = [sums.setdefault(pair, leaves + len(sums))]
                    joined = True
                i += 1
        if not joined:
            return list(sums), queries


@dataclass(frozen=True)
class Plan:
    """What is the same for all documents: term weights, the corpus's size, and how sums are shared."""

    items: pa.Array
    weights: np.ndarray
    documents: int
    terms: int
    sums: list[tuple[int, int]]
    queries: list[list[int]]

    def contributions(self, owner: np.ndarray, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What each occurring term adds to the score of its document."""
        middle = 50 + 50 * length * self.documents // max(1, self.terms)
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * middle[owner]))

    def scores(self, owner: np.ndarray, term: np.ndarray, added: np.ndarray, count: int) -> np.ndarray:
        """Score of each item (row) for each of ``count`` documents."""
        node = np.zeros((len(self.weights) + len(self.sums), count), np.int64)
        node[term, owner] = added
        for i, (a, b) in enumerate(self.sums, len(self.weights)):
            np.add(node[a], node[b], out=node[i])
        out = np.zeros((len(self.queries), count), np.int64)
        for row, query in zip(out, self.queries):
            for part in query:
                row += node[part]
        return out


def _term_counts(text: bytes, vocabulary: dict[bytes, int]) -> tuple[int, Counter]:
    """Number of terms of a text, and how often it has each of the vocabulary."""
    text, n, found, start = text.translate(_PLAIN), 0, Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + PART)
        end = len(text) if end < 0 else end
        terms = text[start:end].split()
        n += len(terms)
        found.update(filter(vocabulary.__contains__, terms))
        start = end
    return n, found


def _counted(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """For each document its length in terms, and the terms of the vocabulary it holds with their counts."""
    number = {term.encode(): i for i, term in enumerate(vocabulary)}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found = [_term_counts(t or b"", number) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([n for n, _ in found], pa.int64()),
                    pa.array([[number[t] for t in c] for _, c in found], pa.list_(pa.int32())),
                    pa.array([list(c.values()) for _, c in found], pa.list_(pa.int64())),
                ],
                ["doc_id", "length", "terms", "times"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(rows.mapInArrow(count, "doc_id long, length long, terms array<int>, times array<long>"), "terms")


def _holders(counted: DataFrame, terms: int) -> np.ndarray:
    """For each term the number of documents that hold it."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    out = np.zeros(terms, np.int64)
    for row in counted.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out


def _search(plan: Plan, k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(np.ones(len(plan.queries), np.int64), k)
        most = max(1, SUMS // (1 + len(plan.weights) + len(plan.sums) + len(plan.queries)))
        for whole in batches:
            for start in range(0, len(whole), most):
                batch = whole.slice(start, most)
                terms, times = batch.column("terms"), batch.column("times")
                owner = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy())
                term = terms.flatten().to_numpy()
                added = plan.contributions(owner, term, times.flatten().to_numpy(), batch.column("length").to_numpy())
                scores = plan.scores(owner, term, added, len(batch))
                query, row = np.nonzero(scores >= best.least[:, None])
                best.add(query, scores[query, row], ids_of(batch.column("doc_id"))[row])
        yield best.batch(plan.items, ["item_id", "doc_id", "score"])

    return run


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, set[str]]]]:
    """The items' terms in blocks that fit into every task."""
    block, size = [], 0
    for row in items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_set("text")).alias("text")).toLocalIterator():
        if size and size + len(row["text"]) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row["item_id"], terms_of(row["text"])))
        size += len(row["text"])
    yield block


def best_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. An item's score sums what its terms add, each once. A term adds its
    weight times its saturated count in the document, lowered for long ones; its
    weight falls with the number of documents that hold it. Only scores above 0
    count, and equal ones are ranked by ``doc_id``. Null and texts without terms
    match nothing. Rows that repeat an ``item_id`` are one item with the terms of
    all of them. Each row of the documents is ranked on its own. Without
    documents or items there are no rows. A term of a text is held in memory
    whole, as is the text.
    """
    found = []
    for block in _blocks(items):
        vocabulary = sorted(set().union(*(terms for _, terms in block)))
        number = {term: i for i, term in enumerate(vocabulary)}
        counted = _counted(documents, vocabulary)
        total = counted.agg(F.count_if(F.col("length") > 0).alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
        n = total["documents"]
        weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in _holders(counted, len(vocabulary))]
        sums, queries = shared_sums([[number[t] for t in terms] for _, terms in block], len(vocabulary))
        plan = Plan(pa.array([i for i, _ in block], pa.int64()), np.array(weights, np.int64), n, total["terms"], sums, queries)
        found.append(stored(counted.mapInArrow(_search(plan, k), "item_id long, doc_id long, score long"), "ranked"))
    return ranked(reduce(DataFrame.union, found), "item_id", "doc_id", k)
