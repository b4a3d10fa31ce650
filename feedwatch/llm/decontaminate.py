"""Finding benchmark items in documents, small edits included.

An item may differ from a passage by a number of edits that grows with its
length. It is cut into one piece more than that, so every such passage holds at
least one piece unchanged. Documents are searched for all pieces at once; around
each hit, Myers' bit-parallel algorithm finds the edit distance. Short items are
searched whole and unchanged, and only between word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.tables import stored

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 12
#: Items shorter than this must occur unchanged.
LEAST_CHARS = 32
#: The place of a piece that is a whole short item.
WHOLE = -1
#: Characters of the items that tasks hold at a time. More items take more passes over the documents.
BLOCK_CHARS = 1 << 21


def plain(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def pieces(item: str) -> list[tuple[int, str]]:
    """Start and text of the pieces of an item, one more than its edits; a short one stays whole."""
    if len(item) < LEAST_CHARS:
        return [(WHOLE, item)]
    count = len(item) // CHARS_PER_EDIT + 1
    cuts = [k * len(item) // count for k in range(count + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def least_distance(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``text``."""
    last, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    where: dict[str, int] = {}
    for k, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << k
    up, down, now, best = full, 0, len(item), len(item)
    for c in text:
        equal = where.get(c, 0)
        keep = equal | down
        across = (((equal & up) + up) ^ up) | equal
        right, left = down | ~(across | up) & full, up & across
        now += bool(right & last) - bool(left & last)
        best = min(best, now)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(keep | right) & full, right & keep
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word goes on across either end of a part of ``text``."""
    return not (start and text[start - 1 : start + 1].isalnum()) and not (end < len(text) and text[end - 1 : end + 1].isalnum())


def _grams(text: str) -> list[str]:
    return [text[i : i + 4] for i in range(len(text) - 3)]


def _search(items: list[tuple[int, str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, owners = ahocorasick.Automaton(), {}
        for number, (_, item) in enumerate(items):
            for start, piece in pieces(item):
                owners.setdefault(piece, []).append((number, start))
        # An edit destroys four of an item's runs of four characters at most. Most chance hits lack more.
        grams = [_grams(item) for _, item in items]
        for piece, found in owners.items():
            finder.add_word(piece, (len(piece), found))
        finder.make_automaton()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text, best, seen = plain(text), {}, {}
                for end, (length, found) in finder.iter(text):
                    for number, start in found:
                        if start == WHOLE:
                            if stands_alone(text, end + 1 - length, end + 1):
                                best[number] = 0
                            continue
                        item = items[number][1]
                        edits = len(item) // CHARS_PER_EDIT
                        at = end + 1 - length - start
                        if best.get(number) == 0 or seen.get(number) == at:
                            continue
                        seen[number] = at
                        part = text[max(0, at - edits) : at + len(item) + edits]
                        there = set(_grams(part))
                        if sum(g in there for g in grams[number]) < len(grams[number]) - 4 * edits:
                            continue
                        distance = 0 if item in part else least_distance(item, part)
                        if distance <= edits:
                            best[number] = min(distance, best.get(number, distance))
                out += [(doc_id, items[number][0], distance) for number, distance in best.items()]
            doc_ids, item_ids, distances = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(item_ids, pa.int64()), pa.array(distances, pa.int64())], ["doc_id", "item_id", "distance"]
            )

    return run


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks that fit into every task."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        item = plain(row["text"])
        if not item:
            continue
        block.append((row["item_id"], item))
        size += len(item)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id``, ``item_id`` and ``distance``, the edits of the closest passage.

    Case and white space do not count as edits. Items of less than ``LEAST_CHARS``
    characters are found without edits only, as whole words. Null and empty texts
    match nothing, and without items or documents there are no rows. Repeated rows
    of either table count once. Each text is held in memory whole.
    """
    documents = documents.select("doc_id", "text")
    schema = "doc_id long, item_id long, distance long"
    found = [stored(documents.mapInArrow(_search(block), schema), "leaks") for block in _blocks(benchmark)]
    if not found:
        return documents.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))
