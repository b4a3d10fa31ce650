"""Alignment of the tokens that two tokenizers make of the same texts.

Tokens of both kinds cover the same bytes. Each one points to the token of the
other kind that overlaps it and reaches farthest to the right. Pointers are
followed by doubling until they stand still at tokens where both kinds end
together; tokens with the same end of their path form a group.

Both tokenizers treat a text piece by piece, cut before a space that follows a
visible character, so a task encodes a piece that it has seen lately only once.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.texts import in_parts

#: No token of either tokenizer reaches across such a space.
CUT = re.compile(r"(?s)(?<=[^\s᠎]) (?=.)")
#: Bytes of text aligned at a time, pieces encoded at a time, and aligned pieces that a task keeps.
PART, PIECES, KEPT = 1 << 20, 1 << 13, 1 << 18
#: The upper half of a link is the id of the first tokenizer, the lower half that of the second.
HALF = 32
#: Bytes that byte-level vocabularies write as the character of the same number; the others follow from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = dict(zip([*_PRINTED, *range(256, 324)], [*_PRINTED, *(b for b in range(256) if b not in _PRINTED)]))


def last_tokens(end_a: np.ndarray, end_b: np.ndarray) -> np.ndarray:
    """For every token, those of ``b`` after those of ``a``, the last token of its group.

    The arguments are the ends of all tokens, ascending; both end at the same place.
    """
    n = len(end_a)
    to = np.concatenate((n + np.searchsorted(end_b, end_a), np.searchsorted(end_a, end_b)))
    together = np.flatnonzero(end_a[to[n:]] == end_b) + n if n else []
    to[together] = together
    while True:
        further = to[to]
        if np.array_equal(further, to):
            return to
        to = further


@dataclass(frozen=True)
class Tokenizers:
    """A byte-level BPE (contents of its JSON file) and a sentence-piece model (contents of its file)."""

    byte_level: bytes
    pieces: bytes

    @classmethod
    def load(cls, byte_level: str, pieces: str) -> "Tokenizers":
        with open(byte_level, "rb") as a, open(pieces, "rb") as b:
            return cls(a.read(), b.read())

    @cached_property
    def _first(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.byte_level.decode())
        tokenizer.encode_special_tokens = True
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        return tokenizer, [name.translate(_BYTE_OF).encode("latin-1", "replace") for name in names]

    @cached_property
    def _second(self):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=self.pieces)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        return model, [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of every token."""
        return np.array([len(b) for b in self._first[1]]), np.array([len(b) for b in self._second[1]])

    @cached_property
    def notation(self) -> list[str]:
        """Every token as it stands in ``groups``: followed by ``,`` or ``|``; then those of the other kind, followed by ``,``, ``;`` or a line end."""
        a, b = map(len, self.sizes)
        return [f"{i}{end}" for n, ends in ((a, ",|"), (b, ",;\n")) for end in ends for i in range(n)]

    def encode(self, pieces: list[str], together: int = 256) -> list[np.ndarray]:
        """The ids of all pieces, each with a space before it, and how many are of each piece; first ``a``, then ``b``.

        A piece has none if a tokenizer's bytes aren't its own. Pieces are encoded
        as one text, ``together`` at a time; where that changes anything, one by one.
        """
        (first, bytes_a), (second, bytes_b) = self._first, self._second
        groups = [pieces[i : i + together] for i in range(0, len(pieces), together)]
        texts, found = list(map(" ".join, groups)), []
        ids_a = first.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)
        for group, text, a, b in zip(groups, texts, ids_a, second.encode(texts, num_threads=1)):
            a, own = a.ids, f" {text}".encode()
            same = b"".join(map(bytes_a.__getitem__, a)) == own == b"".join(map(bytes_b.__getitem__, b))
            if len(group) == 1:
                found.append((a, [len(a)], b, [len(b)]) if same else ([], [0], [], [0]))
            elif same and CUT.split(text) == group:
                ends = np.cumsum([len(piece.encode()) + 1 for piece in group])
                counts = [np.diff(np.searchsorted(np.cumsum(size[ids]), ends, "right"), prepend=0) for size, ids in zip(self.sizes, (a, b))]
                found.append((a, counts[0], b, counts[1]))
            else:
                found.append(self.encode(group, 1))
        return [np.concatenate([np.asarray(part[k], np.int64) for part in found]) for k in range(4)]


class Pieces:
    """The pieces of text seen so far: their groups as text, their tokens of each kind and links, and where their links start."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.number: dict[str, int] = defaultdict(count().__next__)
        self.groups: list[str] = []
        self.counts, self.start, self.links = np.empty((3, 0), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def numbers(self, text: str | None) -> list[int]:
        return list(map(self.number.__getitem__, CUT.split(text))) if text else []

    def align(self) -> None:
        """Align all pieces that got a number since the last call."""
        new = iter(list(islice(self.number, len(self.groups), None)))
        while some := list(islice(new, PIECES)):
            self._align(*self.tokenizers.encode(some))

    def _align(self, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> None:
        size_a, size_b = self.tokenizers.sizes
        last = last_tokens(np.cumsum(size_a[a]), np.cumsum(size_b[b])) - len(a)
        ends = np.flatnonzero(last[len(a) :] == np.arange(len(b)))
        cut_a, cut_b = np.searchsorted(last[: len(a)], ends, "right"), ends + 1
        links = a[cut_a - 1] << HALF | b[ends]

        # A group's tokens of the first kind stand before those of the second.
        codes = np.empty(len(a) + len(b), np.int64)
        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[cut_a - 1] = closes_b[ends] = 1
        closes_b[np.cumsum(n_b)[n_b > 0] - 1] = 2
        codes[np.arange(len(a)) + np.repeat(cut_b - np.diff(cut_b, prepend=0), np.diff(cut_a, prepend=0))] = a + closes_a * len(size_a)
        codes[np.arange(len(b)) + np.repeat(cut_a, np.diff(cut_b, prepend=0))] = b + closes_b * len(size_b) + 2 * len(size_a)
        lines = iter("".join(map(self.tokenizers.notation.__getitem__, codes.tolist())).split("\n"))
        self.groups += [next(lines) if n else "" for n in n_b.tolist()]

        stop = np.searchsorted(cut_b, np.cumsum(n_b), "right")
        start = np.concatenate(([0], stop[:-1])).astype(np.int64)
        self.counts = np.concatenate((self.counts, np.stack((n_a, n_b, stop - start))), axis=1)
        self.start = np.concatenate((self.start, start + len(self.links)))
        self.links = np.concatenate((self.links, links))


def _align(tokenizers):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(tokenizers.value)
        for batch in in_parts(batches, most=PART):
            if len(pieces.groups) > KEPT:
                pieces = Pieces(tokenizers.value)
            used = list(map(pieces.numbers, batch.column("text").to_pylist()))
            pieces.align()
            usable = pieces.counts[0] > 0
            used = [u if usable[u].all() else [] for u in used]
            groups = [";".join(map(pieces.groups.__getitem__, u)) for u in used]
            flat, stops = np.fromiter(chain.from_iterable(used), np.int64), np.cumsum([0, *map(len, used)])
            sums = np.concatenate((np.zeros((3, 1), np.int64), np.cumsum(pieces.counts[:, flat], axis=1)), axis=1)[:, stops]
            n = pieces.counts[2, flat]
            place = np.arange(n.sum()) + np.repeat(pieces.start[flat] - np.cumsum(n) + n, n)
            links = pa.ListArray.from_arrays(pa.array(sums[2], pa.int32()), pa.array(pieces.links[place]))
            n_a, n_b, n_groups = map(pa.array, np.diff(sums))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n_a, n_b, n_groups, pa.array(groups, pa.string()), links], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return run


def aligned(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Align the tokens of every text of ``documents`` (``doc_id``, ``text``).

    Returns one row per row: ``doc_id``; ``n_a`` and ``n_b``, the tokens of each
    kind; ``n_groups``; ``groups`` as text, such as ``5,7|8;9|10,11`` for two
    groups of ids; and ``links``, for each group the two tokens that end
    together, as ``a << 32 | b``. Both tokenizers see the text after a space.
    Null and empty texts, and texts that a tokenizer changes, have no tokens. A
    text is held in memory whole.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(tokenizers)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_align(shipped), "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>")


def link_counts(links: DataFrame) -> DataFrame:
    """How often each link occurs in the column ``links``: ``link`` and ``n``.

    Of two tokens that end together, the bytes of one end with those of the other.
    So there are at most as many different links as the vocabularies' tokens have
    bytes, times the few ids that share their bytes, whatever the corpus.
    """

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link, n = np.unique(batch.column("links").flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(link), pa.array(n)], ["link", "n"])

    return links.select("links").mapInArrow(tally, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def with_agreement(rows: DataFrame) -> DataFrame:
    """Replace ``links`` by how usual they are in all rows.

    ``n_links`` counts them, ``n_best`` those whose first token is linked with
    their second one most often (or as often as another), and ``count_sum`` adds
    up how often each occurs.
    """
    counted = link_counts(rows).toPandas().sort_values("link")  # bounded by the vocabularies
    link, n = counted["link"].to_numpy(np.int64), counted["n"].to_numpy(np.int64)
    second = link & ((1 << HALF) - 1)
    most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second, n)
    known = rows.sparkSession.sparkContext.broadcast((link, n, n == most[second]))
    kept = [c for c in rows.columns if c != "links"]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, best = known.value
        for batch in batches:
            *others, links = batch.columns
            place = np.searchsorted(link, links.flatten().to_numpy())
            stops = np.cumsum([0, *links.value_lengths().to_numpy()])
            sums = [np.diff(np.concatenate(([0], np.cumsum(v[place], dtype=np.int64)))[stops]) for v in (best, n)]
            yield pa.RecordBatch.from_arrays([*others, pa.array(np.diff(stops)), *map(pa.array, sums)], [*kept, "n_links", "n_best", "count_sum"])

    schema = rows.select(*kept, *(F.lit(0).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum"))).schema
    return rows.select(*kept, "links").mapInArrow(judge, schema)
