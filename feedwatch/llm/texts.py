"""Words and shingles of text columns, computed on whole Arrow batches.

A word is a run of bytes other than space and tab to carriage return, with
A-Z lower-cased. Words and shingles are known by 64-bit hashes, so two of them
count as equal when their hashes agree. The bytes of a batch are read in place:
no Python string is made for a word or a document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What the Spark functions below take as a word and as the space between two.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

STEP = 1 << 15
_rng = np.random.default_rng(20240229)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_POWER = np.full(2 * STEP + 1, _BASE, np.uint64)
_POWER[0] = 1
_POWER = np.multiply.accumulate(_POWER)
_INVERSE = np.full(2 * STEP + 1, pow(_BASE, -1, 2**64), np.uint64)
_INVERSE[0] = 1
_INVERSE = np.multiply.accumulate(_INVERSE)
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each starts and the last ends."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(at):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at.astype(np.int64) - at[0]


def in_parts(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or of one row.

    Working arrays take many times the room of the text, so they are made for a part at a time.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            if b > a:
                yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text (with the total at the end)."""
    blank = _BLANK[data]
    first, last = ~blank, ~blank
    first[1:] &= blank[:-1]
    last[:-1] &= blank[1:]
    full = offsets[1:] > offsets[:-1]
    edge = offsets[:-1][full]
    first[edge] = ~blank[edge]
    edge = offsets[1:][full] - 1
    last[edge] = ~blank[edge]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and the number of the first word of each text (with the total at the end)."""
    starts, ends, by_text = word_spans(data, offsets)
    out = np.empty(len(starts), np.uint64)
    long = ends - starts > STEP
    for i in np.flatnonzero(long):
        digest = hashlib.blake2b(_LOWER[data[starts[i] : ends[i]]].tobytes(), digest_size=8)
        out[i] = int.from_bytes(digest.digest(), "little")
    i = 0
    while i < len(starts):
        if long[i]:
            i += 1
            continue
        j = int(np.searchsorted(starts, starts[i] + STEP))
        j -= int(long[j - 1])  # only the last word that starts here can reach further than STEP
        lo, hi = starts[i], ends[j - 1]
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_CODE[data[lo:hi]] * _POWER[: hi - lo], out=sums[1:])
        s = starts[i:j] - lo
        out[i:j] = (sums[ends[i:j] - lo] - sums[s]) * _INVERSE[s]
        i = j
    return mix(out), by_text


def distinct(sorted_values: np.ndarray) -> np.ndarray:
    keep = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=keep[1:])
    return sorted_values[keep]


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    for part in in_parts([pa.RecordBatch.from_arrays([column], ["text"])]):
        words, by_text = word_hashes(*text_bytes(part.column(0)))
        n = len(words)
        runs = np.zeros(max(0, n - width + 1), np.uint64)
        for k in range(width):
            runs += words[k : n - width + 1 + k] * _PLACE[k]
        runs = mix(runs)
        for lo, hi in zip(by_text[:-1].tolist(), by_text[1:].tolist()):
            if hi - lo >= width:
                yield distinct(np.sort(runs[lo : hi - width + 1]))
            elif hi > lo:
                yield mix((words[lo:hi] * _PLACE[width : width + hi - lo]).sum(keepdims=True) + np.uint64(hi - lo))
            else:
                yield runs[:0]


def counts_by_group(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, value) pairs of small integers, sorted, and how often each occurs."""
    key = np.sort((groups.astype(np.uint64) << np.uint64(32)) | values.astype(np.uint64))
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.empty(0, np.int64)
    key, n = key[first], np.diff(np.append(first, len(key)))
    return (key >> np.uint64(32)).astype(np.int64), (key & np.uint64(0xFFFFFFFF)).astype(np.int64), n
