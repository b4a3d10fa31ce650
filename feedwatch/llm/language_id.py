"""Language identification with n-gram filters that share their bits.

For each language the most frequent n-grams of its texts go into a Bloom
filter. The filters are stored across: one word holds the same bit of all of
them, so one look-up tells every language that has an n-gram. The languages'
counts over a text, less the hits expected by chance, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.llm import texts
from feedwatch.llm.tables import spare

#: Bytes of an n-gram.
WIDTH = 5
#: n-grams kept per language.
KEPT = 1 << 13
#: Bits of one language's filter, and look-ups per n-gram.
BITS, PROBES = 1 << 18, 2
#: Texts to learn from per language, about.
SAMPLE = 4000
#: Bytes of text looked at together; the working arrays take some 40 times their room.
PART = 1 << 20
UNKNOWN = "und"
#: ASCII letters in lower case; other ASCII bytes as a space; the rest as it is.
_FOLD = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint8)


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The n-gram that starts at every byte, as an integer; after a text's end come spaces."""
    padded = np.concatenate((_FOLD[data], np.full(8, 32, np.uint8)))
    grams = np.ndarray(len(data), "<u8", padded, strides=(1,)) & np.uint64((1 << 8 * WIDTH) - 1)
    for left in range(1, WIDTH):
        at = offsets[1:] - left
        at = at[at >= offsets[:-1]]
        spaces = int.from_bytes(b" " * (WIDTH - left), "little") << 8 * left
        grams[at] = grams[at] & np.uint64((1 << 8 * left) - 1) | np.uint64(spaces)
    return grams


def _places(grams: np.ndarray) -> list[np.ndarray]:
    spread = texts.mix(grams)
    return [(spread >> np.uint64(20 * k)) & np.uint64(BITS - 1) for k in range(PROBES)]


@dataclass(frozen=True)
class Filters:
    """``slots[l // 64, i]`` has bit ``l % 64`` set if the filter of ``languages[l]`` has bit ``i``."""

    languages: list[str]
    slots: np.ndarray

    @property
    def by_chance(self) -> np.ndarray:
        """Share of unknown n-grams that each filter takes for known."""
        full = [np.count_nonzero(self.slots[k // 64] >> np.uint64(k % 64) & np.uint64(1)) / BITS for k in range(len(self.languages))]
        return np.array(full) ** PROBES

    def languages_of(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        """For each n-gram, the languages that have it, as bits; 64 languages at a time."""
        places = _places(grams)
        for slots in self.slots:
            yield np.bitwise_and.reduce([slots[p] for p in places])

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and language, the share of n-grams that the language has."""
        grams = _grams(data, offsets)
        n = np.diff(offsets)
        blank = grams == np.uint64(int.from_bytes(b" " * WIDTH, "little"))
        out = np.zeros((len(n), max(1, len(self.languages))))
        counts = np.zeros(len(data) + 1, np.int64)
        for first, found in enumerate(self.languages_of(grams)):
            found[blank] = 0
            for k in range(64 * first, min(64 * (first + 1), len(self.languages))):
                np.cumsum(found >> np.uint64(k % 64) & np.uint64(1), out=counts[1:], dtype=np.int64)
                out[:, k] = counts[offsets[1:]] - counts[offsets[:-1]]
        chance = self.by_chance if self.languages else 0
        return np.maximum(out / np.maximum(n, 1)[:, None] - chance, 0) / (1 - chance)


def learn(labelled: DataFrame, sample: int = SAMPLE) -> Filters:
    """Build the filters from ``text`` and ``lang``; rows that lack either are left out.

    About ``sample`` texts of each language, drawn by a hash of the text, are
    read. Without such rows the filters know no language. Each language takes
    memory for its own filter in every task.
    """
    labelled = labelled.filter("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    languages = list(sizes)
    number = F.lit(None).cast("int")
    chosen = F.lit(False)
    for k, name in enumerate(languages):
        number = F.when(F.col("lang") == name, k).otherwise(number)
        chosen |= (F.col("lang") == name) & (F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(min(1, sample / sizes[name]) * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.in_parts(batches, most=PART):
            data, offsets = texts.text_bytes(batch.column("text"))
            owner = np.repeat(np.asarray(batch.column("language")), np.diff(offsets)).astype(np.uint64)
            keys, times = np.unique(_grams(data, offsets) | owner << np.uint64(8 * WIDTH), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], ["gram", "times"])

    rows = labelled.filter(chosen).select("text", number.alias("language")).mapInArrow(count, "gram long, times long")
    rows = rows.groupBy("gram").agg(F.sum("times").alias("times"))
    rows = rows.withColumn("language", F.shiftright("gram", 8 * WIDTH))
    order = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("times"), "gram"))
    kept = rows.withColumn("order", order).filter(F.col("order") <= KEPT).toPandas()
    slots = np.zeros((-(-len(languages) // 64), BITS), np.uint64)
    for k in range(len(languages)):
        grams = kept["gram"][kept["language"] == k].to_numpy(np.int64).view(np.uint64) & np.uint64((1 << 8 * WIDTH) - 1)
        for place in _places(grams):
            slots[k // 64, place] |= np.uint64(1 << k % 64)
    return Filters(languages, slots)


def with_language(documents: DataFrame, filters: Filters, keep: list[str] | None = None) -> DataFrame:
    """Guess the language of every document.

    Returns the columns ``keep``, or all, and adds ``lang_pred`` and ``score``;
    columns of these names are replaced. The score is the best language's part of
    all languages' shares, from 0 to 1. A text that is null or has no letter is
    ``und`` with score 0. A text with letters but no known n-gram gets the
    language with the most texts to learn from, with score 0.
    """
    columns = [c for c in keep or documents.columns if c.lower() not in ("lang_pred", "score")]
    known = documents.sparkSession.sparkContext.broadcast(filters)
    # The text travels once, also where it is among the columns to return.
    text_name = next((c for c in columns if c.lower() == "text"), None)
    read = [] if text_name else [F.col("text").alias(text_name := spare(documents, "text"))]

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = known.value
        names = np.array([*own.languages, UNKNOWN], object)
        for batch in texts.in_parts(batches, text_name, PART):
            kept, has_letter = batch.columns[: len(columns)], batch.columns[-1]
            shares = own.shares(*texts.text_bytes(batch.column(text_name)))
            total = shares.sum(1)
            sure = np.asarray(has_letter.to_numpy(zero_copy_only=False), bool) & bool(own.languages)
            best = np.where(sure, shares.argmax(1), len(own.languages))
            score = np.where(sure & (total > 0), shares.max(1) / np.where(total > 0, total, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names[best], pa.string()), pa.array(score)], [*columns, "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = documents.select(*columns, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return documents.select(*columns, *read, has_letter.alias(spare(documents, "has_letter"))).mapInArrow(guess, schema)
