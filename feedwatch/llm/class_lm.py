"""Scoring texts with a class-based bigram model.

Every word seen at least ``LEAST`` times has a class. Exchange clustering
arranges the most frequent words, the core: each moves to the class where the
likelihood of adjacent classes is highest, until none moves. All tasks then
assign the other words in parallel, each to the class that fits the classes
next to its occurrences best. Rarer and unseen words share one more class. A
text's probability is the product, over its words, of the transition from the
class of the word before and of the word's emission from its own class.

Counts cover every learning text. The table of words grows with the corpus and
is joined; only the most frequent words are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwatch.llm import texts
from feedwatch.llm.tables import stored

#: Words whose counts and classes all tasks hold, at most: 24 bytes each.
FREQUENT = 1 << 18
#: Words that exchange clustering arranges, and their classes.
CORE, CLASSES = 1 << 10, 48
#: Words seen less often tell too little about their neighbours and stand for unseen ones.
LEAST = 2
#: Times that the words beyond the core are assigned; from the second on, more of their neighbours have a class.
PASSES = 2
#: A word seen more often in a batch is sent on with counts of its neighbours' classes.
COUNTED = 256
END = np.uint64(0x0123456789ABCDEF)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and one end after each, and the start of each text."""
    words, by_text = texts.word_hashes(*texts.text_bytes(column))
    return np.insert(words, by_text[1:], END), by_text + np.arange(len(by_text))


def _around(own: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What is before and after each token. A text is a ring: its end comes before its first word."""
    before, after = np.roll(own, 1), np.roll(own, -1)
    first, last = starts[:-1], starts[1:] - 1
    before[first], after[last] = own[last], own[first]
    return before, after


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.in_parts(batches, most=1 << 24):
        words, times = np.unique(_tokens(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])


def exchange_clusters(pairs: np.ndarray, classes: int, rounds: int = 20) -> np.ndarray:
    """Assign words to classes so that adjacent classes tell most about each other.

    ``pairs[v, w]`` counts how often ``w`` follows ``v``. Words start in classes by
    frequency. Then each in turn moves to the class with the highest likelihood.
    """
    n = len(pairs)
    own = np.arange(n) % classes
    one_hot = np.eye(classes)[own]
    after, before = pairs @ one_hot, pairs.T @ one_hot  # by word: classes that follow it, and that it follows
    joint = one_hot.T @ after
    gain = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(rounds):
        moved = 0
        for w in range(n):
            old, loop = own[w], pairs[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[old] -= loop
            left[old] -= loop
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= loop
            rows, columns = joint.sum(1) + left, joint.sum(0) + right
            # The cells of row c and of column c are all that change when w joins class c.
            change = (gain(joint + right) - gain(joint)).sum(1) + (gain(joint + left[:, None]) - gain(joint)).sum(0)
            cell = np.diag(joint)
            change += gain(cell + right + left + loop) - gain(cell + right) - gain(cell + left) + gain(cell)
            out, into = right.sum() + loop, left.sum() + loop
            change -= gain(rows + out) - gain(rows) + gain(columns + into) - gain(columns)
            new = int(change.argmax()) if change.max() > change[old] + 1e-9 else old
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += loop
            if new != old:
                moved += 1
                own[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if moved <= n // 200:
            break
    return own


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words in order of their hashes, the end among them, with their counts and classes; all other words have ``aside`` for a class."""

    words: np.ndarray
    times: np.ndarray
    own: np.ndarray
    aside: int

    @cached_property
    def _starts(self) -> tuple[np.uint64, np.ndarray]:
        """Where the words with each value of the first bits start. There are more such values than words."""
        bits = len(self.words).bit_length() + 1
        return np.uint64(64 - bits), np.searchsorted(self.words, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).astype(np.int32)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and class of each word; words that are not frequent have count 0."""
        shift, starts = self._starts
        last = len(self.words) - 1
        at = np.minimum(starts[words >> shift], last)
        known = self.words[at] == words
        further = np.flatnonzero(self.words[at] < words)
        while len(further):  # hashes are spread evenly, so a few steps reach every word
            further = further[at[further] < last]
            at[further] += 1
            found = self.words[at[further]]
            known[further] = found == words[further]
            further = further[found < words[further]]
        return np.where(known, self.times[at], 0), np.where(known, self.own[at], self.aside)


@dataclass(frozen=True)
class Model:
    vocabulary: Vocabulary
    log_transition: np.ndarray  # by class of a word and of the next one; 0 from and to words aside
    log_size: np.ndarray  # by class; 0 for words aside
    tokens: int
    distinct: int


def _frequent(counts: DataFrame) -> Column:
    """Whether a word is frequent: a least count gives the longest list of at most ``FREQUENT``. The end always is."""
    step = F.floor(F.log2("times") * 8)
    least, total = None, 0
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        total += row["count"]
        if total > FREQUENT:
            break
        least = row["step"]
    return (F.col("word") == int(END)) | (step >= least if least is not None else F.lit(False))


def _adjacent(documents: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often a word of one class is followed by a word of another."""
    shared, size = documents.sparkSession.sparkContext.broadcast(vocabulary), vocabulary.aside + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.in_parts(batches):
            words, starts = _tokens(batch.column("text"))
            own = shared.value.find(words)[1]
            times = np.bincount(_around(own, starts)[0] * size + own)
            cells = np.flatnonzero(times)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(times[cells])], ["cell", "times"])

    found = documents.mapInArrow(count, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toPandas()
    pairs = np.zeros(size * size)
    pairs[found["cell"].to_numpy(np.int64)] = found["times"]
    return pairs.reshape(size, size)


def _packed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of ``values``, cut into binary values of these sizes."""
    cuts = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(cuts), pa.py_buffer(values.tobytes())])


def _assigned(documents: DataFrame, vocabulary: Vocabulary, core: np.ndarray, joint: np.ndarray) -> DataFrame:
    """Count and best class (``word``, ``times``, ``own``) of every word that is not in ``core``.

    ``joint`` counts adjacent classes. A word joins the class whose neighbours are
    most alike its own: each occurrence adds the pointwise information between the
    class and those before and after it.
    """
    size, classes, least = len(joint), len(joint) - 2, LEAST
    share = (joint + 0.1) / (joint + 0.1).sum()
    told = np.log(share / share.sum(1, keepdims=True) / share.sum(0))
    gain = np.concatenate((told[:, :classes], told.T[:, :classes]))
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, np.sort(core)))
    width = len(gain)  # classes before a word, then classes after it

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, core = shared.value
        for batch in texts.in_parts(batches, most=1 << 24):
            words, starts = _tokens(batch.column("text"))
            before, after = _around(known.find(words)[1].astype(np.uint8), starts)
            beyond = np.flatnonzero(core[np.minimum(np.searchsorted(core, words), len(core) - 1)] != words) if len(core) else np.arange(len(words))
            beyond = beyond[np.argsort(words[beyond])]
            near = np.stack((before[beyond], after[beyond] + np.uint8(size)), 1)
            words = words[beyond]
            first = np.flatnonzero(np.append(True, words[1:] != words[:-1])[: len(words)])
            times = np.diff(np.append(first, len(words)))
            often = times > COUNTED
            listed = np.repeat(~often, times)
            cells = np.repeat(np.arange(often.sum()) * width, times[often])[:, None] + near[~listed]
            counts = np.bincount(cells.ravel(), minlength=often.sum() * width).astype(np.int32)
            columns = [pa.array(words[first].view(np.int64)), pa.array(times), _packed(near[listed], np.where(often, 0, 2 * times)), _packed(counts, 4 * width * often)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "times", "near", "counts"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None

        def classed(word: np.ndarray, times: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            own, seen = np.full(len(word), classes, np.int32), times >= least
            own[seen] = (counts[seen].astype(float) @ gain).argmax(1)
            return pa.RecordBatch.from_arrays([pa.array(word), pa.array(times), pa.array(own)], ["word", "times", "own"])

        for batch in batches:
            if not len(batch):
                continue
            word, times = np.asarray(batch.column("word")), np.asarray(batch.column("times"))
            new = np.append(True, word[1:] != word[:-1])
            row = np.cumsum(new) - 1
            near, offsets = texts.text_bytes(batch.column("near"))
            counts = np.bincount(np.repeat(row * width, np.diff(offsets)) + near, minlength=(row[-1] + 1) * width).reshape(-1, width)
            more, offsets = texts.text_bytes(batch.column("counts"))
            np.add.at(counts, row[np.diff(offsets) > 0], np.frombuffer(more.tobytes(), np.int32).reshape(-1, width))
            word, times = word[new], np.add.reduceat(times, np.flatnonzero(new))
            if last is not None:  # it may go on in this batch
                if last[0][0] == word[0]:
                    times[0] += last[1][0]
                    counts[0] += last[2][0]
                else:
                    yield classed(*last)
            yield classed(word[:-1], times[:-1], counts[:-1])
            last = word[-1:], times[-1:], counts[-1:]
        if last is not None:
            yield classed(*last)

    rows = documents.mapInArrow(neighbours, "word long, times long, near binary, counts binary")
    return rows.repartition("word").sortWithinPartitions("word").mapInArrow(assign, "word long, times long, own int")


def _aside(row: np.ndarray, words: np.ndarray, own: np.ndarray, starts: np.ndarray, aside: int) -> list[pa.Array]:
    """The words aside: number of their text, hash, and place with the classes before and after in its low bytes."""
    before, after = _around(own, starts)
    at = np.flatnonzero(own == aside)
    return [pa.array(np.repeat(row, np.diff(starts))[at]), pa.array(words[at].view(np.int64)), pa.array(at << 16 | before[at] << 8 | after[at])]


def _looked_up(rows: DataFrame, words: DataFrame, classes: int) -> DataFrame:
    """Add count, class and neighbours' classes (``times``, ``own``, ``before``, ``after``) to the words aside of ``_aside``.

    ``after`` is null if the next word is aside too: it has this one as ``before``.
    """
    rows = rows.join(words, "word", "left").withColumns({"times": F.coalesce("times", F.lit(0)), "own": F.coalesce("own", F.lit(classes))})
    before, after = (F.shiftright("place", bits).bitwiseAND(255).cast("int") for bits in (8, 0))
    last = F.lag("own").over(Window.partitionBy("row").orderBy("place"))
    return rows.withColumns({"before": F.when(before > classes, last).otherwise(before), "after": F.when(after <= classes, after)})


def learn(documents: DataFrame) -> tuple[Model, DataFrame]:
    """Fit the model to ``text`` of all documents; null counts as empty.

    Returns the model and the table of the words that it does not hold itself:
    ``word``, ``times`` and ``own``, the class.
    """
    documents = documents.select("text")
    counts = documents.mapInArrow(_count_words, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    counts = stored(counts, "words")
    tokens, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    frequent = _frequent(counts)
    top = counts.filter(frequent).toPandas()
    words, times = top["word"].to_numpy(np.int64).view(np.uint64), top["times"].to_numpy(np.int64)
    if END not in words:
        words, times = np.append(words, END), np.append(times, 0)
    by_hash = np.argsort(words)
    words, times = words[by_hash], times[by_hash]

    first = np.lexsort((words, -times))[:CORE]
    first = first[times[first] >= LEAST]
    place = np.full(len(words), len(first))
    place[first] = np.arange(len(first))
    pairs = _adjacent(documents, Vocabulary(words, times, place, len(first)))
    classes = min(CLASSES, max(1, len(first)))
    in_core = exchange_clusters(pairs[:-1, :-1], classes)
    one_hot = np.eye(classes + 2)[np.append(in_core, classes + 1)]
    joint = one_hot.T @ pairs @ one_hot
    own = np.full(len(words), classes + 1)
    own[first] = in_core
    vocabulary = Vocabulary(words, times, own, classes + 1)
    for _ in range(PASSES):
        others = stored(_assigned(documents, vocabulary, words[first], joint), "classes")
        found = others.filter(frequent).toPandas()
        own = np.where(own > classes, classes, own)
        own[np.searchsorted(words, found["word"].to_numpy(np.int64).view(np.uint64))] = found["own"]
        vocabulary = replace(vocabulary, own=own)
        joint = _adjacent(documents, vocabulary)

    others = others.filter(~frequent)
    aside = classes + 1
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.in_parts(batches):
            found, starts = _tokens(batch.column("text"))
            yield pa.RecordBatch.from_arrays(_aside(np.asarray(batch.column("row")), found, shared.value.find(found)[1], starts, aside), ["row", "word", "place"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "text").mapInArrow(rare, "row long, word long, place long")
    steps = _looked_up(rows, others, classes).groupBy("before", "own", "after").count().toPandas()
    joint = joint[:aside, :aside]
    np.add.at(joint, (steps["before"].to_numpy(np.int64), steps["own"].to_numpy(np.int64)), steps["count"])
    steps = steps[steps["after"].notna()]
    np.add.at(joint, (steps["own"].to_numpy(np.int64), steps["after"].to_numpy(np.int64)), steps["count"])

    transition = np.zeros((aside + 1, aside + 1))
    transition[:-1, :-1] = np.log10((joint + 0.1) / (joint.sum(1, keepdims=True) + 0.1 * aside))
    sizes = np.bincount(own, times, aside + 1)
    sizes[classes] += np.count_nonzero(times[own == classes]) + 1
    for row in others.groupBy("own").agg(F.sum("times").alias("times"), F.count("*").alias("words")).collect():
        sizes[row["own"]] += row["times"] + (row["words"] if row["own"] == classes else 0)
    return Model(vocabulary, transition, np.log10(np.maximum(sizes, 1)), tokens, distinct), others


def scored(documents: DataFrame, model: Model, words: DataFrame) -> DataFrame:
    """Score the whole text of every document.

    ``documents`` has ``doc_id`` and ``text``; ``words`` is the table that
    ``learn`` returned. Returns one row per input row: ``doc_id``, ``n_tokens``
    (words and one end), ``n_known`` (tokens seen in learning), ``base_score``,
    the log10 probability under smoothed word counts alone, and ``score``, that
    under the class model. Null texts count as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    summary = "struct<doc_id: long, n_tokens: long, n_known: long, base: double, score: double>"
    aside = model.vocabulary.aside
    classes = aside - 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in texts.in_parts(batches):
            found, starts = _tokens(batch.column("text"))
            times, own = model.vocabulary.find(found)
            base = np.log10(times + 1.0)
            # Unseen words count as seen once more than never, so the others of their class do too.
            steps = model.log_transition[_around(own, starts)[0], own] - model.log_size[own]
            steps += np.where(own == aside, 0.0, np.log10(np.maximum(times + (own == classes), 1)))
            n, at = np.diff(starts), starts[:-1]
            columns = [batch.column("doc_id"), n, np.add.reduceat(times > 0, at, dtype=np.int64), np.add.reduceat(base, at) - n * np.log10(model.tokens + model.distinct + 1.0), np.add.reduceat(steps, at)]
            row = np.asarray(batch.column("row"))
            told = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["doc_id", "n_tokens", "n_known", "base", "score"])
            names = ["row", "word", "place", "summary"]
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(texts.mix(row.view(np.uint64)).view(np.int64)), pa.nulls(len(row), pa.int64()), told], names)
            rare = _aside(row, found, own, starts, aside)
            yield pa.RecordBatch.from_arrays([*rare, pa.nulls(len(rare[0]), told.type)], names)

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    rows = rows.mapInArrow(score, f"row long, word long, place long, summary {summary}")
    # Words aside get their counts and classes here; none is common enough to weigh on one task.
    rows = _looked_up(rows, words, classes)
    transition, log_size = F.lit(model.log_transition.ravel()), F.lit(model.log_size)
    step = lambda a, b: F.coalesce(F.get(transition, F.col(a) * (aside + 1) + F.col(b)), F.lit(0.0))
    emission = F.log10(F.col("times") + (F.col("own") == classes).cast("int")) - F.get(log_size, F.col("own"))
    rare = F.col("summary").isNull()
    sums = rows.groupBy("row").agg(
        F.max("summary").alias("s"),
        F.count(F.when(rare & (F.col("times") > 0), 1)).alias("known"),
        F.coalesce(F.sum(F.when(rare, F.log10(F.col("times") + 1))), F.lit(0.0)).alias("more"),
        F.coalesce(F.sum(F.when(rare, step("before", "own") + step("own", "after") + emission)), F.lit(0.0)).alias("steps"),
    )
    return sums.select(
        "s.doc_id", "s.n_tokens", (F.col("s.n_known") + F.col("known")).alias("n_known"),
        (F.col("s.base") + F.col("more")).alias("base_score"), (F.col("s.score") + F.col("steps")).alias("score"),
    )
