"""Quality classifier: a factorisation machine over words, structure and metadata.

A document's features are its words, hashed, with their share of the text; bins
of structure statistics; and bins of metadata columns, if given. Besides a weight,
each feature has a short vector, and the product of two features' vectors weighs
their occurring together. The sum over all pairs equals half of the squared sum
less the sum of squares, so a score takes time linear in the features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm import texts

#: Hashed words; bins of one statistic; length of a feature's vector.
WORDS, BINS, FACTORS = 1 << 16, 16, 4
#: Labelled documents to learn from, about.
SAMPLE = 6000
EPOCHS, BATCH, RATE, DECAY = 8, 64, 0.1, 1e-5
#: Bytes that are upper-case letters, lower-case letters or beyond ASCII, digits, other visible signs, line ends.
_KINDS = [np.array([f(b) for b in range(256)]) for f in (
    lambda b: 65 <= b <= 90,
    lambda b: 97 <= b <= 122 or b >= 128,
    lambda b: 48 <= b <= 57,
    lambda b: 33 <= b <= 47 or 58 <= b <= 64 or 91 <= b <= 96 or 123 <= b <= 126,
    lambda b: b == 10,
)]
STATISTICS = len(_KINDS) + 3


def _bins(share: np.ndarray) -> np.ndarray:
    """Finer bins near 0."""
    return np.minimum(np.sqrt(np.clip(share, 0, 1)) * BINS, BINS - 1).astype(np.int64)


def features(text: pa.Array, metadata: Sequence[pa.Array] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number and value of every feature, and where each document's features start (with the total at the end)."""
    data, offsets = texts.text_bytes(text)
    words, by_text = texts.word_hashes(data, offsets)
    n, sizes = np.diff(by_text), np.diff(offsets)
    owner, word, times = texts.counts_by_group(np.repeat(np.arange(len(n)), n), words % np.uint64(WORDS))
    value = times / np.sqrt(np.maximum(np.bincount(owner, times**2.0, len(n)), 1))[owner]

    def count(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(kind[data], dtype=np.int64)))[offsets])

    statistics = [_bins(count(kind) / np.maximum(sizes, 1)) for kind in _KINDS]
    statistics.append(_bins(np.bincount(owner, minlength=len(n)) / np.maximum(n, 1)))
    statistics.append(np.minimum(np.log2(n + 1), BINS - 1).astype(np.int64))
    statistics.append(np.minimum(sizes // np.maximum(n, 1), BINS - 1))
    statistics += [np.array([0 if v is None else int(np.log2(abs(v) + 1)) + 1 for v in m.to_pylist()], np.int64) % BINS for m in metadata]
    structure = np.stack(statistics, 1) + WORDS + BINS * np.arange(len(statistics))

    starts = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(n)) + len(statistics))))
    number, values = np.empty(starts[-1], np.int64), np.full(starts[-1], len(statistics) ** -0.5)
    place = (starts[:-1, None] + np.arange(len(statistics))).ravel()
    rest = np.ones(len(number), bool)
    rest[place] = False
    number[place], number[rest], values[rest] = structure.ravel(), word, value
    return number, values, starts


@dataclass
class Machine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margin(self, number: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of each document, and its summed vector."""
        at = starts[:-1]  # every document has its statistics, so none is without features
        parts = self.vectors[number] * value[:, None]
        total = np.add.reduceat(parts, at)
        pairs = (total**2 - np.add.reduceat(parts**2, at)).sum(1) / 2
        return self.bias + np.add.reduceat(self.weights[number] * value, at) + pairs, total

    def score(self, *of: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(*of)[0], -30, 30)))


def fit(documents: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, size: int) -> Machine:
    """Learn by stochastic gradient descent with a rate for each parameter."""
    rng = np.random.default_rng(0)
    share = np.clip(good.mean(), 0.01, 0.99) if len(good) else 0.5
    model = Machine(float(np.log(share / (1 - share))), np.zeros(size), rng.normal(0, 0.05, (size, FACTORS)))
    if not len(good):
        return Machine(0.0, np.zeros(size), np.zeros((size, FACTORS)))
    seen, seen_vectors = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
    for _ in range(EPOCHS):
        order = rng.permutation(len(documents))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            if not len(batch):
                continue
            number, value = (np.concatenate([documents[i][k] for i in batch]) for k in (0, 1))
            lengths = [len(documents[i][0]) for i in batch]
            owner, starts = np.repeat(np.arange(len(batch)), lengths), np.concatenate(([0], np.cumsum(lengths)))
            total = model.margin(number, value, starts)[1]
            error = (model.score(number, value, starts) - good[batch])[owner] * value
            used, inverse = np.unique(number, return_inverse=True)
            slope = np.bincount(inverse, error) + DECAY * model.weights[used]
            seen[used] += slope**2
            model.weights[used] -= RATE * slope / np.sqrt(seen[used])
            own = model.vectors[number]
            each = error[:, None] * (total[owner] - own * value[:, None])
            slopes = np.stack([np.bincount(inverse, each[:, k]) for k in range(FACTORS)], 1) + DECAY * model.vectors[used]
            seen_vectors[used] += slopes**2
            model.vectors[used] -= RATE * slopes / np.sqrt(seen_vectors[used])
    return model


def learn(documents: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), sample: int = SAMPLE) -> Machine:
    """Fit the classifier to labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels are left out and of
    several for one document the lowest counts. About ``sample`` documents, drawn by a hash
    of their id, are read, in one task. Without labelled documents every score is 0.5. ``metadata`` names numeric columns of the documents.
    """
    labels = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    part = min(1.0, sample / max(1, labels.count()))
    labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(part * (1 << 30)))
    size = WORDS + BINS * (STATISTICS + len(metadata))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.in_parts(batches):
            number, value, starts = features(batch.column("text"), [batch.column(c) for c in metadata])
            cuts = list(zip(starts[:-1], starts[1:]))
            columns = [pa.array([x[a:b].tobytes() for a, b in cuts], pa.binary()) for x in (number, value)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality").cast(pa.float64()), *columns], ["doc_id", "good", "number", "value"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in b.to_pylist()]
        model = fit([(np.frombuffer(r["number"], np.int64), np.frombuffer(r["value"], np.float64)) for r in rows], np.array([r["good"] for r in rows]), size)
        yield pa.RecordBatch.from_arrays([pa.array([model.bias]), pa.array([model.weights.tobytes()]), pa.array([model.vectors.tobytes()])], ["bias", "weights", "vectors"])

    rows = documents.select("doc_id", "text", *metadata).join(labels, "doc_id").mapInArrow(extract, "doc_id long, good double, number binary, value binary")
    model = rows.repartition(1).sortWithinPartitions("doc_id", "number").mapInArrow(train, "bias double, weights binary, vectors binary").first()
    if model is None:
        return fit([], np.empty(0), size)
    return Machine(model["bias"], np.frombuffer(model["weights"]), np.frombuffer(model["vectors"]).reshape(size, FACTORS))


def with_quality(documents: DataFrame, model: Machine, metadata: Sequence[str] = ()) -> DataFrame:
    """Score the whole text of every document: ``doc_id`` and ``quality_score``, the chance that it is good.

    Null texts count as empty; an empty text is scored by its structure alone.
    Null metadata has a bin of its own.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.in_parts(batches):
            found = shared.value.score(*features(batch.column("text"), [batch.column(c) for c in metadata]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "quality_score"])

    return documents.select("doc_id", "text", *metadata).mapInArrow(score, "doc_id long, quality_score double")
