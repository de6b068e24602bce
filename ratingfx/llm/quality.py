"""Quality scores of whole texts from word vectors that the corpus itself defines.

Random indexing gives every word a fixed sparse random vector, its index. A word's context
vector is the sum of the indexes of the words before and behind it, over the whole corpus.
This takes one pass and one sum for each word, without a table of word pairs. A text is
described by the mean of its words' context vectors and by how alike those of adjacent
words are, and a small network turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.llm.batches import slices

# Words share context vectors by a hash.
SLOTS = 1 << 14
SIZE = 32
# Numbers other than 0 in an index vector, half of them on average negative.
FILLED = 4
HIDDEN = 24
# Labelled texts of each class that the network is trained on, at most.
TRAINING_ROWS = 4000
DECISION = 0.3
# Bytes of text turned into words at once; a longer text is taken in pieces.
PIECE = 1 << 16

_RNG = np.random.default_rng(11)
_PLACES = _RNG.permuted(np.tile(np.arange(SIZE), (SLOTS, 1)), axis=1)[:, :FILLED]
_SIGNS = _RNG.choice(np.array([-1.0, 1.0]), (SLOTS, FILLED))
_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, dtype=np.uint64))
# Blanks, letters, digits and other signs; every byte outside ASCII counts as a letter.
_KINDS = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).isalpha() else 2 if chr(b).isdigit() else 3
                   for b in range(256)], dtype=np.int8)


def word_slots(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Slot and first byte of each word; runs of letters, of digits and of other signs are words."""
    data = np.frombuffer(text, dtype=np.uint8)
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    kinds = _KINDS[data]
    starts = np.concatenate(([0], np.flatnonzero(np.diff(kinds)) + 1))
    places = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    hashes = np.add.reduceat((data + np.uint64(1)) * _POWERS[places % len(_POWERS)], starts)
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    words = kinds[starts] > 0
    return (hashes[words] >> np.uint64(40)).astype(np.int64) % SLOTS, starts[words]


def pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots and text numbers of all words, some texts or a piece of a long one at a time."""
    held, numbers, size = [], [], 0

    def words():
        limits = np.cumsum([len(h) + 1 for h in held])
        slots, starts = word_slots(b"\n".join(held))
        return slots, np.array(numbers)[np.searchsorted(limits, starts, side="right")]

    for number, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        for start in range(0, len(data), PIECE):
            held.append(data[start : start + PIECE])
            numbers.append(number)
            size += len(held[-1])
            if size >= PIECE:
                yield words()
                held, numbers, size = [], [], 0
    if held:
        yield words()


def add_contexts(total: np.ndarray, slots: np.ndarray, texts: np.ndarray) -> None:
    """Add the index vectors of adjacent words of a text to each other's row of ``total``.

    Those of the word behind are turned by one place, so that the sides differ.
    """
    pair = np.flatnonzero(texts[1:] == texts[:-1])
    before, behind = slots[pair], slots[pair + 1]
    places = np.concatenate((behind[:, None] * SIZE + _PLACES[before],
                             before[:, None] * SIZE + (_PLACES[behind] + 1) % SIZE))
    signs = np.concatenate((_SIGNS[before], _SIGNS[behind]))
    np.add.at(total.reshape(-1), places.ravel(), signs.ravel())


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((SLOTS, SIZE))
    for batch in batches:
        for slots, texts in pieces(batch.column("text").to_pylist()):
            add_contexts(total, slots, texts)
    used = np.flatnonzero(total.any(axis=1))
    vectors = pa.FixedSizeListArray.from_arrays(pa.array(total[used].astype(np.int64).ravel()), SIZE)
    yield pa.RecordBatch.from_arrays([pa.array(used), vectors.cast(pa.list_(pa.int64()))], names=["slot", "vector"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors ``[slots, size]`` of the words of all texts, each of length 1 or 0.

    Every task adds up its texts, so at most ``SLOTS`` rows of each are shuffled.
    """
    sums = docs.select("text").mapInArrow(_contexts, "slot long, vector array<long>")
    added = sums.groupBy("slot").agg(*[F.sum(F.col("vector")[k]).alias(f"c{k}") for k in range(SIZE)])
    vectors = np.zeros((SLOTS, SIZE))
    for row in added.collect():
        vectors[row[0]] = row[1:]
    return unit_rows(vectors)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(lengths > 0, lengths, 1)).astype(np.float32)


def pooled(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """``[texts, 2 * size]``: the mean word vector and the mean product of adjacent ones; 0 without words."""
    total = np.zeros((len(texts), 2 * SIZE))
    words, pairs = np.zeros(len(texts)), np.zeros(len(texts))
    for slots, numbers in pieces(texts):
        if not len(slots):
            continue
        own = vectors[slots]
        first = np.flatnonzero(np.diff(numbers, prepend=-1))
        total[numbers[first], :SIZE] += np.add.reduceat(own, first, axis=0)
        words += np.bincount(numbers, minlength=len(texts))
        adjacent = own[1:] * own[:-1] * (numbers[1:] == numbers[:-1])[:, None]
        adjacent = np.concatenate((adjacent, np.zeros((1, SIZE))))
        total[numbers[first], SIZE:] += np.add.reduceat(adjacent, first, axis=0)
        pairs += np.bincount(numbers[1:][numbers[1:] == numbers[:-1]], minlength=len(texts))
    return total / np.repeat(np.stack((np.maximum(words, 1), np.maximum(pairs, 1)), axis=1), SIZE, axis=1)


@dataclass
class QualityModel:
    """Word vectors and the two layers above them; ``temperature`` makes the odds probabilities."""

    vectors: np.ndarray
    middle: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float = 1.0

    def odds(self, features: np.ndarray) -> np.ndarray:
        hidden = np.tanh((features - self.middle) / self.scale @ self.first + self.first_bias)
        return hidden @ self.second + self.second_bias

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability of each text to be a good one; texts without words all get the same."""
        return 1 / (1 + np.exp(-np.clip(self.odds(pooled(texts, self.vectors)) / self.temperature, -30, 30)))


def best_temperature(odds: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest, from a grid of factors of 1.1.

    Each class is taken to hold one more text that is labelled wrong, so that odds which part
    the labels without a fault do not become certain.
    """
    grid = 1.1 ** np.arange(-20, 40)
    good, bad = (labels == 1).sum(), (labels == 0).sum()
    aims = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    return float(grid[np.argmin([(np.logaddexp(0, odds / t) - aims * odds / t).mean() for t in grid])])


def train(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray, share: float, steps: int = 500,
          rate: float = 0.02, decay: float = 1e-3) -> QualityModel:
    """Fit the two layers on four fifths of the texts, and the temperature on the rest.

    Both classes weigh the same in training. ``share`` is the part of good texts among all
    labelled ones; it moves the odds back to what these texts show.
    """
    rng = np.random.default_rng(5)
    aside = rng.permutation(len(labels)) % 5 == 0
    model = QualityModel(vectors, features.mean(axis=0), features.std(axis=0) + 1e-3,
                         rng.normal(0, features.shape[1] ** -0.5, (features.shape[1], HIDDEN)), np.zeros(HIDDEN),
                         rng.normal(0, HIDDEN**-0.5, HIDDEN), 0.0)
    x, y = (features[~aside] - model.middle) / model.scale, labels[~aside]
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.first, model.first_bias, model.second, np.zeros(1))]
    bias = np.zeros(1)
    for step in range(1, steps + 1):
        hidden = np.tanh(x @ model.first + model.first_bias)
        error = weight * (1 / (1 + np.exp(-np.clip(hidden @ model.second + bias, -30, 30))) - y)
        back = error[:, None] * model.second * (1 - hidden**2)
        slopes = (x.T @ back + decay * model.first, back.sum(axis=0), hidden.T @ error + decay * model.second, error.sum(keepdims=True))
        for p, g, s in zip((model.first, model.first_bias, model.second, bias), slopes, state):
            s[0] = 0.9 * s[0] + 0.1 * g
            s[1] = 0.999 * s[1] + 0.001 * g * g
            p -= rate * s[0] / (1 - 0.9**step) / (np.sqrt(s[1] / (1 - 0.999**step)) + 1e-8)
    model.second_bias = float(bias[0])
    held = np.flatnonzero(aside) if len(set(labels[aside])) == 2 else np.arange(len(labels))
    model.temperature = best_temperature(model.odds(features[held]), labels[held])
    share = np.clip(share, 1e-3, 1 - 1e-3)
    model.second_bias += model.temperature * float(np.log(share / (1 - share)))
    return model


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Word vectors from all ``docs(doc_id, text)``, and a network from those with ``labels(doc_id, quality)``.

    Of each class the ``rows`` labels first in a hash order are used, so the data that the
    driver trains on has a bound. Null labels and null ids are left out. Without labels of both
    classes every text gets the same score: the share of good ones, or 0.5 without any label.
    """
    vectors = word_vectors(docs)
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    order = F.xxhash64("doc_id")
    chosen = known.where("quality = 1").orderBy(order, "doc_id").limit(rows).unionByName(
        known.where("quality = 0").orderBy(order, "doc_id").limit(rows))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    sample = labelled.mapInArrow(_features(shared), "doc_id long, quality int, features array<double>").collect()
    sample.sort(key=lambda r: (r.doc_id, r.features))
    truth = np.array([r.quality for r in sample])
    if len(set(truth)) < 2:
        flat = np.zeros(2 * SIZE)
        return QualityModel(vectors, flat, flat + 1, np.zeros((2 * SIZE, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN),
                            float(np.log(share / (1 - share))))
    return train(vectors, np.array([r.features for r in sample]), truth, share)


def _features(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = pooled(part.column("text").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), part.column("quality"), pa.array(list(found), pa.list_(pa.float64()))],
                names=["doc_id", "quality", "features"])

    return run


def _scores(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = shared.value.score(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], names=["doc_id", "score"])

    return run


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs(doc_id, text)``; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scores(shared), "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, by a network that never saw the labels of the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return score(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                                     (F.col("score") >= DECISION).cast("int").alias("predicted"))
