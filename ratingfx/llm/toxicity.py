"""Toxicity scores of whole texts by a convolutional classifier over hashed words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.llm.batches import slices
from ratingfx.llm.convnet import ConvNet, best_cut
from ratingfx.llm.decontaminate import _FOLD
from ratingfx.llm.minhash import word_hashes

HASH_SLOTS = 1 << 15
# Word beginnings stand in for inflected and compound forms that training never saw.
PREFIX_BYTES = (4, 5)
# Labelled texts per class that the classifier is trained on, at most.
TRAINING_ROWS = 4000
DECISION = 0.3


def hashed_words(texts: list[str | None]) -> list[np.ndarray]:
    """For each text ``[words, 3]`` table slots: of the word and of its beginnings."""
    folded = [(t or "").encode("utf-8", "surrogatepass").translate(_FOLD) for t in texts]
    data = b"\n".join([*folded, b""])
    hashes = word_hashes(data)
    letters = np.frombuffer(data, dtype=np.uint8)
    inside = (letters != 32) & (letters != 10)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    columns = [hashes]
    for size in PREFIX_BYTES:
        prefix = np.full(len(starts), size, dtype=np.uint64)
        for k in range(size):
            at = starts + k
            letter = np.where(at < ends, letters[np.minimum(at, len(letters) - 1)], 0)
            prefix = prefix * np.uint64(0x9E3779B97F4A7C15) + letter.astype(np.uint64)
            prefix ^= prefix >> np.uint64(31)
        columns.append(prefix * np.uint64(0xD6E8FEB86659FD93))
    slots = np.stack([(h >> np.uint64(40)) % np.uint64(HASH_SLOTS - 1) for h in columns], axis=1).astype(np.int32) + 1
    limits = np.cumsum([len(f) + 1 for f in folded])
    return np.split(slots, np.searchsorted(starts, limits[:-1]))


@dataclass
class ToxicityModel:
    """A trained network, the log odds at which its decision lies, and the same by language."""

    net: ConvNet
    cut: float
    thresholds: dict[str, float]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1; the calibrated decision lies at 0.3. Empty texts get a low one."""
        return self.from_odds(self.net.scores(hashed_words(texts)))

    def from_odds(self, odds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(odds - self.cut, -30, 30)) * (1 - DECISION) / DECISION)


def telling_slots(texts: list[np.ndarray], labels: np.ndarray, prior: float = 1.0) -> np.ndarray:
    """How much more often each slot occurs in toxic texts than in others, as log odds from 0 up.

    One toxic text is left out of each count, so a word of a single text says nothing.
    """
    counts = np.zeros((2, HASH_SLOTS))
    for text, label in zip(texts, labels):
        counts[label, np.unique(text)] += 1
    totals = np.array([(labels == 0).sum(), (labels == 1).sum()])
    clean = (counts[0] + prior * totals[0] / len(labels)) / (totals[0] + prior)
    toxic = (np.maximum(counts[1] - 1, 0) + prior * totals[1] / len(labels)) / (totals[1] + prior)
    return np.maximum(np.log(toxic / clean), 0)


def train(texts: list[np.ndarray], labels: np.ndarray, langs: list[str | None]) -> ToxicityModel:
    """Fit the network on four fifths of the hashed texts and calibrate the cuts on the rest.

    One embedding dimension, and a filter that reads it, start from how telling each slot
    is; training adjusts both. A language with too few labelled texts of either class to
    calibrate on uses the common cut.
    """
    aside = np.random.default_rng(3).permutation(len(texts)) % 5 == 0
    net = ConvNet(HASH_SLOTS)
    use = np.flatnonzero(~aside)
    net.table[:, 0] = telling_slots([texts[i] for i in use], labels[use])
    net.table[0] = 0
    net.kernels[0][:, 0] = np.eye(net.size, dtype=np.float32)[0]
    net.offsets[0][0], net.weights[0], net.bias = -2.0, 1.0, -2.0
    net.fit([texts[i] for i in use], labels[use], epochs=int(np.clip(40_000 // len(use), 6, 30)))
    odds = np.concatenate([net.scores(texts[k : k + 64]) for k in range(0, len(texts), 64)]) if texts else np.zeros(0)
    held = np.flatnonzero(aside) if len(set(labels[aside])) == 2 else np.arange(len(texts))
    model = ToxicityModel(net, best_cut(odds[held], labels[held]), {})
    for lang in {x for x in langs if x}:
        own = np.array([i for i in held if langs[i] == lang])
        if len(own) and min((labels[own] == 1).sum(), (labels[own] == 0).sum()) >= 10:
            model.thresholds[lang] = float(model.from_odds(np.array(best_cut(odds[own], labels[own]))))
    return model


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, 64):
        found = hashed_words(part.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [part.column("lang"), part.column("toxic"), pa.array([f.astype(np.uint16).tobytes() for f in found], pa.binary())],
            names=["lang", "toxic", "words"])


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on ``docs(doc_id, text, lang)`` with ``labels(doc_id, toxic)``.

    Of each class the ``rows`` labels first in a hash order are used, so the data that the
    driver trains on has a bound. Null labels are left out. Without both classes there is
    nothing to learn, and every text gets about the score of the one class there is: 0 without
    labels.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(rows).unionByName(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(rows))
    found = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").select("lang", "toxic", "text")
    sample = found.mapInArrow(_hashed, "lang string, toxic int, words binary").collect()
    truth = np.array([r.toxic for r in sample])
    if len(set(truth)) < 2:
        blank = ConvNet(HASH_SLOTS)
        blank.weights[:] = 0
        return ToxicityModel(blank, -30.0 if 1 in truth else 30.0, {})
    texts = [np.frombuffer(r.words, dtype=np.uint16).reshape(-1, 1 + len(PREFIX_BYTES)).astype(np.int32) for r in sample]
    return train(texts, truth, [r.lang for r in sample])


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use: ToxicityModel = model.value
        for part in slices(batches, 32):
            scores = use.score(part.column("text").to_pylist())
            limits = [use.thresholds.get(lang, DECISION) for lang in part.column("lang").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(scores, pa.float64()), pa.array((scores >= limits).tolist(), pa.bool_())],
                names=["doc_id", "score", "flagged"])

    return run


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, flagged)`` for each row of ``docs(doc_id, text, lang)``.

    The score depends on the text alone; ``flagged`` holds it against the threshold of the
    row's language. Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(
        _score(shared), "doc_id long, score double, flagged boolean")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, by a model that never saw the labels of the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return score(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                                     (F.col("score") >= DECISION).cast("int").alias("predicted"), "flagged")
