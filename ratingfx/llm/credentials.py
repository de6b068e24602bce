"""Secrets in texts: fixed patterns, and a character network for what these miss.

Candidates are runs of token characters that are not made of written words alone. A
convolutional network scores each of them with the characters around it. It is trained on
labelled findings, and its threshold keeps a required share of the known secrets.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.llm.batches import slices
from ratingfx.llm.convnet import ConvNet
from ratingfx.runtime import materialize

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
# Words as they are written in texts, also joined by signs, such as well-known or and/or.
_WORDS = re.compile(r"[+/_.=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+)(?:[+/_.=-]+|\Z))*\Z")
# Symbols of these characters in a view.
_LETTERS_AND_DIGITS = np.array([c + 1 for c in range(128) if chr(c).isalnum()], dtype=np.int32)
ASSIGN_CHARS = 12
# What the network sees of the text before a candidate, of the candidate at once, and after it.
BEFORE, BODY, AFTER = 24, 64, 8
# Views scored at once.
VIEWS = 1024
# Findings of each label that are learnt from at once, and the share of secrets that the
# threshold must keep.
TRAINING_ROWS = 6000
RECALL = 0.98
# Steps in which log odds are counted, for each unit.
ODDS_LEVELS = 1000

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def pattern_spans(text: str) -> list[Span]:
    """Findings of the fixed patterns in code points, by start and then kind."""
    found = [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)] + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= ASSIGN_CHARS]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of at least 12 token characters, with or without a digit, but for written words."""
    return [m.span() for m in _RUN.finditer(text) if not _WORDS.match(m.group())]


def views(text: str, start: int, end: int) -> Iterator[np.ndarray]:
    """A candidate with its surroundings as symbols, in parts of 64 characters."""
    for at in range(start, end, BODY):
        first, last = max(0, at - BEFORE), min(len(text), min(end, at + BODY) + AFTER)
        codes = np.frombuffer(text[first:last].encode("ascii", "replace"), dtype=np.uint8).astype(np.int32) + 1
        place = np.arange(first, last)
        yield np.stack([codes, 130 + ((place >= start) & (place < end))], axis=1)


@dataclass
class SecretModel:
    """A trained network and the log odds from which a candidate counts as a secret."""

    net: ConvNet
    threshold: float

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Candidates of each text that the network takes for secrets."""
        where = [(n, start, end) for n, text in enumerate(texts) for start, end in candidates(text)]
        best = np.full(len(where), -np.inf)
        shown = ((k, view) for k, (n, start, end) in enumerate(where) for view in views(texts[n], start, end))
        # A long candidate has many views, so the views are counted and not the candidates.
        while some := list(islice(shown, VIEWS)):
            np.maximum.at(best, [k for k, _ in some], self.net.scores([view for _, view in some]))
        found: list[list[Span]] = [[] for _ in texts]
        for (n, start, end), value in zip(where, best):
            if value >= self.threshold:
                found[n].append((start, 3, end))
        return found


def _bare(view: np.ndarray) -> np.ndarray:
    """A view with blank surroundings."""
    return np.where(view[:, 1:] == 130, (33, 130), view)


def _other(view: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A secret with other letters and digits and often shorter, as issuers differ in both."""
    signs = np.stack([rng.choice(_LETTERS_AND_DIGITS, len(view)), view[:, 1]], axis=1)
    inside = np.flatnonzero(view[:, 1] == 131)
    cut = inside[rng.integers(min(ASSIGN_CHARS, len(inside)), len(inside) + 1) :]
    return np.delete(np.where(view[:, 1:] == 131, signs, view), cut, axis=0)


def _examples(findings: list[tuple[np.ndarray, int]], rng: np.random.Generator) -> tuple[list[np.ndarray], np.ndarray]:
    """What the network learns from ``findings``, with labels.

    Each finding is also shown with blank surroundings, so a telling word before it is
    not all that counts, and the threshold holds for secrets that nothing announces.
    """
    bare = [_bare(view) for view, _ in findings]
    labels = np.array([label for _, label in findings])
    secrets = [_other(view, rng) for view, label in zip(bare, labels) if label == 1 for _ in range(3)]
    return [view for view, _ in findings] + bare + secrets, np.concatenate((labels, labels, np.ones(len(secrets), dtype=labels.dtype)))


def _held_out_odds(net: ConvNet, secrets: list[np.ndarray], rng: np.random.Generator) -> np.ndarray:
    """The log odds of secrets that were set aside, and of others like them, with nothing around them."""
    return net.scores([v for bare in map(_bare, secrets) for v in (bare, *(_other(bare, rng) for _ in range(8)))])


def _turns(findings: int) -> int:
    """How often the network goes through so many findings; a few need more steps."""
    return int(np.clip(40_000 // max(1, findings), 6, 30))


def train(findings: list[tuple[np.ndarray, int]], recall: float = RECALL) -> SecretModel:
    """Fit on four fifths of ``(view, label)`` pairs; the rest sets the threshold.

    The threshold is the highest that keeps ``recall`` of the secrets set aside.
    """
    rng = np.random.default_rng(5)
    aside = rng.permutation(len(findings)) % 5 == 0
    net = ConvNet(132, size=8, filters=12, widths=(2, 4, 6))
    use = [finding for finding, out in zip(findings, aside) if not out]
    held = [view for (view, label), out in zip(findings, aside) if out and label == 1]
    net.fit(*_examples(use, rng), epochs=_turns(len(use)))
    odds = np.sort(_held_out_odds(net, held, rng)) if held else np.zeros(1)
    return SecretModel(net, float(odds[int((1 - recall) * len(odds))]))


def _view(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(-1, 2).astype(np.int32)


def _trained_part(shared, turn: int):
    """The parameters of the shared network after it has seen one part of the findings once."""
    def run(part: pa.Table) -> pa.Table:
        rows = sorted(zip(part.column("view").to_pylist(), part.column("secret").to_pylist()))
        rng = np.random.default_rng((turn, len(rows)))
        net = shared.value.with_parameters(shared.value.parameters())
        net.seed = turn
        values = net.fit(*_examples([(_view(view), label) for view, label in rows], rng), epochs=1).parameters()
        return pa.table({"place": pa.array(np.arange(len(values))), "value": pa.array(values, pa.float64())})

    return run


def _odds_levels(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [_held_out_odds(shared.value, [_view(view)], np.random.default_rng(list(view)))
                     for view in part.column("view").to_pylist()]
            levels = np.floor(np.concatenate(found) * ODDS_LEVELS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(levels)], names=["level"])

    return run


def train_on_all(net: ConvNet, findings: DataFrame, held: DataFrame, parts: int, turns: int, recall: float = RECALL) -> SecretModel:
    """Go on training ``net`` on all ``findings(view, secret)``, however many; ``held`` sets the threshold.

    The findings are dealt into ``parts``. In each turn every part trains a copy of the network,
    and the mean of the copies is the network of the next turn. The threshold is the highest
    that keeps ``recall`` of all secrets in ``held``, to a thousandth of the log odds.
    """
    context = findings.sparkSession.sparkContext
    # The parts are small but take long to learn from, so they are not put together in one task.
    dealt = findings.withColumn("part", F.pmod(F.xxhash64(F.lit(1), "view"), F.lit(parts))).repartition(parts, "part")
    for turn in range(turns):
        copies = dealt.groupBy("part").applyInArrow(_trained_part(context.broadcast(net), turn), "place long, value double")
        mean = copies.groupBy("place").agg(F.avg("value").alias("value")).sort("place").toArrow()
        net = net.with_parameters(mean.column("value").to_numpy())
    levels = held.where("secret = 1").select("view").mapInArrow(_odds_levels(context.broadcast(net)), "level long")
    counts = levels.groupBy("level").count().sort("level").toArrow()
    below = np.cumsum(counts.column("count").to_numpy())
    if not len(below):
        return SecretModel(net, 0.0)
    lowest = np.searchsorted(below, int((1 - recall) * below[-1]), side="right")
    return SecretModel(net, counts.column("level")[int(lowest)].as_py() / ODDS_LEVELS)


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates as training findings: those that a fixed pattern confirms are secrets."""
    for part in slices(batches):
        seen, labels = [], []
        for text in part.column("text").to_pylist():
            if not text:
                continue
            known = pattern_spans(text)
            for start, end in candidates(text):
                # Sixteen decimal digits are as likely the number of a card or an order.
                secret = any(a < end and start < b for a, _, b in known) and not text[start:end].isdecimal()
                for view in views(text, start, end):
                    seen.append(view.astype(np.uint8).tobytes())
                    labels.append(int(secret))
        yield pa.RecordBatch.from_pydict({"view": pa.array(seen, pa.binary()), "secret": pa.array(labels, pa.int32())})


def pattern_findings(docs: DataFrame) -> DataFrame:
    """``(view, secret)``: all candidates of ``docs(text)``, labelled by the fixed patterns."""
    return docs.select("text").mapInArrow(_labelled, "view binary, secret int")


def fit(findings: DataFrame, rows: int = TRAINING_ROWS) -> SecretModel | None:
    """Train on all ``findings(view, secret)``.

    Up to ``rows`` findings of each label are learnt from at once. Of more, the first in a hash
    order only give the network to start with; it is then trained on all of them in parts of
    that size. Copies of a finding count once, so that a passage shared by many texts cannot
    outweigh others, and no finding set aside for the threshold was trained on.

    Returns None where one of the labels is missing, as there is nothing to tell apart.
    """
    different = materialize(findings.select("view", "secret").distinct())
    counts = {r["secret"]: r["count"] for r in different.groupBy("secret").count().collect()}
    if not (counts.get(0) and counts.get(1)):
        return None
    order = F.xxhash64("view")
    aside = F.pmod(order, F.lit(5)) == 0
    known = different if max(counts.values()) <= rows else different.where(~aside)
    first = [(_view(r.view), r.secret) for label in (0, 1)
             for r in known.where(F.col("secret") == label).orderBy(order).limit(rows).collect()]
    model = train(first)
    if known is different:
        return model
    return train_on_all(model.net, known, different.where(aside), -(-sum(counts.values()) // (2 * rows)), _turns(2 * rows))


def find_spans(texts: list[str], model: SecretModel | None) -> list[list[Span]]:
    """All pattern findings of each text, and the network's where they overlap none of these."""
    more = model.spans(texts) if model else [[] for _ in texts]
    found = []
    for text, extra in zip(texts, more):
        known = pattern_spans(text)
        found.append(sorted(known + [s for s in extra if not any(a < s[2] and s[0] < b for a, _, b in known)]))
    return found


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = find_spans([t or "" for t in part.column("text").to_pylist()], model.value)
            base = [[s for s in spans if s[1] < 3] for spans in found]
            counts = [pa.array([sum(s[1] == kind for s in spans) for spans in base], pa.int64()) for kind in range(3)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *counts,
                 pa.array([hashlib.sha256(_listed(spans).encode()).hexdigest() for spans in base]),
                 pa.array([_listed(spans) for spans in found])],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return run


def scan(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """The findings in each row of ``docs(doc_id, text)``; null texts have none.

    ``spans`` lists them as ``kind:start:end`` in code points, ``n_*`` and ``base_sha256``
    describe those of the fixed patterns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scan(shared), "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each stretch of findings replaced by ``[secret]``."""
    kept, at = [], 0
    for start, _, end in spans:
        if end <= at:
            continue
        if start >= at:
            kept += [text[at:start], "[secret]"]
        at = end
    return "".join([*kept, text[at:]])


def _redact(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text").to_pylist()
            found = find_spans([t or "" for t in texts], model.value)
            at = part.schema.get_field_index("text")
            clean = [redacted(text, spans) if spans else text for text, spans in zip(texts, found)]
            yield part.set_column(at, part.schema.field(at), pa.array(clean, part.schema.field(at).type))

    return run


def redact(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """``docs`` with the findings in its texts replaced; all rows and columns are returned."""
    return docs.mapInArrow(_redact(docs.sparkSession.sparkContext.broadcast(model)), docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, with a network trained on what the fixed patterns find there."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return scan(docs, fit(pattern_findings(docs)))
