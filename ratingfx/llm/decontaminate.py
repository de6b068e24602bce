"""Benchmark passages in training texts, found by FM-indexes.

Each task builds an FM-index over the words of one shard of texts at a time and
searches it backwards for every window of the benchmark. Ranks come from a wavelet
matrix, and occurrences are located by walking to the nearest sampled position.

Words that occur in no benchmark item cannot be part of an occurrence. They end a
run of known words, and runs shorter than the shortest window are left out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingfx.llm.batches import slices
from ratingfx.runtime import materialize

WINDOW_WORDS = 10
# Shorter items, such as "yes", are common speech: cutting them out would harm clean texts.
COMMON_SPEECH_WORDS = 5
SHARD_ROWS = 1024
SAMPLE_EVERY = 16
# Benchmark text searched for at once; a larger benchmark is searched in blocks.
BLOCK_BYTES = 16 * 1024 * 1024

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_BREAKS = [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]
_FOLD = bytearray(range(256))
for _code in _BREAKS:
    _FOLD[_code] = 0x20
for _code in range(0x41, 0x5B):
    _FOLD[_code] = _code + 0x20
_FOLD = bytes(_FOLD)


def words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z lower-cased, in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Bits:
    """A bit vector that counts the ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, at: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & mask)


class WaveletMatrix:
    """Ranks of any symbol in a sequence, one bit vector for each binary digit."""

    def __init__(self, sequence: np.ndarray, digits: int):
        self.levels = []
        for digit in reversed(range(digits)):
            bits = (sequence >> digit) & 1
            level = Bits(bits.astype(np.uint8))
            self.levels.append((digit, level, len(sequence) - int(bits.sum())))
            sequence = np.concatenate((sequence[bits == 0], sequence[bits == 1]))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        first = np.zeros_like(at)
        for digit, level, zeros in self.levels:
            one = ((symbol >> digit) & 1).astype(bool)
            a, b = level.ones(first), level.ones(at)
            first, at = np.where(one, zeros + a, first - a), np.where(one, zeros + b, at - b)
        return at - first


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """The suffixes of ``sequence`` in order; each 0 counts as a symbol of its own."""
    ends = sequence == 0
    n = len(sequence)
    rank = np.where(ends, np.cumsum(ends) - 1, ends.sum() + sequence)
    width = 1
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[:-width] = rank[width:] + 1
        key = rank * np.int64(n + int(sequence.max()) + 2) + np.where(ends, 0, following)
        order = np.argsort(key, kind="stable")
        steps = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        rank = np.empty(n, dtype=np.int64)
        rank[order] = steps
        width *= 2
        if steps[-1] == n - 1 or width >= n:
            return order


class FMIndex:
    """An FM-index of runs of symbols from 1 up, each run closed by a 0."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        order = suffix_order(sequence)
        self.last = sequence[order - 1]
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(sequence, minlength=symbols + 1))))
        self.ranks = WaveletMatrix(self.last, max(1, int(symbols).bit_length()))
        # Starts of runs are sampled too, so no walk crosses from one run into another.
        sampled = (self.last == 0) | (order % SAMPLE_EVERY == 0)
        self.sampled = Bits(sampled.astype(np.uint8))
        self.is_sampled, self.positions = sampled, order[sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which rows of ``patterns`` occur, and their ranges in the suffix order."""
        which = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), dtype=np.int64), np.full(len(patterns), len(self.last), dtype=np.int64)
        for column in patterns.T[::-1]:
            symbol = column[which]
            low = self.starts[symbol] + self.ranks.rank(symbol, low)
            high = self.starts[symbol] + self.ranks.rank(symbol, high)
            alive = high > low
            which, low, high = which[alive], low[alive], high[alive]
        return which, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The positions in the sequence of rows of the suffix order."""
        rows = rows.copy()
        found, steps = np.empty(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=np.int64)
        open_rows = np.arange(len(rows))
        while len(open_rows):
            at = rows[open_rows]
            done = self.is_sampled[at]
            found[open_rows[done]] = self.positions[self.sampled.ones(at[done])] + steps[open_rows[done]]
            open_rows, at = open_rows[~done], at[~done]
            symbol = self.last[at]
            rows[open_rows] = self.starts[symbol] + self.ranks.rank(symbol, at)
            steps[open_rows] += 1
        return found


class Phrases:
    """The windows of benchmark items, over a vocabulary of their words.

    A window is ``size`` consecutive words; an item with fewer words is one window.
    Items without words have none.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], size: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        by_length: dict[int, list[tuple[int, list[int]]]] = {}
        for number, (_, text) in enumerate(items):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            width = min(size, len(ids))
            for k in range(len(ids) - width + 1 if ids else 0):
                by_length.setdefault(width, []).append((number, ids[k : k + width]))
        self.windows = {}
        for width, found in by_length.items():
            patterns, which = np.unique(np.array([ids for _, ids in found]), axis=0, return_inverse=True)
            pairs = np.unique(np.stack([which.ravel(), [number for number, _ in found]], axis=1), axis=0)
            self.windows[width] = (patterns, pairs)

    def occurrences(self, texts: list[list[bytes]]) -> tuple[list[np.ndarray], list[set[int]]]:
        """For each text the words inside any occurrence, as a mask, and the items that occur."""
        masks = [np.zeros(len(text), dtype=bool) for text in texts]
        items: list[set[int]] = [set() for _ in texts]
        if not self.windows:
            return masks, items
        get = self.vocabulary.get
        known = np.fromiter((get(w, 0) for text in texts for w in (*text, b"")), dtype=np.int64,
                            count=sum(map(len, texts)) + len(texts))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], known > 0, [0])).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= min(self.windows)
        starts, ends = starts[long], ends[long]
        if not len(starts):
            return masks, items
        # The 0 that closes each run belongs to it.
        lengths = ends - starts + 1
        place = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
        index = FMIndex(known[place], len(self.vocabulary))
        offsets = np.concatenate(([0], np.cumsum([len(text) + 1 for text in texts])))
        marks = np.zeros(len(known) + 1, dtype=np.int64)
        for width, (patterns, pairs) in self.windows.items():
            which, low, high = index.search(patterns)
            if not len(which):
                continue
            counts = high - low
            rows = np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
            at = place[index.locate(rows)]
            np.add.at(marks, at, 1)
            np.add.at(marks, at + width, -1)
            text = np.searchsorted(offsets, at, side="right") - 1
            for document, pattern in np.unique(np.stack([text, np.repeat(which, counts)], axis=1), axis=0).tolist():
                first, last = np.searchsorted(pairs[:, 0], [pattern, pattern + 1])
                items[document].update(pairs[first:last, 1].tolist())
        hit = np.cumsum(marks)[:-1] > 0
        return [hit[a : b - 1] for a, b in zip(offsets[:-1], offsets[1:])], items


def _phrase_blocks(benchmark: DataFrame, size: int, least_words: int = 1) -> tuple[int, Callable[[int], Phrases]]:
    """How many blocks of bounded size the items fill, and a reader of one block.

    Items of fewer than ``least_words`` words are left out.
    """
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // BLOCK_BYTES) + 1
    split = rows.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks)))

    def read(block: int) -> Phrases:
        items = split.where(F.col("block") == block).collect()
        return Phrases([(r.item_id, r.text) for r in items if len(words(r.text)) >= least_words], size)

    return blocks, read


# What the search adds to a row: words, words that are hit, these as bits, and the items found.
_MARKS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                       T.StructField("hit", T.BinaryType()), T.StructField("items", T.ArrayType(T.StringType()))])


def _mark(phrases, columns: list[str]):
    """``columns`` and the marks of each row after the search for one more block of phrases."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SHARD_ROWS):
            texts = [words(text) for text in part.column("text").to_pylist()]
            hits, names = [], []
            for mask, found, hit, known in zip(*phrases.value.occurrences(texts), *(part.column(c).to_pylist() for c in ("hit", "items"))):
                bits = np.packbits(mask)
                hits.append(bits if hit is None else bits | np.frombuffer(hit, dtype=np.uint8))
                names.append(sorted({phrases.value.items[i] for i in found}.union(known or []) - {None}))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in columns), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([int(np.bitwise_count(h).sum()) for h in hits], pa.int64()),
                 pa.array([h.tobytes() for h in hits], pa.binary()), pa.array(names, pa.list_(pa.string()))],
                names=[*columns, *_MARKS.names])

    return run


def _marked(docs: DataFrame, benchmark: tuple[int, Callable[[int], Phrases]], columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with their marks, from one pass for each block of phrases.

    The driver and the tasks hold one block at a time, so a benchmark may have any size.
    """
    blocks, read = benchmark
    marked = docs.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in _MARKS])
    for block in range(blocks):
        last = block == blocks - 1
        kept = columns if last else docs.columns
        phrases = docs.sparkSession.sparkContext.broadcast(read(block))
        marked = marked.mapInArrow(_mark(phrases, kept), T.StructType([*docs.select(*kept).schema, *_MARKS]))
        if not last:
            marked = materialize(marked)
            phrases.unpersist()
    return marked


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` for each row of ``docs(doc_id, text)``.

    ``n_hit`` counts the words inside any occurrence of a window of
    ``benchmark(item_id, text)``; ``items`` lists the ids, as sorted strings, of the items
    with occurring windows. Null texts have no words. Occurrences in items without an id
    count as hits but are not listed.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return _marked(rows, _phrase_blocks(benchmark, window), ["doc_id"]).drop("hit")


def without_spans(text: str, hit: np.ndarray) -> str:
    """``text`` without the stretches from the first to the last word of each run of hits."""
    spans = [m.span() for m in WORD.finditer(text.translate(_LOWER))]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    kept, at = [], 0
    for first, last in zip(edges[::2], edges[1::2]):
        kept.append(text[at : spans[first][0]])
        at = spans[last - 1][1]
    return "".join([*kept, text[at:]])


_LOWER = {code: code + 32 for code in range(0x41, 0x5B)}


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the marked words cut out of their texts."""
    for part in slices(batches, SHARD_ROWS):
        texts = part.column("text").to_pylist()
        for i, (count, hit) in enumerate(zip(part.column("n_hit").to_pylist(), part.column("hit").to_pylist())):
            if count:
                texts[i] = without_spans(texts[i], np.unpackbits(np.frombuffer(hit, dtype=np.uint8)).astype(bool)[: len(words(texts[i]))])
        yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, part.schema.field("text").type)], names=["row", "text"])


def _clean(phrases):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SHARD_ROWS):
            texts = part.column("text").to_pylist()
            pending = list(range(len(texts)))
            while pending:
                masks, _ = phrases.value.occurrences([words(texts[i]) for i in pending])
                hit = [(i, mask) for i, mask in zip(pending, masks) if mask.any()]
                for i, mask in hit:
                    texts[i] = without_spans(texts[i], mask)
                # What now stands together may form a passage again.
                pending = [i for i, _ in hit]
            at = part.schema.get_field_index("text")
            yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    return run


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                    least_words: int = 1) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its texts; other texts stay as they are.

    All rows and columns are returned. Cutting is repeated until no window occurs. Items of
    fewer than ``least_words`` words are not cut out.
    """
    blocks, read = _phrase_blocks(benchmark, window, least_words)
    if blocks == 1:
        return docs.mapInArrow(_clean(docs.sparkSession.sparkContext.broadcast(read(0))), docs.schema)
    rows = docs.select(F.struct("*").alias("row"), "text")
    while True:
        marked = materialize(_marked(rows, (blocks, read), ["row", "text"]))
        if marked.where("n_hit > 0").isEmpty():
            return marked.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")
        rows = marked.mapInArrow(_cut, rows.schema)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, with the items they come from as a digest."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
