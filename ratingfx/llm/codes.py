"""Vectors compressed to short codes, one codebook entry for each part of a vector.

Every vector is turned into integers and cut into equal parts. Each part position has a
codebook learned by rounds of assigning parts to their nearest entry and moving the
entries to the mean of their parts. All of it is integer arithmetic, so the result does
not depend on how the rows are spread over tasks.

The nearest entry is searched by bitmasks. Of each dimension the entries' coordinates are
sorted, and for every prefix of that order a mask holds its entries as bits. Two searches
cut out the range within a radius around a coordinate, and the masks of all dimensions are
ANDed. What is left are the entries inside a cube; only those are measured. If the best of
them lies within the radius it is the nearest entry of all, otherwise the search is
repeated with a larger radius.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.llm.batches import slices
from ratingfx.runtime import counted_lookup, materialize

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Integer components are held within this bound, so that squared distances and sums fit 64 bits.
LARGEST = 1 << 28
WORD = 64


class EntryMasks:
    """Exact nearest-entry search over one codebook ``[entries, width]`` of integers."""

    def __init__(self, book: np.ndarray):
        self.book = book
        self.words = -(-len(book) // WORD)
        order = np.argsort(book, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(book.T, order, axis=1)
        bits = np.zeros((book.shape[1], len(book) + 1, self.words), dtype=np.uint64)
        for dim, entries in enumerate(order):
            bits[dim, np.arange(1, len(book) + 1), entries // WORD] = np.uint64(1) << (entries % WORD).astype(np.uint64)
        self.prefixes = np.bitwise_or.accumulate(bits, axis=1)
        # Half the usual distance between entries.
        spread = book.max(axis=0) - book.min(axis=0) if len(book) else np.zeros(1)
        self.radius = max(1, int(np.sqrt((spread.astype(float) ** 2).sum()) / 4))

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Bitmasks ``[points, words]`` of the entries at most ``radius`` away in every dimension."""
        found = np.full((len(points), self.words), ~np.uint64(0), dtype=np.uint64)
        for dim, line in enumerate(self.sorted):
            low = np.searchsorted(line, points[:, dim] - radius, side="left")
            high = np.searchsorted(line, points[:, dim] + radius, side="right")
            found &= self.prefixes[dim, high] & ~self.prefixes[dim, low]
        return found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each point's nearest entry; ties go to the lower index."""
        best = np.zeros(len(points), dtype=np.int64)
        error = np.zeros(len(points), dtype=np.int64)
        open_ = np.arange(len(points))
        radius = np.full(len(points), self.radius, dtype=np.int64)
        while len(open_):
            masks = self.within(points[open_], radius)
            least = np.full(len(open_), np.iinfo(np.int64).max)
            # Entries in descending order, so the lowest index among equals is written last.
            for entry in range(len(self.book) - 1, -1, -1):
                at = np.flatnonzero(masks[:, entry // WORD] >> np.uint64(entry % WORD) & np.uint64(1))
                apart = points[open_[at]] - self.book[entry]
                distance = np.einsum("ij,ij->i", apart, apart)
                closer = distance <= least[at]
                least[at[closer]], best[open_[at[closer]]] = distance[closer], entry
            error[open_] = least
            far = least > radius * radius
            some = least < np.iinfo(np.int64).max
            # The nearest entry is no further than the best one seen, if there was any.
            reach = np.where(some, np.ceil(np.sqrt(np.where(some, least, 0))) + 1, radius * 2.0)
            open_, radius = open_[far], reach[far].astype(np.int64)
        return best, error


@dataclass
class Codebooks:
    """Entries ``[parts, entries, width]`` learned by ``fit``."""

    entries: np.ndarray

    @property
    def length(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """SHA-256 of all components in order, in decimal and joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is not null and has only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.where(F.col(vector).isNotNull() & finite)


def integers(column: pa.Array, length: int) -> np.ndarray:
    """``[rows, length]`` integers of a column of vectors; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.zeros((len(column), length), dtype=np.int64)
    whole[np.arange(length) < sizes[:, None]] = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST)
    return whole


def _sums(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books: np.ndarray = shared.value.entries
        parts, entries, width = books.shape
        masks = [EntryMasks(book) for book in books]
        total = np.zeros((parts * entries, width + 1), dtype=np.int64)
        for batch in slices(batches, 4096):
            whole = integers(batch.column("vector"), parts * width).reshape(-1, parts, width)
            for part in range(parts):
                best, _ = masks[part].nearest(whole[:, part])
                order = np.argsort(best, kind="stable")
                used, first = np.unique(best[order], return_index=True)
                rows = np.column_stack((whole[order, part], np.ones(len(order), dtype=np.int64)))
                total[part * entries + used] += np.add.reduceat(rows, first, axis=0)
        at = np.flatnonzero(total[:, -1])
        flat = pa.array(total[at].ravel())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(at, width + 1)), pa.array(np.tile(np.arange(width + 1), len(at))), flat],
            names=["entry", "place", "total"])

    return run


def fit(vectors: DataFrame, vector: str = "vector", key: str = "id", parts: int = PARTS, entries: int = ENTRIES,
        rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks of the ``vector`` column, learned from all rows.

    They start as the parts of the first rows by ``key``. A vector shorter than the longest
    one counts as filled up with zeros. Rows without a usable vector are left out; None
    when no row is left. Each task adds up its own parts, so a round shuffles and returns
    one number for each component of the codebooks and task.
    """
    kept = usable(vectors, vector).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return None
    width = max(1, -(-longest // parts))
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    start = integers(pa.array([r.vector for r in first], pa.list_(pa.float64())), parts * width)
    books = Codebooks(start.reshape(len(first), parts, width).transpose(1, 0, 2).copy())
    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast(books)
        sums = kept.select("vector").mapInArrow(_sums(shared), "entry long, place long, total long")
        moved = books.entries.reshape(-1, width).copy()
        total = np.zeros((len(moved), width + 1), dtype=np.int64)
        for row in sums.groupBy("entry", "place").agg(F.sum("total").alias("total")).collect():
            total[row.entry, row.place] = row.total
        used = total[:, -1] > 0
        moved[used] = total[used, :-1] // total[used, -1:]
        books = Codebooks(moved.reshape(books.entries.shape))
    return books


def _codes(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books: np.ndarray = shared.value.entries
        masks = [EntryMasks(book) for book in books]
        digits = 2 * max(1, -(-(books.shape[1] - 1).bit_length() // 8))
        for batch in slices(batches, 4096):
            whole = integers(batch.column("_vector"), shared.value.length).reshape(-1, *books.shape[::2])
            found = [m.nearest(whole[:, part]) for part, m in enumerate(masks)]
            names = np.array([format(k, f"0{digits}x") for k in range(books.shape[1])], dtype=object)
            code = sum((names[best] for best, _ in found[1:]), names[found[0][0]])
            rest = [c for c in batch.schema.names if c != "_vector"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in rest], pa.array(code, pa.string()),
                 pa.array(sum(error for _, error in found), pa.int64())],
                names=[*rest, "code", "error"])

    return run


def encode(vectors: DataFrame, books: Codebooks, vector: str = "vector") -> DataFrame:
    """Replace ``vector`` by its ``code`` in hexadecimal and the squared ``error`` of that code.

    Rows without a usable vector are dropped. Repeated rows each get their code. Other
    columns stay; any named ``code`` or ``error`` before are replaced.
    """
    rest = [c for c in vectors.columns if c not in (vector, "code", "error")]
    kept = usable(vectors, vector).select(*rest, F.col(vector).alias("_vector"))
    schema = kept.drop("_vector").schema.add("code", "string").add("error", "long")
    return kept.mapInArrow(_codes(vectors.sparkSession.sparkContext.broadcast(books)), schema)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and of all that share its label."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    books = fit(rows, "embedding", "vec_id")
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = materialize(encode(rows, books, "embedding"))
    labels = materialize(coded.groupBy("label").agg(F.count("*").alias("n"), F.sum("error").alias("label_error")))
    size = labels.agg(F.count("*").alias("labels"), F.sum("n").alias("rows")).first()
    found = counted_lookup(coded, labels, "label", ["label_error"], rows=size["labels"], fact_rows=size["rows"] or 0,
                           row_bytes=64, spread_by=["vec_id"], null_safe=True)
    return found.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
