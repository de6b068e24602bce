"""Near-duplicate documents by b-bit MinHash over word shingles.

Every text becomes the set of its distinct shingles. The set's minima under many
hash orders give band keys; texts sharing a band key are candidates, and the low
bits of their minima, packed into a few machine words, estimate the similarity by
counting equal bits (Li and Koenig, 2010). Candidates are joined into coarse
groups, and inside each of these the links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.llm.batches import runs, slices
from ratingfx.llm.graph import components
from ratingfx.runtime import checkpoint_root, materialize

BANDS = 32
BAND_ROWS = 5
HASHES = BANDS * BAND_ROWS
LOW_BITS = 2
# Coarse groups join candidates down to this estimate. The estimate of a pair with a
# similarity of 0.8 has a standard deviation of about 0.04, so it lies 5 above.
COARSE_SIMILARITY = 0.6
# Distances add up at most: what is 0.8 alike to a text this close to a third one is over
# 0.6 alike to the third, with room for the error of the estimates.
CLOSE_SIMILARITY = 0.9
# Shingles compared at once inside a task; a larger group is cut into blocks.
BLOCK_SHINGLES = 2_000_000

_RNG = np.random.default_rng(20_240_601)
_FACTOR = _RNG.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _RNG.integers(0, 2**32, HASHES, dtype=np.uint32)
_BASE = 0x9E3779B97F4A7C15
_LONGEST_RUN = 4096
_POWERS = np.cumprod(np.full(_LONGEST_RUN, _BASE, dtype=np.uint64))
_PAIRS = np.uint64(0x5555555555555555)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``text``; words are separated by ASCII white space."""
    data = np.frombuffer(text, dtype=np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    begin = np.repeat(starts, lengths)
    letters = np.flatnonzero(inside)
    place = letters - begin
    terms = (data[letters].astype(np.uint64) + np.uint64(1)) * _POWERS[place % _LONGEST_RUN]
    if lengths.max() > _LONGEST_RUN:
        terms *= _mixed((place // _LONGEST_RUN).astype(np.uint64) + np.uint64(_BASE)) | np.uint64(1)
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    return _mixed(np.add.reduceat(terms, first) + lengths.astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the ``words``-word shingles of ``text``, A-Z lower-cased.

    A text with fewer words gives its whole sequence as one shingle; a null text or
    one without words gives an empty set.
    """
    h = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    if not len(h):
        return h
    width = min(words, len(h))
    joined = np.full(len(h) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        joined = _mixed(joined * np.uint64(_BASE) + h[k : len(h) - width + 1 + k])
    return np.unique(joined)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The band keys and the packed low bits of the minima of a non-empty set."""
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(small), 4096):
        ranks = _FACTOR[:, None] * small[start : start + 4096] + _SHIFT[:, None]
        np.minimum(least, ranks.min(axis=1), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, BAND_ROWS).T:
        keys = _mixed(keys * np.uint64(_BASE) + column)
    low = ((least ^ (least >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - LOW_BITS)
    bits = np.stack([(low >> np.uint32(1)) & np.uint32(1), low & np.uint32(1)], axis=1).astype(np.uint8)
    return keys.view(np.int64), np.packbits(bits.ravel()).tobytes()


def similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of packed signatures, corrected for chance matches."""
    differ = one ^ others
    differ = (differ | (differ >> np.uint64(1))) & _PAIRS
    equal = 1 - np.bitwise_count(differ).sum(axis=1, dtype=np.int64) / HASHES
    chance = 0.5**LOW_BITS
    return (equal - chance) / (1 - chance)


def _profiles(words: int):
    schema = pa.schema([("row_key", pa.string()), ("doc_id", pa.int64()), ("n_shingles", pa.int64()),
                        ("set_key", pa.string()), ("bands", pa.list_(pa.int64())), ("bits", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            out: list[list] = [[], [], [], []]
            for text in part.column("text").to_pylist():
                found = shingle_set(text, words)
                keys, bits = signature(found) if len(found) else (None, None)
                folded = (_mixed(found).sum(), (_mixed(found + np.uint64(7)) * np.uint64(_BASE)).sum())
                for column, value in zip(out, (len(found), f"{folded[0]:016x}{folded[1]:016x}" if len(found) else None,
                                               keys, bits)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [part.column("row_key"), part.column("doc_id"), pa.array(out[0], pa.int64()), pa.array(out[1], pa.string()),
                 pa.array(out[2], pa.list_(pa.int64())), pa.array(out[3], pa.binary())], schema=schema)

    return run


_LINKS = "a string, b string"


def _links(pairs: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.string()),
                                       pa.array([p[1] for p in pairs], pa.string())], names=["a", "b"])


def spanning_links(count: int, alike) -> list[tuple[int, int]]:
    """Fewer than ``count`` links that join all members that are near each other.

    ``alike(i)`` gives two masks: the members near member i, and those so close to it that
    whatever is near them is near i too. The latter need not be compared with the others
    themselves, and nothing is compared once all members are joined.
    """
    group = np.arange(count)
    waiting = np.ones(count, dtype=bool)
    found = []
    for pivot in range(count):
        if not waiting[pivot]:
            continue
        near, close = alike(pivot)
        waiting &= ~close
        for other in np.unique(group[near]):
            if other != group[pivot]:
                found.append((pivot, int(np.flatnonzero(near & (group == other))[0])))
                group[group == other] = group[pivot]
        if len(found) == count - 1:
            break
    return found


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each band bucket of a sorted partition, by estimated similarity."""
    pairs: list[tuple[str, str]] = []
    for run in runs(batches, "band"):
        if run.num_rows < 2:
            continue
        names = run.column("set_key").to_pylist()
        bits = np.frombuffer(b"".join(run.column("bits").to_pylist()), dtype=np.uint64).reshape(len(names), -1)

        def alike(i: int) -> tuple[np.ndarray, np.ndarray]:
            estimate = similarity(bits[i], bits)
            return estimate >= COARSE_SIMILARITY, estimate >= CLOSE_SIMILARITY

        pairs += [(names[i], names[j]) for i, j in spanning_links(len(names), alike)]
        if len(pairs) > 20_000:
            yield _links(pairs)
            pairs = []
    yield _links(pairs)


def confirmed_links(sets: list[np.ndarray], percent: int, settled: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join all members of equal component under exact Jaccard >= percent / 100.

    Each member is held against the earlier ones that it is not yet joined to, by
    counting shared shingles in an inverted list. Two settled members are known to be
    connected and are not compared.
    """
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    owner, flat = owner[order], flat[order]
    starts = np.flatnonzero(np.concatenate(([True], flat[1:] != flat[:-1])))
    ends = np.append(starts[1:], len(flat))
    values = flat[starts]
    group = np.arange(len(sets))
    if settled is not None and settled.any():
        group[settled] = np.flatnonzero(settled)[0]
    found = []
    for i in range(1, len(sets)) if settled is None else np.flatnonzero(~settled):
        if settled is None and (group[:i] == group[i]).all():
            continue
        places = np.searchsorted(values, sets[i])
        lists = [owner[starts[p]:ends[p]] for p in places if ends[p] - starts[p] > 1]
        if not lists:
            continue
        shared = np.bincount(np.concatenate(lists), minlength=len(sets))
        linked = 100 * shared >= percent * (sizes[i] + sizes - shared)
        for other in np.unique(group[linked]):
            if other != group[i]:
                j = int(np.flatnonzero(linked & (group == other))[0])
                found.append((int(i), j))
                group[group == other] = group[i]
    return found


def _confirm(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: list[tuple[str, str]] = []
        for block in runs(batches, "block"):
            names, sets, settled = [], [], []
            seen = set()
            for name, text, done in zip(*(block.column(c).to_pylist() for c in ("set_key", "text", "settled"))):
                if name not in seen:
                    seen.add(name)
                    names.append(name)
                    sets.append(shingle_set(text, words))
                    settled.append(done)
            flags = np.array(settled)
            pairs += [(names[i], names[j]) for i, j in confirmed_links(sets, percent, flags if flags.any() else None)]
            if len(pairs) > 20_000:
                yield _links(pairs)
                pairs = []
        yield _links(pairs)

    return run


def _confirmed(rows: DataFrame, words: int, percent: int) -> DataFrame:
    sorted_rows = rows.repartition("block").sortWithinPartitions("block")
    return sorted_rows.mapInArrow(_confirm(words, percent), _LINKS)


def _text_key() -> Column:
    return F.md5(F.coalesce("text", F.lit("")))


def linked_groups(docs: DataFrame, words: int, percent: int, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``(row_key, doc_id, n_shingles, group)`` for each row of ``docs(doc_id, text)``.

    Texts whose shingle sets overlap by at least ``percent`` of their union are linked, and
    rows that links connect have the same ``group``. It is null for rows without words.
    ``row_key`` is a digest of the text.

    Equal sets are one node from the start, so copies never form pairs. Groups whose
    sets exceed ``block_shingles`` are cut into blocks, each held against one common
    block. Members that this leaves apart are then held against the whole group, by pairs
    of blocks, so that no task ever holds more than two.
    """
    spark = docs.sparkSession
    keyed = docs.select(_text_key().alias("row_key"), F.col("doc_id").cast("long"), "text")
    path = f"{checkpoint_root(spark)}/near-duplicates/{spark.sql('select uuid()').first()[0]}"
    keyed.mapInArrow(_profiles(words), "row_key string, doc_id long, n_shingles long, set_key string, "
                                       "bands array<long>, bits binary").write.parquet(path)
    profiles = spark.read.parquet(path)
    # Equal sets have equal bands and bits, so any row's will do.
    sets = profiles.where("set_key is not null").groupBy("set_key").agg(
        F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    buckets = sets.select(F.explode("bands").alias("band"), "set_key", "bits")
    coarse = components(buckets.repartition("band").sortWithinPartitions("band").mapInArrow(_candidates, _LINKS))

    chosen = profiles.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct("row_key", "doc_id")).alias("at"), F.first("n_shingles").alias("size"))
    member = chosen.join(coarse.withColumnRenamed("node", "set_key"), "set_key")
    weight = member.groupBy("root").agg(F.sum("size").alias("total"))
    member = member.join(weight, "root").select(
        "set_key", "root", "at", "size", F.ceil(F.col("total") / block_shingles).cast("int").alias("blocks"))
    member = member.withColumn("own", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
    texts = keyed.join(member, (keyed.row_key == F.col("at.row_key")) & keyed.doc_id.eqNullSafe(F.col("at.doc_id")))
    texts = materialize(texts.select("set_key", "root", "size", "blocks", "own", "text"))

    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    named = F.concat_ws(":", "root", "in").alias("block")
    spread = texts.withColumn("in", F.explode(F.when(F.col("own") == 0, every).otherwise(F.array("own"))))
    links = materialize(_confirmed(spread.select("set_key", "text", F.lit(False).alias("settled"), named), words, percent))
    if not texts.where("blocks > 1").isEmpty():
        links = links.unionByName(_between_blocks(texts.where("blocks > 1"), links, words, percent, block_shingles))
    exact = components(links)

    return profiles.join(exact.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "row_key", "doc_id", "n_shingles", F.coalesce("root", "set_key").alias("group"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the least doc_id reachable by links and ``kept`` marks the row that
    has it. Rows without words are linked with nothing and kept. A null doc_id stays null;
    its row is represented by the least other id of its group, and it is kept if the group
    has none. Of repeated rows with the least id, all are marked.
    """
    grouped = linked_groups(docs, words, percent)
    least = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("least", "doc_id"), F.col("least").isNull()).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the least doc_id.

    Rows without words all stay. A null doc_id comes last. Rows that repeat both doc_id and
    text are one document and stay or go together.
    """
    grouped = linked_groups(docs, words, percent).where("group is not null")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")
    first = grouped.groupBy("group").agg(F.min(place).alias("first"))
    removed = grouped.join(first, "group").where(place != F.col("first")).select("row_key", F.col("doc_id").alias("_id")).distinct()
    keyed = docs.withColumn("_text_key", _text_key())
    return keyed.join(removed, (keyed._text_key == removed.row_key) & keyed.doc_id.eqNullSafe(removed._id), "left_anti").drop("_text_key")


def _between_blocks(texts: DataFrame, links: DataFrame, words: int, percent: int, block_shingles: int) -> DataFrame:
    """Links of the members outside the largest component of their group, against the whole group.

    The component and the members outside it are cut into blocks of their own. Each block
    from outside meets every other block in a task for the two.
    """
    labelled = texts.join(components(links).withColumnRenamed("root", "part"), texts.set_key == F.col("node"), "left")
    labelled = labelled.withColumn("part", F.coalesce("part", "set_key")).drop("node")
    parts = labelled.groupBy("root", "part").agg(F.count("*").alias("count"), F.sum("size").alias("size"))
    main = parts.groupBy("root").agg(
        F.max_by(F.struct("part", "size"), F.struct("count", "part")).alias("main"), F.sum("size").alias("total"))
    main = main.where("total > main.size").select(
        "root", F.col("main.part").alias("main"), F.ceil(F.col("main.size") / block_shingles).cast("int").alias("inner"),
        F.ceil((F.col("total") - F.col("main.size")) / block_shingles).cast("int").alias("outer"))
    marked = labelled.drop("own").join(main, "root").withColumn("settled", F.col("part") == F.col("main"))
    own = F.when(F.col("settled"), F.pmod(F.xxhash64("set_key"), "inner")).otherwise(
        F.col("inner") + F.pmod(F.xxhash64("set_key"), "outer")).cast("int")
    last = F.col("inner") + F.col("outer") - 1
    others = F.when(F.col("settled"), F.sequence("inner", last)).otherwise(F.array_remove(F.sequence(F.lit(0), last), F.col("own")))
    placed = marked.withColumn("own", own).withColumn("other", F.explode(others))
    pair = F.concat_ws(":", "root", F.least("own", "other"), F.greatest("own", "other")).alias("block")
    return _confirmed(placed.select("set_key", "text", "settled", pair), words, percent)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table on two-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, words=2)
