"""Spelling variants: which words of a corpus differ from others by a single letter.

Every word generates its neighbourhood, all strings made by deleting or replacing one
letter. Nearly all of these strings are no words, so before anything is shuffled they are
held against Bloom filters of the vocabulary, one for each word length, which Spark
broadcasts. A filter is cut into blocks of one machine word, and all bits of a string lie
in one block. Only strings that pass are joined to the vocabulary, which removes the false
positives. A vocabulary whose filters exceed the size of a broadcast is probed in passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.llm.batches import slices
from ratingfx.runtime import materialize

LETTER_RUNS = r"[A-Za-zÀ-ÿ]"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# A word's form is a near word that occurs at least this many times as often.
FORM_RATIO = 5
WORDS_PER_BLOCK = 4
BITS_PER_WORD = 4
# Blocks in one broadcast: 32 MB.
PASS_BLOCKS = 1 << 22
# Generated strings held in memory at once.
PROBES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(length, _BASE, dtype=np.uint64))))


def code_points(words: pa.Array, length: int) -> np.ndarray:
    """``[words, length]`` code points of words that all have ``length`` letters."""
    text = "".join(words.to_pylist()).encode("utf-32-le")
    return np.frombuffer(text, dtype="<u4").reshape(-1, length).astype(np.uint64)


def keys(letters: np.ndarray) -> np.ndarray:
    """A 64-bit key of each row of letters; changing one letter changes one term of a sum."""
    return (letters * _powers(letters.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)


def block_bits(found: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each key and its bits there."""
    h = _mixed(found)
    bits = np.zeros_like(h)
    for k in range(BITS_PER_WORD):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * k)) & np.uint64(63))
    return ((h >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Table]]:
    lengths = batch.column("length").to_numpy()
    table = pa.Table.from_batches([batch])
    for length in np.unique(lengths):
        yield int(length), table.filter(pa.array(lengths == length))


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 4096):
        for length, table in _by_length(batch):
            found = keys(code_points(table.column("word").combine_chunks(), length)).view(np.int64)
            yield from table.append_column("key", pa.array(found)).to_batches()


def _filter_words(blocks: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 65536):
            for length, table in _by_length(batch):
                block, bits = block_bits(table.column("key").to_numpy().view(np.uint64), blocks[length])
                yield pa.RecordBatch.from_arrays(
                    [table.column("length").combine_chunks(), pa.array(block), pa.array(bits.view(np.int64))],
                    names=["length", "block", "bits"])

    return run


def passes(blocks: dict[int, int], most: int) -> list[dict[int, tuple[int, int]]]:
    """Block ranges by length, in passes of at most ``most`` blocks."""
    found, room = [{}], most
    for length, count in sorted(blocks.items()):
        start = 0
        while start < count:
            if not room:
                found.append({})
                room = most
            end = min(count, start + room)
            found[-1][length] = (start, end)
            room -= end - start
            start = end
    return found


def _probes(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Keys of the strings one edit away, as (their length, key, row, place, letter); letter 0 means deleted.

    Of two words that differ in one letter only the one with the lower letter generates the
    other, and a string that several deletions give comes up once.
    """
    rows, length = letters.shape
    powers = _powers(length)
    terms = letters * powers[:-1]
    ends = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = ends[:, -1:]
    shorter = ends - terms + (whole - ends) * _INVERSE
    first = np.column_stack((np.ones(rows, dtype=bool), letters[:, 1:] != letters[:, :-1]))
    row, place = np.nonzero(first)
    if length > 1:
        yield length - 1, shorter[row, place], row, place, np.zeros(len(row), dtype=np.uint64)
    step = max(1, PROBES // (rows * len(alphabet)))
    for start in range(0, length, step):
        old = letters[:, start : start + step, None]
        row, place, letter = np.nonzero(alphabet > old)
        new = alphabet[letter]
        place += start
        yield length, whole[row, 0] + (new - letters[row, place]) * powers[place], row, place, new


def _neighbours(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet, blocks, filters = shared.value
        for batch in slices(batches, 1024):
            for length, table in _by_length(batch):
                step = max(1, PROBES // (length * (len(alphabet) + 8)))
                for start in range(0, len(table), step):
                    part = table.slice(start, step)
                    letters = code_points(part.column("word").combine_chunks(), length)
                    for target, key, row, place, letter in _probes(letters, alphabet):
                        if target not in filters:
                            continue
                        first, words = filters[target]
                        block, bits = block_bits(key, blocks[target])
                        here = np.flatnonzero((block >= first) & (block < first + len(words)))
                        hit = here[words[block[here] - first] & bits[here] == bits[here]]
                        if not len(hit):
                            continue
                        own = part.take(pa.array(row[hit]))
                        yield pa.RecordBatch.from_arrays(
                            [own.column("word").combine_chunks(), own.column("n").combine_chunks(),
                             pa.array(key[hit].view(np.int64)), pa.array(place[hit]),
                             pa.array([chr(c) if c else "" for c in letter[hit].tolist()], pa.string())],
                            names=["word", "n", "key", "place", "letter"])

    return run


def near_words(vocabulary: DataFrame, pass_blocks: int = PASS_BLOCKS) -> DataFrame:
    """``(word, n, near, near_n)``: all pairs of different words one letter apart, in both directions.

    ``vocabulary(word, n)`` has one row for each word. Two words are near if one inserted,
    deleted or replaced letter makes one of the other. Null and empty words have no near ones.
    """
    spark = vocabulary.sparkSession
    words = vocabulary.where("word <> ''").select("word", F.col("n").cast("long").alias("n"), F.length("word").alias("length"))
    words = materialize(words.mapInArrow(_keyed, "word string, n long, length int, key long"))
    counts = {r["length"]: r["count"] for r in words.groupBy("length").count().collect()}
    if not counts:
        return spark.createDataFrame([], "word string, n long, near string, near_n long")
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in letters if r.letter), dtype=np.uint64)
    blocks = {length: -(-n // WORDS_PER_BLOCK) for length, n in counts.items()}
    found = []
    for ranges in passes(blocks, pass_blocks):
        own = words.where(F.col("length").isin(list(ranges)))
        rows = own.mapInArrow(_filter_words(blocks), "length int, block long, bits long").groupBy("length", "block").agg(
            F.expr("bit_or(bits)").alias("bits"))
        inside = F.lit(False)
        for length, (start, end) in ranges.items():
            inside |= (F.col("length") == length) & F.col("block").between(start, end - 1)
        table = rows.where(inside).toArrow()
        filters = {length: (start, np.zeros(end - start, dtype=np.uint64)) for length, (start, end) in ranges.items()}
        lengths, places = table.column("length").to_numpy(), table.column("block").to_numpy()
        bits = table.column("bits").to_numpy().view(np.uint64)
        for length, (start, filter_words) in filters.items():
            at = lengths == length
            filter_words[places[at] - start] = bits[at]
        probing = words.where(F.col("length").isin(sorted({n + k for n in ranges for k in (0, 1)})))
        found.append(probing.mapInArrow(_neighbours(spark.sparkContext.broadcast((alphabet, blocks, filters))),
                                        "word string, n long, key long, place long, letter string"))
    positives = found[0]
    for more in found[1:]:
        positives = positives.unionByName(more)
    edited = F.expr("concat(substring(word, 1, int(place)), letter, substring(word, int(place) + 2))")
    exact = positives.withColumn("near", edited).join(
        words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("key")), ["key", "near"])
    pairs = materialize(exact.select("word", "n", "near", "near_n"))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for each row of ``forms(word, form)``: the end of its chain of forms.

    Chains must not close. The steps skipped double with every join, so a chain of n words
    takes log2(n) of them.
    """
    ends = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = materialize(ends.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        ends = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return ends


def group_variants(vocabulary: DataFrame, ratio: int = FORM_RATIO, pass_blocks: int = PASS_BLOCKS) -> DataFrame:
    """Each word with its more usual form and the form at the end of the chain.

    Returns ``word, form, root, n, n_near, form_n``. The form is the near word with the
    highest ``n``, ties by code points, if that is at least ``ratio`` (over 1) times the word's own.
    """
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(vocabulary, pass_blocks).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    words = vocabulary.where("word is not null").select("word", F.col("n").cast("long").alias("n"))
    usual = F.col("best.near_n") >= ratio * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, F.col("best.near_n")).alias("form_n")))
    ends = roots(found.where("form is not null").select("word", "form"))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def damaged_vocabulary(docs: DataFrame, every: int = 199, least_length: int = LEAST_LENGTH,
                       least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: the words of ``docs(doc_id, text)``, some of them short of a letter.

    Words are runs of Latin letters, with A-Z lower-cased. About one in ``every`` distinct
    words of a document loses a letter there, chosen by a checksum, as typing errors do. Words
    shorter than ``least_length`` after that, or rarer than ``least_count``, are left out, and
    null texts have no words.
    """
    runs = docs.select(F.col("doc_id").cast("string").alias("doc"), F.explode(
        F.regexp_extract_all("text", F.lit(f"{LETTER_RUNS}{{{least_length},}}"), F.lit(0))).alias("run"))
    lower = runs.select("doc", F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("run"))
    check = lower.withColumn("h", F.crc32(F.concat(F.coalesce("doc", F.lit("")), F.lit(":"), F.col("run")).cast("binary")))
    at = F.expr("int(h % length(run))")
    short = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    words = check.select(F.when(F.col("h") % every == 0, short).otherwise(F.col("run")).alias("word"))
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= least_count)


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_variants(materialize(damaged_vocabulary(docs)))
