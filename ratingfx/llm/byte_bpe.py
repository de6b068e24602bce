"""Byte-level BPE encoding and decoding of whole texts.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel.
A pre-tokeniser that starts anywhere soon finds the same boundaries as one that
started at the beginning, so neighbouring chunks are stitched at the first boundary
that both found in their overlap. The pieces between these cuts are encoded
independently, and decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.llm.batches import runs, slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256

_WORD_END = re.compile(r"\S(?=\s)")
_KEY_DDL = "row long, doc_id long"


def rank_file(path: str | None = None) -> bytes:
    """The contents of a rank file, by default the multilingual one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return lines.read()


@lru_cache(maxsize=2)
def coding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file, kept for the life of a Python worker."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def chunks(text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[tuple[int, int]]:
    """Spans of ``size`` characters, each reaching at least ``overlap`` into the next.

    Every overlap holds a place where white space follows another character. All
    pre-tokenisations have a boundary there, so the two chunks can be stitched; text
    without such a place is not cut.
    """
    spans, start = [], 0
    while True:
        after = start + size
        place = _WORD_END.search(text, after + overlap) if after + overlap < len(text) else None
        if place is None:
            return spans + [(start, len(text))]
        spans.append((start, place.end() + 1))
        start = after


def boundaries(text: str, start: int) -> list[int]:
    """Where pre-tokens end that neither end with white space nor touch the end of ``text``."""
    ends = (m.end() for m in regex.finditer(SPLIT_PATTERN, text))
    return [start + end for end in ends if end < len(text) and not text[end - 1].isspace()]


def _cut(size: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 16):
            for row, doc_id, text in zip(*(part.column(c).to_pylist() for c in ("row", "doc_id", "text"))):
                spans = chunks(text, size, overlap)
                ends = [0, *(b for _, b in spans)]
                for first in range(0, len(spans), 64):
                    some = spans[first : first + 64]
                    yield pa.RecordBatch.from_pydict({
                        "row": [row] * len(some), "doc_id": pa.array([doc_id] * len(some), pa.int64()),
                        "piece": list(range(first, first + len(some))), "start": [a for a, _ in some],
                        "shared": ends[first : first + len(some)],
                        "text": [text[a:b] for a, b in some]})

    return run


def _pretokenise(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 16):
            heads, tails = [], []
            for start, shared, text in zip(*(part.column(c).to_pylist() for c in ("start", "shared", "text"))):
                ends = np.array(boundaries(text, start), dtype=np.int64)
                # The previous chunk reaches up to ``shared``; the next one starts ``size`` further on.
                heads.append(ends[ends < shared])
                tails.append(ends[ends > start + size])
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))],
                names=[*part.schema.names, "head", "tail"])

    return run


def _stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each piece between the cuts, from sorted chunks of whole texts."""
    for run in runs(batches, "row"):
        columns = {name: run.column(name).to_pylist() for name in run.schema.names}
        cut = 0
        for k, (start, text) in enumerate(zip(columns["start"], columns["text"])):
            following = set(columns["head"][k + 1]) if k + 1 < run.num_rows else set()
            upto = next((end for end in columns["tail"][k] if end in following), start + len(text))
            yield pa.RecordBatch.from_pydict({
                "row": [columns["row"][k]], "doc_id": pa.array([columns["doc_id"][k]], pa.int64()),
                "piece": [columns["piece"][k]], "text": [text[cut - start : upto - start]]})
            cut = upto


def _encode(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = coding(ranks.value).encode_to_numpy
        for part in slices(batches):
            ids = [encode(text or "", disallowed_special=()).astype(np.int32) for text in part.column("text").to_pylist()]
            offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
            kept = [n for n in part.schema.names if n != "text"]
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in kept), tokens], names=[*kept, "tokens"])

    return run


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in runs(batches, "row"):
        tokens = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in run.column("tokens").chunks])
        yield pa.RecordBatch.from_pydict({
            "row": [run.column("row")[0].as_py()], "doc_id": pa.array([run.column("doc_id")[0].as_py()], pa.int64()),
            "tokens": pa.array([tokens], pa.list_(pa.int32()))})


def encode(docs: DataFrame, ranks: bytes | None = None, chunk: int = CHUNK_CHARS,
           overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``(doc_id, tokens)`` for each row of ``docs(doc_id, text)``, without special tokens.

    The ids are those of encoding each whole text at once. A null text gives no tokens,
    repeated rows and null doc_ids are kept. A text of at most ``chunk`` characters is one
    piece and is encoded where it is read; only longer ones are shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks or rank_file())
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    whole = rows.where(F.coalesce(F.length("text"), F.lit(0)) <= chunk).mapInArrow(
        _encode(shared), f"{_KEY_DDL}, tokens array<int>")
    cut = rows.where(F.length("text") > chunk).mapInArrow(
        _cut(chunk, overlap), f"{_KEY_DDL}, piece long, start long, shared long, text string")
    found = cut.repartition("row", "piece").mapInArrow(
        _pretokenise(chunk), f"{_KEY_DDL}, piece long, start long, shared long, text string, head array<long>, tail array<long>")
    pieces = found.repartition("row").sortWithinPartitions("row", "piece").mapInArrow(
        _stitch, f"{_KEY_DDL}, piece long, text string")
    coded = pieces.repartition("row", "piece").mapInArrow(_encode(shared), f"{_KEY_DDL}, piece long, tokens array<int>")
    long = coded.repartition("row").sortWithinPartitions("row", "piece").mapInArrow(_joined, f"{_KEY_DDL}, tokens array<int>")
    return whole.unionByName(long).drop("row")


def _digest(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coding(ranks.value)
        names = [str(i) for i in range(code.n_vocab)]
        for part in slices(batches):
            out: tuple[list, list, list] = ([], [], [])
            for ids in part.column("tokens").to_pylist():
                listed = ",".join(itemgetter(*ids)(names)) if len(ids) > 1 else "".join(names[i] for i in ids)
                out[0].append(len(ids))
                out[1].append(hashlib.sha256(listed.encode()).hexdigest())
                out[2].append(hashlib.sha256(code.decode_bytes(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(out[0], pa.int64()), pa.array(out[1], pa.string()), pa.array(out[2], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def token_digests(tokens: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of ``tokens(doc_id, tokens)``."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks or rank_file())
    return tokens.select("doc_id", "tokens").mapInArrow(
        _digest(shared), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _decode(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coding(ranks.value)
        for part in slices(batches):
            data = [code.decode_bytes(ids or []) for ids in part.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(data, pa.binary())], names=["doc_id", "data"])

    return run


def decode(tokens: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """``(doc_id, data)`` with the UTF-8 bytes that ``tokens(doc_id, tokens)`` stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks or rank_file())
    return tokens.select("doc_id", "tokens").mapInArrow(_decode(shared), "doc_id long, data binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests that can be compared."""
    return token_digests(encode(spark.read.parquet(f"{data_dir}/documents.parquet")))
