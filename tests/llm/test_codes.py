"""Vector codes against a plain integer version on small odd rows."""

import hashlib
import math
import random

import numpy as np

from ratingfx.llm import codes


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """(vec_id, code, error, label_error) and the digest of the codebooks, one vector after the other."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts

    def cut(v, p):
        return v[p * width : (p + 1) * width]

    def apart(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    def nearest(v, p):
        return min((apart(cut(v, p), e), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        moved = []
        for p in range(parts):
            members = [[] for _ in books[p]]
            for _, v, _ in kept:
                members[nearest(v, p)[1]].append(cut(v, p))
            moved.append([[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, books[p])])
        books = moved
    found = [(i, [nearest(v, p) for p in range(parts)], label) for i, v, label in kept]
    by_label = {}
    for _, best, label in found:
        by_label[label] = by_label.get(label, 0) + sum(d for d, _ in best)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {(i, "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), by_label[label], digest)
            for i, best, label in found}


def test_codes_equal_the_plain_version(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(32)], rng.choice([1, 2, None])) for i in range(300)]
    rows += [(300 + i, rows[i % 3][1], 1) for i in range(40)]
    rows += [(400, None, 1), (401, [math.nan] + [0.0] * 31, 1), (402, [math.inf] * 32, 2), (403, [None] * 32, 2),
             (-5, [0.0] * 32, None), (404, [1e3] + [-1e3] * 31, 7)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {tuple(r) for r in codes.compressed_embeddings(spark, str(tmp_path)).collect()}
    narrow = [(i, None if v is None else [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    assert got == plain_codes(narrow)


def test_no_vectors_and_few_vectors(spark, tmp_path):
    schema = "vec_id long, embedding array<float>, label int"
    spark.createDataFrame([(1, None, 1)], schema).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert codes.compressed_embeddings(spark, f"{tmp_path}/none").collect() == []
    spark.createDataFrame([(1, [0.5, 1.0], 1), (2, [], None)], schema).write.parquet(f"{tmp_path}/few/embeddings.parquet")
    few = codes.compressed_embeddings(spark, f"{tmp_path}/few").collect()
    assert [(r.code[-2:], r.error) for r in few] == [("00", 0), ("00", 0)]


def test_nearest_entry_with_more_entries_than_a_mask_has_bits():
    rng = np.random.default_rng(1)
    book = rng.integers(-50, 50, (150, 3))
    book[140] = book[20]
    points = np.concatenate((rng.integers(-60, 60, (500, 3)), book, [[10**6, 0, 0]]))
    best, error = codes.EntryMasks(book).nearest(points)
    distances = ((points[:, None] - book[None]) ** 2).sum(axis=2)
    assert (best == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()


def test_other_columns_stay(spark):
    rows = spark.createDataFrame([("a", [1.0, 2.0], "old", 5), ("b", [3.0, 4.0], "old", 6)],
                                 "id string, vector array<double>, code string, place int")
    found = codes.encode(rows, codes.fit(rows, parts=2, entries=2))
    assert found.columns == ["id", "place", "code", "error"]
    assert {(r.id, r.place, r.code) for r in found.collect()} == {("a", 5, "0000"), ("b", 6, "0101")}
