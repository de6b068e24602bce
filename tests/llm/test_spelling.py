"""Spelling variants against a plain version that compares all words."""

import random
import re
import zlib
from collections import Counter

from ratingfx.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(counts):
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if one_apart(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best is not None and counts[best] >= 5 * n else None
        found[word] = [form, word, n, len(near), counts[form] if form else None]
    for row in found.values():
        while found[row[1]][0]:
            row[1] = found[row[1]][0]
    return {(word, *row) for word, row in found.items()}


def plain_vocabulary(docs):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            if len(run) >= 6:
                counts[run] += 1
    return {w: n for w, n in counts.items() if n >= 5}


def test_variants_of_documents_equal_the_plain_version(spark, tmp_path):
    rng = random.Random(5)
    stems = ["".join(rng.choice("abÉé") for _ in range(rng.randint(5, 8))) for _ in range(60)]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choice(stems) for _ in range(400))) for i in range(30)]
    docs += [(100, None), (101, ""), (102, "Straße " * 7 + "STRASSE " * 50 + "stræsse " * 6 + "x́abcdef " * 5),
             (103, "strass " * 300), (104, "a" * 3000 + " " + ("b" * 2000 + " ") * 5 + ("b" * 2001 + " ") * 30)]
    spark.createDataFrame(docs, "doc_id long, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in spelling.document_spellings(spark, str(tmp_path)).collect()]
    expected = plain_variants(plain_vocabulary(docs))
    assert len(got) == len(expected) and set(got) == expected
    assert any(row[1] for row in expected) and any(row[1] and row[1] != row[2] for row in expected)


def test_filters_read_in_several_passes_find_the_same_words(spark):
    rng = random.Random(9)
    counts = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 6))): rng.randint(1, 400) for _ in range(300)}
    words = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n long")
    got = {tuple(r) for r in spelling.group_variants(words, pass_blocks=20).collect()}
    assert got == plain_variants(counts)
    assert len(spelling.passes({5: 30, 6: 3}, 20)) == 2


def test_no_words(spark, tmp_path):
    spark.createDataFrame([(1, None), (2, "a b c")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert spelling.document_spellings(spark, str(tmp_path)).collect() == []
