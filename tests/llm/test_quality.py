"""Quality scores of texts that the tests make up, on rows the classifier did not learn from."""

import random
import zlib

import numpy as np

from ratingfx.llm import quality


def made_up_texts(n, seed=2):
    """Sentences of invented words; the bad ones stutter, shout or carry signs behind every word."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randint(20, 150))]
        kind = rng.choice(["good", "good", "stutter", "shout", "signs"])
        if kind == "stutter":
            text = [w for w in text[:12] for _ in range(9)]
        elif kind == "shout":
            text = [w.upper() + "!!" for w in text]
        elif kind == "signs":
            text = [w + rng.choice(["&&&", "###"]) for w in text]
        rows.append((i, " ".join(text) + ".", int(kind == "good")))
    return rows


def write(spark, folder, docs, labels):
    spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_held_out_texts_are_told_apart(spark, tmp_path):
    rows = made_up_texts(700)
    docs = [(i, text, "x") for i, text, _ in rows] + [(9000, None, None), (9001, "", None), (9002, "word " * 400_000, None), (None, "a b", None)]
    labels = [(i, good) for i, _, good in rows] + [(9001, None), (None, 1)]
    found = quality.document_quality(spark, write(spark, tmp_path, docs, labels)).collect()
    assert len(found) == len(docs) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in found)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found if r.doc_id is not None)
    truth = {i: good for i, _, good in rows}
    held = [(r.predicted, truth[r.doc_id]) for r in found if r.held_out and r.doc_id in truth]
    assert len(held) > 100 and np.mean([a == b for a, b in held]) > 0.97


def test_labels_of_held_out_texts_do_not_matter(spark, tmp_path):
    rows = made_up_texts(80)
    docs = [(i, text, None) for i, text, _ in rows]
    truth = [(i, good) for i, _, good in rows]
    turned = [(i, 1 - good if zlib.crc32(str(i).encode()) % 5 == 0 else good) for i, good in truth]
    one, two = ({r.doc_id: round(r.score, 9) for r in quality.document_quality(spark, write(spark, tmp_path / name, docs, labels)).collect()}
                for name, labels in (("one", truth), ("two", turned)))
    assert one == two


def test_tables_without_rows_or_classes(spark, tmp_path):
    assert quality.document_quality(spark, write(spark, tmp_path / "none", [], [])).collect() == []
    same = quality.document_quality(spark, write(spark, tmp_path / "one", [(1, "a b", None), (2, None, None)], [(1, 1), (2, 1)]))
    assert len({r.score for r in same.collect()}) == 1


def test_word_contexts_equal_a_count_by_word():
    texts = ["the cat, the dog", None, "", "cat", "the cat 7"]
    total = np.zeros((quality.SLOTS, quality.SIZE))
    for slots, numbers in quality.pieces(texts):
        quality.add_contexts(total, slots, numbers)
    slot = {w: int(quality.word_slots(w.encode())[0][0]) for w in ("the", "cat", ",", "dog", "7")}

    def index(word, turn):
        vector = np.zeros(quality.SIZE)
        vector[(quality._PLACES[slot[word]] + turn) % quality.SIZE] = quality._SIGNS[slot[word]]
        return vector

    assert (total[slot["cat"]] == 2 * index("the", 0) + index(",", 1) + index("7", 1)).all()
    assert (total[slot["dog"]] == index("the", 0)).all()
