"""Near-duplicate texts and vectors against brute force on small odd rows."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ratingfx.llm import minhash, vectors
from ratingfx.llm.graph import components


def least_reachable(ids, links):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_chains_stars_and_loops(spark):
    links = [(f"{k:03d}", f"{k + 1:03d}") for k in range(40)] + [("200", f"{k}") for k in range(201, 230)] + [("300", "300"), ("301", "302")]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a string, b string")).collect()}
    nodes = {x for a, b in links if a != b for x in (a, b)}
    assert got == least_reachable(nodes, [link for link in links if link[0] != link[1]])


def test_near_members_of_two_distant_pivots_are_joined():
    at = np.array([0, 10, 3, 7])  # 3 and 7 are near each other, and each to one end only
    links = minhash.spanning_links(4, lambda i: (abs(at - at[i]) <= 4, abs(at - at[i]) <= 1))
    assert len(links) == 3 and set(least_reachable(range(4), links).values()) == {0}
    assert minhash.spanning_links(3, lambda i: (np.arange(3) == i,) * 2) == []


def shingles(text, words):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    width = min(words, len(found))
    return {tuple(found[k:k + width]) for k in range(len(found) - width + 1)} if found else set()


def texts():
    rng = random.Random(4)
    base = [f"w{rng.randrange(5000)}" for _ in range(120)]
    rows = ["", None, "  \n", "one", "ONE", "one two", "x" * 20_000, " ".join(base), " ".join(base).upper()]
    for edits in (1, 2, 3, 4, 6, 8, 12, 16, 30):
        for _ in range(4):
            copy = list(base)
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = f"v{rng.randrange(5000)}"
            rows.append(" ".join(copy))
    return rows


@pytest.mark.parametrize("words, block", [(2, 2_000_000), (5, 2_000_000), (2, 600)])
def test_groups_equal_brute_force(spark, words, block):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, group string")
    sets = {i: shingles(t, words) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = least_reachable(sets, links)
    least = {}
    found = minhash.linked_groups(docs, words, 80, block).collect()
    for r in found:
        if r.group is not None:
            least[r.group] = min(least.get(r.group, r.doc_id), r.doc_id)
    assert {r.doc_id: least.get(r.group, r.doc_id) for r in found} == want
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def limited(function, rows):
    """``function``, whose result fails on more than ``rows`` rows of one block."""
    def made(*arguments):
        run = function(*arguments)

        def checked(batches):
            held = list(batches)
            sizes = Counter(block for batch in held for block in batch.column("block").to_pylist())
            assert max(sizes.values(), default=0) <= rows
            return run(iter(held))

        return checked

    return made


def test_no_task_holds_a_large_group_of_texts_without_links(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{k}" for k in range(100)]
    # Any two share 82 to 91 words of 100 in place, which makes about 0.7 of their union.
    rows = [" ".join(f"v{rng.randrange(10**9)}" if k in changed else word for k, word in enumerate(base))
            for changed in (set(rng.sample(range(100), 9)) for _ in range(150))]
    rows += [rows[n] + " end" for n in range(0, 150, 10)]
    sets = [shingles(text, 1) for text in rows]
    links = [(a, b) for a, b in combinations(range(len(rows)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    monkeypatch.setattr(minhash, "_confirm", limited(minhash._confirm, 80))
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = minhash.linked_groups(docs, 1, 80, 2000).collect()
    least = {}
    for r in found:
        least[r.group] = min(least.get(r.group, r.doc_id), r.doc_id)
    assert {r.doc_id: least[r.group] for r in found} == least_reachable(range(len(rows)), links)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (7, "a b c d e f"), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, schema)
    got = sorted(minhash.near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got if r.doc_id == 5] == [(5, 5, True)] * 2
    assert {(r.component_id, r.kept) for r in got if r.doc_id == 7} == {(5, False)}
    assert {(r.component_id, r.kept) for r in got if r.doc_id is None} == {(5, False), (None, True)}
    left = minhash.without_near_duplicates(docs).collect()
    assert sorted(map(str, left)) == sorted(map(str, docs.where("text is null or text = '' or doc_id = 5").collect()))
    assert minhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    for share in (0.5, 0.8, 0.95):
        errors = []
        for _ in range(30):
            pool = rng.integers(0, 2**63, 1000, dtype=np.uint64)
            common = int(1000 * share)
            sides = [np.unique(np.concatenate((pool[:common], x))) for x in
                     (pool[common:common + (1000 - common) // 2], pool[common + (1000 - common) // 2:])]
            one, two = (np.frombuffer(minhash.signature(s)[1], dtype=np.uint64) for s in sides)
            errors.append(minhash.similarity(one, two[None])[0] - share)
        assert abs(np.mean(errors)) < 0.03


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 32))
    rows = [(centres[k % 6] + rng.normal(size=32) * rng.choice([0.02, 0.15, 0.27])).tolist() for k in range(160)]
    table = [(k, v, k % 2) for k, v in enumerate(rows)] + [(500 + k, rows[0], 0) for k in range(5)]
    odd = [(900, None, 0), (901, [0.0] * 32, 0), (902, [float("nan")] * 32, 0), (903, rows[0], None), (904, [None] + rows[0][1:], 0),
           (905, [float("inf")] * 32, 0), (906, [], 0), (907, [1.0, 2.0], 0), (None, rows[0], 0)]
    frame = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, label int")
    known = table + [(10_000, rows[0], 0)]
    unit = np.array([v for _, v, _ in known])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array([x[2] for x in known])[:, None] == np.array([x[2] for x in known]))
    links = [(known[a][0], known[b][0]) for a, b in combinations(range(len(known)), 2) if near[a, b]]
    least = least_reachable([x[0] for x in known], links)
    got = {r.vec_id: r for r in vectors.similar_vectors(frame).collect()}
    right = sum(got[k if k < 10_000 else None].n_links == near[n].sum() - 1 for n, (k, _, _) in enumerate(known))
    assert right >= 0.9 * len(known)
    assert got[500].component_id == least[500] and got[500].n_links == near[len(table) - 5].sum() - 1
    for k in range(900, 908):
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True)


def test_linked_vectors_among_many_loosely_similar_ones(spark):
    rng = np.random.default_rng(6)

    def directions(*shape):
        found = rng.normal(size=(*shape, 32))
        return found / np.linalg.norm(found, axis=-1, keepdims=True)

    # Each topic holds 60 pairs; vectors of different pairs have a cosine of about 0.75.
    first = 0.75**0.5 * directions(12, 1) + 0.5 * directions(12, 60)
    first /= np.linalg.norm(first, axis=-1, keepdims=True)
    rows = np.concatenate([first, first + 0.33 * directions(12, 60)]).reshape(-1, 32)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    frame = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in vectors.similar_vectors(frame).collect()}
    assert np.mean([got[k] == n for k, n in enumerate(want) if n]) >= 0.98


def test_no_task_holds_a_large_group_of_vectors(spark, monkeypatch):
    rng = np.random.default_rng(7)
    rows = np.ones(16) + rng.normal(size=(400, 16)) * 0.4
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    least = least_reachable(range(400), [(a, b) for a, b in combinations(range(400), 2) if near[a, b]])
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vectors, "_linked", limited(vectors._linked, 120))
    frame = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vectors.similar_vectors(frame).collect()}
    assert np.mean([got[k].n_links == near[k].sum() - 1 for k in range(400)]) >= 0.95
    assert np.mean([got[k].component_id == least[k] for k in range(400)]) >= 0.95
