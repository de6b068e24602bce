"""The jobs over whole tables where these are empty or say nothing about languages and labels."""

import random

import pytest

import corpus_pipeline
from ratingfx.llm import (
    byte_bpe, credentials, decontaminate, language, minhash, shards, toxicity, vectors, warc,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id string, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def write(spark, folder, **rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [
    toxicity.document_toxicity, byte_bpe.document_tokens, credentials.document_secrets, vectors.embedding_groups, warc.page_archives,
    minhash.document_groups, shards.document_shards, decontaminate.document_contamination, language.page_languages, corpus_pipeline.run,
], ids=lambda job: job.__module__.rsplit(".", 1)[-1])
def test_empty_tables_give_no_rows(spark, tmp_path, job):
    assert job(spark, write(spark, tmp_path)).collect() == []


def test_texts_without_languages_or_labels(spark, tmp_path):
    docs = [(1, "the cat and the dog", None, "a", 19), (2, "1234 5678", None, None, 9), (3, None, None, None, 0), (4, "yes it was a cat", None, "a", 16)]
    folder = write(spark, tmp_path, documents=docs, benchmark=[("b", "yes")], pages=[(1, "http://a.de/x", "<p>Guten Tag</p>")])
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    # Encoding, the last stage, needs the rank file of a tokenizer.
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder).checkpoint()
    kept = kept.collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, "the cat and the dog"), (4, "yes it was a cat")}
    page = language.page_languages(spark, folder).first()
    assert page["language"] is None and page["letters"] > 0
    assert {(r.doc_id, r.score < 0.01, r.predicted) for r in toxicity.document_toxicity(spark, folder).collect()} == {
        (k, True, 0) for k in (1, 2, 3, 4)}


def test_secrets_that_no_pattern_names(spark):
    # All keys and texts here are made up.
    rng = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = ["".join(rng.choice("aeionrst") for _ in range(rng.randint(3, 14))) for _ in range(300)]

    def talk(n):
        return " ".join(rng.choice(words) for _ in range(n))

    known = [(f"{talk(9)} token = {''.join(rng.choice('0123456789abcdef') for _ in range(32))} {talk(5)}",) for _ in range(150)]
    clean = [(f"{talk(9)} order-{rng.randint(10**7, 10**8)} {talk(3)} {rng.choice(words)}.{rng.randint(10, 99)}@mail.example {talk(4)}",) for _ in range(300)]
    model = credentials.fit(credentials.pattern_findings(spark.createDataFrame(known + clean, "text string")))
    planted = [f"{talk(8)} {''.join(rng.choice(letters) for _ in range(rng.randint(14, 40)))} {talk(8)}" for _ in range(300)]
    found = sum(any(kind == 3 for _, kind, _ in spans) for spans in credentials.find_spans(planted, model))
    wrong = sum(any(kind == 3 for _, kind, _ in spans) for spans in credentials.find_spans([t for t, in clean], model))
    assert found >= 0.95 * len(planted) and wrong <= 0.02 * len(clean)
    assert credentials.candidates("hV7kQ2mZx9Lp4 hVkQmZxLpWqRtYbNd Well-known-things understanding SHOUTING-LOUDLY") == [(0, 13), (14, 31)]


def test_sources_with_a_common_beginning_are_told_apart(spark):
    rows = spark.createDataFrame([(k, f"https://{k % 7}") for k in range(70)] + [(99, None)], "doc_id long, source string")
    ranks = {(r.source, r.place) for r in shards.with_rank(rows, "source", "place").collect()}
    assert ranks == {(f"https://{k}", k + 1) for k in range(7)} | {(None, None)}
