"""Language of texts and pages, by fusing several kinds of evidence.

A hashed trigram model gives the likelihood of a text under each language. Bayes' rule
combines it with the language that the markup declares, the one that the address names,
and a prior of the host. Grouped aggregates over all rows give how reliable declarations
and addresses are, and the priors: a host's is smoothed towards that of its domain, and
a domain's towards that of the whole collection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingfx.llm.batches import slices
from ratingfx.runtime import counted_lookup, materialize

SLOTS = 1 << 15
# Labelled texts per language that the trigram model is counted on, at most.
TRAINING_ROWS = 1000
# Trigrams of a text overlap and repeat, so they count as so many independent ones at most.
EVIDENCE = 40.0
PRIOR_ROWS = 10.0
LEAST_POSTERIOR = 0.5
OTHER = "other"

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_FOLD = bytes(b + 32 if 0x41 <= b < 0x5B else b for b in range(256))


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all byte trigrams with a letter in the middle, and the text each comes from."""
    folded = [(t or "").encode("utf-8", "surrogatepass").translate(_FOLD) for t in texts]
    data = np.frombuffer(b"\n\n".join([b"", *folded, b""]), dtype=np.uint8)
    # Everything but letters counts as a space.
    letters = np.where(_LETTERS[data], data, 32).astype(np.uint32)
    at = np.flatnonzero(letters[1:-1] != 32)
    slots = ((letters[at] * np.uint32(961) + letters[at + 1]) * np.uint32(961) + letters[at + 2]) * np.uint32(2654435761)
    return slots >> np.uint32(17), np.searchsorted(np.cumsum([len(f) + 2 for f in folded]) + 1, at, side="right")


@dataclass
class TrigramModel:
    """Log probabilities of trigram slots, one column for each language."""

    languages: list[str]
    table: np.ndarray

    def likelihoods(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihoods ``[texts, languages]`` of bounded weight, and each text's number of trigrams."""
        slots, owner = trigrams(texts)
        counts = np.bincount(owner, minlength=len(texts))
        columns = [np.bincount(owner, column[slots], minlength=len(texts)) for column in self.table.T]
        sums = np.array(columns, dtype=float).reshape(self.table.shape[1], len(texts)).T
        weight = np.minimum(1, EVIDENCE / np.maximum(counts, 1))
        return sums * weight[:, None], counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, np.ndarray] = {}
    for part in slices(batches):
        slots, owner = trigrams(part.column("text").to_pylist())
        names = np.array(part.column("lang").to_pylist(), dtype=object)
        for lang in set(names):
            counts = found.setdefault(lang, np.zeros(SLOTS, dtype=np.int64))
            counts += np.bincount(slots[(names == lang)[owner]], minlength=SLOTS)
    for lang, counts in found.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "slot": at, "n": counts[at]})


def fit(docs: DataFrame, rows: int = TRAINING_ROWS) -> TrigramModel:
    """Count trigrams of ``docs(doc_id, text, lang)``, of ``rows`` texts of each language in a hash order.

    Languages are the distinct values of ``lang``, which must be few; null ones are left out,
    so there may be none.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("doc_id").alias("order"))
    cuts = known.groupBy("lang").agg((F.count("*")).alias("all"))
    # A hash below this share of its range keeps about ``rows`` texts of a language.
    share = F.least(F.lit(1.0), F.lit(float(rows)) / F.col("all"))
    sample = known.join(F.broadcast(cuts), "lang").where(
        (F.pmod("order", F.lit(1_000_000)) / 1_000_000.0) < share).select("lang", "text")
    counts = sample.mapInArrow(_counted, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = sorted(found["lang"].unique()) if len(found) else []
    table = np.full((SLOTS, len(languages)), 0.5)
    table[found["slot"], np.searchsorted(languages, found["lang"])] += found["n"]
    return TrigramModel(languages, np.log(table / table.sum(axis=0)))


def _likelihoods(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sums, counts = model.value.likelihoods(part.column("_text").to_pylist())
            kept = [n for n in part.schema.names if n != "_text"]
            relative = list(sums - sums.max(axis=1, keepdims=True, initial=-np.inf))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(n) for n in kept), pa.array(relative, pa.list_(pa.float64())), pa.array(counts, pa.int64())],
                names=[*kept, "_odds", "_letters"])

    return run


def _reliability(seen: DataFrame, evidence: str, languages: list[str]) -> Column:
    """Log probabilities of a row's ``evidence`` under each language, counted over all rows.

    Names that are no known language count together, so the table has one row for each
    pair of languages at most. Missing evidence says nothing.
    """
    pairs = seen.where(f"{evidence} is not null and _letters > 0").groupBy(evidence, "_best").count().collect()
    names = [*languages, OTHER]
    counts = np.full((len(names), len(languages)), 1.0)
    for row in pairs:
        counts[names.index(row[0]), languages.index(row[1])] += row[2]
    table = np.log(counts / counts.sum(axis=0))
    lists = F.create_map(*[x for name, values in zip(names, table) for x in (F.lit(name), F.array(*map(F.lit, values.tolist())))])
    return F.coalesce(lists[F.col(evidence)], F.array_repeat(F.lit(0.0), len(languages)))


def _counts(seen: DataFrame, languages: list[str], *by: str) -> DataFrame:
    return seen.groupBy(*by).agg(F.array(*[
        F.count(F.when((F.col("_best") == name) & (F.col("_letters") > 0), 1)).cast("double") for name in languages]).alias("_counts"), F.count("*").alias("n"))


def _smoothed(towards: Column) -> Column:
    """Shares of ``_counts`` after adding ``PRIOR_ROWS`` rows that are spread like ``towards``."""
    total = F.aggregate("_counts", F.lit(PRIOR_ROWS), lambda a, x: a + x)
    return F.zip_with("_counts", towards, lambda n, p: (n + PRIOR_ROWS * p) / total)


def _plus(*lists: Column) -> Column:
    whole = lists[0]
    for more in lists[1:]:
        whole = F.zip_with(whole, more, lambda x, y: x + y)
    return whole


def identify(rows: DataFrame, model: TrigramModel, text: Column, declared: Column, suffix: Column, host: Column,
             domain: Column) -> DataFrame:
    """``rows`` with the columns language, posterior, text_language and letters.

    The evidence is given as columns over ``rows``, and any of it may be null: missing
    evidence is left out, and rows without a host share one prior. ``letters`` counts the
    trigrams; a text without letters is judged by the other evidence alone, and its
    ``text_language`` is null. Columns of ``rows`` with these four names are replaced. Where
    the model knows no language, all but ``letters`` is null.

    Texts are read twice, once for the counts and once for the answer, so that none is
    stored. They are shuffled only where the priors of all hosts are too large to
    broadcast, and then the rows of frequent hosts are spread over all tasks.
    """
    languages = model.languages
    shared = rows.sparkSession.sparkContext.broadcast(model)
    named = F.array(*map(F.lit, languages))

    def known(name: Column) -> Column:
        low = F.lower(F.substring_index(F.trim(name), "-", 1))
        return F.when(low.isin(languages), low).when(low != "", F.lit(OTHER))

    def first_of(scores: str) -> Column:
        return named[F.array_position(scores, F.array_max(scores)).cast("int") - 1]

    evidence = {"_text": text, "_declared": known(declared), "_suffix": known(suffix),
                "_host": F.coalesce(host, F.lit("")), "_domain": F.coalesce(domain, F.lit(""))}

    def scored(kept: DataFrame) -> DataFrame:
        schema = T.StructType([f for f in kept.schema if f.name != "_text"]).add(
            "_odds", T.ArrayType(T.DoubleType())).add("_letters", T.LongType())
        return kept.mapInArrow(_likelihoods(shared), schema).withColumn("_best", first_of("_odds"))

    if not languages:
        none = {"language": F.lit(None).cast("string"), "posterior": F.lit(None).cast("double"),
                "text_language": F.lit(None).cast("string"), "letters": F.col("_letters")}
        return scored(rows.withColumn("_text", text)).select(*[c for c in rows.columns if c not in none], *[c.alias(n) for n, c in none.items()])
    seen = materialize(scored(rows.select(*[c.alias(n) for n, c in evidence.items()])).drop("_odds"))
    flat = F.array_repeat(F.lit(1.0 / len(languages)), len(languages))
    overall = F.array(*map(F.lit, _counts(seen, languages).select(_smoothed(flat)).first()[0]))
    domains = _counts(seen, languages, "_domain").select("_domain", _smoothed(overall).alias("_of_domain"))
    sites = materialize(_counts(seen, languages, "_domain", "_host").join(domains, "_domain").select(
        F.struct("_domain", "_host").alias("_site"), "n", F.transform(_smoothed(F.col("_of_domain")), lambda p: F.log(p)).alias("_prior")))
    size = sites.agg(F.count("*").alias("rows"), F.coalesce(F.sum("n"), F.lit(0)).alias("facts"), F.coalesce(
        F.max(F.octet_length("_site._domain") + F.octet_length("_site._host")), F.lit(0)).alias("longest")).first()

    judged = scored(rows.withColumns(evidence)).withColumn("_site", F.struct("_domain", "_host"))
    fused = counted_lookup(
        judged, sites, "_site", ["_prior"], rows=size["rows"], fact_rows=size["facts"],
        row_bytes=96 + size["longest"] + 8 * len(languages), spread_by=[F.col(c).cast("string") for c in rows.columns],
    ).withColumn("_odds", _plus(
        F.col("_odds"), F.col("_prior"), _reliability(seen, "_declared", languages), _reliability(seen, "_suffix", languages)))
    found = {
        "language": first_of("_odds"),
        "posterior": 1 / F.aggregate("_odds", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("_odds"))),
        "text_language": F.when(F.col("_letters") > 0, F.col("_best")), "letters": F.col("_letters")}
    return fused.select(*[c for c in rows.columns if c not in found], *[c.alias(n) for n, c in found.items()])


def visible_text(html: str) -> Column:
    """The text of a page without scripts, styles, tags and entities."""
    plain = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(F.regexp_replace(plain, r"<[^>]*>", " "), r"&[#\w]+;", " ")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page, with a trigram model counted on labelled documents.

    Returns page_id, language, posterior, text_language and letters.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    host = F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1)
    path_name = F.regexp_extract("url", r"^[a-z]+://[^/]+/([a-z]{2})(?:[-/?#]|$)", 1)
    ending = F.regexp_extract(host, r"\.([a-z]{2})$", 1)
    found = identify(
        pages, fit(spark.read.parquet(f"{data_dir}/documents.parquet")), text=visible_text("html"),
        declared=F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1),
        suffix=F.when(path_name != "", path_name).otherwise(ending),
        host=host, domain=F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1))
    return found.drop("url", "html")


def with_known_language(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the model's languages.

    The declared language is ``lang`` and the host is ``source``. Texts without letters,
    null ones included, and those whose best language is less likely than not are left
    out. A missing ``lang`` is filled with the language found; everything else stays. Where no
    language is known, all texts with letters are kept.
    """
    none = F.lit(None).cast("string")
    fields = F.struct(*docs.columns).alias("row")
    found = identify(docs.select(fields), model, text=F.col("row.text"), declared=F.col("row.lang"), suffix=none,
                     host=F.col("row.source"), domain=none)
    accepted = found.where((F.col("letters") > 0) & F.coalesce(F.col("posterior") >= LEAST_POSTERIOR, F.lit(True)))
    return accepted.select(*[(F.coalesce("row.lang", "language") if c == "lang" else F.col("row")[c]).alias(c) for c in docs.columns])
