"""Near-duplicate vectors by binary codes, multi-index tables and exact reranking.

Iterative quantisation (Gong and Lazebnik, 2011) learns a rotation after which the signs
of the coordinates keep neighbours together. Codes are cut into parts, and vectors that
agree on any two parts meet in a table (multi-index hashing). There they are held against
each other by their cosine, which joins them into coarse groups. Inside each group all links
are found exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.llm.batches import runs, slices
from ratingfx.llm.graph import components
from ratingfx.llm.minhash import spanning_links
from ratingfx.runtime import materialize

CODE_BITS = 64
PARTS = 8
# Coarse groups join vectors at this cosine, far below the linking one.
COARSE_COSINE = 0.8
# Angles add up at most: what is linked to a vector this close to a third one is over the
# coarse cosine near the third, with 7 degrees of room for rounded coordinates.
CLOSE_COSINE = 0.99
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 4096


def learn_rotation(sample: np.ndarray, bits: int = CODE_BITS, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """The centre of ``sample`` and a projection whose signs are balanced binary codes."""
    centre = sample.mean(axis=0)
    moved = sample - centre
    bits = min(bits, sample.shape[1])
    _, vectors = np.linalg.eigh(moved.T @ moved)
    main = vectors[:, ::-1][:, :bits]
    flat = moved @ main
    turn, _ = np.linalg.qr(np.random.default_rng(11).normal(size=(bits, bits)))
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return centre, main @ turn


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 in double precision; those that cannot be compared are left out."""
    for part in slices(batches, 4096):
        keep, units = [], []
        for n, values in enumerate(part.column("embedding").to_pylist()):
            vector = np.array(values or [], dtype=np.float64)
            # A first scaling keeps squares of very large and very small numbers finite.
            largest = np.abs(vector).max(initial=0)
            if np.isfinite(largest) and largest > 0:
                vector = vector / largest
                keep.append(n)
                units.append(vector / np.sqrt(vector @ vector))
        yield pa.RecordBatch.from_arrays(
            [*(part.column(c).take(pa.array(keep, pa.int64())) for c in ("key", "label")), pa.array(units, pa.list_(pa.float64()))],
            names=["key", "label", "unit"])


def _coded(models):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 4096):
            keys, labels = part.column("key").to_pylist(), part.column("label").to_pylist()
            tables, names, rounded = [], [], []
            for key, label, values in zip(keys, labels, part.column("unit").to_pylist()):
                centre, projection = models.value[len(values)]
                bits = np.zeros(CODE_BITS, dtype=np.uint8)
                unit = np.array(values)
                signs = (unit - centre) @ projection >= 0
                bits[: len(signs)] = signs
                code = np.packbits(bits).tobytes()
                width = len(code) // PARTS
                small = np.rint(unit * (127 / np.abs(unit).max())).astype(np.int8).tobytes()
                for one, two in combinations(range(PARTS), 2):
                    tables.append(f"{label}:{len(values)}:{one}{two}:"
                                  f"{code[one * width:(one + 1) * width].hex()}{code[two * width:(two + 1) * width].hex()}")
                    names.append(key)
                    rounded.append(small)
            yield pa.RecordBatch.from_pydict({"entry": pa.array(tables, pa.string()), "key": pa.array(names, pa.string()),
                                              "rounded": pa.array(rounded, pa.binary())})

    return run


def _near_in_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each bucket of a sorted partition, by the cosine of rounded vectors."""
    pairs: list[tuple[str, str]] = []
    for run in runs(batches, "entry"):
        if run.num_rows > 1:
            names = run.column("key").to_pylist()
            units = np.frombuffer(b"".join(run.column("rounded").to_pylist()), dtype=np.int8).reshape(len(names), -1).astype(np.float32)
            units /= np.linalg.norm(units, axis=1, keepdims=True)

            def alike(i: int) -> tuple[np.ndarray, np.ndarray]:
                cosines = units @ units[i]
                return cosines >= COARSE_COSINE, cosines >= CLOSE_COSINE

            pairs += [(names[i], names[j]) for i, j in spanning_links(len(names), alike)]
        if len(pairs) > 20_000:
            yield pa.RecordBatch.from_pydict({"a": [a for a, _ in pairs], "b": [b for _, b in pairs]})
            pairs = []
    yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in pairs], pa.string()), "b": pa.array([b for _, b in pairs], pa.string())})


def _linked(cosine: float):
    """Counts and links of the vectors outside the core of their group, within one block.

    Every such vector visits every block of its group, together with a bounded number of
    others, and is held against the vectors that live there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "block"):
            names = np.array(block.column("key").to_pylist(), dtype=object)
            core, home, visits = (np.array(block.column(c).to_pylist()) for c in ("core", "home", "visits"))
            weight = np.array(block.column("copies").to_pylist())
            units = np.array(block.column("unit").to_pylist())
            counts = np.zeros(len(names), dtype=np.int64)
            group = np.where(core, -1, np.arange(len(names)))
            living, found = np.flatnonzero(home), []
            residents = units[living]
            for i in np.flatnonzero(visits):
                near = living[residents @ units[i] >= cosine]
                near = near[near != i] if home[i] else near
                counts[i] += weight[near].sum()
                counts[near[core[near]]] += weight[i]
                for other in np.unique(group[near]):
                    if other != group[i]:
                        found.append((names[i], names[near[group[near] == other][0]]))
                        group[group == other] = group[i]
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "a": pa.array([*names[some], *(a for a, _ in found)], pa.string()),
                "b": pa.array([None] * len(some) + [b for _, b in found], pa.string()),
                "n": pa.array([*counts[some].tolist(), *[0] * len(found)], pa.int64())})

    return run


def _models(units: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """A rotation for each length of vectors, learnt on a sample of bounded size."""
    found = {}
    for row in units.groupBy(F.size("unit").alias("size")).count().collect():
        sample = units.where(F.size("unit") == row["size"]).orderBy(F.xxhash64("key")).limit(SAMPLE_ROWS)
        found[row["size"]] = learn_rotation(np.array([r[0] for r in sample.select("unit").collect()]))
    return found


def similar_vectors(rows: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``rows(vec_id, embedding, label)``.

    Two vectors are linked if their labels and lengths are equal and their cosine is at
    least ``cosine``. Rows with a null label, and vectors that are null, zero or hold null
    or non-finite components, are linked with nothing. ``component_id`` is the least vec_id
    reachable, a null vec_id stays null. Equal vectors are one node with a number of copies.

    In a dense group most vectors lie so close to its mean that any two of them must be
    linked. These form its core and are only counted; the others are held against the
    whole group, a bounded number of them against as many members at a time.
    """
    spark = rows.sparkSession
    usable = "label is not null and embedding is not null and not exists(embedding, x -> x is null or isnan(x))"
    keyed = rows.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding",
        F.when(F.expr(usable), F.md5(F.concat_ws(",", F.col("label").cast("string"), F.col("embedding").cast("array<string>")))).alias("key"))
    classes = keyed.where("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
    classes = materialize(classes)
    units = materialize(classes.mapInArrow(_unit, "key string, label string, unit array<double>"))

    coded = units.mapInArrow(_coded(spark.sparkContext.broadcast(_models(units))), "entry string, key string, rounded binary")
    coarse = components(coded.repartition("entry").sortWithinPartitions("entry").mapInArrow(_near_in_tables, "a string, b string"))

    member = units.join(coarse.withColumnRenamed("node", "key"), "key").join(classes.select("key", "copies"), "key")
    middle = member.groupBy("root").agg(Summarizer.mean(array_to_vector("unit")).alias("mean"), F.count("*").alias("size"))
    member = member.join(middle.select("root", vector_to_array("mean").alias("mean"), F.ceil(F.col("size") / BLOCK_ROWS).cast("int").alias("blocks")), "root")
    dot = F.aggregate(F.zip_with("unit", "mean", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    length = F.sqrt(F.aggregate("mean", F.lit(0.0), lambda s, x: s + x * x))
    half_angle = float(np.cos(np.arccos(cosine) / 2)) + 1e-9
    member = materialize(member.withColumn("core", dot >= length * half_angle).withColumn(
        "own", F.pmod(F.xxhash64("key"), "blocks").cast("int")).drop("mean", "label"))

    outside = member.where("not core").groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parties"))
    placed = member.join(outside, "root").withColumn("party", F.pmod(F.xxhash64("key", F.lit("party")), "parties").cast("int"))
    lives = F.expr("transform(sequence(0, parties - 1), p -> struct(own as at, p as party))")
    calls = F.expr("transform(sequence(0, blocks - 1), b -> struct(b as at, party))")
    placed = placed.withColumn("in", F.explode(F.when(F.col("core"), lives).otherwise(F.array_union(lives, calls))))
    placed = placed.select(
        "key", "unit", "copies", "core", (F.col("in.at") == F.col("own")).alias("home"),
        (~F.col("core") & (F.col("in.party") == F.col("party"))).alias("visits"), F.concat_ws(":", "root", "in.at", "in.party").alias("block"))
    found = materialize(placed.repartition("block").sortWithinPartitions("block").mapInArrow(_linked(cosine), "a string, b string, n long"))

    cores = member.where("core").groupBy("root").agg(F.sum("copies").alias("within"), F.min("key").alias("first"))
    inside = member.where("core").join(cores, "root")
    joined = components(found.where("b is not null").select("a", "b").unionByName(inside.select(F.col("key").alias("a"), F.col("first").alias("b"))))
    counts = found.where("b is null").select(F.col("a").alias("key"), "n").unionByName(
        inside.select("key", (F.col("within") - F.col("copies")).alias("n"))).groupBy("key").agg(F.sum("n").alias("others"))
    valid = units.select("key").join(classes.select("key", "copies"), "key").join(counts, "key", "left").join(
        joined.withColumnRenamed("node", "key"), "key", "left").select(
        "key", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "key").alias("group"))

    labelled = keyed.select("vec_id", "key").join(valid, "key", "left")
    least = labelled.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("least"))
    return labelled.join(least, "group", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("least", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("least", "vec_id"), F.col("least").isNull()).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
