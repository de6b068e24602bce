"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Broadcast a lookup table only when its materialised size is below this bound;
# larger tables are joined with a shuffle (sort-merge, AQE skew handling).
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Work tables and streaming checkpoints live below it, so every executor
    and a restarted driver see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# The packages whose code decides what the stored rating results hold.
RESULT_CODE = ("functions", "operators", "plans", "sources", "streaming")


def _source_digest() -> str:
    """Digest of the source behind the stored results, so that these follow the code."""
    h = hashlib.sha1()
    base = os.path.dirname(os.path.abspath(__file__))
    for folder, _, files in [(base, [], [os.path.basename(__file__)])] + [
            found for name in RESULT_CODE for found in sorted(os.walk(os.path.join(base, name)))]:
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode())
                    h.update(fh.read())
    return h.hexdigest()[:12]


_DIGEST = _source_digest()


def workspace_path(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root, keyed by inputs and code version."""
    key = hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/ratingfx/{_DIGEST}-{key}"


def state_path(spark: SparkSession, *parts: str) -> str:
    """Like ``workspace_path``, but the same for every version of the code."""
    key = hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/ratingfx/state-{key}"


def files_at(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of every file at ``path``, in one text each."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(place):
        return []
    files, found = system.listFiles(place, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    return sorted(found)


def file_versions(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and modification times of all files at ``path``."""
    return hashlib.sha1("\n".join(files_at(spark, path)).encode()).hexdigest()


def spread(df: DataFrame) -> DataFrame:
    """Give a small input at least one partition per core.

    A file with a single row group scans as one task, which would leave the
    whole pipeline single-threaded. Inputs that already have as many partitions
    as the cluster has cores (every large input) are returned unchanged, so no
    shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# A key holding at least 1/HOT_KEY_SHARE of the rows behind a lookup table is
# looked up by broadcast, so at most HOT_KEY_SHARE keys are ever hot.
HOT_KEY_SHARE = 1000
# Places over which the rows of one hot key are dealt. A small number takes few bytes in a shuffle.
PLACES = 1000


def counted_lookup(df: DataFrame, table: DataFrame, key: str, payload: list[str], *, rows: int,
                   fact_rows: int, row_bytes: int, spread_by: list[str | Column], null_safe: bool = False,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES, hot_share: int = HOT_KEY_SHARE) -> DataFrame:
    """Left-join ``payload`` columns of ``table`` to ``df`` on ``key``, reading ``df`` once.

    ``table`` is materialised, has one row per key and a count ``n`` of the
    fact rows behind each key; ``rows`` is its counted row count and
    ``fact_rows`` the sum of ``n``. Within ``max_bytes`` the table is broadcast.
    Otherwise keys with at least ``fact_rows / hot_share`` rows - at most
    ``hot_share`` keys - are broadcast and the other keys are joined with a
    shuffle. Rows that need no second match are dealt by ``spread_by``, columns
    that differ between rows of one key, so a hot key never lands in one task.
    """
    def place(*columns: str | Column) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(PLACES)).cast("short")

    def side(t: DataFrame, prefix: str = "") -> DataFrame:
        return t.select(F.col(key).alias("_k"), *[F.col(c).alias(prefix + c) for c in payload])

    def cond(left: DataFrame, right: DataFrame):
        return left[key].eqNullSafe(right["_k"]) if null_safe else left[key] == right["_k"]

    if rows * row_bytes <= max_bytes:
        t = F.broadcast(side(table))
        return df.join(t, cond(df, t), "left").drop("_k")
    hot_n = max(1, -(-fact_rows // hot_share))
    hot = side(table.where(F.col("n") >= hot_n), "_hot_")
    # Rows of hot keys take up their columns after the shuffle, so that they do not carry them through it.
    marks = F.broadcast(hot.select("_k", F.lit(True).alias("_hot")))
    cold = side(table.where(F.col("n") < hot_n)).withColumn("_home", place("_k"))
    first = df.join(marks, cond(df, marks), "left").drop("_k")
    settled = F.col("_hot").isNotNull() if null_safe else F.col("_hot").isNotNull() | F.col(key).isNull()
    first = first.withColumn("_place", F.when(settled, place(*spread_by)).otherwise(place(key)))
    both = first.join(cold, cond(first, cold) & (first["_place"] == cold["_home"]), "left").drop("_k")
    hot = F.broadcast(hot)
    both = both.join(hot, cond(both, hot), "left")
    return both.select(*df.columns, *[F.coalesce("_hot_" + c, c).alias(c) for c in payload])


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to Parquet files in the shared folder.

    These are several times smaller than a checkpoint, and a reader takes only the columns it needs.
    """
    path = f"{checkpoint_root(df.sparkSession)}/ratingfx/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_row(**columns) -> DataFrame:
    """Combine one-row, one-column DataFrames into a single row without a join.

    ``columns`` maps an output name to a ``(df, column)`` pair. The rows are
    stacked as (name, value) and folded by one global aggregate.
    """
    parts = [
        df.select(F.lit(name).alias("_name"), F.col(col).cast("double").alias("_value"))
        for name, (df, col) in columns.items()
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.agg(
        *[F.first(F.when(F.col("_name") == name, F.col("_value")), ignorenulls=True).alias(name) for name in columns]
    )
