"""Write-once tables, and streams that survive restarts without loss or repeats."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from ratingfx.sources.lines import split_rating_lines
from ratingfx.streaming import jobs
from ratingfx.runtime import checkpoint_root
from tests.conftest import data_dir


def test_store_write_once_and_replace(spark, store):
    a = spark.createDataFrame([(1,)], "x long")
    b = spark.createDataFrame([(2,)], "x long")
    assert [r.x for r in store.write(a, "t").collect()] == [1]
    assert [r.x for r in store.write(b, "t").collect()] == [1]
    assert [r.x for r in store.write(b, "t", replace=True).collect()] == [2]
    assert store.put_values("v", {"k": 1}) == {"k": 1}
    assert store.put_values("v", {"k": 2}) == {"k": 1}


def test_empty_partitioned_table_reads_back(spark, store):
    empty = spark.createDataFrame([], "x long, split string")
    assert store.write(empty, "e", partition_by=["split"]).count() == 0


def _stage_files(spark, folder: str, lines, parts: int) -> list[str]:
    """Write ``lines`` as ``parts`` parquet files, one folder each, returning their paths."""
    with_part = lines.withColumn("_p", F.abs(F.hash("file_name", "line_no")) % parts)
    paths = []
    for p in range(parts):
        path = f"{folder}/part_{p:03d}"
        with_part.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_ingest_survives_restart(spark, store):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/rating_lines.parquet")
    root = f"{checkpoint_root(spark)}/ratingfx-tests/{uuid.uuid4().hex}"
    src, arriving = f"{root}/src", f"{root}/arriving"
    staged = _stage_files(spark, arriving, lines, 4)
    jvm = spark._jvm
    fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(src))

    def deliver(path):
        name = path.rsplit("/", 1)[-1]
        for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(path)):
            if st.getPath().getName().endswith(".parquet"):
                fs.rename(st.getPath(), jvm.org.apache.hadoop.fs.Path(f"{src}/{name}.parquet"))

    checkpoint = f"{root}/checkpoint"
    deliver(staged[0])
    deliver(staged[1])
    jobs.ingest_rating_lines_stream(spark, src, "*.parquet", store, "s", checkpoint, max_files_per_trigger=1)
    deliver(staged[2])
    deliver(staged[3])
    valid, bad = jobs.ingest_rating_lines_stream(spark, src, "*.parquet", store, "s", checkpoint,
                                                 max_files_per_trigger=1)
    exp_valid, exp_bad = split_rating_lines(lines)
    assert valid.count() == exp_valid.count()
    assert valid.select("file_name", "line_no").distinct().count() == valid.count()
    assert valid.exceptAll(exp_valid).count() == 0 and exp_valid.exceptAll(valid).count() == 0
    assert bad.count() == exp_bad.count()


def test_stream_running_counts_equal_batch(spark, store):
    from ratingfx.operators.quality import is_valid

    ratings = spark.read.parquet(f"{data_dir('sf0.01')}/ratings.parquet")
    root = f"{checkpoint_root(spark)}/ratingfx-tests/{uuid.uuid4().hex}"
    for p in range(3):
        ratings.where(F.abs(F.hash("user_id", "ts")) % 3 == p).coalesce(1).write.parquet(f"{root}/src/p{p}")
    got = jobs.running_key_stats(spark, f"{root}/src/*", "*.parquet", "item_id", store, "agg",
                                 f"{root}/checkpoint", max_files_per_trigger=1)
    expected = ratings.where(is_valid()).groupBy("item_id").agg(F.count("*").alias("n"))
    joined = got.join(expected, "item_id", "full_outer").where(
        got["n"].isNull() | expected["n"].isNull() | (got["n"] != expected["n"])
    )
    assert joined.count() == 0


def test_weeks_close_once_whatever_the_batches(spark, store):
    from ratingfx.plans import streams

    folder = data_dir("odd")
    feed = spark.read.parquet(f"{folder}/rating_feed.parquet")
    root = f"{checkpoint_root(spark)}/ratingfx-tests/{uuid.uuid4().hex}"
    cuts = [0, *feed.approxQuantile("delivered", [0.2, 0.21, 0.7], 0.0), 2**62]
    seen = set()
    for low, high in zip(cuts, cuts[1:]):
        feed.where((F.col("delivered") >= low) & (F.col("delivered") < high)).coalesce(1).write.mode("append").parquet(f"{root}/feed")
        weeks, late = jobs.closed_weeks_stream(spark, root, "feed", store, "weeks", f"{root}/checkpoint")
        now = {tuple(r) for r in weeks.collect()}
        assert seen <= now and len(now) == weeks.select("week").distinct().count()
        seen = now
    assert seen == {tuple(r) for r in streams.stream_closed_weeks(spark, folder).collect()} and seen
    from ratingfx.operators.quality import is_valid

    expected = feed.where(is_valid() & (F.col("delivered") - F.col("ts") > 30 * 86400))
    assert late.count() == expected.count() > 0 and late.exceptAll(expected).count() == 0
