"""Streaming ingest, running aggregates and scoring of arriving ratings.

Sources are Parquet files arriving in a folder (``pattern`` selects them);
``max_files_per_trigger`` bounds a micro-batch. Each job runs until the
available input is processed and returns its committed output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingfx.functions.time import HALF_WEEK, nearest_week
from ratingfx.operators import effects as fx
from ratingfx.operators.quality import is_valid
from ratingfx.plans.store import TableStore
from ratingfx.sources.lines import PARSED_RATING_COLUMNS, parse_rating_lines
from ratingfx.sources.tables import FEED_SCHEMA, LINES_SCHEMA, RATINGS_SCHEMA
from ratingfx.streaming.sinks import BatchSink, run_available

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
SCORED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("pred", T.DoubleType()),
    ]
)

WEEK_SCHEMA = T.StructType(
    [
        T.StructField("week", T.TimestampType()),
        T.StructField("n", T.LongType()),
        T.StructField("total", T.DoubleType()),
    ]
)
# A rating that arrives later than this after it was given counts for no week.
LATEST_SECONDS = 30 * 24 * 3600


def _source(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
            max_files_per_trigger: int | None) -> DataFrame:
    """The table ``pattern`` in ``folder`` as a stream of files: a single file, or a folder of part files."""
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{pattern}")
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if system.exists(place) and system.getFileStatus(place).isDirectory():
        folder = f"{folder}/{pattern}"
    else:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def ingest_rating_lines_stream(spark: SparkSession, folder: str, pattern: str, store: TableStore,
                               prefix: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse arriving rating lines; (valid rows, quarantined lines), each line once."""
    sink = BatchSink(store, prefix)
    parsed = parse_rating_lines(_source(spark, folder, pattern, LINES_SCHEMA, max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if sink.committed(batch_id, "valid") and sink.committed(batch_id, "quarantine"):
            return
        batch = batch.persist()
        sink.write(batch.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason"),
                   batch_id, "quarantine")
        sink.write(batch.where(F.col("reason").isNull()).select(*PARSED_RATING_COLUMNS), batch_id, "valid")
        batch.unpersist()

    run_available(spark, parsed, handle, checkpoint)
    return sink.read(PARSED_SCHEMA, "valid"), sink.read(QUARANTINE_SCHEMA, "quarantine")


def append_lines_stream(spark: SparkSession, folder: str, pattern: str, store: TableStore, prefix: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid arriving rating lines, each (file_name, line_no) once however often it is delivered.

    The stream's state remembers the lines that were appended, so a batch never reads the history.
    """
    sink = BatchSink(store, prefix)
    parsed = parse_rating_lines(_source(spark, folder, pattern, LINES_SCHEMA, max_files_per_trigger))
    fresh = parsed.where(F.col("reason").isNull()).select(*PARSED_RATING_COLUMNS).dropDuplicates(["file_name", "line_no"])
    run_available(spark, fresh, sink.write, checkpoint)
    return sink.read(PARSED_SCHEMA)


def appended_lines(store: TableStore, prefixes: list[str]) -> DataFrame:
    """The lines that one or more runs appended; of a line in several runs, the first run's."""
    first, *later = [BatchSink(store, prefix).read(PARSED_SCHEMA) for prefix in prefixes]
    if not later:
        return first
    every = first.withColumn("_run", F.lit(0))
    for run, lines in enumerate(later, 1):
        every = every.unionByName(lines.withColumn("_run", F.lit(run)))
    rest = [c for c in PARSED_RATING_COLUMNS if c not in ("file_name", "line_no")]
    kept = every.groupBy("file_name", "line_no").agg(F.min_by(F.struct(*rest), F.col("_run")).alias("line"))
    return kept.select("file_name", "line_no", "line.*")


def running_key_stats(spark: SparkSession, folder: str, pattern: str, key: str, store: TableStore,
                      prefix: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count and mean of valid ratings per ``key`` (``week`` or ``item_id``).

    A stateful aggregation without a watermark, so late rows still count in
    their own group; each micro-batch emits its updated groups, and the result
    is the latest emitted row of each group.
    """
    sink = BatchSink(store, prefix)
    rows = _source(spark, folder, pattern, RATINGS_SCHEMA, max_files_per_trigger).where(is_valid())
    if key == "week":
        rows = rows.withColumn("week", nearest_week(F.col("ts")))
    running = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    run_available(spark, running, handle, checkpoint, output_mode="update")
    key_type = T.TimestampType() if key == "week" else T.LongType()
    schema = T.StructType(
        [T.StructField(key, key_type), T.StructField("n", T.LongType()),
         T.StructField("total", T.DoubleType()), T.StructField("batch_id", T.LongType())]
    )
    latest = sink.read(schema).groupBy(key).agg(F.max_by(F.struct("n", "total"), F.col("batch_id")).alias("s"))
    return latest.select(key, F.col("s.n").alias("n"), (F.col("s.total") / F.col("s.n")).alias("avg_rating"))


def closed_weeks_stream(spark: SparkSession, folder: str, pattern: str, store: TableStore, prefix: str, checkpoint: str,
                        latest_seconds: int = LATEST_SECONDS,
                        max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(weeks with the count and mean of their timely ratings, late ratings) of an arriving feed.

    The feed is in order of ``delivered``. A week closes once nothing that arrives can still be
    timely for it, and is then published once. What later batches need are the sums of the
    open weeks, at most a few rows, which every batch writes anew. Valid ratings that
    arrive more than ``latest_seconds`` after they were given are kept unchanged in a table of
    their own. Ratings outside the years 1 to 9999 belong to no week.
    """
    sink = BatchSink(store, prefix)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if sink.committed(batch_id, "open"):
            return
        batch = batch.persist()
        valid, late = batch.where(is_valid()), F.col("ts") < F.col("delivered") - latest_seconds
        sink.write(valid.where(late), batch_id, "late")
        before = store.get_values(sink.name(batch_id - 1, "newest")) or {"delivered": None}
        times = [before["delivered"], batch.agg(F.max("delivered")).first()[0]]
        newest = max((t for t in times if t is not None), default=None)
        store.put_values(sink.name(batch_id, "newest"), {"delivered": newest})
        sums = valid.where(~late).withColumn("week", nearest_week(F.col("ts"))).where("week is not null").groupBy("week").agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
        if sink.committed(batch_id - 1, "open"):
            sums = sums.unionByName(store.read(sink.name(batch_id - 1, "open"))).groupBy("week").agg(
                F.sum("n").alias("n"), F.sum("total").alias("total"))
        closed = F.coalesce(F.unix_seconds("week") + HALF_WEEK + latest_seconds <= F.lit(newest).cast("long"), F.lit(False))
        sink.write(sums.where(closed), batch_id, "closed")
        # Written last: it marks the batch as done.
        sink.write(sums.where(~closed), batch_id, "open")
        batch.unpersist()

    run_available(spark, _source(spark, folder, pattern, FEED_SCHEMA, max_files_per_trigger), handle, checkpoint)
    weeks = sink.read(WEEK_SCHEMA, "closed").select("week", "n", (F.col("total") / F.col("n")).alias("avg_rating"))
    return weeks, sink.read(FEED_SCHEMA, "late")


def score_ratings_stream(spark: SparkSession, folder: str, pattern: str, model: fx.EffectTables,
                         order: tuple[str, ...], films: DataFrame, store: TableStore, prefix: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each arriving valid rating with a fixed fitted model, each row once."""
    sink = BatchSink(store, prefix)
    rows = _source(spark, folder, pattern, RATINGS_SCHEMA, max_files_per_trigger).where(is_valid())
    genres = films.select("item_id", "genres")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if sink.committed(batch_id):
            return
        keyed = batch.join(genres, "item_id", "left").withColumn("week", nearest_week(F.col("ts")))
        scored = fx.predict(keyed, model, order)
        sink.write(scored.select("user_id", "item_id", "rating", "ts", "pred"), batch_id)

    run_available(spark, rows, handle, checkpoint)
    return sink.read(SCORED_SCHEMA)
