"""Streaming jobs over the tables of a data folder, read as arriving files.

A stream goes on where it stopped as long as files are only added. Spark would read a
changed file again whole and keep what it read from a file that is gone, so after any
other change of its input a stream starts anew, with a checkpoint and outputs of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.plans import modelling, prepare
from ratingfx.plans.context import Workspace
from ratingfx.plans.reference_sql import compose
from ratingfx.runtime import files_at
from ratingfx.streaming import jobs

# Raised when a change of a stream's query makes its earlier checkpoints unreadable.
STREAM_VERSIONS = {"ingest": 1, "weekly": 1, "per_film": 1, "scores": 1, "append": 1, "closed_weeks": 1}


def _runs(ws: Workspace, stream: str, table: str) -> list[str]:
    """The output prefixes of all runs of ``stream``; the last is the one to go on with."""
    name = f"stream/{stream}-{STREAM_VERSIONS[stream]}"
    files = files_at(ws.spark, f"{ws.data_dir}/{table}.parquet")
    seen = ws.state.get_values(f"{name}/input") or {"run": 1, "files": []}
    if not set(seen["files"]) <= set(files):
        seen["run"] += 1
    if seen["files"] != files:
        ws.state.put_values(f"{name}/input", {"run": seen["run"], "files": files}, replace=True)
    return [f"{name}/run-{k}" for k in range(1, seen["run"] + 1)]


def stream_ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating text lines parsed as a stream into typed rows, each line once."""
    ws = Workspace(spark, data_dir)
    run = _runs(ws, "ingest", "rating_lines")[-1]
    valid, _ = jobs.ingest_rating_lines_stream(
        spark, ws.data_dir, "rating_lines.parquet", ws.state, run, ws.state_path(run, "_checkpoint"))
    return valid


def _key_stats(spark: SparkSession, data_dir: str, stream: str, key: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    run = _runs(ws, stream, "ratings")[-1]
    return jobs.running_key_stats(spark, ws.data_dir, "ratings.parquet", key, ws.state, run, ws.state_path(run, "_checkpoint"))


def stream_weekly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running weekly count and mean of the valid ratings read as a stream."""
    return _key_stats(spark, data_dir, "weekly", "week")


def stream_ratings_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and mean of valid ratings per film over the ratings stream."""
    return _key_stats(spark, data_dir, "per_film", "item_id")


def stream_closed_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's mean rating, published once when no timely rating can arrive any more."""
    ws = Workspace(spark, data_dir)
    run = _runs(ws, "closed_weeks", "rating_feed")[-1]
    weeks, _ = jobs.closed_weeks_stream(spark, ws.data_dir, "rating_feed.parquet", ws.state, run, ws.state_path(run, "_checkpoint"))
    return weeks


def stream_score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each arriving valid rating scored by the already fitted final model."""
    ws = Workspace(spark, data_dir)
    model = modelling.final_model(ws)
    run = _runs(ws, "scores", "ratings")[-1]
    return jobs.score_ratings_stream(
        spark, ws.data_dir, "ratings.parquet", model, modelling.FULL, ws.table("films"), ws.state, run,
        ws.state_path(run, "_checkpoint"))


def stream_append_rating_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings history with every valid line of the arriving delivery files, each line once.

    What was appended stays, also when its delivery is changed or removed later.
    """
    ws = Workspace(spark, data_dir)
    runs = _runs(ws, "append", "rating_lines")
    jobs.append_lines_stream(
        spark, ws.data_dir, "rating_lines.parquet", ws.state, runs[-1], ws.state_path(runs[-1], "_checkpoint"))
    appended = jobs.appended_lines(ws.state, runs)
    history = prepare.valid_ratings(ws).withColumn("source_file", F.lit(None).cast("string"))
    return history.unionByName(appended.select(*prepare.RATING_COLUMNS, F.col("file_name").alias("source_file")))


# -- reference SQL (DuckDB): each stream's final result equals a batch query ------

STREAM_INGEST_RATING_LINES_SQL = compose(
    "SELECT file_name, line_no, user_id, item_id, rating, ts FROM parsed_rating_lines WHERE valid",
    "parsed_rating_lines",
)

STREAM_APPEND_RATING_DELIVERY_SQL = compose(
    """SELECT user_id, item_id, rating, ts, CAST(NULL AS VARCHAR) AS source_file FROM valid_ratings
UNION ALL
SELECT user_id, item_id, rating, ts, file_name FROM parsed_rating_lines WHERE valid""",
    "valid_ratings", "parsed_rating_lines",
)

STREAM_WEEKLY_MEAN_SQL = compose(
    """SELECT make_timestamp(CAST(floor((ts + 43200) / 604800) * 604800 + 259200 AS BIGINT) * 1000000) AS week,
       count(*) AS n, avg(rating) AS avg_rating
FROM valid_ratings GROUP BY 1""",
    "valid_ratings",
)

STREAM_CLOSED_WEEKS_SQL = """SELECT make_timestamp(week * 1000000) AS week, count(*) AS n, avg(rating) AS avg_rating
FROM (
  SELECT rating, CAST(floor((ts + 43200) / 604800) * 604800 + 259200 AS BIGINT) AS week
  FROM rating_feed
  WHERE item_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND delivered - ts <= 2592000
)
WHERE week + 2894400 <= (SELECT max(delivered) FROM rating_feed)
GROUP BY week"""

STREAM_RATINGS_PER_FILM_SQL = compose(
    "SELECT item_id, count(*) AS n, avg(rating) AS avg_rating FROM valid_ratings GROUP BY item_id",
    "valid_ratings",
)

STREAM_SCORE_RATINGS_SQL = compose(
    """WITH fx AS (SELECT * FROM final_model_effects),
l AS (
  SELECT v.user_id, v.item_id, v.rating, v.ts, f.genres,
         make_timestamp(CAST(floor((v.ts + 43200) / 604800) * 604800 + 259200 AS BIGINT) * 1000000) AS week
  FROM valid_ratings v LEFT JOIN films f ON v.item_id = f.item_id
)
SELECT l.user_id, l.item_id, l.rating, l.ts,
       (SELECT value FROM fx WHERE effect = 'mu') + i.value + u.value + w.value + g.value AS pred
FROM l
LEFT JOIN (SELECT item_id, value FROM fx WHERE effect = 'item') i ON i.item_id = l.item_id
LEFT JOIN (SELECT user_id, value FROM fx WHERE effect = 'user') u ON u.user_id = l.user_id
LEFT JOIN (SELECT week, value FROM fx WHERE effect = 'week') w ON w.week = l.week
LEFT JOIN (SELECT genres, value FROM fx WHERE effect = 'genre') g ON g.genres IS NOT DISTINCT FROM l.genres""",
    "final_model_effects", "valid_ratings",
)
