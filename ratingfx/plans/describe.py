"""Descriptive jobs over the training rows and the valid ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.operators import describe, smooth
from ratingfx.plans import modelling, prepare
from ratingfx.plans.context import Workspace
from ratingfx.plans.reference_sql import compose


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.train_rows(Workspace(spark, data_dir))


def train_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation and the share of training ratings within one deviation."""
    return describe.rating_summary(_train(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings per half-star bin, empty bins inside the range included."""
    return describe.histogram(_train(spark, data_dir), "rating", 0.5)


def weekly_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating per nearest-Sunday week."""
    return describe.weekly_mean(_train(spark, data_dir))


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard error, band and rank of each training genre string."""
    return describe.group_stats(_train(spark, data_dir), "genres")


def genre_stats_supported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre statistics for strings with at least 1000 training ratings."""
    return describe.group_stats(_train(spark, data_dir), "genres", min_n=1000)


def count_genre_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training genre strings, a missing genre counting as one."""
    return describe.count_distinct_values(_train(spark, data_dir), "genres", "n_genres")


def distinct_film_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique (item_id, title) pairs among the training rows."""
    return _train(spark, data_dir).select("item_id", "title").distinct()


def top_films_at_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films most often rated 2.5 and 4.5 in training, ties at fifth place kept."""
    return describe.top_at_levels(_train(spark, data_dir), (2.5, 4.5), 5)


def top_films_by_item_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten films with the highest unshrunk item effect, as mean plus effect."""
    ws = Workspace(spark, data_dir)
    return describe.top_by_mean_offset(prepare.train_rows(ws), modelling.train_mean(ws), 10)


def ratings_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean of training ratings per film."""
    return describe.key_stats(_train(spark, data_dir), "item_id")


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean of training ratings per user."""
    return describe.key_stats(_train(spark, data_dir), "user_id")


def dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, users, films and genre strings of the enriched valid ratings."""
    return describe.dataset_size(prepare.enriched_ratings(Workspace(spark, data_dir)))


def approx_dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rating count with sketched distinct users and films of the valid ratings."""
    return describe.approx_dataset_size(prepare.valid_ratings(Workspace(spark, data_dir)))


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched quartiles of the valid ratings, exact at the ends."""
    return describe.approx_quantiles(prepare.valid_ratings(Workspace(spark, data_dir)), "rating")


def weekly_trend_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS trend and 95% band through the weekly mean training ratings, 80 grid points."""
    weekly = describe.weekly_mean(_train(spark, data_dir)).select(
        F.unix_seconds("week").cast("double").alias("x"), F.col("avg_rating").alias("y")
    )
    return smooth.loess_band(weekly, "x", "y", span=0.75, grid=80)


def series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the reception of each film and each genre string changes: a trend and 95% band per series.

    The ratings are added up once by film and week; both kinds of series are made from these sums.
    """
    ws = Workspace(spark, data_dir)
    if not ws.store.has("series_weeks"):
        weekly = prepare.train_rows(ws).groupBy("item_id", "genres", "week").agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
        ws.store.write(weekly, "series_weeks")
    weekly = ws.store.read("series_weeks").withColumn("x", F.unix_seconds("week").cast("double"))
    mean = (F.sum("total") / F.sum("n")).alias("y")
    films = weekly.groupBy(F.lit("item").alias("series"), "item_id", F.lit(None).cast("string").alias("genres"), "x").agg(mean)
    genres = weekly.groupBy(F.lit("genre").alias("series"), F.lit(None).cast("long").alias("item_id"), "genres", "x").agg(mean)
    return smooth.series_bands(films.unionByName(genres), ["series", "item_id", "genres"], "x", "y")


# -- reference SQL (DuckDB) for the jobs above -----------------------------------

_TRAIN = "(SELECT * FROM modelling_splits WHERE split = 'train')"

TRAIN_RATING_SUMMARY_SQL = compose(
    f"""WITH s AS (SELECT count(*) AS n, avg(rating) AS mu, stddev_pop(rating) AS sd FROM {_TRAIN})
SELECT s.n, s.mu, s.sd, s.mu - s.sd AS lo, s.mu + s.sd AS hi,
       (SELECT avg(CASE WHEN rating >= s.mu - s.sd AND rating <= s.mu + s.sd THEN 1.0 ELSE 0.0 END) FROM {_TRAIN})
         AS share_within
FROM s""",
    "modelling_splits",
)

RATING_HISTOGRAM_SQL = compose(
    f"""WITH c AS (SELECT CAST(ceil(rating / 0.5 - 0.5) AS BIGINT) AS k, count(*) AS n FROM {_TRAIN} GROUP BY 1),
b AS (SELECT unnest(range(min(k), max(k) + 1)) AS k FROM c)
SELECT CAST(b.k AS DOUBLE) * 0.5 AS center, coalesce(c.n, 0) AS n FROM b LEFT JOIN c ON b.k = c.k""",
    "modelling_splits",
)

WEEKLY_MEAN_RATING_SQL = compose(
    f"SELECT week, count(*) AS n, avg(rating) AS avg_rating FROM {_TRAIN} GROUP BY week", "modelling_splits"
)


def _genre_stats_sql(min_n: int | None) -> str:
    having = f"HAVING count(*) >= {min_n}" if min_n else ""
    return compose(
        f"""WITH g AS (
  SELECT genres, count(*) AS n, avg(rating) AS avg,
         CASE WHEN count(*) > 1 THEN stddev_samp(rating) / sqrt(count(*)) END AS se
  FROM {_TRAIN} GROUP BY genres {having}
)
SELECT genres, n, avg, se, avg - 2 * se AS lo, avg + 2 * se AS hi,
       CAST(row_number() OVER (ORDER BY round(avg, 9), genres ASC NULLS FIRST) AS INTEGER) AS position
FROM g""",
        "modelling_splits",
    )


GENRE_STATS_SQL = _genre_stats_sql(None)
GENRE_STATS_SUPPORTED_SQL = _genre_stats_sql(1000)

COUNT_GENRE_COMBINATIONS_SQL = compose(
    f"SELECT count(*) AS n_genres FROM (SELECT DISTINCT genres FROM {_TRAIN})", "modelling_splits"
)

DISTINCT_FILM_TITLES_SQL = compose(f"SELECT DISTINCT item_id, title FROM {_TRAIN}", "modelling_splits")

TOP_FILMS_AT_RATING_SQL = compose(
    f"""WITH c AS (
  SELECT rating AS level, item_id, count(*) AS n, min(title) AS title FROM {_TRAIN}
  WHERE rating IN (2.5, 4.5) GROUP BY rating, item_id
)
SELECT level, item_id, n, title FROM c
WHERE 1 + (SELECT count(*) FROM c c2 WHERE c2.level = c.level AND c2.n > c.n) <= 5""",
    "modelling_splits",
)

TOP_FILMS_BY_ITEM_EFFECT_SQL = compose(
    f"""WITH m AS (SELECT avg(rating) AS mu FROM {_TRAIN}),
e AS (SELECT t.item_id, min(t.title) AS title, count(*) AS count, avg(t.rating - m.mu) AS b
      FROM {_TRAIN} t, m GROUP BY t.item_id)
SELECT e.item_id, e.title, m.mu + e.b AS rating, e.count FROM e, m
ORDER BY round(e.b, 9) DESC, e.item_id LIMIT 10""",
    "modelling_splits",
)

RATINGS_PER_FILM_SQL = compose(
    f"SELECT item_id, count(*) AS n, avg(rating) AS avg_rating FROM {_TRAIN} GROUP BY item_id", "modelling_splits"
)

RATINGS_PER_USER_SQL = compose(
    f"SELECT user_id, count(*) AS n, avg(rating) AS avg_rating FROM {_TRAIN} GROUP BY user_id", "modelling_splits"
)

DATASET_SIZE_SQL = compose(
    """SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_films,
       (SELECT count(*) FROM (SELECT DISTINCT genres FROM enriched_ratings)) AS n_genres
FROM enriched_ratings""",
    "enriched_ratings",
)
