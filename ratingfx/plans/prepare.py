"""Preparation jobs: valid ratings, enrichment and the modelling splits.

Every job reads ``ratings`` and ``films`` from ``data_dir``. The tables it
writes (valid ratings, quarantine, the outer split and the labelled splits) are committed once to the workspace, so a rerun after a stop
resumes from the last committed table and labels never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingfx.operators import enrich, quality, splits
from ratingfx.plans.context import Workspace
from ratingfx.plans.reference_sql import compose

OUTER_SHARE, OUTER_SEED = 0.1, 1
INNER_SHARE, INNER_SEED = 0.2, 2
RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")


def _checked(ws: Workspace, status: str) -> DataFrame:
    """The ratings with one ``status``: 'valid' or 'quarantine'. One pass writes both tables.

    Their column ``draw`` holds what the outer draw needs of each row's hash.
    """
    tables = {"valid": "valid_ratings", "quarantine": "quarantined_ratings"}
    if not all(ws.store.has(name) for name in tables.values()):
        rows = quality.with_status(ws.table("ratings")).withColumn("draw", splits.hash_start(OUTER_SEED))
        ws.store.write_parts(rows, "status", tables)
    return ws.store.read(tables[status])


def valid_ratings(ws: Workspace) -> DataFrame:
    """Valid ratings, unchanged and once per occurrence."""
    return _checked(ws, "valid").select(*RATING_COLUMNS)


def _enriched(ws: Workspace, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return enrich.enrich_ratings(rows, ws.table("films"), keep)


def enriched_ratings(ws: Workspace) -> DataFrame:
    """Valid ratings with catalogue fields and time keys, attached when read."""
    return _enriched(ws, valid_ratings(ws))


def outer_split(ws: Workspace) -> DataFrame:
    """Valid ratings labelled 'dev' or 'validation', with ``draw`` for the inner draw."""
    if not ws.store.has("outer"):
        labelled = splits.holdout_restore(_checked(ws, "valid"), OUTER_SHARE, OUTER_SEED, start="draw")
        ws.store.write(labelled.withColumn("draw", splits.hash_start(INNER_SEED)), "outer")
    return ws.store.read("outer")


def labelled_splits(ws: Workspace) -> DataFrame:
    """Valid enriched rows labelled 'validation', 'train', 'test' or 'dropped'.

    The draws work on the rating columns alone. Catalogue fields are attached once, when the
    labelled rows are written as one table partitioned by ``split``, so each side is read by
    partition pruning. The date only says ``ts`` in another way, so it is added when read.
    """
    if not ws.store.has("splits"):
        outer = outer_split(ws)
        dev = outer.where(F.col("split") == "dev").drop("split")
        inner = splits.holdout_drop(dev, INNER_SHARE, INNER_SEED, start="draw")
        labelled = outer.where(F.col("split") == "validation").drop("draw").unionByName(inner)
        # Rows of a film lie together, so its title and genres are hardly repeated in the files. The writer
        # keeps this order only if no split can be null.
        rows = _enriched(ws, labelled, ["split"]).drop("date").withColumn("split", F.coalesce("split", F.lit("dropped")))
        ws.store.write(rows.sortWithinPartitions("split", "item_id"), "splits", partition_by=["split"])
    return enrich.with_date(ws.store.read("splits")).select(*enrich.ENRICHED_COLUMNS, "split")


def split_rows(ws: Workspace, *names: str) -> DataFrame:
    return labelled_splits(ws).where(F.col("split").isin(*names)).drop("split")


def train_rows(ws: Workspace) -> DataFrame:
    return split_rows(ws, "train")


def test_rows(ws: Workspace) -> DataFrame:
    return split_rows(ws, "test")


def dev_rows(ws: Workspace) -> DataFrame:
    return split_rows(ws, "train", "test", "dropped")


def validation_rows(ws: Workspace) -> DataFrame:
    return split_rows(ws, "validation")


# -- jobs over (spark, data_dir) -------------------------------------------------

def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid ratings, unchanged and once per occurrence; writes them and the quarantined rest."""
    return valid_ratings(Workspace(spark, data_dir))


def quarantined_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invalid ratings set aside by ``clean_ratings``."""
    return _checked(Workspace(spark, data_dir), "quarantine").select(*RATING_COLUMNS)


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each of the seven defect checks, with the table's row count."""
    ws = Workspace(spark, data_dir)
    return quality.defect_counts(ws.table("ratings"), ws.table("films"))


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings with title, genres, UTC date and nearest-Sunday week."""
    return enriched_ratings(Workspace(spark, data_dir))


def rating_quartile_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 0/25/50/75/100% quantiles of the enriched ratings, by position."""
    ws = Workspace(spark, data_dir)
    return splits.breaks_frame(spark, splits.quantile_breaks(valid_ratings(ws)))


def stratified_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched ratings with their stratum and the seeded 10% draw flag."""
    ws = Workspace(spark, data_dir)
    return _enriched(ws, splits.stratified_draw(_checked(ws, "valid"), OUTER_SHARE, OUTER_SEED, start="draw"), ["stratum", "drawn"])


def holdout_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer holdout: rows labelled 'dev' or 'validation'."""
    ws = Workspace(spark, data_dir)
    return _enriched(ws, outer_split(ws), ["split"])


def holdout_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner holdout of the dev rows: 'train', 'test' or 'dropped'."""
    ws = Workspace(spark, data_dir)
    return labelled_splits(ws).where(F.col("split") != "validation")


def build_modelling_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole preparation: every valid rating labelled with its split."""
    return labelled_splits(Workspace(spark, data_dir))


def holdout_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every held-out user and film occurs in the matching training side."""
    ws = Workspace(spark, data_dir)
    outer = splits.coverage_report(validation_rows(ws), dev_rows(ws), "validation")
    inner = splits.coverage_report(test_rows(ws), train_rows(ws), "test")
    return outer.unionByName(inner)


# -- reference SQL (DuckDB) for the jobs above -----------------------------------

CLEAN_RATINGS_SQL = compose("SELECT * FROM valid_ratings", "valid_ratings")

QUARANTINED_RATINGS_SQL = """
SELECT * FROM ratings
WHERE NOT (item_id IS NOT NULL AND ts IS NOT NULL
           AND coalesce(rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false))
"""

VALIDATE_RATINGS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id, rating, ts) AS copy,
         item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
           AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AS ok
  FROM ratings
), p AS (
  SELECT *, CASE WHEN ok THEN row_number() OVER (PARTITION BY user_id, item_id, ok) END AS pair_seen FROM r
), c AS (
  SELECT count(*) FILTER (WHERE item_id IS NULL) AS null_item,
         count(*) FILTER (WHERE rating IS NULL) AS null_rating,
         count(*) FILTER (WHERE ts IS NULL) AS null_ts,
         count(*) FILTER (WHERE rating IS NOT NULL
                          AND NOT coalesce(rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false))
           AS off_scale,
         count(*) FILTER (WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM films))
           AS orphan_item,
         count(*) FILTER (WHERE copy > 1) AS repeated_row,
         count(*) FILTER (WHERE pair_seen > 1) AS repeated_pair,
         count(*) AS total
  FROM p
)
SELECT u."check", CAST(u.n AS BIGINT) AS n, CAST(c.total AS BIGINT) AS total
FROM c CROSS JOIN LATERAL (VALUES ('null_item', c.null_item), ('null_rating', c.null_rating),
                           ('null_ts', c.null_ts), ('off_scale', c.off_scale),
                           ('orphan_item', c.orphan_item), ('repeated_row', c.repeated_row),
                           ('repeated_pair', c.repeated_pair)) AS u("check", n)
"""

ENRICH_RATINGS_SQL = compose("SELECT * FROM enriched_ratings", "enriched_ratings")

RATING_QUARTILE_BREAKS_SQL = compose(
    """SELECT CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position, value
FROM (SELECT DISTINCT unnest(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0])) AS value FROM enriched_ratings)""",
    "enriched_ratings",
)

STRATIFIED_DRAW_SQL = compose(
    """SELECT user_id, item_id, rating, ts, title, genres, date, week, stratum, drawn
FROM (
  SELECT s.*, row_number() OVER (PARTITION BY stratum
           ORDER BY md5(concat_ws(':', '1', user_id, item_id)), user_id, item_id, ts, rating) AS rn,
         count(*) OVER (PARTITION BY stratum) AS n
  FROM (
    SELECT e.*, CAST(len(list_filter(q.bs[2:len(q.bs) - 1], lambda x: x < e.rating)) AS INTEGER) AS stratum
    FROM enriched_ratings e,
         (SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS bs
          FROM enriched_ratings) q
  ) s
) r, LATERAL (SELECT rn <= ceil(n * 0.1) AS drawn)""",
    "enriched_ratings",
)

HOLDOUT_RESTORE_SQL = compose("SELECT * FROM outer_split", "outer_split")

HOLDOUT_DROP_SQL = compose("SELECT * FROM modelling_splits WHERE split <> 'validation'", "modelling_splits")

BUILD_MODELLING_SPLITS_SQL = compose("SELECT * FROM modelling_splits", "modelling_splits")

HOLDOUT_COVERAGE_CHECK_SQL = compose(
    """WITH h AS (
  SELECT 'validation' AS holdout, user_id, item_id FROM modelling_splits WHERE split = 'validation'
  UNION ALL SELECT 'test', user_id, item_id FROM modelling_splits WHERE split = 'test'
), t AS (
  SELECT 'validation' AS holdout, user_id, item_id FROM modelling_splits WHERE split IN ('train', 'test', 'dropped')
  UNION ALL SELECT 'test', user_id, item_id FROM modelling_splits WHERE split = 'train'
), mu AS (
  SELECT holdout, count(DISTINCT user_id) AS missing_users FROM h
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.holdout = h.holdout AND t.user_id = h.user_id) GROUP BY holdout
), mf AS (
  SELECT holdout, count(DISTINCT item_id) AS missing_films FROM h
  WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.holdout = h.holdout AND t.item_id = h.item_id) GROUP BY holdout
)
SELECT h.holdout, count(*) AS rows, count(DISTINCT h.user_id) AS users, count(DISTINCT h.item_id) AS films,
       coalesce(any_value(mu.missing_users), 0) AS missing_users,
       coalesce(any_value(mf.missing_films), 0) AS missing_films,
       coalesce(any_value(mu.missing_users), 0) = 0 AND coalesce(any_value(mf.missing_films), 0) = 0 AS ok
FROM h LEFT JOIN mu ON mu.holdout = h.holdout LEFT JOIN mf ON mf.holdout = h.holdout
GROUP BY h.holdout""",
    "modelling_splits",
)
