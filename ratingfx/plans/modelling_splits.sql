-- Inner holdout of the dev rows: seeded 20% stratified draw with breaks on dev;
-- undrawn rows are 'train', drawn rows with known user and film are 'test', the
-- rest 'dropped'. Validation rows keep their label.
WITH dev AS (
  SELECT user_id, item_id, rating, ts, title, genres, date, week FROM outer_split WHERE split = 'dev'
), q AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS bs FROM dev
), s AS (
  SELECT e.*, CAST(len(list_filter(q.bs[2:len(q.bs) - 1], lambda x: x < e.rating)) AS INTEGER) AS stratum
  FROM dev e, q
), r AS (
  SELECT s.*,
         row_number() OVER (PARTITION BY stratum
           ORDER BY md5(concat_ws(':', '2', user_id, item_id)), user_id, item_id, ts, rating) AS rn,
         count(*) OVER (PARTITION BY stratum) AS n
  FROM s
), d AS (
  SELECT r.*, rn <= ceil(n * 0.2) AS drawn FROM r
)
SELECT user_id, item_id, rating, ts, title, genres, date, week,
       CASE WHEN NOT drawn THEN 'train'
            WHEN user_id IN (SELECT user_id FROM d WHERE NOT drawn)
             AND item_id IN (SELECT item_id FROM d WHERE NOT drawn) THEN 'test'
            ELSE 'dropped' END AS split
FROM d
UNION ALL
SELECT * FROM outer_split WHERE split = 'validation'
