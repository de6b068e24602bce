-- Outer holdout: seeded 10% stratified draw; drawn rows whose user and film occur
-- among the undrawn rows are 'validation', all other rows are 'dev'.
WITH q AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS bs
  FROM enriched_ratings
), s AS (
  SELECT e.*, CAST(len(list_filter(q.bs[2:len(q.bs) - 1], lambda x: x < e.rating)) AS INTEGER) AS stratum
  FROM enriched_ratings e, q
), r AS (
  SELECT s.*,
         row_number() OVER (PARTITION BY stratum
           ORDER BY md5(concat_ws(':', '1', user_id, item_id)), user_id, item_id, ts, rating) AS rn,
         count(*) OVER (PARTITION BY stratum) AS n
  FROM s
), d AS (
  SELECT r.*, rn <= ceil(n * 0.1) AS drawn FROM r
)
SELECT user_id, item_id, rating, ts, title, genres, date, week,
       CASE WHEN drawn
             AND user_id IN (SELECT user_id FROM d WHERE NOT drawn)
             AND item_id IN (SELECT item_id FROM d WHERE NOT drawn)
            THEN 'validation' ELSE 'dev' END AS split
FROM d
