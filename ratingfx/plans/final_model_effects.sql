-- The final model: mean of train, penalty of the full curve, four shrunk effects
-- fitted in order on all dev rows. Long form: one row per fitted key plus mu and lam.
WITH dev AS (
  SELECT * FROM modelling_splits WHERE split IN ('train', 'test', 'dropped')
), mu AS (
  SELECT avg(rating) AS mu FROM modelling_splits WHERE split = 'train'
), pen AS (
  SELECT coalesce(lam, 0.0) AS lam FROM chosen_penalties WHERE sweep = 'full'
), tr AS (
  SELECT d.item_id, d.user_id, d.week, d.genres, d.rating - m.mu AS r, p.lam FROM dev d, mu m, pen p
), bi AS (
  SELECT item_id, count(*) AS n, sum(r) / (count(*) + any_value(lam)) AS b FROM tr GROUP BY item_id
), t1 AS (
  SELECT tr.*, bi.b AS b_i FROM tr JOIN bi ON tr.item_id = bi.item_id
), bu AS (
  SELECT user_id, count(*) AS n, sum(r - b_i) / (count(*) + any_value(lam)) AS b FROM t1 GROUP BY user_id
), t2 AS (
  SELECT t1.*, bu.b AS b_u FROM t1 JOIN bu ON t1.user_id = bu.user_id
), bw AS (
  SELECT week, count(*) AS n, sum(r - b_i - b_u) / (count(*) + any_value(lam)) AS b FROM t2 GROUP BY week
), t3 AS (
  SELECT t2.*, bw.b AS b_w FROM t2 JOIN bw ON t2.week = bw.week
), bg AS (
  SELECT genres, count(*) AS n, sum(r - b_i - b_u - b_w) / (count(*) + any_value(lam)) AS b
  FROM t3 GROUP BY genres
)
SELECT 'item' AS effect, item_id, CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS TIMESTAMP) AS week,
       CAST(NULL AS VARCHAR) AS genres, n, b AS value FROM bi
UNION ALL SELECT 'user', NULL, user_id, NULL, NULL, n, b FROM bu
UNION ALL SELECT 'week', NULL, NULL, week, NULL, n, b FROM bw
UNION ALL SELECT 'genre', NULL, NULL, NULL, genres, n, b FROM bg
UNION ALL SELECT 'mu', NULL, NULL, NULL, NULL, NULL, mu FROM mu
UNION ALL SELECT 'lam', NULL, NULL, NULL, NULL, NULL, lam FROM pen
