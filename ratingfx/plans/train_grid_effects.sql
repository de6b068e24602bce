-- Train-side effects for every penalty of the grid, in long form: the train rows
-- repeated once per penalty, effects fitted per (penalty, key) in order.
WITH train AS (
  SELECT * FROM modelling_splits WHERE split = 'train'
), mu AS (
  SELECT avg(rating) AS mu FROM train
), grid AS (
  SELECT CAST(i AS DOUBLE) * 0.25 AS lam FROM range(41) t(i)
), tr AS (
  SELECT g.lam, t.item_id, t.user_id, t.week, t.genres, t.rating - m.mu AS r FROM train t, grid g, mu m
), bi AS (
  SELECT lam, item_id, count(*) AS n, sum(r) / (count(*) + lam) AS b FROM tr GROUP BY lam, item_id
), t1 AS (
  SELECT tr.*, bi.b AS b_i FROM tr JOIN bi ON tr.lam = bi.lam AND tr.item_id = bi.item_id
), bu AS (
  SELECT lam, user_id, count(*) AS n, sum(r - b_i) / (count(*) + lam) AS b FROM t1 GROUP BY lam, user_id
), t2 AS (
  SELECT t1.*, bu.b AS b_u FROM t1 JOIN bu ON t1.lam = bu.lam AND t1.user_id = bu.user_id
), bw AS (
  SELECT lam, week, count(*) AS n, sum(r - b_i - b_u) / (count(*) + lam) AS b FROM t2 GROUP BY lam, week
), bg AS (
  SELECT lam, genres, count(*) AS n, sum(r - b_i - b_u) / (count(*) + lam) AS b FROM t2 GROUP BY lam, genres
), t3 AS (
  SELECT t2.*, bw.b AS b_w FROM t2 JOIN bw ON t2.lam = bw.lam AND t2.week = bw.week
), bgw AS (
  SELECT lam, genres, count(*) AS n, sum(r - b_i - b_u - b_w) / (count(*) + lam) AS b
  FROM t3 GROUP BY lam, genres
)
SELECT 'item' AS path, item_id, CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS TIMESTAMP) AS week,
       CAST(NULL AS VARCHAR) AS genres, lam, n, b AS value FROM bi
UNION ALL SELECT 'user', NULL, user_id, NULL, NULL, lam, n, b FROM bu
UNION ALL SELECT 'week', NULL, NULL, week, NULL, lam, n, b FROM bw
UNION ALL SELECT 'genre', NULL, NULL, NULL, genres, lam, n, b FROM bg
UNION ALL SELECT 'genre_after_week', NULL, NULL, NULL, genres, lam, n, b FROM bgw
