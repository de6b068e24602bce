-- All four tuning curves: test rows scored under every penalty of the grid.
WITH test AS (
  SELECT * FROM modelling_splits WHERE split = 'test'
), mu AS (
  SELECT avg(rating) AS mu FROM modelling_splits WHERE split = 'train'
), grid AS (
  SELECT DISTINCT lam FROM train_grid_effects
), e AS (
  SELECT * FROM train_grid_effects
), sc AS (
  SELECT g.lam, t.rating,
         m.mu + bi.value + bu.value AS p_item_user,
         m.mu + bi.value + bu.value + bg.value AS p_genre,
         m.mu + bi.value + bu.value + bw.value AS p_week,
         m.mu + bi.value + bu.value + bw.value + bgw.value AS p_full
  FROM test t CROSS JOIN grid g CROSS JOIN mu m
  LEFT JOIN (SELECT * FROM e WHERE path = 'item') bi ON bi.lam = g.lam AND bi.item_id = t.item_id
  LEFT JOIN (SELECT * FROM e WHERE path = 'user') bu ON bu.lam = g.lam AND bu.user_id = t.user_id
  LEFT JOIN (SELECT * FROM e WHERE path = 'week') bw ON bw.lam = g.lam AND bw.week = t.week
  LEFT JOIN (SELECT * FROM e WHERE path = 'genre') bg
         ON bg.lam = g.lam AND bg.genres IS NOT DISTINCT FROM t.genres
  LEFT JOIN (SELECT * FROM e WHERE path = 'genre_after_week') bgw
         ON bgw.lam = g.lam AND bgw.genres IS NOT DISTINCT FROM t.genres
)
SELECT 'item_user' AS sweep, lam,
       CASE WHEN count(*) = count(p_item_user) AND count(*) > 0
            THEN sqrt(avg((rating - p_item_user) * (rating - p_item_user))) END AS rmse,
       count(*) - count(p_item_user) AS n_unscored
FROM sc GROUP BY lam
UNION ALL
SELECT 'genre', lam,
       CASE WHEN count(*) = count(p_genre) AND count(*) > 0
            THEN sqrt(avg((rating - p_genre) * (rating - p_genre))) END,
       count(*) - count(p_genre)
FROM sc GROUP BY lam
UNION ALL
SELECT 'week', lam,
       CASE WHEN count(*) = count(p_week) AND count(*) > 0
            THEN sqrt(avg((rating - p_week) * (rating - p_week))) END,
       count(*) - count(p_week)
FROM sc GROUP BY lam
UNION ALL
SELECT 'full', lam,
       CASE WHEN count(*) = count(p_full) AND count(*) > 0
            THEN sqrt(avg((rating - p_full) * (rating - p_full))) END,
       count(*) - count(p_full)
FROM sc GROUP BY lam
