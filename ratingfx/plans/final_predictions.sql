-- Validation rows scored by the final model; null when any key has no effect.
WITH fx AS (SELECT * FROM final_model_effects),
mu AS (SELECT value AS mu FROM fx WHERE effect = 'mu')
SELECT v.user_id, v.item_id, v.week, v.genres, v.rating, v.ts,
       m.mu + i.value + u.value + w.value + g.value AS pred
FROM (SELECT * FROM modelling_splits WHERE split = 'validation') v CROSS JOIN mu m
LEFT JOIN (SELECT item_id, value FROM fx WHERE effect = 'item') i ON i.item_id = v.item_id
LEFT JOIN (SELECT user_id, value FROM fx WHERE effect = 'user') u ON u.user_id = v.user_id
LEFT JOIN (SELECT week, value FROM fx WHERE effect = 'week') w ON w.week = v.week
LEFT JOIN (SELECT genres, value FROM fx WHERE effect = 'genre') g ON g.genres IS NOT DISTINCT FROM v.genres
