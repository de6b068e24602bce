-- Valid ratings: film, rating and time present, rating on the half-star scale.
SELECT user_id, item_id, rating, ts
FROM ratings
WHERE item_id IS NOT NULL AND ts IS NOT NULL
  AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
