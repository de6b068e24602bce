-- Valid ratings with catalogue fields, the UTC instant and the nearest Sunday.
SELECT v.user_id, v.item_id, v.rating, v.ts, f.title, f.genres,
       make_timestamp(v.ts * 1000000) AS date,
       make_timestamp(CAST(floor((v.ts + 43200) / 604800) * 604800 + 259200 AS BIGINT) * 1000000) AS week
FROM valid_ratings v LEFT JOIN films f ON v.item_id = f.item_id
