-- Delivered rating lines parsed: one trailing carriage return removed, split on
-- '::' or a tab, blanks around fields removed; valid when four fields, integer
-- user, film and time, and a plain decimal rating on the half-star scale.
WITH p AS (
  SELECT file_name, line_no, line,
         regexp_split_to_array(regexp_replace(line, '\r$', ''), '::|\t') AS f
  FROM rating_lines
), t AS (
  SELECT file_name, line_no, line, len(f) AS nf,
         trim(f[1], ' ') AS u, trim(f[2], ' ') AS i, trim(f[3], ' ') AS r, trim(f[4], ' ') AS s
  FROM p
), v AS (
  SELECT file_name, line_no, line, nf,
         CASE WHEN regexp_full_match(u, '-?[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(i, '-?[0-9]+') THEN TRY_CAST(i AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(r, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(r AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(s, '-?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS ts
  FROM t
)
SELECT file_name, line_no, line, user_id, item_id, rating, ts,
       coalesce(nf = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
         AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false) AS valid,
       CASE WHEN nf <> 4 THEN 'field_count'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN item_id IS NULL THEN 'bad_item'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN NOT coalesce(rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false) THEN 'off_scale'
            WHEN ts IS NULL THEN 'bad_ts' END AS reason
FROM v
