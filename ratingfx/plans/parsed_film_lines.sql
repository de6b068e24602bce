-- Catalogue lines split at the first two '::' into exactly three fields, after
-- removing one trailing carriage return and one leading byte-order mark.
WITH c AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS t
  FROM film_lines
), a AS (
  SELECT file_name, line_no, t, strpos(t, '::') AS p1 FROM c
), b AS (
  SELECT file_name, line_no, t, p1,
         CASE WHEN p1 > 0 THEN strpos(substr(t, p1 + 2), '::') ELSE 0 END AS p2 FROM a
)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(trim(CASE WHEN p1 > 0 THEN substr(t, 1, p1 - 1) ELSE t END, ' '), '-?[0-9]+')
            THEN TRY_CAST(trim(CASE WHEN p1 > 0 THEN substr(t, 1, p1 - 1) ELSE t END, ' ') AS BIGINT) END AS item_id,
       CASE WHEN p1 = 0 THEN ''
            WHEN p2 = 0 THEN substr(t, p1 + 2)
            ELSE substr(t, p1 + 2, p2 - 1) END AS title,
       CASE WHEN p1 = 0 OR p2 = 0 THEN '' ELSE substr(t, p1 + 2 + p2 + 1) END AS genres
FROM b
