-- The catalogue after the text export and then its update file: the last valid line of a film wins.
WITH c AS (
  SELECT item_id, title, genres, 'films' AS source, 1 AS rank, CAST(0 AS BIGINT) AS line_no FROM films
  UNION ALL
  SELECT item_id, title, genres, file_name, CASE file_name WHEN 'films.dat' THEN 2 ELSE 3 END, line_no
  FROM parsed_film_lines
  WHERE item_id IS NOT NULL AND title <> '' AND file_name IN ('films.dat', 'films_update.dat')
)
SELECT item_id, arg_max(title, rank * 10000000000 + line_no) AS title,
       arg_max(genres, rank * 10000000000 + line_no) AS genres,
       arg_max(source, rank * 10000000000 + line_no) AS source
FROM c GROUP BY item_id
