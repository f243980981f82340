-- The i-th integer truth line paired with the i-th smallest test unit of the same delivery.
WITH trimmed AS (
  SELECT file_name, line_no, regexp_extract(file_name, '^RUL_(.+)\.txt$', 1) AS delivery,
         regexp_replace(line, '^[\s\p{Z}\x0B\x85]+|[\s\p{Z}\x0B\x85]+$', '', 'g') AS v
  FROM raw_lines
  WHERE regexp_matches(file_name, '^RUL_(.+)\.txt$')
), truth AS (
  SELECT file_name, delivery, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS position,
         CASE WHEN regexp_matches(v, '^[+-]?[0-9]+$') THEN TRY_CAST(v AS BIGINT) END AS RUL
  FROM trimmed WHERE regexp_matches(v, '^[+-]?[0-9]+$')
), units AS (
  SELECT DISTINCT delivery,
         CASE WHEN regexp_matches(first_cell, '^[+-]?[0-9]+$') THEN TRY_CAST(first_cell AS BIGINT) END AS unit_number
  FROM (
    SELECT regexp_extract(file_name, '^test_(.+)\.txt$', 1) AS delivery,
           regexp_extract_all(line, '[^\s\p{Z}\x0B\x85]+')[1] AS first_cell
    FROM raw_lines WHERE regexp_matches(file_name, '^test_(.+)\.txt$')
  )
  WHERE first_cell IS NOT NULL
), ranked AS (
  SELECT delivery, unit_number, row_number() OVER (PARTITION BY delivery ORDER BY unit_number) AS position
  FROM units WHERE unit_number IS NOT NULL
), counts AS (
  SELECT t.delivery, t.n_truth, t.n_bad, u.n_units
  FROM (SELECT delivery, count(*) AS n_truth, count_if(RUL IS NULL) AS n_bad FROM truth GROUP BY delivery) t
  JOIN (SELECT delivery, count(*) AS n_units FROM ranked GROUP BY delivery) u ON t.delivery = u.delivery
)
SELECT r.delivery, r.unit_number, t.RUL
FROM ranked r JOIN truth t ON r.delivery = t.delivery AND r.position = t.position
WHERE r.delivery IN (SELECT delivery FROM counts WHERE n_truth = n_units)
