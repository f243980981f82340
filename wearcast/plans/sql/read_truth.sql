-- One row per non-blank truth line, numbered by position within its file.
WITH trimmed AS (
  SELECT file_name, line_no, regexp_extract(file_name, '^RUL_(.+)\.txt$', 1) AS delivery,
         regexp_replace(line, '^[\s\p{Z}\x0B\x85]+|[\s\p{Z}\x0B\x85]+$', '', 'g') AS v
  FROM raw_lines
  WHERE regexp_matches(file_name, '^RUL_(.+)\.txt$')
), truth AS (
  SELECT file_name, delivery, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS position,
         CASE WHEN regexp_matches(v, '^[+-]?[0-9]+$') THEN TRY_CAST(v AS BIGINT) END AS RUL
  FROM trimmed WHERE v <> ''
)
SELECT file_name, position, RUL FROM truth
