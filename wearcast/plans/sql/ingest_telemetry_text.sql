-- Accepted telemetry lines: at most 26 cells, integer unit and cycle, every
-- measurement cell a number or a missing-value token (NA, NaN, nan).
WITH lines AS (
  SELECT file_name, line_no,
         regexp_extract(file_name, '^(train|test)_(.+)\.txt$', 1) AS file_kind,
         regexp_extract(file_name, '^(train|test)_(.+)\.txt$', 2) AS delivery,
         regexp_extract_all(line, '[^\s\p{Z}\x0B\x85]+') AS cells
  FROM raw_lines
  WHERE regexp_matches(file_name, '^(train|test)_(.+)\.txt$')
), typed AS (
  SELECT file_name, line_no, file_kind, delivery, cells,
  CASE WHEN regexp_matches(cells[1], '^[+-]?[0-9]+$') THEN TRY_CAST(cells[1] AS BIGINT) END AS unit_number,
  CASE WHEN regexp_matches(cells[2], '^[+-]?[0-9]+$') THEN TRY_CAST(cells[2] AS BIGINT) END AS time_cycles,
  CASE WHEN regexp_matches(cells[3], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[3] AS DOUBLE) END AS setting_1,
  CASE WHEN regexp_matches(cells[4], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[4] AS DOUBLE) END AS setting_2,
  CASE WHEN regexp_matches(cells[5], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[5] AS DOUBLE) END AS setting_3,
  CASE WHEN regexp_matches(cells[6], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[6] AS DOUBLE) END AS T2,
  CASE WHEN regexp_matches(cells[7], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[7] AS DOUBLE) END AS T24,
  CASE WHEN regexp_matches(cells[8], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[8] AS DOUBLE) END AS T30,
  CASE WHEN regexp_matches(cells[9], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[9] AS DOUBLE) END AS T50,
  CASE WHEN regexp_matches(cells[10], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[10] AS DOUBLE) END AS P2,
  CASE WHEN regexp_matches(cells[11], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[11] AS DOUBLE) END AS P15,
  CASE WHEN regexp_matches(cells[12], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[12] AS DOUBLE) END AS P30,
  CASE WHEN regexp_matches(cells[13], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[13] AS DOUBLE) END AS Nf,
  CASE WHEN regexp_matches(cells[14], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[14] AS DOUBLE) END AS Nc,
  CASE WHEN regexp_matches(cells[15], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[15] AS DOUBLE) END AS epr,
  CASE WHEN regexp_matches(cells[16], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[16] AS DOUBLE) END AS Ps30,
  CASE WHEN regexp_matches(cells[17], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[17] AS DOUBLE) END AS phi,
  CASE WHEN regexp_matches(cells[18], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[18] AS DOUBLE) END AS NRf,
  CASE WHEN regexp_matches(cells[19], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[19] AS DOUBLE) END AS NRc,
  CASE WHEN regexp_matches(cells[20], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[20] AS DOUBLE) END AS BPR,
  CASE WHEN regexp_matches(cells[21], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[21] AS DOUBLE) END AS farB,
  CASE WHEN regexp_matches(cells[22], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[22] AS DOUBLE) END AS htBleed,
  CASE WHEN regexp_matches(cells[23], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[23] AS DOUBLE) END AS Nf_dmd,
  CASE WHEN regexp_matches(cells[24], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[24] AS DOUBLE) END AS PCNfR_dmd,
  CASE WHEN regexp_matches(cells[25], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[25] AS DOUBLE) END AS W31,
  CASE WHEN regexp_matches(cells[26], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(cells[26] AS DOUBLE) END AS W32
  FROM lines
  WHERE len(cells) > 0
)
SELECT * EXCLUDE (cells)
FROM typed
WHERE len(cells) <= 26 AND unit_number IS NOT NULL AND time_cycles IS NOT NULL
  AND coalesce(list_bool_and(list_transform(cells[3:],
        lambda c: regexp_matches(c, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR c IN ('NA', 'NaN', 'nan'))), true)
