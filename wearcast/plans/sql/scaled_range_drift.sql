-- Per feature, service values that scale below 0 or above 1 with the training range.
WITH train AS (
  UNPIVOT (SELECT COLUMNS(* EXCLUDE (unit_number, time_cycles)) FROM engine_runs)
  ON COLUMNS(*) INTO NAME column_name VALUE v
), ranges AS (
  SELECT column_name, min(v) AS lo, max(v) AS hi FROM train WHERE NOT isnan(v)
  GROUP BY column_name HAVING count(DISTINCT v) > 1
), service AS (
  UNPIVOT (SELECT COLUMNS(* EXCLUDE (unit_number, time_cycles, received_at)) FROM service_cycles)
  ON COLUMNS(*) INTO NAME column_name VALUE v
), scaled AS (
  SELECT s.column_name, (s.v - r.lo) / (r.hi - r.lo) AS x
  FROM service s JOIN ranges r ON s.column_name = r.column_name WHERE NOT isnan(s.v)
)
SELECT r.column_name, count(x) AS n_values, count_if(x < 0) AS below, count_if(x > 1) AS above,
       CASE WHEN count(x) = 0 THEN NULL ELSE (count_if(x < 0) + count_if(x > 1)) / count(x) END AS share_outside
FROM ranges r LEFT JOIN scaled ON r.column_name = scaled.column_name
GROUP BY r.column_name
