-- Training minimum and maximum of each feature (non-constant measurement).
WITH cells AS (
  UNPIVOT (SELECT COLUMNS(* EXCLUDE (unit_number, time_cycles)) FROM engine_runs)
  ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT column_name, min(v) AS min_value, max(v) AS max_value
FROM cells WHERE NOT isnan(v)
GROUP BY column_name HAVING count(DISTINCT v) > 1
