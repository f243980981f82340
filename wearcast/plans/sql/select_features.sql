-- Model features in table order: measurements with more than one distinct value.
WITH cells AS (
  UNPIVOT (SELECT COLUMNS(* EXCLUDE (unit_number, time_cycles)) FROM engine_runs)
  ON COLUMNS(*) INTO NAME column_name VALUE v
), live AS (
  SELECT column_name FROM cells WHERE NOT isnan(v) GROUP BY column_name HAVING count(DISTINCT v) > 1
)
SELECT CAST(row_number() OVER (ORDER BY c.ordinal_position) AS INTEGER) AS position, c.column_name
FROM information_schema.columns c
WHERE c.table_name = 'engine_runs' AND c.column_name IN (SELECT column_name FROM live)
