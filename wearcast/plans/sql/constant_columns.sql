-- Training columns with at most one distinct non-missing value.
WITH cells AS (
  UNPIVOT (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM engine_runs) ON COLUMNS(*) INTO NAME column_name VALUE v
), counts AS (
  SELECT column_name, count(DISTINCT CASE WHEN v = 0 THEN 0e0 ELSE v END) AS d
  FROM cells WHERE NOT isnan(v) GROUP BY column_name
)
SELECT c.column_name, coalesce(d, 0) AS distinct_values, c.column_name IN ('unit_number', 'time_cycles') AS is_key
FROM information_schema.columns c LEFT JOIN counts ON c.column_name = counts.column_name
WHERE c.table_name = 'engine_runs' AND coalesce(d, 0) <= 1
