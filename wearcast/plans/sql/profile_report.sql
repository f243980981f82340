-- Per training column: position, type, filled, missing and distinct cells, and constancy.
WITH cells AS (
  UNPIVOT (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM engine_runs) ON COLUMNS(*) INTO NAME column_name VALUE v
), counts AS (
  SELECT column_name, count(*) AS filled, count(DISTINCT CASE WHEN v = 0 THEN 0e0 ELSE v END) AS d
  FROM cells WHERE NOT isnan(v) GROUP BY column_name
), total AS (
  SELECT count(*) AS n FROM engine_runs
)
SELECT CAST(c.ordinal_position AS INTEGER) AS position, c.column_name, lower(c.data_type) AS data_type,
       total.n AS n_rows, coalesce(filled, 0) AS non_missing, total.n - coalesce(filled, 0) AS missing,
       coalesce(d, 0) AS distinct_values, coalesce(d, 0) <= 1 AS is_constant
FROM information_schema.columns c LEFT JOIN counts ON c.column_name = counts.column_name, total
WHERE c.table_name = 'engine_runs'
