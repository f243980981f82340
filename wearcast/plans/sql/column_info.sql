-- Position, name, Spark type name and filled cells of each training column.
WITH counts AS (
  UNPIVOT (SELECT count(COLUMNS(*)) - count_if(isnan(COLUMNS(*))) FROM engine_runs)
  ON COLUMNS(*) INTO NAME column_name VALUE non_null
)
SELECT CAST(c.ordinal_position AS INTEGER) AS position, c.column_name, lower(c.data_type) AS data_type,
       CAST(n.non_null AS BIGINT) AS non_null
FROM information_schema.columns c JOIN counts n ON c.column_name = n.column_name
WHERE c.table_name = 'engine_runs'
