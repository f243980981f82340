-- Count, mean, sample std, min, exact quartiles and max per training column and capped label.
WITH l AS (
  SELECT *, least(max(time_cycles) OVER (PARTITION BY unit_number) - time_cycles, 120) AS RUL
  FROM engine_runs
), cells AS (
  UNPIVOT (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM l) ON COLUMNS(*) INTO NAME column_name VALUE v
), present AS (
  SELECT column_name, v FROM cells WHERE NOT isnan(v)
), names AS (
  SELECT column_name FROM information_schema.columns WHERE table_name = 'engine_runs'
  UNION ALL SELECT 'RUL'
), stats AS (
  SELECT column_name, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS lo,
         quantile_cont(v, [0.25, 0.5, 0.75]) AS q, max(v) AS hi
  FROM present GROUP BY column_name
)
SELECT names.column_name, coalesce(n, 0) AS count, mean, std, lo AS min, q[1] AS q25, q[2] AS q50, q[3] AS q75,
       hi AS max
FROM names LEFT JOIN stats ON names.column_name = stats.column_name
