-- Rows and mean T50 per capped remaining-life value.
WITH l AS (
  SELECT CASE WHEN isnan(T50) THEN NULL ELSE T50 END AS T50,
         max(time_cycles) OVER (PARTITION BY unit_number) - time_cycles AS r
  FROM engine_runs
)
SELECT CASE WHEN r > 120 THEN 120 ELSE r END AS RUL, count(*) AS n_rows, avg(T50) AS mean_T50
FROM l GROUP BY 1
