-- Mean, shortest and longest lifespan, each engine once.
WITH life AS (
  SELECT unit_number, max(time_cycles) AS max_cycle FROM engine_runs GROUP BY unit_number
)
SELECT count(*) AS n_units, avg(max_cycle) AS mean_life,
       min(max_cycle) AS min_life, max(max_cycle) AS max_life
FROM life
