-- Training labels capped at 120 cycles.
WITH l AS (
  SELECT unit_number, time_cycles, max(time_cycles) OVER (PARTITION BY unit_number) - time_cycles AS RUL
  FROM engine_runs
)
SELECT unit_number, time_cycles, CASE WHEN RUL > 120 THEN 120 ELSE RUL END AS RUL FROM l
