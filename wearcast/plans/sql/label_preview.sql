-- First five labelled readings by engine then cycle.
WITH l AS (
  SELECT unit_number, time_cycles, max(time_cycles) OVER (PARTITION BY unit_number) - time_cycles AS RUL
  FROM engine_runs
)
SELECT CAST(row_number() OVER (ORDER BY unit_number, time_cycles) AS INTEGER) AS rank, unit_number, time_cycles, RUL
FROM l
QUALIFY rank <= 5
