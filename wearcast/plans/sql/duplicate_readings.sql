-- Training (unit, cycle) pairs with several rows and their distinct row versions.
WITH v AS (
  SELECT unit_number, time_cycles, COLUMNS(* EXCLUDE (unit_number, time_cycles)), count(*) AS n
  FROM engine_runs GROUP BY ALL
)
SELECT unit_number, time_cycles, sum(n) AS n_rows, count(*) AS n_versions
FROM v GROUP BY unit_number, time_cycles HAVING sum(n) >= 2
