-- T50 against uncapped remaining life, flagging rows within the 120 cap.
WITH l AS (
  SELECT unit_number, time_cycles, T50,
         max(time_cycles) OVER (PARTITION BY unit_number) - time_cycles AS RUL
  FROM engine_runs
)
SELECT unit_number, time_cycles, RUL, T50, RUL <= 120 AS within_cap
FROM l WHERE T50 IS NOT NULL AND NOT isnan(T50)
