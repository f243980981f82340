-- Cycles left before each training engine's last cycle.
SELECT unit_number, time_cycles,
       max(time_cycles) OVER (PARTITION BY unit_number) - time_cycles AS RUL
FROM engine_runs
