-- Lifespan of each training engine: its largest cycle.
SELECT unit_number, max(time_cycles) AS max_cycle
FROM engine_runs
GROUP BY unit_number
