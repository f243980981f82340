-- Row and column counts of both telemetry tables.
SELECT 'engine_runs' AS table_name, count(*) AS n_rows,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'engine_runs') AS n_columns
FROM engine_runs
UNION ALL
SELECT 'service_cycles', count(*),
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'service_cycles')
FROM service_cycles
