-- Cycles between 1 and each training engine's last cycle without a reading.
SELECT unit_number, max(time_cycles) AS max_cycle, count(DISTINCT time_cycles) AS distinct_cycles,
       max(time_cycles) - count(DISTINCT CASE WHEN time_cycles >= 1 THEN time_cycles END) AS missing_cycles
FROM engine_runs
GROUP BY unit_number
