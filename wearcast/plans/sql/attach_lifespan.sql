-- Every training reading with its engine's last cycle.
SELECT e.unit_number, e.time_cycles, l.max_cycle
FROM engine_runs e
JOIN (SELECT unit_number, max(time_cycles) AS max_cycle FROM engine_runs GROUP BY unit_number) l
  ON e.unit_number = l.unit_number
