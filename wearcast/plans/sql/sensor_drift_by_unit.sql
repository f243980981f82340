-- Per service engine and live sensor: slope against the cycle over its last 30 cycles.
WITH cells AS (
  UNPIVOT (SELECT COLUMNS(* EXCLUDE (unit_number, time_cycles)) FROM engine_runs)
  ON COLUMNS(*) INTO NAME column_name VALUE v
), live AS (
  SELECT column_name FROM cells WHERE NOT isnan(v) GROUP BY column_name HAVING count(DISTINCT v) > 1
), readings AS (
  UNPIVOT (
    SELECT unit_number, time_cycles,
           CASE WHEN isnan(COLUMNS(* EXCLUDE (unit_number, time_cycles, received_at)))
                THEN NULL ELSE COLUMNS(* EXCLUDE (unit_number, time_cycles, received_at)) END
    FROM service_cycles
  ) ON COLUMNS(* EXCLUDE (unit_number, time_cycles)) INTO NAME sensor VALUE v
), per_cycle AS (
  SELECT unit_number, time_cycles, sensor, avg(v) AS v FROM readings GROUP BY ALL
), last AS (
  SELECT unit_number, max(time_cycles) AS last_cycle FROM service_cycles GROUP BY unit_number
), units AS (
  SELECT l.unit_number, s.column_name AS sensor, l.last_cycle
  FROM last l, live s
  WHERE s.column_name NOT LIKE 'setting%'
)
SELECT u.unit_number, u.sensor, count(p.v) AS n_values,
       regr_slope(p.v, CAST(p.time_cycles AS DOUBLE)) AS slope
FROM units u
LEFT JOIN per_cycle p
  ON p.unit_number = u.unit_number AND p.sensor = u.sensor AND p.time_cycles > u.last_cycle - 30
GROUP BY u.unit_number, u.sensor
