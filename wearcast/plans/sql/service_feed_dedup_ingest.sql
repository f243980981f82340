-- Each service reading once: the row of its earliest arrival.
SELECT * EXCLUDE (rn)
FROM (
  SELECT unit_number, time_cycles, received_at,
         CASE WHEN isnan(COLUMNS(* EXCLUDE (unit_number, time_cycles, received_at)))
              THEN NULL ELSE COLUMNS(* EXCLUDE (unit_number, time_cycles, received_at)) END,
         row_number() OVER (PARTITION BY unit_number, time_cycles ORDER BY received_at) AS rn
  FROM service_cycles
)
WHERE rn = 1
